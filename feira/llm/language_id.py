"""The language of web pages: what the text says, what the markup declares and what the host usually has.

Bayes' rule combines three kinds of evidence:

* the likelihood of the text's character trigrams in each language, counted on labelled documents;
* the likelihood of the declared language, learned from how declarations go with texts (they are often wrong);
* the prior of the host, smoothed towards that of its address suffix, which is smoothed towards all pages.  A page's own
  text is taken out of its host's counts, so no evidence counts twice.

Counts are sums of probabilities by grouping, however many pages a host has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.words import batch_words

CELLS = 1 << 16
# Neighbouring trigrams overlap, so each counts as a third of a piece of evidence.
EVIDENCE = 1 / 3
# Pages that a parent's prior weighs in its children's.
STRENGTH = 10.0
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#a-zA-Z0-9]+;"


def _cells(words) -> np.ndarray:
    """The table cell of the trigram that begins at each byte; white space of any kind is one mark between words."""
    data = np.full(len(words.data) + 2, 0x20, np.uint64)
    inside = np.zeros(len(words.data) + 1, np.int32)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    data[:-2] = np.where(np.cumsum(inside)[:-1] > 0, words.data, 0x20)
    packed = data[:-2] | (data[1:-1] << np.uint64(8)) | (data[2:] << np.uint64(16))
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        for start, stop, words in batch_words(batch["text"], lower=True):
            cells = _cells(words)
            text = np.repeat(np.arange(stop - start), np.diff(np.append(words.starts, len(words.data))[words.bounds]))
            cells = cells[words.starts[0] :] if len(words.starts) else cells[:0]
            spoken = languages[start:stop]
            for language in set(spoken.tolist()):
                counts[language] = counts.get(language, 0) + np.bincount(cells[(spoken == language)[text]], minlength=CELLS)
    for language, table in counts.items():
        cell = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(cell), pa.string()), pa.array(cell), pa.array(table[cell])], ["lang", "cell", "n"])


class TextModel:
    """Log likelihood of each trigram cell in each language."""

    def __init__(self, documents: DataFrame):
        """Count the trigrams of all ``documents`` that have a text and a lang; there is a table column for each lang."""
        known = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
        found = known.mapInArrow(_count_trigrams, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
        self.languages = sorted(found["lang"].unique())
        table = np.zeros((CELLS, len(self.languages)))
        table[found["cell"], np.searchsorted(self.languages, found["lang"])] = found["n"]
        overall = (table.sum(axis=1) + 0.5) / (table.sum() + 0.5 * CELLS)
        self.log = np.log((table + 50 * overall[:, None]) / (table.sum(axis=0) + 50)).astype(np.float32)

    def scores(self, words) -> np.ndarray:
        """Log likelihood of each text in each language, relative to the best one; zeros for texts without words."""
        out = np.zeros((len(words.bounds) - 1, len(self.languages)))
        some = words.counts > 0
        if some.any():
            cells = _cells(words)
            for k in range(len(self.languages)):
                out[some, k] = np.add.reduceat(self.log[cells, k], words.starts[words.bounds[:-1][some]], dtype=np.float64)
        return (out - out.max(axis=1, keepdims=True)) * EVIDENCE


def _log_share(counts: Column, total: Column, parent: Column, strength: float = STRENGTH) -> Column:
    """Smoothed shares: (counts + strength * parent) / (total + strength)."""
    return F.zip_with(counts, parent, lambda n, p: (F.greatest(n, F.lit(0.0)) + strength * p) / (F.greatest(total, F.lit(0.0)) + strength))


def _sums(pages: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Sum of the text probabilities of each language over the pages of each key, as an array, and the number of pages."""
    return pages.groupBy(*keys).agg(F.array(*[F.sum(F.col("by_text")[k]) for k in range(languages)]).alias("sums"), F.count("*").cast("double").alias("pages"))


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The likeliest language of each page: (page_id, host, suffix, declared, text_language, language, probability).

    ``pages`` has page_id, url and html, ``documents`` text and lang.  Every page gets a language among those of the
    documents: without text it comes from the declaration and the host, without those from all pages.  Ties go to the
    first language by name.  Without labelled documents, languages and probabilities are null.
    """
    model = TextModel(documents)
    languages = len(model.languages)
    shared = pages.sparkSession.sparkContext.broadcast(model)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-zA-Z]+)""", 1))
    rows = pages.select("page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), F.regexp_replace(html, MARKUP, " ").alias("text"))
    if not languages:
        nothing = [F.lit(None).cast(t).alias(n) for n, t in (("text_language", "string"), ("language", "string"), ("probability", "double"))]
        return rows.select("page_id", "host", "suffix", "declared", *nothing)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in batch_words(batch["text"], lower=True):
                scores = shared.value.scores(words)
                chance = np.exp(scores)
                chance /= chance.sum(axis=1, keepdims=True)
                offsets = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * languages)
                part = batch.slice(start, stop - start).drop_columns(["text"])
                for name, values in (("log_text", scores), ("by_text", chance)):
                    part = part.append_column(name, pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1))))
                yield part

    arrays = {"log_text": F.array(F.lit(0.0)), "by_text": F.array(F.lit(0.0))}
    read = written(rows.mapInArrow(run, rows.drop("text").withColumns(arrays).schema), "page-texts")
    total = _sums(read, [], languages).first()
    everywhere = F.array(*[F.lit((n + 1.0) / (total["pages"] + languages)) for n in (total["sums"] if total["pages"] else [0.0] * languages)])
    suffixes = _sums(read, ["suffix"], languages).select("suffix", F.col("sums").alias("suffix_sums"), F.col("pages").alias("suffix_pages"))
    hosts = written(_sums(read, ["host", "suffix"], languages).join(suffixes, "suffix").drop("suffix"), "host-languages")
    # How often a language's pages declare what this page declares, against how often any page does.
    said = written(_sums(read, ["declared"], languages), "declared-languages").withColumnsRenamed({"sums": "said_sums", "pages": "said_pages"})

    without = lambda sums: F.zip_with(sums, "by_text", lambda n, own: n - own)
    by_suffix = _log_share(without("suffix_sums"), F.col("suffix_pages") - 1, everywhere)
    prior = _log_share(without("sums"), F.col("pages") - 1, by_suffix)
    declaring = _log_share(without("said_sums"), F.col("said_pages") - 1, everywhere)
    declaring = F.when(F.col("declared") == "", F.transform(everywhere, lambda p: F.lit(1.0))).otherwise(F.zip_with(declaring, everywhere, lambda d, p: d / p))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + F.log(y))
    found = read.join(hosts, "host").join(said, "declared").withColumn("log", add(add(F.col("log_text"), prior), declaring))
    best = F.array_max("log")
    name = lambda values: F.element_at(F.lit(model.languages), F.array_position(values, F.array_max(values)).cast("int"))
    return found.select(
        "page_id",
        "host",
        "suffix",
        "declared",
        name(F.col("log_text")).alias("text_language"),
        name(F.col("log")).alias("language"),
        (1 / F.aggregate("log", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("probability"),
    )
