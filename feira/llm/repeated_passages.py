"""Removing passages that repeat anywhere in the corpus, on a compacted De Bruijn graph of word windows.

Every window of ``size`` consecutive words is an edge of the graph.  An edge hangs on its anchor, the
sub-window with the smallest hash, so equal edges share their anchor; neighbouring edges on one anchor
occurrence form a path, which is stored as one row with the hash of all its words.

1. Paths on an anchor that occurs once hold no repeated edge.
2. Where all paths of an anchor have the same words, the path does not branch: it repeats as a whole.
3. Where they differ, the words are read again at the source coordinates of one occurrence of each distinct
   path, and the edges are compared one by one.  The result is a bit mask of repeated edges for each path.
4. The masks join back to all occurrences, and each document drops the words that a repeated edge covers.

Equality always means two equal 64-bit hashes, of the anchor and of the path or edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.membership import Membership
from feira.llm.storage import written
from feira.llm.words import batch_words, span_hashes, texts_of_spans, window_hashes

ANCHOR = 12
KEY, SPANS = "__text_key", "__repeated_paths"


def leftmost_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` values, the position of its smallest, the first one if several are equal."""
    at, width = np.arange(len(values), dtype=np.int64), 1
    while width < size:
        step = min(width, size - width)
        later = values[step:] < values[:-step]
        at = np.where(later, at[step:], at[:-step])
        values = np.where(later, values[step:], values[:-step])
        width += step
    return at


def _paths(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[KEY].to_numpy()
            for start, _, words in batch_words(batch["text"]):
                edges = texts_of_spans(words.bounds, size)
                if not len(edges):
                    continue
                hashes = words.hashes()
                short = window_hashes(hashes, ANCHOR)
                anchor = leftmost_minimum(short, size - ANCHOR + 1)[edges]
                new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(edges, prepend=-2) != 1))
                amount = np.diff(new, append=len(edges))
                first = edges[new]
                text = np.searchsorted(words.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[start + text]),
                        pa.array((first - words.bounds[text]).astype(np.int32)),
                        pa.array(amount.astype(np.int32)),
                        pa.array(short[anchor[new]].view(np.int64)),
                        pa.array(span_hashes(hashes, first, first + amount + size - 1).view(np.int64)),
                    ],
                    ["key", "start", "edges", "anchor", "path"],
                )

    return run


def _edges_at_sources(size: int):
    """The single edges of the paths listed for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row0, row1, words in batch_words(batch["text"]):
                hashes = words.hashes()
                lists = batch[SPANS].slice(row0, row1 - row0)
                cells = lists.flatten()
                owner = np.repeat(np.arange(row1 - row0), lists.value_lengths().to_numpy(zero_copy_only=False))
                amount = cells.field("edges").to_numpy()
                first = words.bounds[owner] + cells.field("start").to_numpy()
                offset = np.arange(int(amount.sum())) - np.repeat(np.cumsum(amount) - amount, amount)
                edge = window_hashes(hashes, size)[np.repeat(first, amount) + offset]
                repeat = lambda name: pa.array(np.repeat(cells.field(name).to_numpy(), amount))
                yield pa.RecordBatch.from_arrays(
                    [repeat("anchor"), repeat("path"), pa.array(offset.astype(np.int32)), pa.array(edge.view(np.int64))],
                    ["anchor", "path", "offset", "edge"],
                )

    return run


def _without_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The given words joined by one space; ``data`` has a byte more than the text."""
    if not len(starts):
        return b""
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    kept = data[np.arange(after[-1]) + np.repeat(starts - after + lengths, lengths)]
    kept[after - 1] = 0x20
    return kept[:-1].tobytes()


def _kept_texts(size: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row0, row1, words in batch_words(batch["text"]):
                rows = batch.slice(row0, row1 - row0)
                lists = rows[SPANS]
                cells = lists.flatten()
                owner = np.repeat(np.arange(len(rows)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                masks = cells.field("mask").to_numpy().view(np.uint64)
                which, bit = np.nonzero((masks[:, None] >> np.arange(size - ANCHOR + 1, dtype=np.uint64)) & np.uint64(1))
                first = words.bounds[owner[which]] + cells.field("start").to_numpy()[which] + bit
                cover = np.bincount(first, minlength=len(words.starts) + size + 1) - np.bincount(first + size, minlength=len(words.starts) + size + 1)
                keep = np.cumsum(cover)[: len(words.starts)] == 0
                data = np.append(words.data, np.uint8(0x20))
                kept, removed = [], []
                for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    stay = keep[a:b]
                    kept.append(_without_words(data, words.starts[a:b][stay], words.ends[a:b][stay]))
                    removed.append(int(b - a - stay.sum()))
                new = {"text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else rows[n] for n in names], names)

    return run


def repeated_paths(texts: DataFrame, size: int) -> DataFrame:
    """Paths with repeated edges, at every occurrence: (key, start, mask).

    ``texts`` has a long key and text.  Bit ``i`` of the mask tells that the window of ``size`` words beginning at
    word ``start + i`` also begins elsewhere.
    """
    paths = written(texts.mapInArrow(_paths(size), "key long, start int, edges int, anchor long, path long"), "paths")
    common = Membership(paths.groupBy("anchor").count().where("count > 1"), "anchor")
    several = common.filter(paths, "anchor")
    distinct = written(
        several.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "edges")).alias("source")), "distinct-paths"
    )
    branching = written(distinct.groupBy("anchor").count().where("count > 1").select("anchor"), "branching-anchors")
    sources = written(distinct.join(branching, "anchor").select("source.*", "anchor", "path"), "sources")
    listed = sources.groupBy("key").agg(F.collect_list(F.struct("start", "edges", "anchor", "path")).alias(SPANS))
    source_texts = Membership(sources, "key").filter(texts, KEY).withColumnRenamed(KEY, "key").dropDuplicates(["key"])
    edges = written(source_texts.join(listed, "key").mapInArrow(_edges_at_sources(size), "anchor long, path long, offset int, edge long"), "edges")
    again = written(edges.groupBy("anchor", "edge").count().where("count > 1").select("anchor", "edge"), "repeated-edges")
    masks = edges.join(again, ["anchor", "edge"]).groupBy("anchor", "path").agg(F.expr("bit_or(shiftleft(1L, offset))").alias("mask"))
    whole = distinct.where("n > 1").select("anchor", "path", F.expr("shiftleft(1L, source.edges) - 1").alias("mask"))
    masks = written(whole.union(masks).groupBy("anchor", "path").agg(F.bit_or("mask").alias("mask")), "masks")
    return several.join(masks, ["anchor", "path"]).select("key", "start", "mask")


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Drop every word covered by a window of ``size`` consecutive words that also begins anywhere else.

    Returns the rows of ``docs`` with ``text`` replaced by the kept words, joined by one space, and with the
    columns n_words and n_removed added (replacing columns of these names).  Windows are judged on the input, so
    all copies of a passage go; windows may overlap within one text.  Null and empty texts become empty.
    Repeated rows are copies of each other.  Texts with fewer than ``size`` words lose nothing.  ``size`` is at
    least the anchor's length and at most 64 more.
    """
    docs = docs.drop("n_words", "n_removed")
    identity = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text")])
    keyed = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn(KEY, identity)
    spans = repeated_paths(keyed.select(KEY, "text"), size)
    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "mask")).alias(SPANS)).withColumnRenamed("key", KEY)
    schema = docs.withColumn("text", F.lit("")).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return keyed.join(by_text, KEY, "left").mapInArrow(_kept_texts(size, schema.names), schema)
