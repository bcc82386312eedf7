"""Token-id files: Parquet with one list of ids per document, in ascending order of documents.

Ids are dictionary-encoded, document numbers delta-encoded.  Row groups and pages have set sizes and page indexes, so a
reader fetches only the documents or only the columns it asks for: lengths and places can be read without any ids.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.words import Numbering, chunks, take_ranges, texts

# Parts of texts, and plain words among them, that a Python worker remembers from text to text and from task to task;
# beyond these numbers, it starts afresh.
PARTS, WORDS = 800_000, 800_000
# Plain words that go through the tokenizer as one text.
TOGETHER = 200
SCHEMA = "doc_id long, file int, place long, n_tokens long, tokens array<int>"


class WordTokenizer:
    """A tokenizer of the tokenizers library whose tokens never hold or cross white space.

    A text then has the ids of its parts between spaces, one after the other, so each distinct part is encoded once.
    Where the tokenizer also lower-cases, takes letters and punctuation apart and marks the last token of a word, as told
    by ``plain``, a word before punctuation or in capitals shares the ids of the plain word, and many new plain words
    are encoded as one text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        model = json.loads(self.definition)["model"]
        suffix = model.get("end_of_word_suffix")
        self.plain = bool(suffix) and '"Lowercase"' in self.definition and r"[\\p{L}]+" in self.definition
        self.ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        if self.plain:
            self.ends_word[[number for token, number in model["vocab"].items() if token.endswith(suffix)]] = True
        self.library = None

    def _clear(self) -> None:
        self.numbers, self.ids, self.lengths = Numbering(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _pieces(self, part: str) -> tuple[str, str]:
        """A part's word and the punctuation after it, if the word is plain letters; else the part as it stands."""
        word = part.rstrip(string.punctuation)
        # Capitals whose small letters depend on what is around them stay.
        if self.plain and word.isalpha() and "Σ" not in word and "İ" not in word:
            return word.lower(), part[len(word) :]
        return part, ""

    def _encode_each(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), 10_000):
            some = pieces[start : start + 10_000]
            found = self.library.encode_batch_fast(some, add_special_tokens=False)
            self.words.update(zip(some, (array("i", x.ids).tobytes() for x in found), strict=True))

    def _encode_together(self, words: list[str]) -> None:
        """Encode plain words many at a time, and take them apart after each token that ends a word."""
        groups = [words[start : start + TOGETHER] for start in range(0, len(words), TOGETHER)]
        for group, found in zip(groups, self.library.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.int32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group):
                packed, cuts = ids.tobytes(), (4 * ends).tolist()
                self.words.update(zip(group, map(packed.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))
            else:
                # Some letters fall apart when they are normalized, and the word with them.
                self._encode_each(group)

    def _learn(self, parts: list[str]) -> None:
        if len(self.words) > WORDS:
            self.words = {}
        pieces = [self._pieces(part) for part in parts]
        new = {piece for both in pieces for piece in both if piece not in self.words}
        together = [piece for piece in new if self.plain and piece.isalpha()]
        self._encode_together(together)
        self._encode_each(list(new.difference(together)))
        ids = [self.words[word] + self.words[mark] if mark else self.words[word] for word, mark in pieces]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.int32)])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])

    def encode(self, batch: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.definition)
            self.library.no_padding()
            self.library.no_truncation()
            self.words: dict[str, bytes] = {}
            self._clear()
        if len(self.numbers) > PARTS:
            self._clear()
        column = pc.fill_null(batch if isinstance(batch, pa.Array) else pa.array(batch, pa.string()), "")
        found = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        counts = pc.list_value_length(found).to_numpy()
        # Each different part of the batch is looked up once.
        parts = found.flatten().dictionary_encode()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(parts.dictionary))
        numbers = numbers[parts.indices.to_numpy()]
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        lengths = self.lengths[numbers]
        ids = self.ids[take_ranges((np.cumsum(self.lengths) - self.lengths)[numbers], lengths)]
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])])


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = 1, row_group_bytes: int = 32 << 20, page_rows: int = 2000) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids, each document followed by ``end_id``.

    ``path`` is a tokenizer file of the tokenizers library.  Null and empty texts have the end id alone.  Rows without
    doc_id come first; repeated ones stay side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in chunks(texts(batch["text"])[1]):
                rows = batch.slice(start, stop - start)
                ids, counts = shared.value.encode(rows["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.cumsum(counts + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(np.full(len(rows), file, np.int32)),
                        pa.array(place + ends - counts - 1),
                        pa.array(counts + 1),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))),
                    ],
                    ["doc_id", "file", "place", "n_tokens", "tokens"],
                )
                place += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "compression": "zstd",
    }
    ordered.mapInArrow(run, SCHEMA).write.options(**options).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of :func:`write_token_files`: doc_id, start (ids of all documents before), n_tokens and tokens.

    Starts come from the lengths alone; without ``tokens``, no ids are read.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = files.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One row for each file that was written.
    return files.join(F.broadcast(first), "file").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.drop_columns(["tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return tokens.mapInArrow(run, tokens.drop("tokens").withColumn("ids_crc32", F.lit(0).cast("long")).schema)
