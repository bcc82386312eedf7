"""Byte-level BPE: encoding and decoding whole texts with a public vocabulary file, in batched NumPy merge rounds.

Texts are split into pieces (words with their leading space, numbers, punctuation, white space).  The symbols of many
new pieces lie in one flat array.  In each round, binary search over the sorted pair keys finds the merge rank of
every adjacent pair, each piece merges its lowest-ranked pair wherever it occurs, and finished pieces leave.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.words import Numbering, chunks, take_ranges, texts

# How byte-level vocabularies split a text, with white space as Unicode defines it.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
VOCABULARY = "byte_bpe_50k.json"
# Bytes of memory for words and their ids that a Python worker remembers from text to text and from task to task; beyond
# it, it starts afresh.  A word takes about WORD_BYTES besides its letters and ids.
REMEMBERED = 48 << 20
WORD_BYTES = 150
# Texts encoded together; their words and symbols take many times as much memory for a moment.
CHUNK_BYTES = 1 << 19
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next free one from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class BytePairs:
    """A byte-level BPE vocabulary as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary, letters = data["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = max(*vocabulary.values(), *self.special.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        content = [b""] * self.size
        for token, number in vocabulary.items():
            content[number] = bytes(letters[c] for c in token)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        for token, number in self.special.items():
            content[number] = token.encode()
        pairs = [p.split(" ") if isinstance(p, str) else p for p in data["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.lengths = np.array([len(c) for c in content], np.int64)
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.encoder: Encoder | None = None  # of the worker that holds this copy

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge rank of the symbol at each place with the next one of its piece."""
        after = np.minimum(places + 1, len(symbols) - 1)
        key = symbols[places] * self.size + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (owner[places] == owner[after]) & (after > places)
        return np.where(known, self.ranks[at], _NEVER)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one piece after the other, and the number of ids of each."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        rank = self._ranks(symbols, owner, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            over = least == _NEVER
            if over.any():
                done.append((owner[over], symbols[over]))
            hits = np.flatnonzero((rank == least) & ~over)
            # Of overlapping hits, as in "aaa", every second one counts from the left.
            begins = np.diff(hits, prepend=-2) != 1
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = ~over
            keep[hits + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            moved = (np.cumsum(keep) - 1)[hits]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            rank[changed] = self._ranks(symbols, owner, changed)
        if not done:
            return np.zeros(0, np.uint32), lengths
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(pieces))

    def decode(self, ids: np.ndarray) -> bytes:
        return self.content[take_ranges(self.places[ids], self.lengths[ids])].tobytes()


class Encoder:
    """Encodes texts, remembering the ids of the words it has seen.

    Where no white space comes before a space, a text falls apart at its spaces: how a word with the space before it
    is split and merged then depends on nothing else.  Other texts, and those with special tokens, go through the
    splitting pattern as a whole.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.find = regex.compile(SPLIT).findall
        self.together = re.compile(r"\s ").search
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(pairs.special, key=len, reverse=True))) + ")")
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.size = 0

    def parts(self, text: str) -> list:
        """Keys of a text's parts: a word that follows a space, or a tuple with a part as it stands."""
        if any(token in text for token in self.pairs.special):
            split = self.special.split(text)
            return [(p, i % 2 == 1) for i, part in enumerate(split) for p in ([part] if i % 2 else self.find(part))]
        if self.together(text):
            return [(p, False) for p in self.find(text)]
        words = text.split(" ")
        words[0] = (words[0], False)
        return words

    def _learn(self, new: list) -> None:
        pieces, counts = [], []
        special = {}
        for number, part in enumerate(new):
            text, is_special = part if isinstance(part, tuple) else (" " + part, False)
            found = [] if is_special else self.find(text)
            if is_special:
                special[number] = self.pairs.special[text]
            pieces += [p.encode() for p in found]
            counts.append(len(found))
        ids, lengths = self.pairs.encode_pieces(pieces)
        lengths = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])
        for number in sorted(special, reverse=True):
            ids = np.insert(ids, int(lengths[:number].sum()), special[number])
            lengths[number] = 1
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        self.size += WORD_BYTES * len(new) + sum(map(len, pieces)) + ids.nbytes

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.size > REMEMBERED:
            self.clear()
        parts, counts = [], []
        for text in batch:
            found = self.parts(text)
            parts += found
            counts.append(len(found))
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        places = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[numbers]
        ids = self.ids[take_ranges(places[numbers], lengths)]
        return np.split(ids, np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)[:-1]])


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _with_ids(pairs: BytePairs, rows: pa.RecordBatch) -> pa.RecordBatch:
    encoder = pairs.encoder = pairs.encoder or Encoder(pairs)
    ids = encoder.encode([text or "" for text in rows["text"].to_pylist()])
    return rows.append_column("token_ids", pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()))


def _with_decoded(pairs: BytePairs, rows: pa.RecordBatch) -> pa.RecordBatch:
    found = [pairs.decode(np.frombuffer(x or b"", "<u4")).decode("utf-8", "replace") for x in rows["token_ids"].to_pylist()]
    return rows.append_column("decoded", pa.array(found, pa.string()))


def _add_columns(docs: DataFrame, path: str | None, source: str, steps: dict) -> DataFrame:
    """Add a column by each of ``steps``, taking the rows in chunks of about equal size in the column ``source``."""
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(path or vocabulary_path()))
    docs = docs.drop(*steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(texts(batch[source])[1], CHUNK_BYTES):
                rows = batch.slice(start, stop - start)
                for step, _ in steps.values():
                    rows = step(shared.value, rows)
                yield rows

    return docs.mapInArrow(run, docs.withColumns({name: F.lit(None).cast(kind) for name, (_, kind) in steps.items()}).schema)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text as packed little-endian unsigned 32-bit numbers.

    ``path`` is a byte-level BPE vocabulary in JSON form, read by the driver.  Special tokens written out in a text get
    their ids; none are added.  Null and empty texts have no ids.  A column token_ids is replaced.
    """
    return _add_columns(docs.withColumn("text", F.col("text").cast("string")), path, "text", {"token_ids": (_with_ids, "binary")})


def decode_ids(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; bytes that are no UTF-8 become replacement characters.

    Null ids give an empty text.  A column decoded is replaced.
    """
    return _add_columns(tokens, path, "token_ids", {"decoded": (_with_decoded, "string")})


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add the columns of :func:`encode_texts` and :func:`decode_ids`.

    Each task needs one Python process with one copy of the vocabulary for both.
    """
    steps = {"token_ids": (_with_ids, "binary"), "decoded": (_with_decoded, "string")}
    return _add_columns(docs.withColumn("text", F.col("text").cast("string")), path, "text", steps)
