"""Toxicity scores from averaged subword embeddings under a linear softmax.

A passage is the average of the embeddings of its words' character n-grams, hashed into a table, so unseen spellings of
a word share most of its vectors.  Embeddings and softmax weights are trained jointly.  Labels hold for whole documents,
of which a few words may be the reason, and a document's score is that of its most toxic passage.  So each round of
training represents every document, toxic or clean, by the passages that look most toxic by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feira.llm.words import WORDS_BYTES, Words, chunks, find_words, mix, texts

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
WIDTH = 8
PASSAGE = 32
# Labelled documents of each class that training looks at, at most.
SAMPLE = 2000
ROUNDS = 10
# Passages that stand for a document in a round.
LOOKED_AT = 3
# Bytes of text that training takes apart at a time; n-grams take some hundred times as much memory while it does.
PIECE = 1 << 17
# N-grams that a full passage has at least; shorter ones are filled up with neutral n-grams.
FULL = 300
# Averages are multiplied by it, as one word in a passage must be able to decide.
SCALE = 30.0


def first_in_passage(words: Words, starts: np.ndarray) -> np.ndarray:
    """The words that do not repeat an earlier one of their passage."""
    passage = np.searchsorted(starts, words.starts, "right").astype(np.uint64)
    return np.sort(np.unique(mix(words.hashes() + passage), return_index=True)[1])


def grams(words: Words, counted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the table row of the n-gram at every byte, and whether it lies within a counted word.

    The bytes around a word belong to it as marks of its start and end; ``words`` come from texts that begin and end
    with a space.
    """
    data = words.data.astype(np.uint64)
    gap = np.ones(len(data) + 1, np.int32)
    inside = np.zeros(len(data) + 1, np.int32)
    inside[words.starts[counted]] += 1
    inside[words.ends[counted]] -= 1
    inside = np.cumsum(inside)[:-1] > 0
    data = np.where(inside, data, np.uint64(0x20))
    gap[0] = 0
    gap[1:] = np.cumsum(~inside)
    packed, size = data.copy(), 1
    for n in GRAMS:
        while size < n:
            packed[: len(data) - size] |= data[size:] << np.uint64(8 * size)
            size += 1
        whole = np.zeros(len(data), bool)
        last = len(data) - n + 1
        if last > 0:
            whole[:last] = gap[n - 1 : n - 1 + last] == gap[1 : 1 + last]
        yield ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32), whole


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each passage, and the text it is from; what is left at a text's end joins its last passage."""
    amount = np.maximum(words.counts // PASSAGE, (words.counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(amount)), amount)
    place = np.arange(len(text)) - np.repeat(np.cumsum(amount) - amount, amount)
    return words.starts[words.bounds[text] + place * PASSAGE] - 1, text


class Model:
    """The weight of each table row in the log odds, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def odds(self, words: Words) -> np.ndarray:
        """Log odds of each text; texts without words have the bias alone."""
        odds = np.full(len(words.bounds) - 1, self.bias)
        starts, text = passages(words)
        if len(starts):
            sums, counts = np.zeros(len(words.data)), np.zeros(len(words.data), np.int32)
            for row, whole in grams(words, first_in_passage(words, starts)):
                sums += np.where(whole, self.weights[row], 0)
                counts += whole
            mean = np.add.reduceat(sums, starts) / np.maximum(np.add.reduceat(counts, starts), FULL)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            odds[text[first]] = self.bias + SCALE * np.maximum.reduceat(mean, first)
        return odds


def train(samples: list[str], toxic: np.ndarray, frequency: float = 0.5) -> Model:
    """Train on texts and their labels (0 or 1), given the share of toxic documents where the scores will be used.

    Where the labels are all alike, every text scores the same: the share of toxic labels, begun with half a toxic one in
    two.  Texts are thus clean until a label says otherwise.
    """
    if len(set(toxic.tolist())) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return Model(np.zeros(BUCKETS), np.log(share / (1 - share)))
    random = np.random.default_rng(17)
    column = pa.array([f" {t} " for t in samples], pa.large_string())
    data, offsets = texts(column)
    rows, labels, owner = [], [], []
    held = np.zeros((2, BUCKETS))
    for start, stop in chunks(offsets, PIECE):
        words = find_words(data, offsets[start : stop + 1], lower=True)
        begins, text = passages(words)
        found = list(grams(words, first_in_passage(words, begins)))
        for one, (a, b) in enumerate(zip(begins, np.append(begins[1:], len(words.data)), strict=True)):
            rows.append(np.concatenate([row[a:b][whole[a:b]] for row, whole in found]))
            labels.append(toxic[start + text[one]])
            owner.append(start + text[one])
    labels, owner = np.array(labels), np.array(owner)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(rows)), strict=True):
        held[labels[a], np.unique(np.concatenate(rows[a:b]))] += 1

    def average(weights: np.ndarray) -> np.ndarray:
        """Average weight of each passage."""
        return np.array([weights[row].sum() / max(len(row), FULL) for row in rows])

    # Where to begin: how much more often an n-gram's documents are toxic than clean.
    ratio = np.log((held[1] + 0.5) / (toxic.sum() + 1)) - np.log((held[0] + 0.5) / (len(toxic) - toxic.sum() + 1))
    ratio = np.where(held[0] + held[1] > 1, ratio, 0)
    table = random.uniform(-0.1 / WIDTH, 0.1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = random.uniform(-1, 1, (WIDTH, 2)).astype(np.float32)
    table[:, 0], softmax[0] = ratio / 2, (-0.5, 0.5)
    bias = np.zeros(2, np.float32)
    seen = np.full(BUCKETS, 1e-2, np.float32)
    looks = average(ratio)
    for _ in range(ROUNDS):
        ranked = np.lexsort((-looks, owner))
        order = random.permutation(ranked[np.arange(len(ranked)) - np.repeat(first, np.diff(first, append=len(ranked))) < LOOKED_AT])
        share = max(labels[order].mean(), 1e-6)
        for batch in np.array_split(order, max(1, len(order) // 64)):
            amounts = np.array([len(rows[i]) for i in batch])
            lengths = np.maximum(amounts, FULL)
            which = np.repeat(np.arange(len(batch)), amounts)
            at = np.concatenate([rows[i] for i in batch])
            mean = np.stack([np.bincount(which, table[at, k], len(batch)) for k in range(WIDTH)], axis=1) / lengths[:, None] * SCALE
            scores = mean @ softmax + bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance.copy()
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= np.where(labels[batch] == 1, 0.5 / share, 0.5 / max(1 - share, 1e-6))[:, None]
            step = (error @ softmax.T * (SCALE / lengths)[:, None]).astype(np.float32)
            used, place = np.unique(at, return_inverse=True)
            gradient = np.stack([np.bincount(place, step[which, k], len(used)) for k in range(WIDTH)], axis=1)
            seen[used] += (gradient**2).mean(axis=1)
            table[used] -= (0.2 * gradient / np.sqrt(seen[used])[:, None]).astype(np.float32)
            softmax -= 0.02 * (mean.T @ error / len(batch)).astype(np.float32)
            bias -= 0.02 * error.mean(axis=0).astype(np.float32)
        weights = table @ (softmax[:, 1] - softmax[:, 0])
        looks = average(weights) * SCALE + bias[1] - bias[0]
    slope, shift = calibrate(np.maximum.reduceat(looks, first), labels[first], frequency)
    return Model(weights * slope, (bias[1] - bias[0]) * slope + shift)


def calibrate(odds: np.ndarray, labels: np.ndarray, frequency: float) -> tuple[float, float]:
    """Slope and shift that turn documents' odds into log odds where a share ``frequency`` of documents is toxic."""
    weight = np.where(labels == 1, frequency / labels.mean(), (1 - frequency) / (1 - labels.mean()))
    features = np.stack([odds, np.ones(len(odds))], axis=1)
    fitted = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ fitted, -30, 30)))
        slope = features.T @ (weight * (chance - labels)) + 1e-2 * fitted
        curve = (features * (weight * chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(2)
        fitted = fitted - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(fitted[0]), 1e-3), float(fitted[1])


def toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` documents of each class: ``labels`` has doc_id and toxic (0, 1 or null).

    With clean labels only, or none, every score is below one half; with toxic ones only, at least that.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    frequency = known.agg(F.avg("toxic")).first()[0] or 0.5
    chosen = F.broadcast(parts[0].union(parts[1]))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("text", "toxic", "doc_id").dropDuplicates(["doc_id"]).toPandas()
    found = found.sort_values("doc_id")
    return train([t or "" for t in found["text"]], found["toxic"].to_numpy(np.int64), frequency)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to ``docs``: 0 to 1, higher for likelier toxic whole texts.  Null texts count as empty.

    A column score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    columns, schema = docs.columns, docs.withColumn("score", F.lit(0.0)).schema
    source = "text"
    if docs.schema["text"].dataType != StringType():
        source = "__text"
        docs = docs.withColumn(source, F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(texts(batch[source])[1], WORDS_BYTES):
                rows = batch.slice(start, stop - start)
                padded = pc.binary_join_element_wise("", pc.fill_null(rows[source], ""), "", " ")
                words = find_words(*texts(padded), lower=True)
                odds = np.clip(shared.value.odds(words), -500, 500)
                yield rows.select(columns).append_column("score", pa.array(1 / (1 + np.exp(-odds))))

    return docs.mapInArrow(run, schema)
