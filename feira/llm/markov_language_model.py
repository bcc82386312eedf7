"""A hidden Markov language model, trained by Baum-Welch counts that Spark adds up over all texts.

Tokens are lower-cased words and one end of text.  A token's probability in a state is that of its class in the state
times that of the token in its class.  The most frequent words are classes of their own; the others share classes by
their endings, within which they count by frequency.  So the states' tables stay small however many words there are,
and every word has a count, also those that no table on an executor could hold:

1. All words of the learning texts are counted by grouping.
2. Each text becomes a sequence of classes.  Counts of frequent words are at hand in a table of fixed size; the
   remaining occurrences join the counts table.
3. Baum-Welch starts from a bounded sample; then each round adds up the expected counts of all learning texts.
4. The scaled forward recursion over the whole sequence gives a text's exact probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.words import Words, batch_words, mix

STATES = 8
OWN_CLASSES = 4096
ENDINGS = 1024
END = OWN_CLASSES + ENDINGS
CLASSES = END + 1
# Words whose counts every task has at hand; those of rarer words are joined.
AT_HAND = 1 << 18
SAMPLE = 1500
SAMPLE_ROUNDS, ROUNDS = 12, 3
# Learning looks at stretches of this many tokens; scoring at whole texts.
STRETCH = 256


def ending_classes(words: Words) -> np.ndarray:
    """A number below ``ENDINGS`` from the last three bytes of each word."""
    data = words.data.astype(np.uint64)
    size = words.ends - words.starts
    last = data[words.ends - 1] if len(size) else np.zeros(0, np.uint64)
    for back in (2, 3):
        at = np.maximum(words.ends - back, 0)
        last = last * np.uint64(256) + np.where(size >= back, data[at] if len(size) else 0, np.uint64(0))
    return (mix(last) >> np.uint64(54)).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word hash, summed up as far as a task's memory goes."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed():
        words, counts, endings = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(words)
        first = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]))
        return words[order][first], np.add.reduceat(counts[order], first), endings[order][first]

    def rows(x):
        return pa.RecordBatch.from_arrays([pa.array(x[0].view(np.int64)), pa.array(x[1]), pa.array(x[2])], ["word", "n", "ending"])

    for batch in batches:
        for _, _, words in batch_words(batch["text"], lower=True):
            if len(words.starts):
                unique, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
                held.append((unique, counts.astype(np.int64), ending_classes(words)[first]))
        if sum(len(h[0]) for h in held) > 4_000_000:
            held = [summed()]
            if len(held[0][0]) > 2_000_000:
                yield rows(held[0])
                held = []
    if held:
        yield rows(summed())


@dataclass
class Counts:
    """What the model knows about word frequencies; arrays have bounded sizes."""

    tokens: int
    distinct: int
    ends: int
    words: np.ndarray  # most frequent words' hashes, sorted
    counts: np.ndarray
    own_class: np.ndarray  # class of each of them, or -1 for that of its ending
    mass: np.ndarray  # smoothed count of each class


def count_words(learning: DataFrame) -> tuple[DataFrame, Counts]:
    """The counts table (word, n, ending) of all texts, and the bounded part of it."""
    found = written(learning.select("text").mapInArrow(_count_words, "word long, n long, ending int").groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "word-counts")
    texts = learning.count()
    totals = found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The most frequent words, by steps of their count's logarithm, as long as they fit.
    found_at = F.floor(F.log2("n") * 16)
    steps = found.groupBy(found_at.alias("step")).count().toPandas().sort_values("step", ascending=False)
    steps = steps[steps["count"].cumsum() <= AT_HAND]
    least = int(steps["step"].min()) if len(steps) else 2**31
    frequent = found.where(found_at >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = frequent.head(OWN_CLASSES)
    endings = found.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("ending").reindex(range(ENDINGS), fill_value=0)
    apart = own.groupby("ending")["n"].agg(["sum", "count"]).reindex(range(ENDINGS), fill_value=0)
    mass = np.full(CLASSES, 0.5)
    mass[: len(own)] += own["n"]
    mass[OWN_CLASSES:END] = endings["n"] - apart["sum"] + 0.5 * (endings["words"] - apart["count"] + 1)
    mass[len(own) : OWN_CLASSES] = 0
    mass[END] += texts
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    place = np.where(np.arange(len(words)) < OWN_CLASSES, np.arange(len(words)), -1)[order].astype(np.int32)
    return found, Counts(int(totals[0]) + texts, totals[1] + (texts > 0), texts, words[order], frequent["n"].to_numpy(np.int64)[order], place, mass)


ENCODED = "doc_id long, learning boolean, n_tokens long, n_known long, log_counts double, log_inside double, classes binary, rare array<long>"


def _encode(shared):
    """Each text as classes, with sums of log10(count + 0.5) over the tokens whose counts are at hand.

    log_counts is over all of them, log_inside over those that share a class, less the log of the class's smoothed count
    for each such token, at hand or not.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counts = shared.value
        log_mass = np.log10(np.maximum(counts.mass, 1e-300))
        for batch in batches:
            for start, stop, words in batch_words(batch["text"], lower=True):
                hashes = words.hashes()
                known, own = np.zeros(len(hashes), bool), np.full(len(hashes), -1, np.int32)
                log = np.zeros(len(hashes))
                if len(counts.words):
                    at = np.minimum(np.searchsorted(counts.words, hashes), len(counts.words) - 1)
                    known = counts.words[at] == hashes
                    own = np.where(known, counts.own_class[at], -1)
                    log = np.where(known, np.log10(counts.counts[at] + 0.5), 0)
                classes = np.where(own >= 0, own, OWN_CLASSES + ending_classes(words))
                inside = np.where(own >= 0, 0, log - log_mass[classes])
                text = np.repeat(np.arange(stop - start), words.counts)
                total = lambda x: np.bincount(text, x, stop - start)
                ends = words.bounds[1:]
                sequence = np.insert(classes, ends, END).astype("<u2")
                bounds = words.bounds + np.arange(len(words.bounds))
                rare = np.concatenate([[0], np.cumsum(~known)])[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, stop - start),
                        batch["learning"].slice(start, stop - start),
                        pa.array(words.counts + 1),
                        pa.array(total(known).astype(np.int64) + (counts.ends > 0)),
                        pa.array(total(log) + np.log10(counts.ends + 0.5)),
                        pa.array(total(inside)),
                        pa.array([sequence[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~known].view(np.int64))),
                    ],
                    [c.split(" ")[0] for c in ENCODED.split(", ")],
                )

    return run


@dataclass
class Markov:
    """Start and transition probabilities, and those of each class in each state (classes x states)."""

    start: np.ndarray
    within: np.ndarray  # start of a stretch within a text
    moves: np.ndarray
    emits: np.ndarray


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def expected_counts(model: Markov, sequences: list[np.ndarray]) -> np.ndarray:
    """Expected starts, occupancies, moves and emissions over all sequences, as one flat array."""
    states = len(model.start)
    stretches = [(s[i : i + STRETCH], i == 0) for s in sequences for i in range(0, len(s), STRETCH)]
    starts, within, moves, emits = np.zeros(states), np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))
    stretches.sort(key=lambda x: -len(x[0]))
    for low in range(0, len(stretches), 2048):
        group = stretches[low : low + 2048]
        lengths = np.array([len(x[0]) for x in group])
        first = np.array([x[1] for x in group])
        steps = int(lengths[0])
        symbols = np.full((steps, len(group)), END, np.int32)
        for column, (one, _) in enumerate(group):
            symbols[: len(one), column] = one
        active = np.searchsorted(-lengths, -np.arange(steps), "left")
        forward = np.zeros((steps, len(group), states), np.float32)
        scale = np.ones((steps, len(group), 1), np.float32)
        before = np.where(first[:, None], model.start, model.within)
        for t in range(steps):
            n = active[t]
            now = before[:n] * model.emits[symbols[t, :n]]
            scale[t, :n] = now.sum(axis=1, keepdims=True)
            forward[t, :n] = now / scale[t, :n]
            before = forward[t, :n] @ model.moves
        after = np.ones((len(group), states))
        for t in range(steps - 1, -1, -1):
            n = active[t]
            state = forward[t, :n] * after[:n]
            forward_before = forward[t - 1, :n] if t else None
            seen = (after[:n] * model.emits[symbols[t, :n]]) / scale[t, :n]
            if t:
                moves += forward_before.T @ seen * model.moves
                after[:n] = seen @ model.moves.T
            else:
                starts += state[first].sum(axis=0)
                within += state[~first].sum(axis=0)
            forward[t, :n] = state
        held = np.concatenate([symbols[t, : active[t]] for t in range(steps)])
        state = np.concatenate([forward[t, : active[t]] for t in range(steps)])
        for k in range(states):
            emits[:, k] += np.bincount(held, state[:, k], CLASSES)
    return np.concatenate([starts, within, moves.reshape(-1), emits.reshape(-1)])


def model_of(counts: np.ndarray, mass: np.ndarray, states: int = STATES) -> Markov:
    """Probabilities from expected counts, smoothed towards the classes' overall frequencies."""
    starts, within, moves, emits = np.split(counts, np.cumsum([states, states, states * states]))
    moves, emits = moves.reshape(states, states) + 0.1, emits.reshape(CLASSES, states)
    overall = mass / mass.sum()
    emits = (emits + 20 * overall[:, None]) / (emits.sum(axis=0) + 20)
    occupied = within + 0.1
    return Markov((starts + 0.1) / (starts + 0.1).sum(), occupied / occupied.sum(), moves / moves.sum(axis=1, keepdims=True), emits)


def train(encoded: DataFrame, mass: np.ndarray, states: int = STATES) -> Markov:
    """Baum-Welch: rounds on a bounded sample for a start, then rounds over all learning texts."""
    learning = encoded.where("learning").select("doc_id", "classes")
    sample = learning.orderBy(F.xxhash64("doc_id", "classes"), "doc_id").limit(SAMPLE).select("classes").toArrow()
    texts = _sequences(sample["classes"].combine_chunks()) if len(sample) else []
    random = np.random.default_rng(23)
    overall = mass / mass.sum()
    # Each state starts from the classes of a few texts of its own.
    emits = np.stack([np.bincount(np.concatenate([texts[i][:5000] for i in random.integers(0, len(texts), 3)]), minlength=CLASSES) if texts else mass * 0 for _ in range(states)], axis=1)
    emits = (emits + 200 * overall[:, None]) / (emits.sum(axis=0) + 200)
    even = np.full(states, 1 / states)
    model = Markov(even, even, np.full((states, states), 0.02 / states) + 0.98 * np.eye(states), emits)
    for _ in range(SAMPLE_ROUNDS if texts else 0):
        model = model_of(expected_counts(model, texts), mass, states)
    for _ in range(ROUNDS if texts else 0):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    total = total + expected_counts(shared.value, _sequences(batch["classes"].slice(start, 1000)))
            if not isinstance(total, int):
                cell = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "n"])

        cells: pd.DataFrame = learning.select("classes").mapInArrow(expect, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(2 * states + states * states + CLASSES * states)
        counts[cells["cell"]] = cells["n"]
        model = model_of(counts, mass, states)
    return model


def log_probabilities(model: Markov, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole sequence of classes, by the scaled forward recursion."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    flat = np.concatenate([sequences[i] for i in order]) if len(order) else np.zeros(0, int)
    begins = np.cumsum(lengths) - lengths
    total = np.zeros(len(order))
    steps = int(lengths[0]) if len(order) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    before = np.tile(model.start, (len(order), 1))
    for t in range(steps):
        n = active[t]
        now = before[:n] * model.emits[flat[begins[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        before = (now / scale[:, None]) @ model.moves
    result = np.empty(len(order))
    result[order] = total
    return result


def language_model_scores(docs: DataFrame, learning: Column) -> DataFrame:
    """Score each whole text under a model learned from the rows where ``learning`` is true.

    ``docs`` has doc_id and text.  Returns doc_id, learning, n_tokens, n_known (tokens that occur in the learning texts),
    train_tokens, base_score (log10 probability by smoothed word frequencies alone) and score (by the model).  Null and
    empty texts have the end token only.  Repeated rows are texts of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learning, F.lit(False)).alias("learning"))
    found, counts = count_words(rows.where("learning"))
    context = docs.sparkSession.sparkContext
    encoded = written(rows.select("doc_id", "text", "learning").mapInArrow(_encode(context.broadcast(counts)), ENCODED).withColumn("row", F.monotonically_increasing_id()), "word-classes")
    model = context.broadcast(train(encoded, counts.mass))

    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")
    rare = rare.join(found.select("word", "n"), "word", "left").groupBy("row").agg(F.sum(log).alias("rare_log"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["classes"]).append_column("log_classes", pa.array(log_probabilities(model.value, _sequences(batch["classes"]))))

    plain = encoded.drop("rare")
    scored = plain.mapInArrow(forward, plain.drop("classes").withColumn("log_classes", F.lit(0.0)).schema)
    base = float(np.log10(counts.tokens + 0.5 * (counts.distinct + 1)))
    nothing = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "learning",
        "n_tokens",
        (F.col("n_known") + nothing("rare_known")).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + nothing("rare_log") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("log_classes") + F.col("log_inside") + nothing("rare_log")).alias("score"),
    )
