"""Near-duplicate documents by SetSketch registers, verified on their full shingle sets.

1. Every text becomes the set of its distinct word shingles and a SetSketch: registers holding truncated,
   exponentially spaced minima of hashes.  Registers of a union are the maxima of the parts' registers, and
   two sets agree in a register with a probability close to their Jaccard similarity.
2. Texts with the same set collapse into one class, whose smallest doc_id stands for it.
3. Bands of register values are bucket keys.  Buckets chain classes into clusters; only classes of one
   cluster can be similar.
4. Within a cluster, classes that agree in too few registers for the wanted similarity are left out; the others are
   verified on the full sets.  Pairs that are connected already need no check.

Clusters of any size are compared in blocks, first against one block of pivots, which is linear.  Texts that this leaves
unconnected are compared by their registers within each bucket: these and the set sizes give a joint likelihood of the
similarity, and texts for which the wanted one is not implausible form smaller clusters.  In these, whatever is outside the largest component is compared with all blocks.  No group of copies is collected into one
task, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.graph import connected_components, named_by_smallest
from feira.llm.storage import written
from feira.llm.words import batch_words, mix, take_ranges, texts_of_spans, window_hashes

BANDS, ROWS = 28, 4
REGISTERS = BANDS * ROWS
BASE = 1.02
BLOCK = 256
BUCKET_BLOCK = 1024  # rows without their shingles
TOGETHER = 1 << 17  # registers of pairs compared at a time
# A pair is taken for dissimilar when the wanted similarity is e^15 times less likely than the best one.
IMPLAUSIBLE = 15.0

_SEEDS = np.random.default_rng(7).integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def text_shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts and the offsets of the texts' shingles; repeats are kept.

    A text with fewer than ``size`` words has its whole sequence as one shingle, without words none.
    """
    counts = np.diff(bounds)
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(amounts)])
    found = np.zeros(offsets[-1], np.uint64)
    whole = texts_of_spans(bounds, size)
    windows = window_hashes(hashes, size)
    long = np.repeat(counts >= size, amounts)
    found[long] = windows[whole] if len(whole) else windows
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        found[offsets[row]] = window_hashes(hashes[bounds[row] : bounds[row + 1]], int(counts[row]))[0] ^ np.uint64(counts[row])
    return found, offsets


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of the non-empty sets beginning at ``starts``, one row for each set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), REGISTERS), np.uint32)
    value, shifted = np.empty_like(short), np.empty_like(short)
    for k, seed in enumerate(_SEEDS):
        np.multiply(short, seed, out=value)
        np.right_shift(value, 15, out=shifted)
        np.bitwise_xor(value, shifted, out=value)
        np.multiply(value, np.uint32(0x2C1B3C6D), out=value)
        np.right_shift(value, 12, out=shifted)
        np.bitwise_xor(value, shifted, out=value)
        least[:, k] = np.minimum.reduceat(value, starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.floor(1 - np.log(exponential) / np.log(BASE)).clip(0, 2**15 - 1).astype(np.int16)


def _distinct(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and their offsets."""
    parts = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return (np.concatenate(parts) if parts else shingles), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in batch_words(batch["text"], lower=True):
                sets, offsets = _distinct(*text_shingles(words.hashes(), words.bounds, size))
                amounts = np.diff(offsets)
                some = amounts > 0
                first = offsets[:-1][some]
                keys = np.zeros((2, stop - start), np.int64)
                cells = np.zeros((stop - start, REGISTERS), np.int16)
                if len(first):
                    keys[0, some] = np.add.reduceat(mix(sets), first).view(np.int64)
                    keys[1, some] = np.add.reduceat(mix(sets + np.uint64(0x9E3779B97F4A7C15)), first).view(np.int64)
                    cells[some] = registers(sets, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, stop - start),
                        pa.array(amounts, pa.int64()),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        pa.array([row.tobytes() for row in cells], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _matrix(batch["registers"])
        odd = np.random.default_rng(3).integers(0, 2**62, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
        values = mix((cells.reshape(-1, BANDS, ROWS).astype(np.uint64) * odd).sum(axis=2, dtype=np.uint64) + odd[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), BANDS)), pa.array(values.reshape(-1).view(np.int64))],
            ["doc_id", "band"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(len(column), REGISTERS)


def log_likelihood(greater, smaller, size_a, size_b, similarity):
    """Log likelihood of a Jaccard similarity, given in how many registers each set is ahead and the set sizes."""
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    ahead = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)
    p_greater, p_smaller = ahead(share_a - share_b * similarity), ahead(share_b - share_a * similarity)
    equal = REGISTERS - greater - smaller
    return greater * np.log(p_greater) + smaller * np.log(p_smaller) + equal * np.log(np.maximum(1 - p_greater - p_smaller, 1e-9))


def plausible(cells: np.ndarray, sizes: np.ndarray, a: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose similarity to ``a`` may reach ``percent``."""
    others = others[np.minimum(sizes[a], sizes[others]) * 100 >= percent * np.maximum(sizes[a], sizes[others])]
    greatest = np.minimum(sizes[a], sizes[others]) / np.maximum(sizes[a], sizes[others])
    greater = (cells[a] > cells[others]).sum(axis=1)
    smaller = (cells[a] < cells[others]).sum(axis=1)
    any_value, wanted = np.arange(21)[:, None] / 20, percent / 100 + np.arange(9)[:, None] / 8 * (1 - percent / 100)
    grid = np.concatenate([any_value * greatest, np.minimum(wanted, greatest)])
    likelihoods = log_likelihood(greater, smaller, sizes[a], sizes[others], grid)
    return others[likelihoods[21:].max(axis=0) >= likelihoods[:21].max(axis=0) - IMPLAUSIBLE]


def fewest_equal(percent: int) -> int:
    """Sets with a similarity of ``percent`` agree in fewer registers with a probability under e^-25."""
    share, wanted = np.arange(REGISTERS + 1) / REGISTERS, min(percent / 100, 1 - 1e-9)
    distance = share * np.log(np.maximum(share, 1e-9) / wanted) + (1 - share) * np.log(np.maximum(1 - share, 1e-9) / (1 - wanted))
    return int(np.argmax((share >= wanted) | (REGISTERS * distance <= 25)))


def _partners(cells: np.ndarray, left: np.ndarray, fewest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row marked ``left`` with the rows that agree with it in enough registers, in most first; no pair comes twice."""
    columns, place, rows = np.ascontiguousarray(cells.T), np.arange(len(cells)), np.flatnonzero(left)
    for start in range(0, len(rows), 64):
        some = rows[start : start + 64]
        agreeing = np.zeros((len(some), len(cells)), np.uint8)
        together = max(1, TOGETHER // agreeing.size)
        for first in range(0, REGISTERS, together):
            part = columns[first : first + together]
            agreeing += (part[:, some, None] == part[:, None]).sum(axis=0, dtype=np.uint8)
        for a, counts in zip(some, agreeing, strict=True):
            others = np.flatnonzero((counts >= fewest) & ~(left & (place <= a)))
            yield a, others[np.argsort(REGISTERS - counts[others], kind="stable")]


def _connect(group: np.ndarray, a: int, similar: np.ndarray) -> np.ndarray:
    """Join the groups of ``similar`` rows to that of ``a``, and return one of the rows for each of these groups."""
    groups, first = np.unique(group[similar], return_index=True)
    group[np.isin(group, groups)] = group[a]
    return similar[first]


def _edges(ids: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pa.Table:
    a = np.repeat([a for a, _ in found], [len(b) for _, b in found]).astype(np.int64)
    b = np.concatenate([np.zeros(0, np.int64), *[b for _, b in found]])
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def _links(percent: int):
    """Links that connect what is similar in one pair of blocks; a spanning forest, not all pairs."""
    fewest = fewest_equal(percent)

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        _, first = np.unique(ids, return_index=True)
        table, ids = table.take(pa.array(first)), ids[first]
        sets = table["shingles"].to_pylist()
        sizes = np.array([len(s) // 8 for s in sets])
        starts = np.cumsum(sizes) - sizes
        numbers = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)[1]
        in_a = np.zeros(len(numbers), np.int32)
        group = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        found = []
        for a, others in _partners(_matrix(table["registers"]), table["left"].to_numpy(), fewest):
            others = others[group[others] != group[a]]
            if len(others):
                own = numbers[starts[a] : starts[a] + sizes[a]]
                in_a[own] = 1
                shared = np.add.reduceat(in_a[numbers[take_ranges(starts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
                in_a[own] = 0
                similar = others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]
                found.append((a, _connect(group, a, similar)))
        return _edges(ids, found)

    return run


def _likely_links(percent: int):
    """Links between texts of different components that connect all whose sketches allow the wanted similarity."""
    fewest = fewest_equal(percent)

    def run(table: pa.Table) -> pa.Table:
        ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        cells, sizes = _matrix(table["registers"]), table["n_shingles"].to_numpy()
        group, found = np.arange(len(ids)), []
        for a, others in _partners(cells, table["left"].to_numpy(), fewest):
            others = others[(component[others] != component[a]) & (group[others] != group[a])]
            # One row of a group is enough to connect it, and the first one mostly does.
            for some in (np.unique(group[others], return_index=True)[1], slice(None)):
                untried = others[some][group[others[some]] != group[a]]
                if len(untried):
                    found.append((a, _connect(group, a, plausible(cells, sizes, a, untried, percent))))
        return _edges(ids, found)

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in batch_words(batch["text"], lower=True):
                sets, offsets = _distinct(*text_shingles(words.hashes(), words.bounds, size))
                part = batch.slice(start, stop - start)
                cells = [sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["cluster"], part["blocks"], part["registers"], pa.array(cells, pa.binary())],
                    ["doc_id", "cluster", "blocks", "registers", "shingles"],
                )

    return run


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    return rows.groupBy("cluster", "block_a", "block_b").applyInArrow(_links(percent), "a long, b long")


def _outside_against_all(rows: DataFrame, details: DataFrame, block: int) -> DataFrame:
    """Pairs of blocks that compare what lies outside a cluster's largest component with the whole cluster.

    ``rows`` has doc_id, cluster and component; ``details`` has further columns of each doc_id.  Clusters that are one
    component are left out.
    """
    parts = rows.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.ceil(F.sum("count") / block).cast("int").alias("blocks"),
        F.count("*").alias("parts"),
    )
    # A document is in few clusters, one for each band at most, and its details are looked up once for all of them.
    clusters = F.collect_list(F.struct("cluster", "component", "main", "blocks")).alias("clusters")
    mixed = rows.join(parts.where("parts > 1"), "cluster").groupBy("doc_id").agg(clusters).join(details, "doc_id")
    mixed = mixed.select("doc_id", F.inline("clusters"), *[c for c in details.columns if c != "doc_id"])
    rows = written(
        mixed.withColumns({"block": F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), "outside": F.col("component") != F.col("main")}), "mixed"
    )
    sides = rows.where("outside").select("cluster", F.col("block").alias("block_a")).distinct()
    columns = ["cluster", "block_a", "block_b", "doc_id", "component", "left", *[c for c in details.columns if c != "doc_id"]]
    outside = rows.where("outside").withColumns({"left": F.lit(True), "block_a": F.col("block"), "block_b": F.explode(F.expr("sequence(0, blocks - 1)"))})
    against = rows.join(sides, "cluster").where("not outside or block > block_a").withColumns({"left": F.lit(False), "block_b": F.col("block")})
    return outside.select(*columns).union(against.select(*columns))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's component of documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has doc_id (integer, one per document) and text; other columns are ignored.  Returns doc_id,
    n_shingles, component_id (smallest doc_id reachable over links) and kept (whether it is that one).
    A-Z are lower-cased.  Texts without words, empty or null, have no shingles and stand alone; texts with
    fewer words than a shingle have their whole sequence as one.  Rows without doc_id are left out; a
    repeated doc_id yields its rows again.  Two documents at exactly the threshold share no band, and may
    then be missed, with a probability under 10^-6.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sketches = written(
        docs.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches"
    )
    same = ["n_shingles", "set_a", "set_b"]
    some = sketches.where("n_shingles > 0")
    classes = written(some.groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")
    members = written(some.select("doc_id", *same).join(classes, same).select("doc_id", "class_id"), "members")

    alone = members.where("doc_id = class_id").select("doc_id").distinct()
    bands = written(some.join(alone, "doc_id").select("doc_id", "registers").mapInArrow(_band_keys, "doc_id long, band long"), "bands")
    buckets = written(
        bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("most")).where("a < most").drop("most"), "buckets"
    )
    shared = written(bands.join(buckets, "band"), "shared-bands")
    clusters = written(connected_components(shared.select("a", F.col("doc_id").alias("b")).where("a != b")).withColumnsRenamed({"node": "doc_id", "component": "cluster"}), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = written(clusters.join(written(blocks, "cluster-blocks"), "cluster").join(some.select("doc_id", "registers").dropDuplicates(["doc_id"]), "doc_id"), "chosen")
    sets = written(
        docs.dropDuplicates(["doc_id"]).join(chosen, "doc_id").select("doc_id", "cluster", "blocks", "registers", "text")
        .mapInArrow(_shingle_sets(shingle_words), "doc_id long, cluster long, blocks int, registers binary, shingles binary"),
        "shingle-sets",
    ).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    # Every block against itself and the cluster's first block, the pivots.
    pivots = sets.where("block = 0 and blocks > 1").withColumn("block_b", F.explode(F.expr("sequence(1, blocks - 1)")))
    own = sets.withColumn("block_b", F.col("block"))
    columns = ["cluster", F.lit(0).alias("block_a"), "block_b", "doc_id", F.col("doc_id").alias("component"), (F.col("block") == F.col("block_b")).alias("left"), "registers", "shingles"]
    links = written(_compare(own.select(*columns).union(pivots.select(*columns)), percent), "pivot-links")

    # What the pivots left unconnected in clusters of several blocks.  Common passages chain texts that have little else in
    # common into such clusters, so sketches within each bucket first tell which texts may be similar at all.
    several = sets.where("blocks > 1")
    joined = written(
        several.select("doc_id", "registers", (F.octet_length("shingles") / 8).cast("long").alias("n_shingles"))
        .join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")),
        "joined",
    )
    component = joined.select("doc_id", "component")
    buckets = written(shared.select("doc_id", F.col("band").alias("cluster")).join(component, "doc_id"), "unconnected-bands")
    compared = _outside_against_all(buckets, joined.drop("component"), BUCKET_BLOCK)
    likely = compared.groupBy("cluster", "block_a", "block_b").applyInArrow(_likely_links(percent), "a long, b long")
    families = connected_components(likely).withColumnsRenamed({"node": "doc_id", "component": "cluster"}).join(component, "doc_id")
    more = written(_compare(_outside_against_all(families, several.select("doc_id", "registers", "shingles"), BLOCK), percent), "other-links")

    found = named_by_smallest(connected_components(links.union(more)))
    component = members.join(found, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(component.dropDuplicates(["doc_id"]), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
