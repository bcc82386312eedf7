"""Connected components of an edge table, by contracting it piece by piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.words import mix

PIECE = 1 << 20  # edges contracted together within a task


def contract(a: np.ndarray, b: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node of some edges with one node that stands for all that it is connected to: (nodes, roots).

    The root is the first in a random order that depends on ``salt``.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(mix(nodes.view(np.uint64) + np.uint64(salt)))
    place = np.empty(len(nodes), np.int64)
    place[order] = np.arange(len(nodes))
    a, b = place[ends[: len(a)]], place[ends[len(a) :]]
    first = np.arange(len(nodes))
    while len(a):
        least = np.minimum(a, b)
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        while (further := first[first]).tobytes() != first.tobytes():
            first = further
        a, b = first[a], first[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[order[first[place]]]


def _contracted(salt: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            n += len(batch)
            if n >= PIECE:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in contract(*map(np.concatenate, zip(*held, strict=True)), salt)], ["node", "root"])
                held, n = [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in contract(*map(np.concatenate, zip(*held, strict=True)), salt)], ["node", "root"])

    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: long) with one node that stands for its component: (node, component).

    Every piece of the table is contracted on its own, so a node has at most one root in each piece, however many edges
    it has.  Nodes with several roots link these, and the links are the next, smaller table, until one piece holds it.
    Roots are chosen at random, so a constant share of the nodes drops out in each round.  Self-loops keep their node;
    nulls have no effect.
    """
    edges = written(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna(), "links")
    rounds = []
    while (count := edges.count()) > PIECE:
        pieces = edges.coalesce(-(-count // PIECE)).mapInArrow(_contracted(len(rounds)), "node long, root long")
        rounds.append(written(pieces.groupBy("node").agg(F.array_sort(F.collect_set("root")).alias("roots")), "roots"))
        edges = rounds[-1].where("size(roots) > 1").select(F.col("roots")[0].alias("a"), F.explode(F.slice("roots", 2, 2**31 - 1)).alias("b"))
    found = written(edges.coalesce(1).mapInArrow(_contracted(len(rounds)), "node long, component long"), "roots")
    while rounds:
        first = rounds.pop().select("node", F.col("roots")[0].alias("root"))
        later = found.select(F.col("node").alias("root"), "component")
        found = first.join(later, "root", "left").select("node", F.coalesce("component", "root").alias("component"))
    return found


def named_by_smallest(components: DataFrame) -> DataFrame:
    """The same components, each standing under its smallest node."""
    components = written(components, "components")
    names = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return components.join(names, "component").select("node", F.col("smallest").alias("component"))
