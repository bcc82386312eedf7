"""Components of random, long and star-shaped graphs against a plain search."""

import numpy as np
import pytest

from feira.llm import graph


def plain(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        open_nodes = [] if node in found else [node]
        while open_nodes:
            at = open_nodes.pop()
            if at not in found:
                found[at] = node
                open_nodes += near[at]
    return found


@pytest.mark.parametrize("piece", [3, 1 << 20])
def test_components(spark, monkeypatch, piece):
    monkeypatch.setattr(graph, "PIECE", piece)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(piece, 10_000))
    random = np.random.default_rng(1)
    edges = [tuple(map(int, e)) for e in random.integers(-300, 300, (250, 2))]
    edges += [(i, i + 1) for i in range(1000, 1300)] + [(5000, i) for i in range(5000, 5200)] + [(9000, 9000)]
    random.shuffle(edges)
    table = spark.createDataFrame([*edges, edges[0], (None, 1), (7777, None)], "a long, b long").repartition(7)
    found = graph.named_by_smallest(graph.connected_components(table)).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({r.node for r in found})
    assert dict(map(tuple, found)) == plain(edges)


def test_no_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_few_edges_are_contracted_in_one_round(spark, monkeypatch):
    tables, write = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df, name: tables.append(name) or write(df, name))
    edges = spark.range(400).selectExpr("id a", "id + 1 b").repartition(7)
    assert graph.connected_components(edges).select("component").distinct().count() == 1
    assert tables == ["links", "roots"]
