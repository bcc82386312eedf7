"""Ranked search against a plain one over all pairs, on texts made up for the tests."""

import math
import re

import numpy as np
import pytest

from feira.llm import ranked_search as ranked

SCHEMA = "doc_id long, text string, score string, rank int"


def terms(text):
    lower = {c: c + 32 for c in range(65, 91)}
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def plain(docs, queries, k):
    found = [(d, terms(t)) for d, t in docs if terms(t)]
    documents, total = len(found), sum(len(t) for _, t in found)
    holders = {}
    for _, held in found:
        for term in set(held):
            holders[term] = holders.get(term, 0) + 1
    rows = set()
    for query_id, text in queries:
        scored = []
        for doc_id, held in found:
            damping, score = 50 + 50 * len(held) * documents // total, 0
            for term in set(terms(text)) & set(held):
                tf = held.count(term)
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1))) * (10**9 * tf // (1000 * tf + 20 * damping))
            if score:
                scored.append((-score, doc_id))
        rows |= {(query_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("sample", [20_000, 60])
def test_best_documents(spark, monkeypatch, sample):
    monkeypatch.setattr(ranked, "SAMPLE", sample)
    monkeypatch.setattr(ranked, "QUERIES", 15)
    random = np.random.default_rng(3)
    some = [f"w{i}" for i in range(400)] + ["Été", "日本", "x_y", "don't", "B2b"]
    odds = 1 / np.arange(1, len(some) + 1)
    text = lambda n: ". ".join(random.choice(some, n, p=odds / odds.sum()))
    docs = [(i, text(random.integers(1, 80))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "!?"), (603, text(9000)), (604, "w1"), (605, "W1"), (606, "w1"), (606, "w1")]
    queries = [(i, text(random.integers(1, 30))) for i in range(40)] + [(40, None), (41, "unheard"), (42, "w1"), (43, "w0 w0 W0")]
    found = spark.createDataFrame([(*d, "own", 7) for d in docs], SCHEMA).repartition(4)
    for k in (5, 50):
        result = ranked.ranked_search(found, spark.createDataFrame(queries, "query_id long, text string"), k)
        assert {tuple(r) for r in result.collect()} == plain(docs, queries, k)


def test_nothing_to_search(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "a"), (2, None)], "query_id long, text string")
    docs = spark.createDataFrame([(1, "b", "", 0)], SCHEMA)
    assert ranked.ranked_search(nothing, queries).count() == 0
    assert ranked.ranked_search(docs, queries).count() == 0
    assert ranked.ranked_search(docs, queries.limit(0)).count() == 0
