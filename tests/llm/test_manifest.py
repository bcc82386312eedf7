"""The manifest against a plain recursive one, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feira.llm.manifest import folded, merkle_proofs, proof_digest, row_digest

SCHEMA = "doc_id long, lang string, text string, tree string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(nodes):
    """Root and, for each leaf, its path as (before, after) at every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def rows(sizes):
    made = []
    for lang, size in sizes.items():
        made += [(len(made) + i, lang, None if i % 5 == 4 else f"Text {i} é", "own", 7) for i in range(size)]
    return made


@pytest.mark.parametrize("sizes", [{None: 1}, {"b": 9}, {None: 1, "a": 1}, {"é": 65, None: 8, "a": 1, "b": 600, "B": 2}, {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_proofs(spark, sizes):
    made = rows(sizes)
    docs = spark.createDataFrame(made, SCHEMA).repartition(3)
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle_proofs(leaves, "lang", "doc_id")
    found = found.withColumns({"proof": proof_digest(F.col("path")), "folded": folded(F.col("leaf"), F.col("path")), "bad": folded(F.lit(sha("x")), F.col("path"))})
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(made)

    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: [(d, sha(part(d) + part(lg) + part(t))) for d, lg, t, *_ in made if lg == lang] for lang in langs}
    built = {lang: plain([leaf for _, leaf in trees[lang]]) for lang in langs}
    root, tops = plain([built[lang][0] for lang in langs])
    for lang, top in zip(langs, tops, strict=True):
        for (doc_id, leaf), path in zip(trees[lang], built[lang][1], strict=True):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root, row.tree) == (leaf, built[lang][0], root, "own")
            assert [tuple(step) for step in row.path] == path + top
            assert row.proof == sha("".join(b + a for b, a in path + top))
            assert row.folded == root != row.bad


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 9 + [(None, None)] * 2, "doc_id long, lang string")
    found = merkle_proofs(docs.withColumn("leaf", row_digest(F.col("doc_id"))), "lang", "doc_id")
    assert [r[0] for r in found.select(folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()] == [True] * 11
    assert merkle_proofs(docs.limit(0).withColumn("leaf", F.lit("")), "lang", "doc_id").count() == 0
