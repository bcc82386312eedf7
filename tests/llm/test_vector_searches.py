"""Vector searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from feira.llm.highest_products import highest_products
from feira.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score long"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, some of them equal, and some that take no part."""
    some = np.random.default_rng(3).normal(size=(400, 16)).astype(np.float32)
    some[100:140] = some[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(some)]
    return rows, [(1000, None, 1), (1001, [float("nan")] * 16, 1), (1002, [None] + [1.0] * 15, 1), (1003, [float("inf")] * 16, 1), (1004, [], 1)]


def test_highest_products(spark, vectors):
    rows, odd = vectors
    frame = spark.createDataFrame([*rows, *odd, rows[5]], SCHEMA)
    whole = np.floor(1024 * np.array([v for _, v, _ in rows], float)).astype(int)
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate([i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10])]
    assert [tuple(r) for r in highest_products(frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()] == want


def test_nearest_vectors(spark, vectors):
    rows, odd = vectors
    frame = spark.createDataFrame([*rows, *odd, (1005, [0.0] * 16, 1)], SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    exact = np.array([v for _, v, _ in rows], float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        best = [i for i in np.lexsort((np.arange(400), -(exact @ exact[q]).round(9))) if i != q][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert [r[2] for r in mine] == pytest.approx([exact[r[1]] @ exact[q] for r in mine])
        hits += len({r[1] for r in mine} & set(best))
    assert hits >= 0.9 * 40
    # Equal vectors are equally near: the smallest numbers come first.
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100] == [7, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [2.0, 1.0], 1)], SCHEMA)
    for search in (nearest_vectors, highest_products):
        assert search(none, none).count() == 0
        assert [r.vec_id for r in search(two, two.where("vec_id = 0")).collect()] == [1]


def test_repeated_rows_take_no_places_of_the_nearest(spark, vectors):
    """Every row is there twice, and one of them twenty times."""
    rows, _ = vectors
    once, often = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*rows, *rows, *[rows[1]] * 18], SCHEMA)
    found = [sorted(map(tuple, nearest_vectors(x, once.where("vec_id % 50 = 0")).collect())) for x in (once, often)]
    assert len(found[0]) == 40
    assert [x[:3] for x in found[1]] == [x[:3] for x in found[0]]


def test_repeated_rows_keep_all_highest_products(spark, vectors):
    rows, _ = vectors
    once, twice = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*rows, *rows], SCHEMA)
    found = [sorted(map(tuple, highest_products(x, once.where("vec_id % 100 = 0")).collect())) for x in (once, twice)]
    assert len(found[0]) == 40
    assert found[1] == found[0]


@pytest.mark.parametrize("search", [nearest_vectors, highest_products])
def test_a_longer_vector_leaves_the_others_in(spark, vectors, search):
    """The long one is repeated more often than there are others, and is among the queries once."""
    rows, _ = vectors
    long = (50, [1.0] * 17, 1)
    frame, queries = spark.createDataFrame([*rows[:40], *[long] * 60], SCHEMA), spark.createDataFrame([*rows[:3], long], SCHEMA)
    for asking in (queries, queries.where("vec_id < 3")):
        found = search(frame, asking, k=5).collect()
        assert sorted((r.query_id, r.rank) for r in found) == [(q, r) for q in range(3) for r in range(1, 6)]
        assert all(r.vec_id < 40 for r in found)


def test_a_far_off_pair_has_all_its_neighbours(spark):
    """Six groups of 33 vectors and a pair with a list of its own."""
    random = np.random.default_rng(18)
    some = random.normal(size=(7, 16))[np.arange(200) // 33] + random.normal(size=(200, 16)) * 0.05
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(some.astype(np.float32))], SCHEMA)
    exact = some / np.linalg.norm(some, axis=1, keepdims=True)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors(frame, frame.where("vec_id >= 198")).collect()}
    assert found == {(q, r + 1): i for q in (198, 199) for r, i in enumerate([i for i in np.argsort(-(exact @ exact[q])) if i != q][:5])}
