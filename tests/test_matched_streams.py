"""Reviews and deliveries that arrive as files in any order, with stops between; all rows are made up."""

import pytest

from feira.sources.marketplace import raw_schema
from feira.streaming import reviews_after_delivery as matching


def review(n, order, created):
    return (f"r{n}", order, 5, None, None, created, None)


def order(n, delivered):
    return (n, "c", "delivered", None, None, None, delivered, None)


ORDERS = [order("a", "2018-01-10 15:00:00"), order("b", "2018-02-01 00:00:00"), order("c", None)]
REVIEWS = [
    review(1, "a", "2018-01-10 00:00:00"),
    review(2, "a", "2018-02-09 00:00:00"),
    review(3, "a", "2018-02-10 00:00:00"),
    review(4, "a", "2018-01-09 00:00:00"),
    review(5, "b", "2018-02-03 00:00:00"),
    review(5, "b", "2018-02-03 00:00:00"),
    review(6, "b", None),
    review(7, "c", "2018-02-03 00:00:00"),
    review(8, None, "2018-02-03 00:00:00"),
]
MATCHES = [("r1", 0), ("r2", 30), ("r5", 2), ("r5", 2)]


@pytest.mark.parametrize("late_by", [None, "90 days"])
@pytest.mark.parametrize("steps", ["orders reviews", "reviews orders", "half orders half"])
def test_matches_do_not_depend_on_arrival(spark, tmp_path, monkeypatch, steps, late_by):
    folders = {name: str(tmp_path / name) for name in ("order_reviews", "order_headers")}

    def add(name, rows):
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.mode("append").parquet(folders[name])

    add("order_reviews", [])
    add("order_headers", [])
    halves = iter([REVIEWS[:4], REVIEWS[4:]])
    run = lambda: matching.stream_reviews_after_delivery(spark, *folders.values(), str(tmp_path / "checkpoint"), str(tmp_path / "matches"), late_by=late_by)
    for step in steps.split():
        add(*{"orders": ("order_headers", ORDERS), "reviews": ("order_reviews", REVIEWS)}.get(step) or ("order_reviews", next(halves)))
        found = run()
    assert sorted((r.review_id, r.days_after) for r in found.collect()) == MATCHES
    assert run().count() == len(MATCHES)
