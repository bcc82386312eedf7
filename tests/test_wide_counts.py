"""Profile and missingness of the wide order table, computed from per-order counts,
against the same statistics over the materialised wide rows."""

import pytest
from pyspark.sql import functions as F

from feira import load_tables
from feira.operators import profiling
from tables import bundle

from conftest import data_dir

TS = "2018-01-01 10:00:00"


def _made_up_bundle(spark):
    # Rows made up for the test: an order with repeated lines, payments and
    # reviews, orders without lines / payments / reviews, a null purchase
    # time, zero and negative measures, and rows whose order does not exist.
    orders = [
        ("o1", "c1", "delivered", TS, TS, TS, TS, TS),
        ("o2", "c2", "shipped", "2018-02-03 00:00:00", None, None, None, TS),
        ("o3", "c9", None, None, None, None, None, None),
        ("o4", "c1", "delivered", TS, TS, TS, TS, TS),
    ]
    customers = [("c1", "u1", 1000, "Sao Paulo", "SP"), ("c2", "u2", None, None, "RJ")]
    items = [
        ("o1", 1, "p1", "s1", TS, 10.0, 0.0),
        ("o1", 1, "p1", "s1", TS, 10.0, 0.0),
        ("o1", 2, "p2", "s9", TS, -1.0, None),
        ("o2", 1, "p9", "s1", None, 0.0, 5.0),
        ("ghost", 1, "p1", "s1", TS, 99.0, 1.0),
    ]
    sellers = [("s1", 2000, "Rio", "RJ")]
    products = [("p1", "cat", 0.0, 10.0, None, 100.0, 10.0, 10.0, 10.0), ("p2", None, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0)]
    translation = [("cat", "category")]
    pays = [("o1", 1, "credit_card", 1, 5.0), ("o1", 1, "credit_card", 1, 5.0), ("o1", 2, None, 0, 0.0), ("o3", 1, "boleto", 1, 3.0)]
    reviews = [("r1", "o1", 5, None, "", TS, TS), ("r2", "o1", 1, "t", None, TS, TS), ("r3", "o4", None, None, None, None, None)]
    return bundle(
        spark,
        order_headers=orders,
        customers=customers,
        order_items=items,
        sellers=sellers,
        products=products,
        product_category_name_translation=translation,
        order_payments=pays,
        order_reviews=reviews,
    )


def _bundles(spark):
    return {
        "made_up": _made_up_bundle(spark),
        "odd": load_tables(spark, data_dir("odd")),
        "sf0.001": load_tables(spark, data_dir("sf0.001")),
    }


@pytest.mark.parametrize("case", ["made_up", "odd", "sf0.001"])
def test_profile_of_wide_table_matches_materialised_rows(spark, case):
    t = _bundles(spark)[case]
    got = sorted(tuple(r) for r in profiling.profile_wide_order_table(t).collect())
    direct = profiling.profile_table(profiling.wide_order_table(t), "wide_order_table")
    expected = sorted(tuple(r) for r in direct.collect())
    assert len(got) == 40
    assert got == expected


def test_profile_joins_customers_only_for_their_columns(spark):
    # Once for the counts, and once each for the number of values and the smallest ones.  Whether an order exists does
    # not depend on its customer.
    result = profiling.profile_wide_order_table(_made_up_bundle(spark))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter, (customer_id") == 3


@pytest.mark.parametrize("case", ["made_up", "odd", "sf0.001"])
def test_missingness_matches_materialised_rows(spark, case):
    t = _bundles(spark)[case]
    got = {(r.bucket, r.column_name): (r.rows, r.null_fraction) for r in profiling.missingness_matrix(t).collect()}
    wide = profiling.wide_order_table(t)
    bucket = F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7)
    direct = wide.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in profiling.WIDE_COLUMNS],
    )
    expected = {}
    for r in direct.collect():
        for c in profiling.WIDE_COLUMNS:
            expected[(r.bucket, c)] = (r.rows, r[c] / r.rows)
    assert got.keys() == expected.keys()
    for key, (rows, fraction) in expected.items():
        assert got[key][0] == rows
        assert got[key][1] == pytest.approx(fraction, abs=1e-12)
