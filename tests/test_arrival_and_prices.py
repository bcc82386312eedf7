"""Rows that replace each other in streams, list prices at rounding ties, split hot products, narrow density kernels."""

import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tables import bundle, hexid

from feira.operators import discounts, geo, reviews
from feira.streaming.incremental_load import read_merged, stream_table


def _payment(spark, value):
    row = (hexid("o", 1), 1, "credit_card", 1, value)
    schema = "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double"
    return spark.createDataFrame([row], schema)


@pytest.mark.parametrize("stopped_between", [False, True])
def test_a_later_row_replaces_an_earlier_one(spark, tmp_path, stopped_between):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    for value in (6.0, 5.0):
        _payment(spark, value).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
        if stopped_between:
            stream_table(spark, "order_payments", source, table, checkpoint)
    stream_table(spark, "order_payments", source, table, checkpoint)
    assert [r.payment_value for r in read_merged(spark, "order_payments", table).collect()] == [5.0]


def test_percentile_list_price_rounds_ties_up(spark):
    lines = [(hexid("o", i), i, hexid("p", 1), hexid("s", 1), None, price, 0.0) for i, price in enumerate((5.0, 6.0, 9.9, 20.0))]
    found = discounts.list_price_percentile(bundle(spark, order_items=lines)).collect()
    # 9.90 + 0.85 * (20.00 - 9.90) = 18.485
    assert {str(r.list_price) for r in found} == {"18.49"}


def test_a_hot_product_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    product = F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 5000).cast("string")
    lines = spark.range(0, 60_000, 1, 8).select(
        F.col("id").cast("string").alias("order_id"), F.lit("s").alias("seller_id"), product.alias("product_id"), (F.col("id") % 97 + 1.0).alias("price")
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for query in (discounts.item_markdowns, discounts.list_price_median, discounts.list_price_mode):
            found = query({"order_items": lines})
            found.collect()
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_density_stays_exact_with_a_narrow_kernel(spark, monkeypatch):
    random = np.random.default_rng(1)
    points = np.concatenate([random.normal(0, 1, (400, 2)), random.normal(3, 0.2, (200, 2))])
    frame = spark.createDataFrame(pd.DataFrame(points, columns=["longitude", "latitude"]))
    monkeypatch.setattr(geo, "payment_totals_by_coordinate", lambda t: frame)
    many = 600 * 10_000
    grid = geo.point_density_grid({"order_headers": frame}, kernel_points=many).toPandas()
    cov = np.cov(points.T) * many ** (-1 / 3)
    exact = geo.exact_density(points, grid[["longitude", "latitude"]].to_numpy(), cov)
    assert len(grid) == 200 * 200
    assert np.abs(exact - grid["density"].to_numpy()).max() <= 0.01 * exact.max()


def test_each_distinct_text_is_translated_once(spark, tmp_path):
    # Made-up texts and a made-up translator.
    folder = str(tmp_path)
    rows = [(1, "bom"), (2, "bom"), (3, None), (4, "ruim")]

    def upper(texts):
        with open(os.path.join(folder, os.urandom(8).hex()), "w") as file:
            file.write("\n".join(texts))
        return texts.str.upper()

    frame = spark.createDataFrame(rows, "id long, review_comment_message string")
    found = {r.id: r.review_translation_en for r in reviews.translate_reviews(frame, upper).collect()}
    assert found == {1: "BOM", 2: "BOM", 3: None, 4: "RUIM"}
    seen = [line for name in os.listdir(folder) if "." not in name for line in open(os.path.join(folder, name)).read().split("\n") if line]
    assert sorted(seen) == ["bom", "ruim"]
