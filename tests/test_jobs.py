"""Jobs that write: warehouse load, cleaning runs, CSV round trip, report, streams."""

import pytest
from pyspark.sql import functions as F

from feira import MARKETPLACE_TABLES, load_tables
from feira.operators import cleaning, explore, shared
from feira.plans import preparation, report, warehouse
from feira.session import new_output_dir
from feira.sources import csv as csv_io
from feira.streaming import incremental_load, payments_by_state as streaming_totals

from conftest import data_dir
from tables import bundle


@pytest.fixture(scope="module")
def odd_tables(spark):
    return load_tables(spark, data_dir("odd"))


def _counts(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_raw_load_fails_and_keeps_previous_warehouse(spark, odd_tables):
    database = "wh_keep"
    first = warehouse.load_warehouse(spark, cleaning.clean_all(odd_tables), database)
    before = _counts(first, "table_name", "rows_loaded")
    with pytest.raises(warehouse.ValidationError, match="product_category_name"):
        warehouse.load_warehouse(spark, odd_tables, database)
    after = _counts(warehouse.warehouse_row_counts(spark, database), "table_name", "rows_loaded")
    assert before == after
    assert dict(spark.table(f"{database}.order_items").dtypes)["price"] == "decimal(10,2)"


def test_clean_then_load_and_rerun(spark, odd_tables):
    out = new_output_dir(spark, "clean-test")
    summary = preparation.clean_marketplace(spark, odd_tables, out)
    rows = {r.table_name: (r.rows_in, r.rows_out) for r in summary.collect()}
    assert set(rows) == set(MARKETPLACE_TABLES)
    assert rows["product_category_name_translation"][1] == rows["product_category_name_translation"][0] + 2
    loaded = preparation.prepare_and_load(spark, odd_tables, new_output_dir(spark, "prep"), "wh_prep")
    again = preparation.prepare_and_load(spark, odd_tables, new_output_dir(spark, "prep"), "wh_prep")
    expected = {name: out_rows for name, (_, out_rows) in rows.items()}
    assert _counts(loaded, "table_name", "rows_loaded") == expected == _counts(again, "table_name", "rows_loaded")


def test_parties_are_cleaned_with_one_row_per_zip(spark, monkeypatch):
    given = []
    for name in ("clean_customers", "clean_sellers"):
        clean = getattr(cleaning, name)
        monkeypatch.setattr(cleaning, name, lambda df, places, clean=clean: given.append(places) or clean(df, places))
    points = [(z, float(i), 0.0, city, "SP") for z, city in ((1, "são paulo"), (2, None), (None, "rio")) for i in range(5)]
    customers = [(f"c{z}", "u", z, "old town", "SP") for z in (1, 2, 3, None)]
    t = bundle(spark, geolocation=points + [(1, 9.0, 0.0, "santos", "SP")], customers=customers)
    cleaned = preparation.write_clean_tables(spark, t, new_output_dir(spark, "zips"))
    assert [places.count() for places in given] == [3, 3]
    assert _counts(cleaned["customers"], "customer_id", "customer_city") == {"c1": "Sao Paulo", "c2": None, "c3": "Old Town", "cNone": "Old Town"}


def test_raw_inputs_are_left_untouched(spark, odd_tables):
    before = {n: odd_tables[n].count() for n in ("order_items", "product_category_name_translation")}
    preparation.write_clean_tables(spark, odd_tables, new_output_dir(spark, "untouched"))
    fresh = load_tables(spark, data_dir("odd"))
    assert {n: fresh[n].count() for n in before} == before


def test_csv_round_trip_loses_nothing(spark, odd_tables):
    result = csv_io.csv_round_trip(spark, odd_tables, MARKETPLACE_TABLES, new_output_dir(spark, "csv"))
    for r in result.collect():
        assert r.rows_written == r.rows_read == r.rows_equal == odd_tables[r.table_name].count()


def test_matching_rows_are_counted_as_multisets(spark):
    schema = "name string, amount double"
    a = spark.createDataFrame([("x", 1.0)] * 3 + [("y", None)] * 2 + [(None, None), ("z", 0.0), ("n", float("nan"))], schema)
    b = spark.createDataFrame([("x", 1.0)] * 2 + [("y", None)] * 4 + [(None, None), ("z", -0.0), ("n", float("nan")), ("w", 1.0)], schema)
    assert tuple(csv_io.multiset_matches(a, b).first()) == (8, 10, 7)
    assert tuple(csv_io.multiset_matches(a, b.limit(0)).first()) == (8, 0, 0)
    assert tuple(csv_io.multiset_matches(a.limit(0), a.limit(0)).first()) == (0, 0, 0)


def test_csv_round_trip_reads_each_side_once_to_compare(spark, odd_tables):
    result = csv_io.csv_round_trip(spark, odd_tables, ["sellers"], new_output_dir(spark, "csv-scans"))
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("FileScan csv") == 1
    assert plan.count("FileScan parquet") == 1


def test_csv_keeps_quotes_line_breaks_and_spaces(spark):
    # Review text made up for the test.
    rows = [("r1", "o1", 5, None, ' a "quoted", text\r\nwith a break ', "2018-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score bigint, "
                               "review_comment_title string, review_comment_message string, "
                               "review_creation_date string, review_answer_timestamp string")
    path = new_output_dir(spark, "csv-one")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_typed(spark, path, df.schema).collect()
    assert back == df.collect()


def test_report_writes_every_analysis(spark, odd_tables):
    result = _counts(report.analysis_report(spark, odd_tables, new_output_dir(spark, "report")), "analysis", "rows")
    assert list(result) == list(report.ANALYSES)
    assert result["top_cities_by_orders"] == 10


def test_raw_to_category_mix_on_cleaned_tables(spark, odd_tables):
    mix = preparation.raw_to_category_mix(spark, odd_tables, new_output_dir(spark, "mix"))
    rows = mix.collect()
    assert rows[-1].category == "others"
    assert sum(r.total_delivered for r in rows) > 0


def test_streaming_totals_equal_batch_and_survive_restart(spark, odd_tables):
    run = new_output_dir(spark, "stream")
    source = data_dir("odd") + "/order_payments*.parquet"
    args = (spark, source, odd_tables["order_headers"], odd_tables["customers"], f"{run}/ck", f"{run}/out")
    expected = sorted(map(tuple, explore.payments_by_state(odd_tables).collect()), key=str)
    first = sorted(map(tuple, streaming_totals.stream_payments_by_state(*args).collect()), key=str)
    again = sorted(map(tuple, streaming_totals.stream_payments_by_state(*args).collect()), key=str)
    assert first == expected == again


def test_incremental_load_counts_distinct_keys_and_rejects_null_keys(spark, tmp_path):
    # Appended batches made up for the test: a repeated key, a replaced row and a null key part.
    src = tmp_path / "order_payments"
    batch1 = [("o1", 1, "boleto", 1, 10.0), ("o1", 1, "boleto", 1, 10.0), ("o2", 1, "voucher", 1, 5.0)]
    batch2 = [("o2", 1, "voucher", 1, 6.0), ("o3", None, "boleto", 1, 1.0)]
    schema = "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, " \
             "payment_value double"
    spark.createDataFrame(batch1, schema).coalesce(1).write.parquet(str(src / "part1"))
    run = new_output_dir(spark, "incremental")
    sources = {"order_payments": str(src) + "/*"}
    first = incremental_load.incremental_warehouse_load(spark, sources, f"{run}/wh", f"{run}/ck").first()
    assert (first.rows_in_warehouse, first.rows_rejected) == (2, 0)
    spark.createDataFrame(batch2, schema).coalesce(1).write.parquet(str(src / "part2"))
    second = incremental_load.incremental_warehouse_load(spark, sources, f"{run}/wh", f"{run}/ck").first()
    assert (second.rows_in_warehouse, second.rows_rejected) == (2, 1)
    merged = incremental_load.read_merged(spark, "order_payments", f"{run}/wh/order_payments")
    assert merged.where(F.col("order_id") == "o2").first().payment_value == 6.0


def test_concurrent_jobs_keep_names_and_raise_after_all_finish():
    from feira.plans.parallel import concurrently

    finished = []

    def ok(n):
        def run():
            finished.append(n)
            return n * 2

        return run

    def fail():
        raise ValueError("boom")

    assert concurrently({"a": ok(1), "b": ok(2)}) == {"a": 2, "b": 4}
    with pytest.raises(ValueError):
        concurrently({"x": fail, "y": ok(3)}, max_workers=1)
    assert 3 in finished


def test_concurrent_jobs_inherit_the_callers_job_group(spark):
    from feira.plans.parallel import concurrently

    sc = spark.sparkContext
    sc.setJobGroup("cleaning-run", "clean the marketplace")
    try:
        seen = concurrently(
            {n: (lambda: sc.getLocalProperty("spark.jobGroup.id")) for n in ("a", "b")}, spark=spark
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    assert seen == {"a": "cleaning-run", "b": "cleaning-run"}


def test_report_shuffles_order_tables_once(spark, odd_tables, monkeypatch):
    # The bundles that analyses get join orders, lines, payments and reviews by order without another shuffle.
    plans = []

    def by_order(t):
        lines = t["order_items"].groupBy("order_id").agg(F.count("*").alias("lines"))
        paid = t["order_payments"].groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
        reviewed = shared.review_scores(t).groupBy("order_id").agg(F.count("*").alias("reviews"))
        joined = lines.join(paid, "order_id").join(reviewed, "order_id").join(shared.customer_orders(t), "order_id")
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(report, "ANALYSES", {"by_order": by_order})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = report.analysis_report(spark, odd_tables, new_output_dir(spark, "report")).collect()
        expected = by_order(odd_tables).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in rows] == [("by_order", expected)]
    assert "Exchange" not in plans[0] and "Exchange" in plans[1]
    assert not [x for x in spark.catalog.listTables() if x.name.startswith(("order_items", "customer_orders"))]
