"""Stream jobs that resume in a named state folder, and readers of small CSV and GeoJSON files."""

import json
import os

import pytest

from feira.plans import jobs
from feira.session import STATE_DIR_SETTING
from feira.sources.csv import read_csv_inferred
from feira.sources.geojson import read_geojson_features, state_outlines
from feira.sources.marketplace import raw_schema
from feira.streaming import incremental_load


@pytest.fixture
def state_dir(spark, tmp_path):
    spark.conf.set(STATE_DIR_SETTING, str(tmp_path / "state"))
    yield
    spark.conf.unset(STATE_DIR_SETTING)


def _append(spark, folder, table, rows):
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _start(spark, source):
    """Made-up tables: one customer with one order and one payment of 6.00."""
    width = len(raw_schema("order_headers")) - 3
    _append(spark, source, "customers", [("c1", "u1", 1001, "sao paulo", "SP")])
    _append(spark, source, "order_headers", [("o1", "c1", "delivered", *[None] * width)])
    for table in ("order_items", "order_reviews"):
        _append(spark, source, table, [])
    _append(spark, source, "order_payments", [("o1", 1, "boleto", 1, 6.0)])


def _values(spark, tmp_path):
    (folder,) = [f for f in os.listdir(tmp_path / "state") if f.startswith("incremental")]
    merged = incremental_load.read_merged(spark, "order_payments", f"{tmp_path}/state/{folder}/warehouse/order_payments")
    return sorted((r.order_id, r.payment_sequential, r.payment_value) for r in merged.collect())


def _loaded(df):
    return {r.table_name: (r.rows_in_warehouse, r.rows_rejected) for r in df.collect()}


def test_warehouse_stream_job_resumes_after_a_failed_batch(spark, tmp_path, state_dir, monkeypatch):
    source = str(tmp_path / "source")
    _start(spark, source)
    assert _loaded(jobs.incremental_warehouse_load(spark, source))["order_payments"] == (1, 0)

    _append(spark, source, "order_payments", [("o1", 1, "boleto", 1, 5.0), ("o1", 2, "voucher", 1, 2.0)])
    merge = incremental_load.merge_batch

    def write_and_fail(*args):
        merge(*args)
        raise RuntimeError("stopped between writing and committing")

    with monkeypatch.context() as broken:
        broken.setattr(incremental_load, "merge_batch", write_and_fail)
        with pytest.raises(Exception, match="stopped between writing and committing"):
            jobs.incremental_warehouse_load(spark, source)

    assert _loaded(jobs.incremental_warehouse_load(spark, source))["order_payments"] == (2, 0)
    assert _values(spark, tmp_path) == [("o1", 1, 5.0), ("o1", 2, 2.0)]


def test_payment_totals_job_counts_each_row_once_across_runs(spark, tmp_path, state_dir):
    source = str(tmp_path / "source")
    _start(spark, source)
    totals = lambda: [(r.state, float(r.total_payment)) for r in jobs.streaming_payments_by_state(spark, source).collect()]
    assert totals() == [("SP", 6.0)]
    assert totals() == [("SP", 6.0)]
    _append(spark, source, "order_payments", [("o1", 2, "voucher", 1, 2.5)])
    assert totals() == [("SP", 8.5)]


def test_geojson_file_reads_into_outlines(spark, tmp_path):
    ring = [[-46.5, -23.5], [-46.0, -23.5], [-46.0, -23.0], [-46.5, -23.5]]
    shapes = [("São Paulo", "Polygon", [ring]), ("Pará", "MultiPolygon", [[ring], [ring]])]
    features = [{"type": "Feature", "properties": {"name": n}, "geometry": {"type": t, "coordinates": c}} for n, t, c in shapes]
    path = tmp_path / "states.json"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1), encoding="utf-8")
    found = {r.name: r for r in state_outlines(read_geojson_features(spark, str(path))).collect()}
    assert {n: r.code for n, r in found.items()} == {"São Paulo": "SP", "Pará": "PA"}
    assert found["São Paulo"].polygons == [[ring]]
    assert found["Pará"].polygons == [[ring], [ring]]


def test_inferred_csv_keeps_quoted_text_and_finds_types(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('id,price,note\n1,2.5,"a, ""b""\nc"\n2,,\n', encoding="utf-8")
    df = read_csv_inferred(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "price": "double", "note": "string"}
    assert sorted(map(tuple, df.collect())) == [(1, 2.5, 'a, "b"\nc'), (2, None, None)]
