"""Each query with reference SQL returns the same rows as that SQL run by DuckDB on the same files."""

import pytest

from feira import MARKETPLACE_TABLES, load_tables
from feira.operators import buyers, checks, cleaning
from feira.operators import places, reviews
from feira.plans import jobs, preparation, quarantine, report
from feira.sources import csv as csv_io
from feira.sources.marketplace import raw_column_types
from feira.streaming import incremental_load, payments_by_state, reviews_after_delivery
from oracle import assert_same_rows

from conftest import data_dir

# Ranked results whose order is part of the answer.
ORDERED = {"top_cities_by_orders", "reviews_by_city", "longest_reviews", "payments_per_order_histogram"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_payment_anomalies_match_reference_sql(spark, folder):
    source = data_dir(folder)
    result = cleaning.payment_anomalies(load_tables(spark, source)["order_payments"])
    assert_same_rows(result, source, cleaning.PAYMENT_ANOMALIES_SQL)


CLEANING_JOBS = [
    (cleaning, "clean_payments"),
    (cleaning, "clean_products"),
    (cleaning, "clean_order_fields"),
    (cleaning, "clean_geolocation"),
    (cleaning, "clean_customers"),
    (cleaning, "clean_sellers"),
    (cleaning, "complete_translations"),
    (cleaning, "invalid_city_names_after_cleaning"),
    (preparation, "cascade_prune"),
    (preparation, "clean_marketplace"),
    (preparation, "table_shapes"),
    (preparation, "raw_to_category_mix"),
]

# Jobs that write (warehouse, stream, export, report) and whose summary has a closed form.
WRITING_JOBS = {
    "prepare_and_load": preparation.PREPARE_AND_LOAD_SQL,
    "load_warehouse": preparation.PREPARE_AND_LOAD_SQL,
    "streaming_payments_by_state": payments_by_state.STREAMING_PAYMENTS_BY_STATE_SQL,
    "incremental_warehouse_load": incremental_load.INCREMENTAL_WAREHOUSE_LOAD_SQL,
    "reviews_after_delivery": reviews_after_delivery.REVIEWS_AFTER_DELIVERY_SQL,
    "csv_round_trip": csv_io.csv_round_trip_sql(MARKETPLACE_TABLES),
    "analysis_report": report.ANALYSIS_REPORT_SQL,
    "quarantine_load": quarantine.quarantine_load_sql({n: raw_column_types(n) for n in MARKETPLACE_TABLES}),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", list(WRITING_JOBS))
def test_writing_job_summary_matches_reference_sql(spark, folder, name):
    source = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, source), source, WRITING_JOBS[name])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CLEANING_JOBS, ids=[n for _, n in CLEANING_JOBS])
def test_cleaning_job_matches_reference_sql(spark, folder, module, name):
    source = data_dir(folder)
    result = getattr(jobs, name)(spark, source)
    assert_same_rows(result, source, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_check_columns_match_reference_sql(spark, folder):
    source = data_dir(folder)
    sql = checks.check_columns_sql({n: raw_column_types(n) for n in MARKETPLACE_TABLES})
    assert_same_rows(checks.check_columns(load_tables(spark, source)), source, sql)
