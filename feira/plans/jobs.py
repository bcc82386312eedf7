"""Runnable jobs: each takes a session and the folder holding the raw Parquet tables.

A job reads the tables it needs from ``source_dir`` (``<name>.parquet``),
builds its plan with the library's operators and returns the result as a lazy
DataFrame.  Jobs that persist results (cleaning runs, warehouse loads, the
report, CSV exports, streams) write into a new folder under the cluster's
shared folder (see :func:`feira.session.shared_dir`) or into the catalog's
warehouse, and return a summary read back from what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from feira.operators import approx, buyers, categories, checks, cleaning, discounts, explore, freight, geo, late_delivery
from feira.operators import payments, places, profiling, reviews, sales, service, spelling, structure, timelines
from feira.plans import preparation, quarantine, report, warehouse
from feira.session import new_output_dir, stream_state_dir
from feira.sources import csv as csv_io
from feira.sources.geojson import state_outlines
from feira.sources.marketplace import MARKETPLACE_TABLES, Tables, load_tables
from feira.streaming import incremental_load, payments_by_state as streaming_totals, reviews_after_delivery as matching


Job = Callable[[SparkSession, str], DataFrame]


def _t(spark: SparkSession, source_dir: str) -> Tables:
    return load_tables(spark, source_dir)


def _over_tables(operator: Callable[[Tables], DataFrame]) -> Job:
    """The job that applies ``operator`` to the raw tables of a folder."""

    @wraps(operator, assigned=("__name__", "__qualname__", "__doc__"))
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return operator(load_tables(spark, source_dir))

    return job


# --- exploration -------------------------------------------------------------


geo_coverage = _over_tables(explore.geo_coverage)
top_cities_by_orders = _over_tables(explore.top_cities_by_orders)
orders_by_state = _over_tables(explore.orders_by_state)
payments_by_coordinate = _over_tables(explore.payments_by_coordinate)
payments_by_state = _over_tables(explore.payments_by_state)
orders_by_status = _over_tables(explore.orders_by_status)
price_freight_quartiles = _over_tables(explore.price_freight_quartiles)
payment_type_summary = _over_tables(explore.payment_type_summary)
payments_per_order_histogram = _over_tables(explore.payments_per_order_histogram)
many_payment_orders = _over_tables(explore.many_payment_orders)
items_by_category = _over_tables(explore.items_by_category)
reviews_by_city = _over_tables(explore.reviews_by_city)
longest_reviews = _over_tables(explore.longest_reviews)


# --- category mix and freight --------------------------------------------------


category_mix = _over_tables(categories.category_mix)
category_deviation_scale = _over_tables(categories.category_deviation_scale)
freight_by_state = _over_tables(freight.freight_by_state)
freight_intra_vs_inter = _over_tables(freight.freight_intra_vs_inter)
freight_volume_correlation = _over_tables(freight.freight_volume_correlation)
freight_by_weight = _over_tables(freight.freight_by_weight)
freight_volume_outliers = _over_tables(freight.freight_volume_outliers)
freight_by_distance = _over_tables(freight.freight_by_distance)


# --- discounts -------------------------------------------------------------------


item_markdowns = _over_tables(discounts.item_markdowns)
voucher_allocation = _over_tables(discounts.voucher_allocation)
non_voucher_shortfalls = _over_tables(discounts.non_voucher_shortfalls)
payment_reconciliation = _over_tables(discounts.payment_reconciliation)
payment_reconciliation_true_sums = _over_tables(discounts.payment_reconciliation_true_sums)
price_vs_freight = _over_tables(discounts.price_vs_freight)
top_markdown_sellers = _over_tables(discounts.top_markdown_sellers)
top_voucher_sellers = _over_tables(discounts.top_voucher_sellers)
markdown_effectiveness = _over_tables(discounts.markdown_effectiveness)
voucher_effectiveness = _over_tables(discounts.voucher_effectiveness)
effective_discount_sellers = _over_tables(discounts.effective_discount_sellers)
list_price_median = _over_tables(discounts.list_price_median)
list_price_mode = _over_tables(discounts.list_price_mode)
list_price_trailing = _over_tables(discounts.list_price_trailing)
list_price_category = _over_tables(discounts.list_price_category)
list_price_percentile = _over_tables(discounts.list_price_percentile)


# --- payments and geography ----------------------------------------------------


payment_mix_top_cities = _over_tables(payments.payment_mix_top_cities)
payment_mix_matrix = _over_tables(payments.payment_mix_matrix)
state_payment_map = _over_tables(geo.state_payment_map)
payment_hotspots = _over_tables(geo.payment_hotspots)
point_density_grid = _over_tables(geo.point_density_grid)
check_point_locations = _over_tables(geo.check_point_locations)
nearest_sellers = _over_tables(places.nearest_sellers)
delivery_clusters = _over_tables(places.delivery_clusters)


def read_state_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_outlines(_t(spark, source_dir)["state_shapes"])


# --- sales, buyers and reviews -------------------------------------------------


sales_cube = _over_tables(sales.sales_cube)
buyer_scores = _over_tables(buyers.buyer_scores)
categories_bought_together = _over_tables(buyers.categories_bought_together)
complaint_words = _over_tables(reviews.complaint_words)
search_reviews = _over_tables(reviews.search_reviews)
previous_prices = _over_tables(timelines.previous_prices)


# --- service quality ---------------------------------------------------------------


delivery_delay_by_state = _over_tables(service.delivery_delay_by_state)
repeat_buyers_by_state = _over_tables(service.repeat_buyers_by_state)
seller_review_trend = _over_tables(service.seller_review_trend)
seller_shipping_compliance = _over_tables(service.seller_shipping_compliance)
category_review_scores = _over_tables(service.category_review_scores)
late_delivery_model = _over_tables(late_delivery.late_delivery_model)
peak_open_orders = _over_tables(timelines.peak_open_orders)
delivery_survival = _over_tables(timelines.delivery_survival)


# --- text and approximate statistics ---------------------------------------------


approx_distinct_buyers_by_city = _over_tables(approx.approx_distinct_buyers_by_city)
approx_price_freight_quartiles = _over_tables(approx.approx_price_freight_quartiles)


# --- profiling, checks and cleaning ----------------------------------------------


profile_tables = _over_tables(profiling.profile_tables)
value_counts_report = _over_tables(profiling.value_counts_report)
wide_order_table = _over_tables(profiling.wide_order_table)
missingness_matrix = _over_tables(profiling.missingness_matrix)
invalid_city_names = _over_tables(cleaning.invalid_city_names)
misspelled_cities = _over_tables(spelling.misspelled_cities)
discover_keys = _over_tables(structure.discover_keys)
column_dependencies = _over_tables(structure.column_dependencies)


def payment_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.payment_anomalies(_t(spark, source_dir)["order_payments"])


missing_categories = _over_tables(cleaning.missing_categories)
check_keys = _over_tables(checks.check_keys)
check_columns = _over_tables(checks.check_columns)


def clean_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_geolocation(_t(spark, source_dir)["geolocation"])


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cleaning.clean_customers(t["customers"], cleaning.clean_geolocation(t["geolocation"]))


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cleaning.clean_sellers(t["sellers"], cleaning.clean_geolocation(t["geolocation"]))


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_payments(_t(spark, source_dir)["order_payments"])


def clean_order_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders.  Line shipping limits and review creation dates are parsed too, in one
    aggregation pass, so unparsable text in any of the three tables fails the job."""
    t = _t(spark, source_dir)
    cleaning.check_parsable(
        cleaning.clean_item_dates(t["order_items"]).select("shipping_limit_date"),
        cleaning.clean_review_dates(t["order_reviews"]).select("review_creation_date"),
    )
    return cleaning.clean_orders(t["order_headers"])


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_products(_t(spark, source_dir)["products"])


def invalid_city_names_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    geo_clean = cleaning.clean_geolocation(t["geolocation"])
    cleaned = {
        "geolocation": geo_clean,
        "customers": cleaning.clean_customers(t["customers"], geo_clean),
        "sellers": cleaning.clean_sellers(t["sellers"], geo_clean),
    }
    return cleaning.invalid_city_names(cleaned)


def cascade_prune(spark: SparkSession, source_dir: str) -> DataFrame:
    return preparation.write_pruned_tables(spark, _t(spark, source_dir), new_output_dir(spark, "pruned"))


def complete_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    dictionary = _t(spark, source_dir)["product_category_name_translation"]
    return preparation.write_completed_dictionary(spark, dictionary, new_output_dir(spark, "dictionary"))


def clean_marketplace(spark: SparkSession, source_dir: str) -> DataFrame:
    return preparation.clean_marketplace(spark, _t(spark, source_dir), new_output_dir(spark, "clean"))


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _t(spark, source_dir)
    cleaned = preparation.write_clean_tables(spark, raw, new_output_dir(spark, "clean"))
    return profiling.table_shapes(raw, cleaned)


def profile_wide_order_table(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _t(spark, source_dir)
    cleaned = preparation.write_clean_tables(spark, raw, new_output_dir(spark, "clean"))
    return profiling.profile_wide_order_table(cleaned)


# --- warehouse, report, exports, streams --------------------------------------------


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and load the warehouse from the cleaned tables, written once and read by every check and insert.

    The raw export breaks the dictionary key, so loading it as it is fails
    validation by design; see :func:`feira.plans.warehouse.load_warehouse`.
    """
    cleaned = preparation.write_clean_tables(spark, _t(spark, source_dir), new_output_dir(spark, "clean"))
    return warehouse.load_warehouse(spark, cleaned)


def quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine.quarantine_load(spark, _t(spark, source_dir), new_output_dir(spark, "judged"))


def prepare_and_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return preparation.prepare_and_load(spark, _t(spark, source_dir), new_output_dir(spark, "clean"))


def raw_to_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return preparation.raw_to_category_mix(spark, _t(spark, source_dir), new_output_dir(spark, "clean"))


def analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.analysis_report(spark, _t(spark, source_dir), new_output_dir(spark, "report"))


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_io.csv_round_trip(spark, _t(spark, source_dir), MARKETPLACE_TABLES, new_output_dir(spark, "csv"))


def _file_glob(source_dir: str, name: str) -> str:
    """A streaming file-source path matching ``<name>.parquet`` (and later appended parts)."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    run = stream_state_dir(spark, "incremental", source_dir)
    sources = {name: _file_glob(source_dir, name) for name in incremental_load.MERGE_KEYS}
    return incremental_load.incremental_warehouse_load(spark, sources, f"{run}/warehouse", f"{run}/checkpoints")


def streaming_payments_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    run = stream_state_dir(spark, "payment-totals", source_dir)
    return streaming_totals.stream_payments_by_state(
        spark,
        _file_glob(source_dir, "order_payments"),
        t["order_headers"],
        t["customers"],
        f"{run}/checkpoint",
        f"{run}/totals",
    )


def reviews_after_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    run = stream_state_dir(spark, "reviews-after-delivery", source_dir)
    files = [_file_glob(source_dir, name) for name in ("order_reviews", "order_headers")]
    return matching.stream_reviews_after_delivery(spark, *files, f"{run}/checkpoint", f"{run}/matches")
