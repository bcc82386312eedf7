"""The analysis report: all twenty-six warehouse analyses, each written as its own table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.stored import stored, stored_by
from feira.operators import categories, discounts, explore, freight, payments
from feira.operators.shared import customer_orders, review_scores
from feira.plans.parallel import concurrently

T = Mapping[str, DataFrame]

# The analyses of the report, in presentation order.
ANALYSES: dict[str, Callable[[T], DataFrame]] = {
    "geo_coverage": explore.geo_coverage,
    "top_cities_by_orders": explore.top_cities_by_orders,
    "orders_by_state": explore.orders_by_state,
    "payments_by_coordinate": explore.payments_by_coordinate,
    "payments_by_state": explore.payments_by_state,
    "orders_by_status": explore.orders_by_status,
    "price_freight_quartiles": explore.price_freight_quartiles,
    "payment_type_summary": explore.payment_type_summary,
    "payments_per_order_histogram": explore.payments_per_order_histogram,
    "many_payment_orders": explore.many_payment_orders,
    "items_by_category": explore.items_by_category,
    "reviews_by_city": explore.reviews_by_city,
    "longest_reviews": explore.longest_reviews,
    "category_mix": categories.category_mix,
    "freight_by_state": freight.freight_by_state,
    "freight_intra_vs_inter": freight.freight_intra_vs_inter,
    "freight_volume_correlation": freight.freight_volume_correlation,
    "freight_by_weight": freight.freight_by_weight,
    "payment_reconciliation": discounts.payment_reconciliation,
    "price_vs_freight": discounts.price_vs_freight,
    "top_markdown_sellers": discounts.top_markdown_sellers,
    "top_voucher_sellers": discounts.top_voucher_sellers,
    "markdown_effectiveness": discounts.markdown_effectiveness,
    "voucher_effectiveness": discounts.voucher_effectiveness,
    "effective_discount_sellers": discounts.effective_discount_sellers,
    "payment_mix_top_cities": payments.payment_mix_top_cities,
}


# Columns of the order tables that analyses join or group by order.
BY_ORDER = {
    "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["order_id", "product_id", "seller_id", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_value"],
}
CUSTOMER_ORDERS = [
    "order_id", "order_status", "order_delivered_customer_date", "customer_zip_code_prefix", "customer_city", "customer_state",
]


def analysis_report(spark: SparkSession, t: T, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Run every analysis on ``t`` and write each result as a Parquet table under ``out_dir``.

    Column names and order are kept.  Up to ``parallel_jobs`` analyses are
    written at the same time; any failing analysis fails the run.  Returns
    one row per analysis with the rows of its written result.

    Most analyses meet the order tables by order.  These are shuffled by order once, as are orders with their
    customers, and the markdown lines are computed once.
    """
    out = out_dir.rstrip("/")

    def write(name: str, analysis: Callable[[T], DataFrame]) -> Callable[[], str]:
        def run() -> str:
            path = f"{out}/{name}"
            analysis(t).write.mode("errorifexists").parquet(path)
            return path

        return run

    by_order = {name: t[name].select(*columns) for name, columns in BY_ORDER.items()}
    joined = {"customer_orders": customer_orders(t).select(*CUSTOMER_ORDERS), "review_scores": review_scores(t)}
    with stored_by("order_id", by_order | joined) as ready:
        ready["item_markdowns"] = stored(discounts.item_markdowns(t), "item-markdowns")
        t = ChainMap(ready, t)
        paths = concurrently({name: write(name, a) for name, a in ANALYSES.items()}, parallel_jobs, spark)
    parts = [
        spark.read.parquet(path).agg(F.count("*").alias("rows")).select(F.lit(name).alias("analysis"), "rows")
        for name, path in paths.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Reference SQL of each analysis, in report order.
ANALYSIS_SQL: dict[str, str] = {
    "geo_coverage": explore.GEO_COVERAGE_SQL,
    "top_cities_by_orders": explore.TOP_CITIES_BY_ORDERS_SQL,
    "orders_by_state": explore.ORDERS_BY_STATE_SQL,
    "payments_by_coordinate": explore.PAYMENTS_BY_COORDINATE_SQL,
    "payments_by_state": explore.PAYMENTS_BY_STATE_SQL,
    "orders_by_status": explore.ORDERS_BY_STATUS_SQL,
    "price_freight_quartiles": explore.PRICE_FREIGHT_QUARTILES_SQL,
    "payment_type_summary": explore.PAYMENT_TYPE_SUMMARY_SQL,
    "payments_per_order_histogram": explore.PAYMENTS_PER_ORDER_HISTOGRAM_SQL,
    "many_payment_orders": explore.MANY_PAYMENT_ORDERS_SQL,
    "items_by_category": explore.ITEMS_BY_CATEGORY_SQL,
    "reviews_by_city": explore.REVIEWS_BY_CITY_SQL,
    "longest_reviews": explore.LONGEST_REVIEWS_SQL,
    "category_mix": categories.CATEGORY_MIX_SQL,
    "freight_by_state": freight.FREIGHT_BY_STATE_SQL,
    "freight_intra_vs_inter": freight.FREIGHT_INTRA_VS_INTER_SQL,
    "freight_volume_correlation": freight.FREIGHT_VOLUME_CORRELATION_SQL,
    "freight_by_weight": freight.FREIGHT_BY_WEIGHT_SQL,
    "payment_reconciliation": discounts.PAYMENT_RECONCILIATION_SQL,
    "price_vs_freight": discounts.PRICE_VS_FREIGHT_SQL,
    "top_markdown_sellers": discounts.TOP_MARKDOWN_SELLERS_SQL,
    "top_voucher_sellers": discounts.TOP_VOUCHER_SELLERS_SQL,
    "markdown_effectiveness": discounts.MARKDOWN_EFFECTIVENESS_SQL,
    "voucher_effectiveness": discounts.VOUCHER_EFFECTIVENESS_SQL,
    "effective_discount_sellers": discounts.EFFECTIVE_DISCOUNT_SELLERS_SQL,
    "payment_mix_top_cities": payments.PAYMENT_MIX_TOP_CITIES_SQL,
}

ANALYSIS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, COUNT(*) AS rows FROM ({sql})" for name, sql in ANALYSIS_SQL.items()
)
