"""Late-delivery scores rest on what is known at purchase; bad rows are set aside with all their reasons."""

import pytest
from pyspark.sql import functions as F

from feira import MARKETPLACE_TABLES, load_tables
from feira.operators.checks import check_columns, check_keys, violations
from feira.operators.late_delivery import late_delivery_model
from feira.plans import quarantine
from feira.session import new_output_dir
from tables import bundle

from conftest import data_dir


def chance_late_ranks_first(rows):
    """Chance that a late order's value is above a punctual one's, ties counting half; rows are (value, late)."""
    values = sorted(v for v, _ in rows)
    first = {v: i for i, v in reversed(list(enumerate(values)))}
    last = {v: i for i, v in enumerate(values)}
    late = [(first[v] + last[v]) / 2 + 1 for v, is_late in rows if is_late]
    return (sum(late) - len(late) * (len(late) + 1) / 2) / (len(late) * (len(rows) - len(late)))


def test_scores_rank_late_orders_and_ignore_what_happens_later(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    scores = {r.order_id: r for r in late_delivery_model(t).collect()}
    known = [r for r in scores.values() if r.was_late is not None]
    seconds = F.unix_timestamp("order_estimated_delivery_date") - F.unix_timestamp("order_purchase_timestamp")
    promised = {r[0]: r[1] for r in t["order_headers"].select("order_id", seconds).collect()}
    by_promise = chance_late_ranks_first([(-promised[r.order_id], r.was_late) for r in known])
    assert chance_late_ranks_first([(r.late_probability, r.was_late) for r in known]) > by_promise - 0.03
    assert abs(sum(r.late_probability - r.was_late for r in known)) / len(known) < 0.05

    new = F.col("order_purchase_timestamp") >= "2018-06-01"
    later = {"order_status": "canceled", "order_approved_at": None, "order_delivered_customer_date": None}
    changed = t["order_headers"].withColumns({c: F.when(~new, F.col(c)).otherwise(F.lit(v)) for c, v in later.items()})
    again = late_delivery_model(t.replace(order_headers=changed)).collect()
    assert {r.order_id: r.late_probability for r in again} == pytest.approx({k: r.late_probability for k, r in scores.items()})


def test_scores_without_past_deliveries(spark):
    orders = [("o1", "c1", "created", "2018-07-01 10:00:00", None, None, None, None)]
    assert [tuple(r) for r in late_delivery_model(bundle(spark, order_headers=orders)).collect()] == [("o1", 0.5, None)]


def test_bad_rows_are_set_aside_with_all_their_reasons(spark):
    products = [(p, c, *[1.0] * 7) for p, c in [("p1", "toys"), ("p2", "unknown"), ("p3", None), ("p4", "toys"), ("p4", "toys")]]
    lines = [("o1", 1, p, "s1", None, 1.0, 1.0) for p in ("p1", "p2", "p3", "p4")] + [("o9", 99_999, "p1", "s1", "soon", 1.0, 1.0)]
    t = bundle(
        spark,
        customers=[("c1", "u1", 1, "x", "SP")],
        sellers=[("s1", 1, "x", "SP")],
        product_category_name_translation=[("toys", "toys")],
        products=products,
        order_headers=[("o1", "c1", "created", *[None] * 5)],
        order_items=lines,
    )
    counts = quarantine.quarantine_load(spark, t, new_output_dir(spark, "judged"), "small").collect()
    assert {r.table_name: tuple(r)[1:] for r in counts if r.rows_quarantined} == {"products": (5, 2, 3), "order_items": (5, 2, 3)}
    aside = spark.table("small_quarantine.order_items").collect()
    assert {(r.order_id, r.product_id, r.shipping_limit_date): sorted(r.reasons) for r in aside} == {
        ("o1", "p2", None): ["product_id: foreign_key"],
        ("o1", "p4", None): ["product_id: foreign_key"],
        ("o9", "p1", "soon"): ["order_id: foreign_key", "order_item_id: convert", "shipping_limit_date: convert"],
    }
    loaded = {name: spark.table(f"small.{name}") for name in MARKETPLACE_TABLES}
    assert violations(check_keys(loaded), check_columns(loaded)) == []
