"""Cleaning rules and constraint checks; every row below is made up for the test."""

import pytest
from pyspark.sql import functions as F

from feira import load_tables
from feira.functions import fold_accents, is_invalid_city, title_case
from feira.operators import checks, cleaning
from tables import bundle

from conftest import data_dir

TS = "2018-01-01 10:00:00"


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_capitalises_after_every_non_letter(spark):
    got = _values(spark, ["d'oeste", "mogi-guacu", "4o", "SAO PAULO", "são joão", "", None], title_case)
    assert got == ["D'Oeste", "Mogi-Guacu", "4O", "Sao Paulo", "São João", "", None]


def test_accent_folding_is_lower_case_only(spark):
    got = _values(spark, ["são joão", "ÃO", "piñera", "açaí"], fold_accents)
    assert got == ["sao joao", "ÃO", "piñera", "acai"]


def test_invalid_city_characters(spark):
    got = _values(spark, ["a-b", "d'x", "a+b", "a/b", "a (b)", "são", "a b", None], is_invalid_city)
    assert got == [False, False, False, True, True, True, False, None]


def test_geolocation_drops_repeats_then_takes_modal_city(spark):
    geo = [
        (1000, -23.5, -46.6, "são paulo", "SP"),
        (1000, -23.5, -46.6, "sao paulo", "SP"),
        (1000, -23.5, -46.6, "sao paulo", "SP"),
        (2000, -10.0, -40.0, "b", "BA"),
        (2000, -10.1, -40.1, "a", "BA"),
        (3000, -11.0, -41.0, None, "BA"),
    ]
    rows = cleaning.clean_geolocation(bundle(spark, geolocation=geo)["geolocation"]).collect()
    by_zip = {}
    for r in rows:
        by_zip.setdefault(r.geolocation_zip_code_prefix, []).append(r.geolocation_city)
    assert by_zip[1000] == ["Sao Paulo", "Sao Paulo"]
    assert by_zip[2000] == ["A", "A"]
    assert by_zip[3000] == [None]


def test_customer_city_falls_back_to_own_title_cased(spark):
    t = bundle(
        spark,
        geolocation=[(1000, -23.5, -46.6, "sao paulo", "SP")],
        customers=[("c1", "u1", 1000, "whatever", "SP"), ("c2", "u2", 9999, "são joão d'oeste", "PR"),
                   ("c3", "u3", None, None, "PR")],
    )
    geo = cleaning.clean_geolocation(t["geolocation"])
    got = {r.customer_id: r.customer_city for r in cleaning.clean_customers(t["customers"], geo).collect()}
    assert got == {"c1": "Sao Paulo", "c2": "São João D'Oeste", "c3": None}
    flagged = cleaning.invalid_city_names({"customers": cleaning.clean_customers(t["customers"], geo),
                                           "sellers": t["sellers"], "geolocation": geo}).collect()
    assert [r.city for r in flagged] == ["São João D'Oeste"]


def test_seller_odd_names_are_title_cased(spark):
    t = bundle(spark, sellers=[("s1", 5555, "sao paulo / sp", "SP")])
    got = cleaning.clean_sellers(t["sellers"], cleaning.clean_geolocation(t["geolocation"])).first()
    assert got.seller_city == "Sao Paulo / Sp"


def test_payment_cleaning(spark):
    pays = [("o", 1, "credit_card", 0, 5.0), ("o", 2, "not_defined", 1, 0.0), ("o", 3, "voucher", 1, 0.0),
            ("o", 4, "debit_card", None, 5.0), ("o", 5, None, 2, 1.0)]
    rows = cleaning.clean_payments(bundle(spark, order_payments=pays)["order_payments"]).collect()
    assert sorted((r.payment_sequential, r.payment_type) for r in rows) == [
        (3, "Voucher"), (4, "Debit Card"), (5, None)]


def test_unparsable_timestamp_fails(spark):
    orders = [("o", "c", "delivered", "2018-01-01 10:00", TS, TS, TS, TS)]
    with pytest.raises(Exception, match="unparsable timestamp|CANNOT_PARSE_TIMESTAMP"):
        cleaning.clean_orders(bundle(spark, order_headers=orders)["order_headers"]).collect()


def test_order_fields_parse_and_keep_nulls(spark):
    orders = [("o", "c", "delivered", TS, None, TS, None, TS)]
    r = cleaning.clean_orders(bundle(spark, order_headers=orders)["order_headers"]).first()
    assert r.order_status == "Delivered" and r.order_approved_at is None
    assert str(r.order_purchase_timestamp) == "2018-01-01 10:00:00"


def test_products_drop_incomplete_and_fail_on_fractions(spark):
    good = ("p1", "cat", 10.0, 100.0, 1.0, 300.0, 10.0, 5.0, 5.0)
    zero = ("p2", "cat", 10.0, 100.0, 1.0, 0.0, 10.0, 5.0, 5.0)
    null = ("p3", None, None, None, None, 300.0, 10.0, 5.0, 5.0)
    rows = cleaning.clean_products(bundle(spark, products=[good, zero, null])["products"]).collect()
    assert [r.product_id for r in rows] == ["p1"] and rows[0].product_weight_g == 300
    frac = ("p4", "cat", 10.5, 100.0, 1.0, 300.0, 10.0, 5.0, 5.0)
    with pytest.raises(Exception, match="not a whole"):
        cleaning.clean_products(bundle(spark, products=[frac])["products"]).collect()


def test_cascade_keeps_partial_orders_whole(spark):
    good = ("p1", "cat", 10.0, 100.0, 1.0, 300.0, 10.0, 5.0, 5.0)
    zero = ("p2", "cat", 10.0, 100.0, 1.0, 0.0, 10.0, 5.0, 5.0)
    items = [("A", 1, "p1", "s", TS, 1.0, 1.0), ("A", 2, "p2", "s", TS, 1.0, 1.0), ("B", 1, "p2", "s", TS, 1.0, 1.0)]
    orders = [(o, "c", "delivered", TS, TS, TS, TS, TS) for o in "ABC"]
    pays = [(o, 1, "boleto", 1, 2.0) for o in "ABC"] + [("A", 2, "voucher", 1, 1.0)]
    t = bundle(spark, products=[good, zero], order_items=items, order_headers=orders, order_payments=pays)
    pruned = cleaning.cascade_prune(t)
    assert [r.order_id for r in pruned["order_headers"].collect()] == ["A"]
    assert pruned["order_items"].count() == 1 and pruned["order_payments"].count() == 2


def test_complete_translations_is_idempotent(spark):
    t = bundle(spark, product_category_name_translation=[("pc_gamer", "gaming_pc"), ("x", "y")])
    once = cleaning.complete_translations(t["product_category_name_translation"])
    twice = cleaning.complete_translations(once)
    keys = [r.product_category_name for r in twice.collect()]
    assert len(keys) == len(set(keys)) == 3


def test_checks_find_one_violation_each(spark):
    t = bundle(
        spark,
        customers=[("c", "u", 1000, "x", "SPX")],
        order_headers=[("o", "c", "delivered", TS, TS, TS, TS, TS), ("o", "c", "delivered", TS, TS, TS, TS, TS),
                       ("o2", None, "delivered", TS, TS, TS, TS, TS)],
        order_items=[("orphan", 1, "p", "s", TS, 1.0, 1.0)],
    )
    keys = {(r.table_name, r.column_name, r.kind): r.violations for r in checks.check_keys(t).collect()}
    assert len(keys) == 12
    assert keys[("order_headers", "order_id", "primary_key")] == 2
    assert keys[("order_items", "order_id", "foreign_key")] == 1
    cols = {(r.table_name, r.column_name, r.check): r.violations for r in checks.check_columns(t).collect()}
    assert cols[("order_headers", "customer_id", "not_null")] == 1
    assert cols[("customers", "customer_state", "max_length")] == 1
    assert sum(v for k, v in cols.items() if k[2] == "convert") == 0


def test_cleaned_tables_pass_every_check(spark):
    cleaned = cleaning.clean_all(load_tables(spark, data_dir("odd")))
    problems = checks.violations(checks.check_keys(cleaned), checks.check_columns(cleaned))
    assert problems == []
    assert cleaning.missing_categories({"products": cleaned["products"].select(
        *[F.col(c).cast("double") if c.startswith("product_") and c not in ("product_id", "product_category_name")
          else F.col(c) for c in cleaned["products"].columns]),
        "product_category_name_translation": cleaned["product_category_name_translation"]}).count() == 0


def test_sql_over_a_bundle(spark):
    from feira.sources.marketplace import run_sql

    t = load_tables(spark, data_dir("sf0.001"))
    got = run_sql(spark, t, "SELECT COUNT(*) AS n FROM order_items", ["order_items"]).first().n
    assert got == t["order_items"].count()
