"""Hand-computed cases for the analyses; every row below is made up for the test."""

from decimal import Decimal

import pytest

from feira.operators import categories, discounts, explore, payments
from tables import bundle

TS = "2018-01-01 10:00:00"


def order(oid, cid, status="delivered", delivered=TS, purchase=TS):
    return (oid, cid, status, purchase, TS, TS, delivered, TS)


def item(oid, n, pid, sid, price, freight_value=10.0):
    return (oid, n, pid, sid, TS, price, freight_value)


def payment(oid, seq, ptype, value, inst=1):
    return (oid, seq, ptype, inst, value)


def customer(cid, city="x", state="SP", zip_code=1000):
    return (cid, "u" + cid, zip_code, city, state)


def product(pid, cat="cat", weight=100.0):
    return (pid, cat, 10.0, 10.0, 1.0, weight, 10.0, 10.0, 10.0)


def review(rid, oid, score):
    return (rid, oid, score, None, None, TS, TS)


def test_quartiles_interpolate(spark):
    t = bundle(spark, order_items=[item("o", i, "p", "s", float(i)) for i in (1, 2, 3, 4)])
    r = explore.price_freight_quartiles(t).first()
    assert (r.q1_price, r.median_price, r.q3_price) == (1.75, 2.5, 3.25)


def test_many_payment_orders_threshold(spark):
    pays = [payment("a", i, "voucher", 1.0) for i in range(1, 11)]
    pays += [payment("b", i, "voucher" if i != 3 else None, 1.0) for i in range(11, 0, -1)]
    t = bundle(spark, order_payments=pays, order_headers=[order("a", "c"), order("b", "c")])
    rows = explore.many_payment_orders(t).collect()
    assert [r.order_id for r in rows] == ["b"]
    assert rows[0].payments_cnt == 11 and rows[0].types[2] is None and len(rows[0].types) == 11


def test_category_mix_shares(spark):
    customers = [customer("top", "Sao Paulo"), customer("far", "elsewhere")]
    orders = [order(f"o{i}", "top" if i < 4 else "far") for i in range(8)]
    items = [item("o0", 1, "px", "s", 1.0), item("o1", 1, "px", "s", 1.0), item("o2", 1, "px", "s", 1.0)]
    items += [item("o4", 1, "px", "s", 1.0), item("o3", 1, "py", "s", 1.0)]
    items += [item(f"o{i}", 1, "py", "s", 1.0) for i in (5, 6, 7)]
    t = bundle(
        spark,
        customers=customers,
        order_headers=orders,
        order_items=items,
        products=[product("px", "x_cat"), product("py", "y_cat")],
        product_category_name_translation=[("x_cat", "x_one"), ("y_cat", "y_one")],
    )
    rows = {r.category: r for r in categories.category_mix(t, min_items=1).collect()}
    x, y = rows["x one"], rows["y one"]
    assert (x.pct_top5, x.pct_other, x.abs_pct_diff, x.signed_pct_diff, x.ratio_pct, x.log_ratio) == (
        75.0, 25.0, 50.0, 50.0, 3.0, 1.099)
    assert (y.pct_top5, y.pct_other, y.abs_pct_diff, y.signed_pct_diff, y.ratio_pct, y.log_ratio) == (
        25.0, 75.0, 50.0, -50.0, 0.333, -1.099)


def test_category_mix_threshold_and_null_city(spark):
    customers = [customer("c"), customer("n", None)]
    orders = [order("o", "c"), order("on", "n")]
    items = [item("o", i, "small", "s", 1.0) for i in range(499)]
    items += [item("o", 1000 + i, "big", "s", 1.0) for i in range(499)] + [item("on", 1, "big", "s", 1.0)]
    t = bundle(
        spark,
        customers=customers,
        order_headers=orders,
        order_items=items,
        products=[product("small", "s_cat"), product("big", "b_cat")],
        product_category_name_translation=[("s_cat", "small_one"), ("b_cat", "big_one")],
    )
    rows = {r.category: r for r in categories.category_mix(t).collect()}
    assert set(rows) == {"others", "big one"}
    assert (rows["big one"].total_delivered, rows["big one"].other_delivered) == (500, 499)


def test_reconciliation_fanout_and_true_sums(spark):
    t = bundle(
        spark,
        order_items=[item("o", 1, "p", "s", 100.0, 10.0)],
        order_payments=[payment("o", 1, "credit_card", 60.0), payment("o", 2, "credit_card", 50.0)],
    )
    fan = discounts.payment_reconciliation(t).first()
    assert fan.paid_less_than_price == 1 and fan.paid_eq_price_plus_freight == 0
    true = discounts.payment_reconciliation_true_sums(t).first()
    assert true.paid_eq_price_plus_freight == 1 and true.paid_between_price_and_price_plus_freight == 1
    assert true.paid_less_than_price == 0


def test_markdown_against_highest_price(spark):
    t = bundle(
        spark,
        order_items=[item("a", 1, "p", "s", 100.0), item("b", 1, "p", "s", 100.0), item("c", 1, "p", "s", 80.0),
                     item("d", 1, "q", "s", None)],
    )
    rows = discounts.item_markdowns(t).collect()
    assert len(rows) == 1
    assert (rows[0].discount_value, rows[0].discount_rate) == (Decimal("20.00"), Decimal("0.2000"))


def test_voucher_allocation_shares(spark):
    items = [item("o", 1, "p", "s1", 50.0, 10.0), item("o", 2, "p", "s2", 30.0, 10.0)]
    items += [item("v", 1, "p", "s1", 50.0, 10.0), item("v", 2, "p", "s2", 30.0, 10.0)]
    pays = [payment("o", 1, "credit_card", 75.0), payment("o", 2, "voucher", 25.0), payment("v", 1, "voucher", 100.0)]
    t = bundle(spark, order_items=items, order_payments=pays, order_headers=[order("o", "c"), order("v", "c")])
    got = {(r.seller_id, r.order_id): r.seller_discount_value for r in discounts.voucher_allocation(t).collect()}
    assert got == pytest.approx({("s1", "o"): 15.0, ("s2", "o"): 10.0})


def test_voucher_rates_mean_of_ratios_against_ratio_of_sums(spark):
    items = [item("a", 1, "p", "s", 90.0, 10.0), item("b", 1, "p", "s", 190.0, 10.0)]
    pays = [payment("a", 1, "credit_card", 90.0), payment("b", 1, "credit_card", 100.0)]
    t = bundle(
        spark,
        order_items=items,
        order_payments=pays,
        order_headers=[order("a", "c"), order("b", "c")],
        order_reviews=[review("r1", "a", 4), review("r2", "b", 2)],
    )
    assert discounts.top_voucher_sellers(t).first().avg_discount_rate == Decimal("0.3000")
    eff = discounts.voucher_effectiveness(t).first()
    assert eff.avg_discount_rate == Decimal("0.3667") == eff.revenue_loss_rate
    assert eff.avg_review_score == 3.0


def test_review_grains_of_markdown_scores(spark):
    items = [item("a", 1, "p", "s", 80.0), item("a", 2, "p", "s", 80.0), item("b", 1, "p", "s", 100.0)]
    t = bundle(
        spark,
        order_items=items,
        order_headers=[order("a", "c"), order("b", "c")],
        order_reviews=[review("r1", "a", 5), review("r2", "b", 2)],
    )
    assert discounts.markdown_effectiveness(t).first().avg_review_score == 4.0
    relaxed = discounts.effective_discount_sellers(t, min_sales=1, rate=(0.0, 1.0), max_loss=1.0, min_score=0.0)
    assert relaxed.first().avg_review_score == Decimal("5.00")


def test_payment_mix_counts_orders_per_type(spark):
    t = bundle(
        spark,
        customers=[customer("c", "solo")],
        order_headers=[order("o", "c")],
        order_payments=[payment("o", 1, "credit_card", 10.0), payment("o", 2, "voucher", 5.0)],
    )
    mix = {r.payment_type: r.pct_of_city_orders for r in payments.payment_mix_top_cities(t).collect()}
    assert mix == {"credit_card": Decimal("100.00"), "voucher": Decimal("100.00")}
    row = payments.payment_mix_matrix(t).first()
    assert (row.credit_card, row.voucher, row.boleto) == (50.0, 50.0, 0.0)


def test_hotspot_with_null_total_has_no_intensity(spark):
    from feira.operators import geo

    t = bundle(
        spark,
        customers=[customer("c", zip_code=1000)],
        order_headers=[order("o", "c")],
        geolocation=[(1000, -23.5, -46.6, "x", "SP"), (1000, -23.6, -46.7, "x", "SP")],
        order_payments=[payment("o", 1, "boleto", None)],
    )
    rows = geo.payment_hotspots(t).collect()
    assert len(rows) == 2 and all(r.intensity is None and r.above_cap is False for r in rows)


def test_seller_review_trend_months_and_sellers(spark):
    from feira.operators import service

    def rev(rid, oid, score, created):
        return (rid, oid, score, None, None, created, created)

    t = bundle(
        spark,
        order_items=[
            item("o1", 1, "p", "s1", 10.0),
            item("o1", 2, "p", "s1", 10.0),
            item("o2", 1, "p", "s1", 10.0),
            item("o2", 2, "p", "s2", 10.0),
            item("o3", 1, "p", "s1", 10.0),
        ],
        order_reviews=[
            rev("r1", "o1", 5, "2018-01-10 00:00:00"),
            rev("r2", "o1", 4, "2018-01-20 00:00:00"),
            rev("r3", "o2", 2, "2018-02-01 00:00:00"),
            rev("r4", "o3", 3, "2018-04-01 00:00:00"),
            rev("r5", "o3", None, "2018-04-02 00:00:00"),
        ],
    )
    got = {(r.seller_id, r.month): r for r in service.seller_review_trend(t).collect()}
    assert set(got) == {("s1", "2018-01"), ("s1", "2018-02"), ("s1", "2018-04"), ("s2", "2018-02")}
    jan, feb, apr = got[("s1", "2018-01")], got[("s1", "2018-02")], got[("s1", "2018-04")]
    assert (jan.review_count, jan.mean_score, jan.count_change, jan.score_change) == (2, Decimal("4.5000"), None, None)
    assert (feb.review_count, feb.mean_score, feb.count_change, feb.score_change) == (1, Decimal("2.0000"), -1, Decimal("-2.5000"))
    assert (apr.review_count, apr.count_change, apr.score_change) == (1, None, None)
    assert got[("s2", "2018-02")].review_count == 1


def test_category_review_scores_count_each_review_once_per_category(spark):
    from feira.operators import service

    t = bundle(
        spark,
        order_items=[item("o1", 1, "p1", "s", 10.0), item("o1", 2, "p1", "s", 10.0), item("o1", 3, "p2", "s", 10.0)],
        products=[product("p1", "cama"), product("p2", "mesa")],
        product_category_name_translation=[("cama", "bed"), ("mesa", "table")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", None), review("r3", "o1", 2)],
    )
    got = {r.category_english: (r.reviews, r.scored_reviews, r.avg_score) for r in service.category_review_scores(t).collect()}
    assert got == {"bed": (3, 2, Decimal("3.50")), "table": (3, 2, Decimal("3.50"))}


def test_seller_shipping_compliance_late_lines(spark):
    from feira.operators import service

    def line(oid, n, seller, limit):
        return (oid, n, "p", seller, limit, 10.0, 1.0)

    t = bundle(
        spark,
        order_headers=[
            ("o1", "c", "delivered", TS, TS, "2018-01-02 12:00:00", TS, TS),
            ("o2", "c", "shipped", TS, TS, None, None, TS),
        ],
        order_items=[
            line("o1", 1, "s1", "2018-01-02 00:00:00"),
            line("o1", 2, "s1", "2018-01-03 00:00:00"),
            line("o1", 3, "s2", None),
            line("o2", 1, "s2", "2018-01-01 00:00:00"),
        ],
    )
    got = {r.seller_id: r for r in service.seller_shipping_compliance(t).collect()}
    assert set(got) == {"s1"}
    s1 = got["s1"]
    assert (s1.shipped_lines, s1.late_lines, s1.late_pct, s1.avg_late_hours) == (2, 1, Decimal("50.00"), Decimal("12.00"))
