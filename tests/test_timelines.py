"""Timelines of made-up orders with ties, gaps and busy days."""

from datetime import datetime
from decimal import Decimal

from feira.operators.timelines import delivery_survival, peak_open_orders, previous_prices
from tables import bundle


def order(n, placed, delivered=None, status="delivered", customer="c"):
    return (f"o{n}", customer, status, placed, None, None, delivered, None)


def line(n, product="p", seller="s", price=1.0, item=1):
    return (f"o{n}", item, product, seller, None, price, 0.0)


def test_peak_open_orders(spark):
    orders = [
        order(1, "2018-01-01 10:00:00", "2018-01-05 10:00:00"),
        order(2, "2018-01-03 10:00:00", "2018-01-09 00:00:00"),
        order(3, "2018-01-05 10:00:00", "2018-01-06 10:00:00"),  # placed as the first one arrives
        order(4, "2018-02-01 00:00:00", None, "Shipped"),
        order(5, "2018-02-02 00:00:00", None, "CANCELED"),
        order(6, "2018-02-03 00:00:00", "2018-02-03 00:00:00"),
        order(7, None, "2018-02-03 00:00:00"),
        order(8, "2018-03-01 00:00:00", None, None),
    ]
    lines = [line(n, item=i) for n in range(1, 9) for i in (1, 2)] + [line(3, seller="r"), line(6, seller="q")]
    found = {tuple(r) for r in peak_open_orders(bundle(spark, order_headers=orders, order_items=lines)).collect()}
    assert found == {("s", 2, datetime(2018, 1, 3, 10)), ("r", 1, datetime(2018, 1, 5, 10))}


def test_previous_prices(spark):
    times = ["2018-01-01 10:00:00", "2018-01-01 12:00:00", "2018-01-01 12:00:00", "2018-01-01 13:00:00", "2018-03-01 00:00:00", None]
    orders = [order(n, time) for n, time in enumerate(times)]
    prices = [5.0, 7.1, 9.9, None, 2.0, 3.0]
    lines = [line(n, price=price) for n, price in enumerate(prices)] + [line(4, "other"), line(99)]
    found = {(r.order_id, r.product_id): (r.previous_price, r.price_change) for r in previous_prices(bundle(spark, order_headers=orders, order_items=lines)).collect()}
    d = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert found["o0", "p"] == found["o5", "p"] == found["o99", "p"] == found["o4", "other"] == (None, None)
    assert found["o1", "p"] == (d("5"), d("2.1")) and found["o2", "p"] == (d("5"), d("4.9"))
    assert found["o3", "p"] == (d("9.9"), None) and found["o4", "p"] == (d("9.9"), d("-7.9"))


def test_delivery_survival(spark):
    orders = [order(n, "2018-01-01 00:00:00", delivered) for n, delivered in enumerate(["2018-01-03 00:00:00", "2018-01-03 23:59:59", "2018-01-05 00:00:00", None, "2017-12-31 00:00:00"])]
    found = [tuple(r) for r in delivery_survival(bundle(spark, order_headers=orders)).orderBy("day").collect()]
    assert found == [(None, 2, 4, 2, 0.5), (None, 4, 2, 1, 0.25)]
    assert delivery_survival(bundle(spark)).count() == 0
