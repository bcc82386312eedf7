"""Results stay exact when one key holds a large share of the rows.

Every row below is made up for the test: one product, one order and one
city carry most of the rows, with prices and times spread so that the
trailing-price window crosses many of its 30-day buckets.
"""

import random

import duckdb
import pandas as pd

from feira.operators import discounts, explore
from feira.sources.marketplace import RAW_DDL
from oracle import normalise, _key
from tables import bundle

HOT_PRODUCT = "p-hot"


def _rows(seed=11):
    rng = random.Random(seed)
    orders, items, payments = [], [], []
    for n in range(600):
        oid = f"o{n:04d}"
        day = rng.randrange(0, 400)
        second = rng.randrange(0, 86400)
        ts = pd.Timestamp("2017-01-01") + pd.Timedelta(days=day, seconds=second)
        purchase = None if n % 97 == 0 else ts.strftime("%Y-%m-%d %H:%M:%S")
        orders.append((oid, f"c{n % 7}", "delivered", purchase, None, None, None, None))
        lines = rng.randrange(1, 4)
        for k in range(1, lines + 1):
            product = HOT_PRODUCT if rng.random() < 0.7 else f"p{rng.randrange(20)}"
            price = round(rng.choice([49.9, 59.9, 64.5, 79.0, 99.99]) - rng.choice([0, 0, 5.0, 10.0]), 2)
            items.append((oid, k, product, f"s{rng.randrange(5)}", None, price, 10.0))
        for k in range(1, rng.randrange(1, 3) + 1):
            payments.append((oid, k, "credit_card", 1, 25.0))
    # One order with many lines of the hot product at the same instant.
    for k in range(1, 120):
        items.append(("o0001", 100 + k, HOT_PRODUCT, "s1", None, 30.0 + k % 3, 5.0))
    # Customer c0..c4 live in the hot city; c5 has no city.
    customers = [(f"c{k}", f"u{k % 4}", 1000 + k, "sao paulo" if k < 5 else (None if k == 5 else "recife"), "SP")
                 for k in range(7)]
    return {"order_headers": orders, "order_items": items, "order_payments": payments, "customers": customers}


def _duck(rows):
    con = duckdb.connect()
    for name, data in rows.items():
        columns = [part.strip().split(" ")[0] for part in RAW_DDL[name].split(",")]
        con.register(name, pd.DataFrame(data, columns=columns))
    return con


def _same(df, con, sql):
    got = sorted(normalise([tuple(r) for r in df.collect()]), key=_key)
    expected = sorted(normalise(con.execute(sql).fetchall()), key=_key)
    assert got == expected


def test_trailing_list_price_with_a_hot_product(spark):
    rows = _rows()
    t = bundle(spark, **rows)
    _same(discounts.list_price_trailing(t), _duck(rows), discounts.LIST_PRICE_TRAILING_SQL)


def test_markdowns_and_reconciliation_with_hot_keys(spark):
    rows = _rows(seed=5)
    t = bundle(spark, **rows)
    con = _duck(rows)
    _same(discounts.item_markdowns(t), con, discounts.ITEM_MARKDOWNS_SQL)
    _same(discounts.list_price_mode(t), con, discounts.LIST_PRICE_MODE_SQL)
    _same(discounts.payment_reconciliation(t), con, discounts.PAYMENT_RECONCILIATION_SQL)
    _same(explore.payments_per_order_histogram(t), con, explore.PAYMENTS_PER_ORDER_HISTOGRAM_SQL)


def test_city_and_state_queries_with_a_hot_city(spark):
    from feira.operators import payments

    rows = _rows(seed=3)
    t = bundle(spark, **rows)
    con = _duck(rows)
    _same(payments.payment_mix_top_cities(t), con, payments.PAYMENT_MIX_TOP_CITIES_SQL)
    _same(explore.payments_by_state(t), con, explore.PAYMENTS_BY_STATE_SQL)
    _same(explore.top_cities_by_orders(t), con, explore.TOP_CITIES_BY_ORDERS_SQL)
