"""Laws the analyses must satisfy, checked on the odd tables and on generated strings."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feira import load_tables
from feira.functions import title_case
from feira.operators import categories, discounts, explore, payments
from feira.sources.marketplace import Tables

from conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, data_dir("odd"))


def test_voucher_shares_add_up_to_each_order_discount(spark, odd):
    source = data_dir("odd")
    shares = {
        r.order_id: r.total
        for r in discounts.voucher_allocation(odd).groupBy("order_id").agg(F.sum("seller_discount_value").alias("total")).collect()
    }
    expected = dict(
        duckdb.sql(
            f"""
            WITH e AS (SELECT order_id, SUM(ROUND(price * 100) + ROUND(freight_value * 100)) AS c
                       FROM '{source}/order_items.parquet' GROUP BY 1),
                 p AS (SELECT order_id, SUM(ROUND(payment_value * 100)) AS c FROM '{source}/order_payments.parquet'
                       WHERE lower(payment_type) <> 'voucher' GROUP BY 1),
                 o AS (SELECT order_id FROM '{source}/order_headers.parquet' WHERE lower(order_status) = 'delivered')
            SELECT e.order_id, (e.c - p.c) / 100 FROM e JOIN p USING (order_id) JOIN o USING (order_id)
            WHERE e.c - p.c > 0
            """
        ).fetchall()
    )
    assert set(shares) == set(expected)
    for order_id, total in shares.items():
        assert total == pytest.approx(expected[order_id], abs=1e-6)


def test_payment_matrix_rows_sum_to_one_hundred(odd):
    for row in payments.payment_mix_matrix(odd).collect():
        assert sum(row[c] for c in payments.PAYMENT_TYPES) == pytest.approx(100.0)


def test_histogram_counts_every_paying_order_once(odd):
    total = sum(r.orders_cnt for r in explore.payments_per_order_histogram(odd).collect())
    assert total == odd["order_payments"].select("order_id").distinct().count()


def test_repartitioned_input_gives_the_same_answer(spark, odd):
    shuffled = Tables(spark, None, {name: odd[name].repartition(7) for name in odd})
    for query in (categories.category_mix, discounts.item_markdowns, discounts.top_voucher_sellers):
        before = sorted(map(tuple, query(odd).collect()), key=str)
        after = sorted(map(tuple, query(shuffled).collect()), key=str)
        assert before == after


def _title_rule(text: str) -> str:
    """The title-case rule stated directly: upper after a non-letter (or at the start), lower otherwise."""
    out, previous_letter = [], False
    for ch in text:
        out.append(ch.lower() if previous_letter else ch.upper())
        previous_letter = ch.isalpha()
    return "".join(out)


ALPHABET = "abcxyzABCXYZãáâçéêíóõôúüÃÉÇ0123456789 -'+/().,"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_title_case_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == [_title_rule(t) for t in texts]


# Letters outside the basic plane (stored as two UTF-16 units) and several kinds of white space.
WIDE_ALPHABET = "abXYãÇ4 -'" + "\U0001D518\U0001D4B6" + " \xa0\t\n"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=WIDE_ALPHABET, max_size=16), min_size=1, max_size=40))
def test_title_case_rule_holds_beyond_the_basic_plane(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == [_title_rule(t) for t in texts]
