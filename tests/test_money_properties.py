"""Money expressions agree with exact decimal arithmetic on generated rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopmart.functions import money

CENT = Decimal("0.01")

prices = st.integers(min_value=0, max_value=99_999_99).map(lambda c: Decimal(c).scaleb(-2))
percents = st.one_of(st.none(), st.integers(min_value=0, max_value=100_00).map(lambda c: Decimal(c).scaleb(-2)))
quantities = st.integers(min_value=-5, max_value=999)
rows = st.lists(st.tuples(quantities, prices, percents), min_size=1, max_size=300)


def _round(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(rows)
def test_line_amounts_are_exact(spark, batch):
    df = spark.createDataFrame(batch, "q long, p decimal(10,2), pct decimal(5,2)")
    got = df.select(
        money.gross_amount(F.col("q"), F.col("p")),
        money.net_amount(F.col("q"), F.col("p"), F.col("pct")),
        money.discount_amount(F.col("q"), F.col("p"), F.col("pct")),
    ).collect()
    for (q, p, pct), (g, n, d) in zip(batch, got):
        assert g == _round(q * p)
        if pct is None:
            assert n is None and d is None
        else:
            assert n == _round(q * p * (100 - pct) / 100)
            assert d == _round(q * p * pct / 100)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(prices, prices), min_size=1, max_size=300))
def test_margin_percent_is_exact(spark, batch):
    df = spark.createDataFrame(batch, "p decimal(10,2), c decimal(10,2)")
    got = [r[0] for r in df.select(money.margin_percent(F.col("p"), F.col("c"))).collect()]
    for (p, c), m in zip(batch, got):
        if p == 0:
            assert m is None
        else:
            assert m == float(_round((p - c) / p * 100))
