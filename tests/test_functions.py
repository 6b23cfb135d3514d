"""Column expressions at their edges: every threshold from both sides, money rounding, NULLs."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmart.functions import labels, money
from shopmart.functions.keys import NULL_KEY_TEXT, surrogate_key

D = Decimal


def _one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_order_value_tier_thresholds(spark):
    rows = [(D("49.99"),), (D("50.00"),), (D("99.99"),), (D("100.00"),), (None,), (D("-5.00"),)]
    got = _one(spark, "net decimal(20,2)", rows, labels.order_value_tier(F.col("net")))
    assert got == ["low", "medium", "medium", "high", "low", "low"]


@pytest.mark.parametrize(
    "value, orders, segment",
    [
        ("200.00", 3, "VIP"),
        ("199.99", 3, "Regular"),
        ("200.00", 2, "Regular"),
        ("100.00", 2, "Regular"),
        ("99.99", 2, "Prospect"),
        ("0.00", 0, "Prospect"),
        ("500.00", 1, "New"),
        ("99.99", 5, "Prospect"),
    ],
)
def test_customer_segment_rules(spark, value, orders, segment):
    got = _one(
        spark, "v decimal(30,2), n long", [(D(value), orders)],
        labels.customer_segment(F.col("v"), F.col("n")),
    )
    assert got == [segment]


def test_activity_status_thresholds(spark):
    days = [-1, 30, 31, 90, 91, 180, 181, None]
    got = _one(spark, "d int", [(d,) for d in days], labels.activity_status(F.col("d")))
    assert got == ["Active", "Active", "At Risk", "At Risk", "Dormant", "Dormant", "Churned", "Never Ordered"]


def test_product_performance_thresholds(spark):
    revenue = ["-1.00", "0.00", "0.01", "99.99", "100.00", "199.99", "200.00", None]
    got = _one(
        spark, "r decimal(20,2)", [(None if r is None else D(r),) for r in revenue],
        labels.product_performance(F.col("r")),
    )
    assert got == [
        "No Sales", "No Sales", "Low Performer", "Low Performer", "Good Performer",
        "Good Performer", "Top Performer", "No Sales",
    ]


def test_line_amounts_round_each_on_its_own(spark):
    schema = "q long, p decimal(10,2), pct decimal(5,2)"
    rows = [
        (1, D("0.10"), D("5.00")),      # net 0.095 -> 0.10, discount 0.005 -> 0.01
        (3, D("24.99"), D("15.00")),    # 74.97 at 15%: net 63.7245 -> 63.72, discount 11.2455 -> 11.25
        (2, D("10.00"), None),          # NULL discount: gross kept, net and discount NULL
        (1, D("19.99"), D("100.00")),   # full discount
        (-1, D("12.50"), D("10.00")),   # negative quantity: negative amounts
        (0, D("9.99"), D("0.00")),
    ]
    df = spark.createDataFrame(rows, schema).select(
        money.gross_amount(F.col("q"), F.col("p")).alias("g"),
        money.net_amount(F.col("q"), F.col("p"), F.col("pct")).alias("n"),
        money.discount_amount(F.col("q"), F.col("p"), F.col("pct")).alias("d"),
    )
    assert [tuple(r) for r in df.collect()] == [
        (D("0.10"), D("0.10"), D("0.01")),
        (D("74.97"), D("63.72"), D("11.25")),
        (D("20.00"), None, None),
        (D("19.99"), D("0.00"), D("19.99")),
        (D("-12.50"), D("-11.25"), D("-1.25")),
        (D("0.00"), D("0.00"), D("0.00")),
    ]


def test_margin_percent_exact_rounding(spark):
    rows = [
        (D("29.99"), D("12.00")),   # 59.986... -> 59.99
        (D("79.99"), D("35.00")),   # 56.244... -> 56.24
        (D("0.00"), D("1.00")),     # zero price -> NULL
        (D("10.00"), D("12.00")),   # cost above price -> -20.00
        (D("8.00"), D("7.99")),     # 0.125 -> 0.13, half away from zero
        (D("8.00"), D("8.01")),     # -0.125 -> -0.13
        (D("5.00"), None),
    ]
    got = _one(spark, "p decimal(10,2), c decimal(10,2)", rows, money.margin_percent(F.col("p"), F.col("c")))
    assert got == [59.99, 56.24, None, -20.0, 0.13, -0.13, None]


def test_cents_to_dollars_halves_away_from_zero(spark):
    rows = [(250,), (-250,), (249,), (12345,), (None,)]
    df = spark.createDataFrame(rows, "c long").select(
        money.cents_to_dollars(F.col("c"), 2).alias("two"), money.cents_to_dollars(F.col("c"), 0).alias("zero")
    )
    assert [tuple(r) for r in df.collect()] == [
        (D("2.50"), D("3")), (D("-2.50"), D("-3")), (D("2.49"), D("2")), (D("123.45"), D("123")), (None, None),
    ]


def test_exact_sum_matches_decimal_sum(spark):
    rows = [(D("0.01"),), (D("99999999.99"),), (D("-12.34"),), (None,)]
    df = spark.createDataFrame(rows, "a decimal(10,2)")
    got = df.agg(money.exact_sum(F.col("a")).alias("s")).collect()[0].s
    assert got == D("99999987.66")
    empty = spark.createDataFrame([(None,)], "a decimal(10,2)").agg(money.exact_sum(F.col("a"))).collect()[0][0]
    assert empty is None


def test_surrogate_key_text_and_nulls(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (12, None)], "a long, b long")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    expected = [
        hashlib.md5(t.encode()).hexdigest()
        for t in ["1-2", f"{NULL_KEY_TEXT}-2", f"12-{NULL_KEY_TEXT}"]
    ]
    assert got == expected
    swapped = [r[0] for r in df.select(surrogate_key("b", "a")).collect()]
    assert swapped[0] != got[0]


def test_marts_use_only_known_labels(spark, data_root):
    from shopmart.operators.quality import LINE_REASONS
    from shopmart.plans import jobs

    data_dir = f"{data_root}/odd"
    dim_c = jobs.dim_customers(spark, data_dir)
    assert {r[0] for r in dim_c.select("customer_segment").distinct().collect()} <= set(labels.CUSTOMER_SEGMENTS)
    assert {r[0] for r in dim_c.select("activity_status").distinct().collect()} <= set(labels.ACTIVITY_STATUSES)
    tiers = jobs.int_orders_enriched(spark, data_dir).select("order_value_tier").distinct().collect()
    assert {r[0] for r in tiers} <= set(labels.ORDER_VALUE_TIERS)
    perf = jobs.dim_products(spark, data_dir).select("performance").distinct().collect()
    assert {r[0] for r in perf} <= set(labels.PRODUCT_PERFORMANCE)
    reasons = {r.reason for r in jobs.order_lines_validate(spark, data_dir).collect()}
    assert reasons <= set(LINE_REASONS) | {"valid"}
