"""Approximate aggregates: distinct counts and quantiles by sketch.

All are mergeable sketches, so each task builds partial sketches of bounded
size and only sketches cross the shuffle; a product or month holding a large
share of rows costs no more network than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.calendar import month_start

# Accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10000
# A product's sketch has up to 2 ** 14 registers, a standard error of about 1%.
REACH_LOG_SIZE = 14
# A month has tens of thousands of buyers; four standard errors stay within 2%.
BUYERS_RSD = 0.004


def approx_product_reach(raw_order_items: DataFrame, log_size: int = REACH_LOG_SIZE) -> DataFrame:
    """Per product: exact line count and approximate distinct orders.

    The sketches start small and grow with their product, so very many
    products with few orders each cost no more than their ids.
    """
    return (
        raw_order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_size)).cast("double").alias("approx_orders"),
        )
    )


def approx_monthly_buyers(raw_orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Per order month: exact order count and approximate distinct customers."""
    return (
        raw_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"),
        )
    )


def approx_order_value_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per shipping method: completed orders and approximate p50, p90, p99 of net total.

    Each returned value is one of the group's net totals whose rank is
    within n / accuracy of the exact rank.
    """
    quantiles = F.percentile_approx("net_total", [0.5, 0.9, 0.99], accuracy)
    stats = (
        enriched.where(F.col("is_completed"))
        .groupBy("shipping_method")
        .agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("q"))
    )
    money = "decimal(20,2)"
    return stats.select(
        "shipping_method",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("q")[0].cast(money).alias("p50"),
        F.col("q")[1].cast(money).alias("p90"),
        F.col("q")[2].cast(money).alias("p99"),
    )
