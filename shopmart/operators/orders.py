"""Order-grain models: line totals per order, the enriched order and the order fact.

Lines are aggregated to one row per order before the join, which keeps the
order grain and lets the partial (map-side) aggregate shrink the lines before
they cross the network.  The join then reuses the aggregate's hash
partitioning on ``order_id``, so only the order headers are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.labels import order_value_tier
from shopmart.functions.money import exact_sum
from shopmart.operators.joins import skew_split_join
from shopmart.operators.staging import (
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
)

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "shipping_method", "is_completed"]
MEASURES = ["total_line_items", "total_units", "gross_total", "total_discount", "net_total"]


def order_totals(stg_order_items: DataFrame) -> DataFrame:
    """Per order: line count, units and sums of the already rounded amounts."""
    return stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity").alias("total_units"),
        exact_sum(F.col("gross_amount")).alias("gross_total"),
        exact_sum(F.col("discount_amount")).alias("total_discount"),
        exact_sum(F.col("net_amount")).alias("net_total"),
    )


def int_orders_enriched(stg_orders: DataFrame, stg_order_items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order with its line totals (0 when it has none) and a value tier.

    Lines whose order does not exist are dropped by the left join.  ``keep``
    names extra order columns carried through unchanged at the end.
    """
    totals = order_totals(stg_order_items)
    joined = stg_orders.join(totals, "order_id", "left")
    c = F.col
    zero = F.lit(0)
    return joined.select(
        *[c(name) for name in ORDER_COLUMNS],
        F.coalesce(c("total_line_items"), zero).cast("bigint").alias("total_line_items"),
        F.coalesce(c("total_units"), zero).cast("bigint").alias("total_units"),
        F.coalesce(c("gross_total"), zero).cast("decimal(20,2)").alias("gross_total"),
        F.coalesce(c("total_discount"), zero).cast("decimal(20,2)").alias("total_discount"),
        F.coalesce(c("net_total"), zero).cast("decimal(20,2)").alias("net_total"),
        order_value_tier(c("net_total")).alias("order_value_tier"),
        *[c(name) for name in keep],
    )


def fct_orders(enriched: DataFrame, dim_customers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Enriched orders with the customer's current segment and country.

    The customer side is one row per customer, so the left join keeps the
    order grain.  A customer holding a large share of orders is split across
    tasks by :func:`~shopmart.operators.joins.skew_split_join`.
    """
    customers = dim_customers.select(
        "customer_id", "customer_segment", F.col("country").alias("customer_country")
    )
    c = F.col
    return skew_split_join(enriched, customers, "customer_id", "left").select(
        *[c(name) for name in ORDER_COLUMNS],
        c("order_value_tier"),
        *[c(name) for name in MEASURES],
        c("customer_segment"),
        c("customer_country"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


INT_ORDERS_ENRICHED_SQL = f"""
with stg_orders as ({STG_ORDERS_SQL}),
stg_order_items as ({STG_ORDER_ITEMS_SQL}),
totals as (
  select order_id, count(*) as n, sum(quantity) as units, sum(gross_amount) as gross,
         sum(discount_amount) as disc, sum(net_amount) as net
  from stg_order_items group by order_id
)
select o.order_id, o.customer_id, o.order_date, o.order_status, o.shipping_method, o.is_completed,
       cast(coalesce(t.n, 0) as bigint) as total_line_items,
       cast(coalesce(t.units, 0) as bigint) as total_units,
       cast(coalesce(t.gross, 0) as decimal(20,2)) as gross_total,
       cast(coalesce(t.disc, 0) as decimal(20,2)) as total_discount,
       cast(coalesce(t.net, 0) as decimal(20,2)) as net_total,
       case when t.net >= 100 then 'high' when t.net >= 50 then 'medium' else 'low' end
         as order_value_tier
from stg_orders o left join totals t on o.order_id = t.order_id
"""
