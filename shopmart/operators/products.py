"""Product dimension: margins, sales over every order status and a label.

Sales are aggregated per product before joining.  The exact distinct order
count is planned by Spark as a two-level aggregate ((product, order) and
then product), so the best seller's lines are spread over many tasks rather
than landing on one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.labels import product_performance
from shopmart.functions.money import exact_sum
from shopmart.operators.staging import STG_ORDER_ITEMS_SQL, STG_PRODUCTS_SQL

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "price",
    "cost",
    "profit_margin",
    "profit_margin_percent",
    "supplier_id",
]


def product_sales(stg_order_items: DataFrame) -> DataFrame:
    """Per product: distinct orders, units and net revenue, whatever the status."""
    return stg_order_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("quantity").alias("total_units_sold"),
        exact_sum(F.col("net_amount")).alias("total_revenue"),
    )


def dim_products(stg_products: DataFrame, stg_order_items: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every product with its sales (0 without lines) and a performance label."""
    sales = product_sales(stg_order_items.where(F.col("product_id").isNotNull()))
    c = F.col
    zero = F.lit(0)
    return stg_products.join(sales, "product_id", "left").select(
        *[c(name) for name in PRODUCT_COLUMNS],
        F.coalesce(c("times_ordered"), zero).cast("bigint").alias("times_ordered"),
        F.coalesce(c("total_units_sold"), zero).cast("bigint").alias("total_units_sold"),
        F.coalesce(c("total_revenue"), zero).cast("decimal(20,2)").alias("total_revenue"),
        product_performance(c("total_revenue")).alias("performance"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def dim_products_sql(run_ts: dt.datetime) -> str:
    """Reference SQL (DuckDB) for :func:`dim_products`."""
    return f"""
with p as ({STG_PRODUCTS_SQL}),
i as ({STG_ORDER_ITEMS_SQL}),
s as (
  select product_id, count(distinct order_id) as n_orders, sum(quantity) as units,
         sum(net_amount) as revenue
  from i where product_id is not null group by product_id
)
select p.product_id, p.product_name, p.category, p.price, p.cost, p.profit_margin,
       p.profit_margin_percent, p.supplier_id,
       cast(coalesce(s.n_orders, 0) as bigint) as times_ordered,
       cast(coalesce(s.units, 0) as bigint) as total_units_sold,
       cast(coalesce(s.revenue, 0) as decimal(20,2)) as total_revenue,
       case when s.revenue >= 200 then 'Top Performer'
            when s.revenue >= 100 then 'Good Performer'
            when s.revenue > 0 then 'Low Performer' else 'No Sales' end as performance,
       timestamp '{run_ts.strftime("%Y-%m-%d %H:%M:%S")}' as updated_at
from p left join s on p.product_id = s.product_id
"""
