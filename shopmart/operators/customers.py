"""Customer-grain models: order statistics per customer and the customer dimension.

The statistics are one conditional aggregate over the enriched orders; its
partial aggregate runs before the shuffle on ``customer_id``, so a wholesale
customer with a large share of orders reaches the exchange as one partial
row per task, not as its orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.calendar import days_between
from shopmart.functions.labels import activity_status, customer_segment
from shopmart.functions.money import exact_sum
from shopmart.operators.orders import INT_ORDERS_ENRICHED_SQL
from shopmart.operators.staging import STG_CUSTOMERS_SQL

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "country", "customer_created_at"]
STAT_COLUMNS = [
    "total_orders",
    "completed_orders",
    "cancelled_orders",
    "returned_orders",
    "lifetime_value",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
]


def customer_order_stats(enriched: DataFrame) -> DataFrame:
    """Per customer: counts by status, completed value and order dates.

    Average order value is completed value over *all* orders, uncompleted
    ones counting as 0; it is a double worked from the exact decimal sum.
    """
    c = F.col
    completed_net = F.when(c("is_completed"), c("net_total")).otherwise(F.lit(0))
    return (
        enriched.where(c("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(c("is_completed")).alias("completed_orders"),
            F.count_if(c("order_status") == "cancelled").alias("cancelled_orders"),
            F.count_if(c("order_status") == "returned").alias("returned_orders"),
            exact_sum(completed_net, 30).alias("lifetime_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "avg_order_value",
            c("lifetime_value").cast("double") / c("total_orders"),
        )
    )


def int_customer_orders(stg_customers: DataFrame, enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Every customer with order statistics; no orders gives 0s and NULL dates.

    ``as_of`` stands in for today and only sets the recency; it filters no
    order.
    """
    stats = customer_order_stats(enriched)
    joined = stg_customers.join(stats, "customer_id", "left")
    c = F.col
    zero = F.lit(0)
    return joined.select(
        *[c(name) for name in CUSTOMER_COLUMNS],
        F.coalesce(c("total_orders"), zero).cast("bigint").alias("total_orders"),
        F.coalesce(c("completed_orders"), zero).cast("bigint").alias("completed_orders"),
        F.coalesce(c("cancelled_orders"), zero).cast("bigint").alias("cancelled_orders"),
        F.coalesce(c("returned_orders"), zero).cast("bigint").alias("returned_orders"),
        F.coalesce(c("lifetime_value"), zero).cast("decimal(30,2)").alias("lifetime_value"),
        F.coalesce(c("avg_order_value"), F.lit(0.0)).cast("double").alias("avg_order_value"),
        c("first_order_date"),
        c("last_order_date"),
        days_between(as_of, c("last_order_date")).alias("days_since_last_order"),
    )


def dim_customers(customer_orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Customer statistics plus value segment, activity status and audit time."""
    c = F.col
    return customer_orders.select(
        *[c(name) for name in CUSTOMER_COLUMNS],
        *[c(name) for name in STAT_COLUMNS],
        customer_segment(c("lifetime_value"), c("total_orders")).alias("customer_segment"),
        activity_status(c("days_since_last_order")).alias("activity_status"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def int_customer_orders_sql(as_of: dt.date) -> str:
    """Reference SQL (DuckDB) for :func:`int_customer_orders`."""
    return f"""
with stg_customers as ({STG_CUSTOMERS_SQL}),
enriched as ({INT_ORDERS_ENRICHED_SQL}),
stats as (
  select customer_id, count(*) as total_orders,
         count(*) filter (where is_completed) as completed_orders,
         count(*) filter (where order_status = 'cancelled') as cancelled_orders,
         count(*) filter (where order_status = 'returned') as returned_orders,
         sum(case when is_completed then net_total else 0 end) as lifetime_value,
         min(order_date) as first_order_date, max(order_date) as last_order_date
  from enriched where customer_id is not null group by customer_id
)
select c.customer_id, c.full_name, c.email, c.country, c.customer_created_at,
       cast(coalesce(s.total_orders, 0) as bigint) as total_orders,
       cast(coalesce(s.completed_orders, 0) as bigint) as completed_orders,
       cast(coalesce(s.cancelled_orders, 0) as bigint) as cancelled_orders,
       cast(coalesce(s.returned_orders, 0) as bigint) as returned_orders,
       cast(coalesce(s.lifetime_value, 0) as decimal(30,2)) as lifetime_value,
       coalesce(cast(s.lifetime_value as double) / s.total_orders, 0.0) as avg_order_value,
       s.first_order_date, s.last_order_date,
       cast(date '{as_of.isoformat()}' - s.last_order_date as integer) as days_since_last_order
from stg_customers c left join stats s on c.customer_id = s.customer_id
"""


def dim_customers_sql(as_of: dt.date, run_ts: dt.datetime) -> str:
    """Reference SQL (DuckDB) for :func:`dim_customers`."""
    return f"""
select *,
  case when lifetime_value >= 200 and total_orders >= 3 then 'VIP'
       when lifetime_value >= 100 and total_orders >= 2 then 'Regular'
       when total_orders = 1 then 'New' else 'Prospect' end as customer_segment,
  case when days_since_last_order <= 30 then 'Active'
       when days_since_last_order <= 90 then 'At Risk'
       when days_since_last_order <= 180 then 'Dormant'
       when days_since_last_order > 180 then 'Churned'
       else 'Never Ordered' end as activity_status,
  timestamp '{run_ts.strftime("%Y-%m-%d %H:%M:%S")}' as updated_at
from ({int_customer_orders_sql(as_of)})
"""
