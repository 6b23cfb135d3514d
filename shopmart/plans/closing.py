"""Monthly close: revenue as known at each month's end, kept from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.functions.calendar import month_start
from shopmart.operators.orders import order_totals
from shopmart.session import reliable_checkpoint
from shopmart.sources import versions

MONEY = "decimal(30,2)"


def monthly_revenue_as_known(order_feed: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per order month: completed orders and revenue at the month's end and by the latest versions.

    A version of an order holds until the next one arrives and counts in the
    month of its own order date alone, so one pass over each order's versions
    settles both figures.  ``is_over`` tells months that the feed has passed.
    """
    c = F.col
    feed = order_feed.select("order_id", "order_date", "status", "loaded_at").dropDuplicates(["order_id", "loaded_at"])
    held = feed.withColumn("next_at", F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at")))
    month = month_start(c("order_date"))
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    counted = F.coalesce(c("status") == "completed", F.lit(False))
    net = F.coalesce("net_total", F.lit(0))
    at_close = counted & (c("loaded_at") < closes) & (c("next_at").isNull() | (c("next_at") >= closes))
    latest = counted & c("next_at").isNull()
    totals = order_totals(stg_order_items).select("order_id", "net_total")
    fed_until = F.lit(order_feed.agg(F.max("loaded_at")).first()[0]).cast("timestamp_ntz")
    return (
        held.where(c("order_date").isNotNull())
        .join(totals, "order_id", "left")
        .groupBy(month.alias("order_month"))
        .agg(
            F.count_if(at_close).alias("closed_orders"),
            F.sum(F.when(at_close, net).otherwise(0)).cast(MONEY).alias("closed_revenue"),
            F.count_if(latest).alias("current_orders"),
            F.sum(F.when(latest, net).otherwise(0)).cast(MONEY).alias("current_revenue"),
        )
        .withColumn("is_over", F.add_months("order_month", 1).cast("timestamp_ntz") <= fed_until)
    )


def close_months(spark: SparkSession, order_feed: DataFrame, stg_order_items: DataFrame, root: str) -> DataFrame:
    """Store the figures of months that are over and not yet closed; report all months.

    Each run that closes months adds one part to the table at ``root`` and
    leaves earlier parts as they are, so closed figures never change;
    ``correction`` is what arrived after the close.
    """
    figures = reliable_checkpoint(monthly_revenue_as_known(order_feed, stg_order_items))
    closed_columns = ["order_month", "closed_orders", "closed_revenue"]
    over = figures.where("is_over").select(*closed_columns)

    def stored() -> DataFrame:
        parts = [versions.version_path(root, k) for k in versions.list_versions(spark, root)]
        return spark.read.schema(over.schema).parquet(*parts) if parts else over.limit(0)

    new = over.join(stored(), "order_month", "left_anti")
    if not new.isEmpty():
        versions.write_version(new.coalesce(1), root, (versions.latest_version(spark, root) or 0) + 1)
    return (
        figures.drop("closed_orders", "closed_revenue", "is_over")
        .join(stored(), "order_month", "left")
        .select(
            *closed_columns,
            "current_orders",
            "current_revenue",
            (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(31,2)").alias("correction"),
        )
    )


MONTHLY_CLOSE_SQL_TEMPLATE = """
with t as (select order_id, sum(net_amount) as net from ({stg_order_items}) i group by 1),
f as (select distinct order_id, order_date, status, loaded_at from order_feed),
m as (select distinct cast(date_trunc('month', order_date) as date) as order_month from f where order_date is not null),
k as (select order_month, cast(order_month + interval 1 month as timestamp) as closes from m),
v as (
  select k.order_month, f.*, row_number() over (partition by k.order_month, f.order_id order by loaded_at desc) as rn
  from k join f on f.loaded_at < k.closes
),
c as (
  select v.order_month, count(*) as n, sum(coalesce(t.net, 0)) as net from v left join t using (order_id)
  where rn = 1 and status = 'completed' and date_trunc('month', order_date) = v.order_month group by 1
),
l as (select *, row_number() over (partition by order_id order by loaded_at desc) as rn from f),
u as (
  select cast(date_trunc('month', order_date) as date) as order_month, count(*) as n, sum(coalesce(t.net, 0)) as net
  from l left join t using (order_id) where rn = 1 and status = 'completed' group by 1
),
r as (
  select order_month, closes <= (select max(loaded_at) from f) as over,
         coalesce(c.n, 0) as cn, coalesce(c.net, 0) as cnet, coalesce(u.n, 0) as un, coalesce(u.net, 0) as unet
  from k left join c using (order_month) left join u using (order_month)
)
select order_month, case when over then cn end as closed_orders,
       cast(case when over then cnet end as decimal(30,2)) as closed_revenue,
       un as current_orders, cast(unet as decimal(30,2)) as current_revenue,
       cast(case when over then unet - cnet end as decimal(31,2)) as correction
from r
"""
