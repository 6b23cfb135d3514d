"""Orders and the site visits before them, and how soon customers order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.operators.joins import skew_split_join


def last_visit_before_order(order_feed: DataFrame, web_events: DataFrame) -> DataFrame:
    """Each order with the customer's latest session up to then, and the page where that session began.

    An order counts from its first arrival in the feed.  The search for the
    latest event runs per customer and day, so that a very busy customer is
    spread over as many groups as days; what earlier days leave is one event
    per day.  Of events at the same time the greatest id decides.
    """
    c = F.col
    placed = order_feed.groupBy("order_id").agg(F.min(F.struct("loaded_at", "customer_id")).alias("first")).select(
        "order_id", "first.customer_id", c("first.loaded_at").alias("ordered_at")
    )
    visits = web_events.where("customer_id is not null").select(
        "customer_id", c("event_ts").alias("at"), F.struct("event_ts", "event_id", "session_id").alias("visit")
    )
    orders = placed.where("customer_id is not null").select("customer_id", c("ordered_at").alias("at"), "order_id", "ordered_at")
    day = F.to_date("at")
    together = visits.unionByName(orders, allowMissingColumns=True).withColumn("day", day)
    same_day = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = together.groupBy("customer_id", "day").agg(F.max("visit").alias("visit"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("customer_id", "day", F.max("visit").over(before).alias("earlier"))
    found = (
        together.withColumn("visit", F.max("visit").over(same_day))
        .where("order_id is not null")
        .join(earlier, ["customer_id", "day"])
        .withColumn("visit", F.coalesce("visit", "earlier"))
        .select("order_id", "customer_id", "ordered_at", "visit.session_id", c("visit.event_ts").alias("last_event_at"))
    )
    entries = web_events.groupBy("session_id").agg(
        F.min(F.struct("event_ts", "event_id", "page_url")).getField("page_url").alias("entry_url")
    )
    columns = ["order_id", "customer_id", "ordered_at", "session_id", "last_event_at", "entry_url"]
    return skew_split_join(found, entries, "session_id").select(*columns).unionByName(
        placed.where("customer_id is null"), allowMissingColumns=True
    )


def time_to_next_order(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of customers who ordered again within each number of days after their n-th order.

    Customers who haven't returned by ``as_of`` count as waiting for as long
    as they were seen (the Kaplan-Meier estimate).  A customer's orders of one
    day are one order.  Customers are first counted by order number and
    days waited, so the running figures run over at most one row per day.
    """
    c = F.col
    days = (
        orders.where(c("order_date") <= F.lit(as_of)).select("customer_id", "order_date").distinct()
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    own = Window.partitionBy("customer_id").orderBy("order_date")
    waits = days.select(F.row_number().over(own).cast("bigint").alias("order_number"), "order_date", F.lead("order_date").over(own).alias("next"))
    counts = waits.groupBy("order_number", F.datediff(F.coalesce("next", F.lit(as_of)), "order_date").alias("days")).agg(
        F.count("next").alias("returned"), F.count(F.lit(1)).alias("ended")
    )
    number = Window.partitionBy("order_number")
    at_risk = F.sum("ended").over(number.orderBy(F.desc("days")))
    stayed = F.product(1 - c("returned") / c("at_risk")).over(number.orderBy("days"))
    return counts.withColumn("at_risk", at_risk).where("returned > 0").select(
        "order_number", "days", "at_risk", "returned", (1 - stayed).alias("share_returned")
    )


# Reference SQL (DuckDB) stating what each analysis returns.

LAST_VISIT_BEFORE_ORDER_SQL = """
with placed as (
  select order_id, customer_id, loaded_at as ordered_at from order_feed
  qualify row_number() over (partition by order_id order by loaded_at) = 1
), events as (
  select distinct on (event_id) event_id, session_id, customer_id, event_ts, page_url from web_events
), latest as (
  select p.order_id, e.session_id, e.event_ts
  from placed p join events e on e.customer_id = p.customer_id and e.event_ts <= p.ordered_at
  qualify row_number() over (partition by p.order_id order by e.event_ts desc, e.event_id desc) = 1
), entries as (
  select session_id, page_url from events
  qualify row_number() over (partition by session_id order by event_ts, event_id) = 1
)
select p.order_id, p.customer_id, p.ordered_at, l.session_id, l.event_ts as last_event_at, n.page_url as entry_url
from placed p left join latest l using (order_id) left join entries n on n.session_id = l.session_id
"""

TIME_TO_NEXT_ORDER_SQL_TEMPLATE = """
with days as (
  select distinct customer_id, order_date from raw_orders
  where order_date <= date '{as_of}' and customer_id in (select customer_id from raw_customers)
), waits as (
  select row_number() over own as order_number, lead(order_date) over own is not null as came_back,
         coalesce(lead(order_date) over own, date '{as_of}') - order_date as days
  from days window own as (partition by customer_id order by order_date)
), returns as (
  select order_number, days, count(*) as returned from waits where came_back group by all
), risks as (
  select r.order_number, r.days, r.returned,
         (select count(*) from waits w where w.order_number = r.order_number and w.days >= r.days) as at_risk
  from returns r
)
select order_number, cast(days as int) as days, at_risk, returned,
       1 - product(1 - returned / at_risk) over (partition by order_number order by days) as share_returned
from risks
"""
