"""Reports over the marts: segments, categories, cohorts, months, days, payments.

Every report aggregates before it joins, so joins see at most one row per
key on the aggregated side, and the partial aggregate absorbs hot keys
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.functions import calendar as cal
from shopmart.functions.money import summed_cents_to_dollars
from shopmart.operators.calendar import date_range


def rpt_customer_segments(dim_customers: DataFrame) -> DataFrame:
    """Customers, lifetime value and averages per segment, status and country.

    ``avg_order_value`` is the plain mean of the customers' own averages, not
    weighted by their order counts.  A NULL country is its own group and
    sorts last.
    """
    c = F.col
    report = dim_customers.groupBy("customer_segment", "activity_status", "country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").cast("decimal(38,2)").alias("total_ltv"),
        (F.sum("lifetime_value").cast("double") / F.count(F.lit(1))).alias("avg_ltv"),
        F.avg(c("total_orders").cast("double")).alias("avg_orders_per_customer"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    return report.orderBy(
        F.asc_nulls_last("customer_segment"),
        F.asc_nulls_last("activity_status"),
        F.asc_nulls_last("country"),
    )


def rpt_category_performance(dim_products: DataFrame, by: str = "category") -> DataFrame:
    """Products, units, revenue and profit per category (or ``by``), over every order status.

    Profit is revenue minus units x cost per product; a product without a
    cost adds nothing, and a group with no cost at all has NULL profit.
    """
    c = F.col
    profit = c("total_revenue") - c("total_units_sold").cast("decimal(20,0)") * c("cost")
    return dim_products.groupBy(by).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
        F.sum(profit).cast("decimal(38,2)").alias("total_profit"),
    )


def cohort_retention(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Share of each signup-month cohort buying in each later month.

    Completed orders are first reduced to distinct (customer, order month)
    pairs, a partial aggregate that also absorbs a customer with very many
    orders, and only then joined to the cohort of each customer.
    """
    c = F.col
    cohorts = stg_customers.where(c("customer_created_at").isNotNull()).select(
        "customer_id", cal.month_start(c("customer_created_at")).alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    buyer_months = (
        stg_orders.where(c("is_completed") & c("order_date").isNotNull() & c("customer_id").isNotNull())
        .select("customer_id", cal.month_start(c("order_date")).alias("order_month"))
        .distinct()
    )
    offsets = buyer_months.join(cohorts, "customer_id").select(
        "customer_id",
        "cohort_month",
        (
            (F.year("order_month") - F.year("cohort_month")) * 12
            + F.month("order_month")
            - F.month("cohort_month")
        )
        .cast("int")
        .alias("month_offset"),
    )
    active = (
        offsets.where(c("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        c("cohort_size").cast("bigint").alias("cohort_size"),
        c("active_customers").cast("bigint").alias("active_customers"),
        (c("active_customers") / c("cohort_size")).cast("double").alias("retention_rate"),
    )


def monthly_revenue_by_country(enriched: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Completed orders, buyers and net revenue per order month and customer country.

    Orders are summed per customer and month before the country joins, so a
    wholesale customer is one row a month by then.
    """
    c = F.col
    monthly = (
        enriched.where(c("is_completed") & c("order_date").isNotNull())
        .groupBy("customer_id", cal.month_start(c("order_date")).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_total").alias("revenue"))
    )
    countries = stg_customers.select("customer_id", c("country").alias("customer_country"))
    return (
        monthly.join(countries, "customer_id", "left")
        .groupBy("order_month", "customer_country")
        .agg(
            F.sum("orders").alias("completed_orders"),
            F.count("customer_id").alias("buyers"),
            F.sum("revenue").cast("decimal(30,2)").alias("net_revenue"),
        )
    )


def daily_sales_calendar(
    spark: SparkSession, fct_orders: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Orders and completed revenue on every day from ``start`` to ``end``, zero-filled."""
    c = F.col
    daily = (
        fct_orders.where(c("order_date").between(F.lit(start), F.lit(end)))
        .groupBy(c("order_date").alias("date_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(c("is_completed")).alias("completed_orders"),
            F.sum(F.when(c("is_completed"), c("net_total"))).alias("net_revenue"),
        )
    )
    days = date_range(spark, start, end)
    return days.join(daily, "date_day", "left").select(
        "date_day",
        cal.day_name(c("date_day")).alias("day_name"),
        cal.is_weekend(c("date_day")).alias("is_weekend"),
        F.coalesce(c("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(c("completed_orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(c("net_revenue"), F.lit(0)).cast("decimal(30,2)").alias("net_revenue"),
    )


def payment_reconciliation(order_payments: DataFrame, enriched: DataFrame) -> DataFrame:
    """Orders whose captured payments disagree with their completed net total.

    Payments are summed per order first; both sides then hold one row per
    order, so the full outer join on ``order_id`` has no hot key.
    """
    c = F.col
    # Whole cents sum exactly in a 64-bit integer; dividing the sum by 100
    # equals summing each amount in dollars.
    paid = order_payments.groupBy("order_id").agg(
        summed_cents_to_dollars(F.sum("amount_cents")).alias("paid_sum"),
        F.lit(True).alias("has_payment"),
    )
    orders = enriched.select(
        "order_id",
        "order_status",
        "is_completed",
        F.when(c("is_completed"), c("net_total")).otherwise(F.lit(0)).cast("decimal(20,2)").alias("order_net"),
        F.lit(True).alias("order_exists"),
    )
    both = paid.join(orders, "order_id", "full_outer").where(
        c("has_payment").isNotNull() | F.coalesce(c("is_completed"), F.lit(False))
    )
    paid_total = F.coalesce(c("paid_sum"), F.lit(0)).cast("decimal(28,2)")
    return (
        both.select(
            "order_id",
            "order_status",
            paid_total.alias("paid_total"),
            c("order_net"),
        )
        .where(c("order_net").isNull() | (c("order_net") != c("paid_total")))
        .withColumn("difference", (c("paid_total") - c("order_net")).cast("decimal(29,2)"))
    )


def rpt_customer_segments_sql(dim_sql: str) -> str:
    """Reference SQL (DuckDB) for :func:`rpt_customer_segments` over a customer dimension."""
    return f"""
select customer_segment, activity_status, country,
       count(*) as customer_count,
       cast(sum(lifetime_value) as decimal(38,2)) as total_ltv,
       cast(sum(lifetime_value) as double) / count(*) as avg_ltv,
       avg(cast(total_orders as double)) as avg_orders_per_customer,
       avg(avg_order_value) as avg_order_value
from ({dim_sql}) d
group by customer_segment, activity_status, country
order by customer_segment, activity_status, country nulls last
"""


def rpt_category_performance_sql(dim_products_sql: str, by: str = "category") -> str:
    """Reference SQL (DuckDB) for :func:`rpt_category_performance`."""
    return f"""
select {by}, count(*) as product_count,
       cast(sum(total_units_sold) as bigint) as total_units_sold,
       cast(sum(total_revenue) as decimal(30,2)) as total_revenue,
       cast(sum(total_revenue - total_units_sold * cost) as decimal(38,2)) as total_profit
from ({dim_products_sql}) p group by {by}
"""


COHORT_RETENTION_SQL_TEMPLATE = """
with c as ({stg_customers}), o as ({stg_orders}),
cohorts as (
  select customer_id, cast(date_trunc('month', customer_created_at) as date) as cohort_month
  from c where customer_created_at is not null
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1),
buys as (
  select distinct customer_id, cast(date_trunc('month', order_date) as date) as order_month
  from o where is_completed and order_date is not null and customer_id is not null
),
offs as (
  select b.customer_id, h.cohort_month,
         cast((year(b.order_month) - year(h.cohort_month)) * 12
              + month(b.order_month) - month(h.cohort_month) as integer) as month_offset
  from buys b join cohorts h on b.customer_id = h.customer_id
)
select f.cohort_month, f.month_offset, cast(s.cohort_size as bigint) as cohort_size,
       cast(count(*) as bigint) as active_customers,
       count(*)::double / s.cohort_size as retention_rate
from offs f join sizes s on f.cohort_month = s.cohort_month
where f.month_offset >= 0
group by f.cohort_month, f.month_offset, s.cohort_size
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL_TEMPLATE = """
select cast(date_trunc('month', order_date) as date) as order_month, customer_country,
       count(*) as completed_orders, count(distinct customer_id) as buyers,
       cast(sum(net_total) as decimal(30,2)) as net_revenue
from ({fct}) f where is_completed and order_date is not null
group by 1, 2
"""

DAILY_SALES_CALENDAR_SQL_TEMPLATE = """
with days as (
  select cast(d as date) as date_day
  from range(date '{start}', date '{end}' + interval 1 day, interval 1 day) t(d)
),
daily as (
  select order_date, count(*) as orders, count(*) filter (where is_completed) as completed,
         sum(case when is_completed then net_total end) as revenue
  from ({fct}) f where order_date between date '{start}' and date '{end}' group by 1
)
select d.date_day, dayname(d.date_day) as day_name, dayofweek(d.date_day) in (0, 6) as is_weekend,
       cast(coalesce(x.orders, 0) as bigint) as orders,
       cast(coalesce(x.completed, 0) as bigint) as completed_orders,
       cast(coalesce(x.revenue, 0) as decimal(30,2)) as net_revenue
from days d left join daily x on d.date_day = x.order_date
"""

PAYMENT_RECONCILIATION_SQL_TEMPLATE = """
with paid as (
  select order_id, sum(round(cast(amount_cents as decimal(18,4)) * 0.01, 2)) as paid_sum
  from order_payments group by order_id
),
e as ({enriched}),
scope as (
  select coalesce(p.order_id, e.order_id) as order_id, e.order_status,
         cast(coalesce(p.paid_sum, 0) as decimal(28,2)) as paid_total,
         cast(case when e.order_id is null then null
                   when e.is_completed then e.net_total else 0 end as decimal(20,2)) as order_net
  from paid p full outer join e on p.order_id = e.order_id
  where p.order_id is not null or e.is_completed
)
select order_id, order_status, paid_total, order_net,
       cast(paid_total - order_net as decimal(29,2)) as difference
from scope where order_net is null or order_net <> paid_total
"""


def label_summary(
    df: DataFrame, label: str, count_name: str, amount: str | None = None, amount_name: str | None = None
) -> DataFrame:
    """Rows (as ``count_name``) and the summed ``amount`` per value of a label column."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if amount is not None:
        aggs.append(F.sum(amount).cast("decimal(38,2)").alias(amount_name or amount))
    return df.groupBy(label).agg(*aggs)


def shipping_mix_by_month(stg_orders: DataFrame) -> DataFrame:
    """Orders and their share of the month per shipping method as recorded.

    Methods are compared exactly, so 'Express' and NULL are their own rows.
    The share is a window over the already aggregated (month, method) rows.
    """
    c = F.col
    counts = (
        stg_orders.where(c("order_date").isNotNull())
        .groupBy(cal.month_start(c("order_date")).alias("order_month"), "shipping_method")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month = Window.partitionBy("order_month")
    return counts.select(
        "order_month",
        "shipping_method",
        c("orders").cast("bigint").alias("orders"),
        (c("orders") / F.sum("orders").over(month)).cast("double").alias("share"),
    )


# Gap buckets of the repeat-purchase distribution: (order, label, lowest day, highest day).
INTERVAL_BUCKETS = (
    (1, "same day", 0, 0),
    (2, "1-7 days", 1, 7),
    (3, "8-30 days", 8, 30),
    (4, "31-90 days", 31, 90),
    (5, "91-180 days", 91, 180),
    (6, "over 180 days", 181, None),
)


def _bucket_of(days: Column) -> Column:
    """(order, label) of the gap bucket holding ``days``."""
    expr = None
    for order, label, low, high in INTERVAL_BUCKETS:
        in_bucket = days >= low if high is None else days.between(low, high)
        value = F.struct(F.lit(order).alias("o"), F.lit(label).alias("l"))
        expr = F.when(in_bucket, value) if expr is None else expr.when(in_bucket, value)
    return expr


def repeat_purchase_interval(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days between consecutive completed orders of a customer, bucketed per segment.

    Orders are first counted per (customer, order day); k orders on one day
    give k - 1 same-day gaps, and each day gives one gap to the customer's
    previous order day.  The ordered window therefore holds at most one row
    per calendar day of a customer, however many orders the customer places.
    """
    c = F.col
    days = (
        stg_orders.where(c("is_completed") & c("order_date").isNotNull() & c("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select("customer_id", "n", F.datediff(c("order_date"), prev).alias("gap"))
    same_day = gaps.where(c("n") > 1).select("customer_id", F.lit(0).alias("gap"), (c("n") - 1).alias("w"))
    between = gaps.where(c("gap").isNotNull()).select("customer_id", "gap", F.lit(1).cast("bigint").alias("w"))
    weighted = same_day.unionByName(between).withColumn("b", _bucket_of(c("gap")))
    segments = dim_customers.select("customer_id", "customer_segment")
    per_segment = (
        weighted.join(segments, "customer_id")
        .groupBy("customer_segment", c("b.o").alias("bucket_order"), c("b.l").alias("interval_bucket"))
        .agg(F.sum("w").cast("bigint").alias("intervals"))
    )
    seg = Window.partitionBy("customer_segment")
    return per_segment.select(
        "customer_segment",
        c("bucket_order").cast("int").alias("bucket_order"),
        "interval_bucket",
        "intervals",
        (c("intervals") / F.sum("intervals").over(seg)).cast("double").alias("share"),
    )


SHIPPING_MIX_BY_MONTH_SQL_TEMPLATE = """
with c as (
  select cast(date_trunc('month', order_date) as date) as order_month, shipping_method,
         count(*) as orders
  from ({stg_orders}) o where order_date is not null group by 1, 2
)
select order_month, shipping_method, cast(orders as bigint) as orders,
       orders::double / sum(orders) over (partition by order_month) as share
from c
"""

REPEAT_PURCHASE_INTERVAL_SQL_TEMPLATE = """
with o as (
  select customer_id, order_date from ({stg_orders}) s
  where is_completed and order_date is not null and customer_id is not null
),
g as (
  select customer_id,
         order_date - lag(order_date) over (partition by customer_id order by order_date) as gap
  from o
),
b as (
  select customer_id,
         case when gap = 0 then 1 when gap <= 7 then 2 when gap <= 30 then 3
              when gap <= 90 then 4 when gap <= 180 then 5 else 6 end as bucket_order
  from g where gap is not null
),
s as (
  select d.customer_segment, b.bucket_order, count(*) as intervals
  from b join ({dim_customers}) d on b.customer_id = d.customer_id
  group by 1, 2
)
select customer_segment, cast(bucket_order as integer) as bucket_order,
       case bucket_order when 1 then 'same day' when 2 then '1-7 days' when 3 then '8-30 days'
            when 4 then '31-90 days' when 5 then '91-180 days' else 'over 180 days' end
         as interval_bucket,
       cast(intervals as bigint) as intervals,
       intervals::double / sum(intervals) over (partition by customer_segment) as share
from s
"""


def monthly_refund_rate(order_payments: DataFrame) -> DataFrame:
    """Captured and refunded dollars per month of payment, and the refunded share.

    Captures are payments with a positive amount, refunds those with a
    negative one; NULL amounts count in neither.  Sums run over whole cents.
    """
    c = F.col
    cents = c("amount_cents")
    return (
        order_payments.groupBy(cal.month_start(F.to_date("paid_at")).alias("paid_month"))
        .agg(
            F.count_if(cents > 0).alias("captures"),
            F.count_if(cents < 0).alias("refunds"),
            F.sum(F.when(cents > 0, cents)).alias("__captured"),
            F.sum(F.when(cents < 0, -cents)).alias("__refunded"),
        )
        .select(
            "paid_month",
            c("captures").cast("bigint").alias("captures"),
            c("refunds").cast("bigint").alias("refunds"),
            summed_cents_to_dollars(F.coalesce(c("__captured"), F.lit(0))).alias("captured"),
            summed_cents_to_dollars(F.coalesce(c("__refunded"), F.lit(0))).alias("refunded"),
            F.when(c("__captured") > 0, F.coalesce(c("__refunded"), F.lit(0)) / c("__captured"))
            .cast("double")
            .alias("refund_rate"),
        )
    )


MONTHLY_REFUND_RATE_SQL = """
select cast(date_trunc('month', paid_at) as date) as paid_month,
       count(*) filter (where amount_cents > 0) as captures,
       count(*) filter (where amount_cents < 0) as refunds,
       cast(coalesce(sum(amount_cents) filter (where amount_cents > 0), 0) * 0.01 as decimal(28,2)) as captured,
       cast(coalesce(-sum(amount_cents) filter (where amount_cents < 0), 0) * 0.01 as decimal(28,2)) as refunded,
       case when sum(amount_cents) filter (where amount_cents > 0) > 0
            then coalesce(-sum(amount_cents) filter (where amount_cents < 0), 0)::double
                 / sum(amount_cents) filter (where amount_cents > 0) end as refund_rate
from order_payments group by 1
"""
