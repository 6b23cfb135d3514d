"""Analyses across customers, baskets and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.functions.calendar import month_start
from shopmart.functions.labels import activity_status
from shopmart.operators.components import connected_components
from shopmart.operators.joins import skew_split_join
from shopmart.session import reliable_checkpoint


def activity_migration(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Customers per month and move from one activity status to the next month's.

    Between two orders a customer's status follows from the calendar alone.
    So customers are first counted by their pair of neighbouring order dates,
    and only those counts are spread over the months in between.
    """
    c = F.col
    monthly = (
        stg_orders.where(c("order_date").isNotNull())
        .groupBy("customer_id", month_start(c("order_date")).alias("month"))
        .agg(F.max("order_date").alias("last_order"))
        .join(stg_customers.select("customer_id"), "customer_id", "left_semi")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    spans = reliable_checkpoint(
        monthly.select(
            "month", "last_order", F.lag("last_order").over(own).alias("order_before"), F.lead("month").over(own).alias("until")
        )
        .groupBy("month", "last_order", "order_before", "until")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    last_month = F.lit(spans.agg(F.max("month")).first()[0]).cast("date")
    months = F.sequence("month", F.coalesce(F.add_months("until", -1), last_month), F.expr("interval 1 month"))
    each = spans.withColumn("at", F.explode(months))
    previous_end = F.date_sub("at", 1)
    known_then = F.when(c("at") == c("month"), c("order_before")).otherwise(c("last_order"))
    return each.groupBy(
        F.last_day("at").alias("month_end"),
        activity_status(F.datediff(previous_end, known_then)).alias("from_status"),
        activity_status(F.datediff(F.last_day("at"), "last_order")).alias("to_status"),
    ).agg(F.sum("customers").alias("customers"))


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products in one order: how often, and how much more than by chance.

    Lines are dealt by order once; the repeated lines drop out and the pairs
    form where they lie.  Work grows with the pairs within each order.
    """
    c = F.col
    baskets = reliable_checkpoint(
        order_items.where(c("product_id").isNotNull()).select("order_id", "product_id").repartition("order_id").distinct()
    )
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    other = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(bought.withColumnsRenamed({"product_id": "product_a", "n": "n_a"}), "product_a")
        .join(bought.withColumnsRenamed({"product_id": "product_b", "n": "n_b"}), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (c("orders_together") / c("n_a")).alias("share_of_a"),
            (c("orders_together") / c("n_b")).alias("share_of_b"),
            (c("orders_together").cast("double") * orders / (c("n_a").cast("double") * c("n_b"))).alias("lift"),
        )
    )


def customer_identities(customers: DataFrame, customer_extracts: DataFrame) -> DataFrame:
    """The person behind each account: accounts linked by addresses they share now or shared before.

    Each account is tied to the smallest one with the same address, so an
    address that very many accounts share makes one link each, not all pairs.
    """
    c = F.col
    rows = customers.select("customer_id", "email").union(customer_extracts.select("customer_id", "email"))
    addresses = reliable_checkpoint(
        rows.select("customer_id", F.lower(F.trim("email")).alias("email")).distinct()
    )
    given = addresses.where("email <> ''")
    first = given.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    links = skew_split_join(given, first, "email", "inner").select(c("customer_id").alias("a"), c("first_id").alias("b"))
    people = connected_components(links).withColumnsRenamed({"node": "customer_id", "root": "person_id"})
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return (
        addresses.select("customer_id").distinct()
        .join(people.join(sizes, "person_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))
    )


def column_profiles(table: DataFrame, table_name: str, log_size: int = 14) -> DataFrame:
    """Per column: rows, NULLs, approximate distinct values, smallest and largest value as text.

    One aggregate over the table.  Distinct counts are sketches that hold few
    values exactly and up to 2 ** ``log_size`` registers for many, which gives
    a relative standard error of about 1% at 14.
    """
    c = F.col
    aggregates = [F.count(F.lit(1)).alias("rows")]
    profiles = []
    for k, field in enumerate(table.schema.fields):
        name = c(f"`{field.name}`")
        aggregates += [
            F.count(name).alias(f"n{k}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(name.isNotNull(), F.xxhash64(name)), log_size)).alias(f"d{k}"),
            F.min(name).alias(f"min{k}"),
            F.max(name).alias(f"max{k}"),
        ]

        def text(value, is_time=field.dataType.typeName().startswith("timestamp")):
            written = value.cast("string")
            if not is_time:
                return written
            # Fractions of a second are written without trailing zeros.
            whole = F.when(written.contains("."), written).otherwise(F.concat(written, F.lit(".")))
            return F.rpad(whole, len("2024-01-31 02:00:00.000000"), "0")

        profiles.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                c("rows").alias("row_count"),
                (c("rows") - c(f"n{k}")).alias("null_count"),
                F.coalesce(c(f"d{k}"), F.lit(0)).cast("double").alias("approx_distinct"),
                text(c(f"min{k}")).alias("min_value"),
                text(c(f"max{k}")).alias("max_value"),
            )
        )
    return table.agg(*aggregates).select(F.inline(F.array(*profiles)))


ACTIVITY_MIGRATION_SQL = """
with o as (
  select customer_id, order_date from raw_orders
  where order_date is not null and customer_id in (select customer_id from raw_customers)
),
m as (
  select cast(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                     interval 1 month)) as date) as month from o
),
s as (
  select m.month, o.customer_id, max(order_date) as last_order,
         max(order_date) filter (where order_date < m.month) as order_before
  from m join o on o.order_date <= last_day(m.month) group by 1, 2
),
d as (
  select last_day(month) as month_end, (month - 1) - order_before as before, last_day(month) - last_order as now from s
)
select month_end,
       case when before <= 30 then 'Active' when before <= 90 then 'At Risk' when before <= 180 then 'Dormant'
            when before is null then 'Never Ordered' else 'Churned' end as from_status,
       case when now <= 30 then 'Active' when now <= 90 then 'At Risk' when now <= 180 then 'Dormant'
            else 'Churned' end as to_status,
       count(*) as customers
from d group by 1, 2, 3
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
with b as (select distinct order_id, product_id from raw_order_items where product_id is not null),
p as (select product_id, count(*) as n from b group by 1)
select x.product_id as product_a, y.product_id as product_b, count(*) as orders_together,
       count(*)::double / any_value(pa.n) as share_of_a, count(*)::double / any_value(pb.n) as share_of_b,
       count(*)::double * (select count(distinct order_id) from b) / (any_value(pa.n)::double * any_value(pb.n)) as lift
from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id
join p pa on pa.product_id = x.product_id join p pb on pb.product_id = y.product_id
group by 1, 2
"""
CUSTOMER_IDENTITIES_SQL = """
with recursive rows as (
  select customer_id, lower(trim(email, ' ')) as email from raw_customers
  union select customer_id, lower(trim(email, ' ')) from customer_extracts
),
link as (select distinct x.customer_id as a, y.customer_id as b from rows x join rows y on x.email = y.email and x.email <> ''),
reach as (
  select distinct customer_id as a, customer_id as b from rows
  union select r.a, l.b from reach r join link l on r.b = l.a
)
select a as customer_id, min(b) as person_id, count(*) as accounts from reach group by a
"""
