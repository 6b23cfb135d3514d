"""Erasure of personal data: copies of the customer tables in which inactive customers have no name.

The source tables stay as they are; the caller puts the copies in their place
once they are checked.  Rows are never dropped, so counts, revenue and the
customer history still add up.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import skew_split_join
from shopmart.plans.loads import history_from_extracts
from shopmart.session import reliable_checkpoint
from shopmart.sources.tables import table_path, write_table

# Columns that are emptied in an erased customer's rows, by table.
_NAMES = ("first_name", "last_name", "full_name", "email")
PERSONAL_COLUMNS = {
    "raw_customers": _NAMES,
    "customer_extracts": _NAMES,
    "customers_snapshot": _NAMES,
    "web_events": ("customer_id",),
}


def inactive_customers(raw_customers: DataFrame, raw_orders: DataFrame, web_events: DataFrame, before: dt.date) -> DataFrame:
    """Ids in ``raw_customers`` whose last sign of activity is dated before ``before``.

    Signing up, ordering and visiting the site count; a customer without any
    dated activity isn't judged.
    """
    signs = [(raw_customers, "created_at", True), (raw_orders, "order_date", False), (web_events, "event_ts", False)]
    activity = reduce(
        DataFrame.union,
        [df.select("customer_id", F.col(at).cast("date").alias("day"), F.lit(known).alias("known")) for df, at, known in signs],
    )
    last = activity.where("customer_id is not null").groupBy("customer_id").agg(F.max("day").alias("day"), F.max("known").alias("known"))
    return last.where(F.col("known") & (F.col("day") < F.lit(before))).select("customer_id")


def erase_inactive_customers(raw: dict[str, DataFrame], before: dt.date, target_dir: str) -> DataFrame:
    """Write the cleaned tables to ``target_dir``; returns (table_name, row_count, erased_rows).

    ``raw`` holds raw_customers, raw_orders, customer_extracts and web_events.
    The customer history is built from the extracts as they were, so that
    erasing a name doesn't look like a change.  ``target_dir`` must not hold
    the tables that are read.
    """
    inactive = reliable_checkpoint(inactive_customers(raw["raw_customers"], raw["raw_orders"], raw["web_events"], before))
    tables = {**raw, "customers_snapshot": history_from_extracts(raw["customer_extracts"])}
    for name, df in raw.items():
        own = table_path(target_dir, name).removeprefix("file:")
        if any(own in file for file in df.inputFiles()):
            raise ValueError(f"{target_dir} holds the tables to clean; write the copies elsewhere")
    counts = []
    for name, personal in PERSONAL_COLUMNS.items():
        table, path = tables[name], table_path(target_dir, name)
        marked = skew_split_join(table, inactive.withColumn("is_erased", F.lit(True)), "customer_id", "left")
        cleaned = {c: F.when(F.col("is_erased").isNull(), F.col(c)).alias(c) for c in personal}
        write_table(marked.select(*[cleaned.get(c, F.col(c)) for c in table.columns]), path)
        written = table.sparkSession.read.schema(table.schema).parquet(path)
        erased = skew_split_join(table.select("customer_id"), inactive, "customer_id", "left_semi")
        none, n = F.lit(0).cast("bigint"), F.count(F.lit(1))
        counts.append(written.agg(n.alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", none.alias("erased_rows")))
        counts.append(erased.agg(n.alias("erased_rows")).select(F.lit(name), none, "erased_rows"))
    sums = [F.sum(c).alias(c) for c in ("row_count", "erased_rows")]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(*sums)


ERASE_INACTIVE_CUSTOMERS_SQL_TEMPLATE = """
with activity as (
  select customer_id, cast(created_at as timestamp) as seen from raw_customers
  union all select customer_id, cast(order_date as timestamp) from raw_orders
  union all select customer_id, event_ts from web_events
),
erased as (
  select customer_id from raw_customers
  where customer_id in (select customer_id from activity group by 1 having max(seen) < timestamp '{before}')
),
owners as (
  select 'raw_customers' as table_name, customer_id from raw_customers
  union all select 'customer_extracts', customer_id from customer_extracts
  union all select 'customers_snapshot', customer_id from ({history})
  union all select 'web_events', customer_id from web_events
)
select table_name, count(*) as row_count, count(*) filter (where customer_id in (select customer_id from erased)) as erased_rows
from owners group by 1
"""
