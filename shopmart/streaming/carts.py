"""Items left in carts, kept up to date while site events arrive.

A purchase buys everything that its session put in the cart in the day before
it, and may be delivered before or after those items.  So a batch judges its
own items against all purchases so far, and looks again at earlier items that
one of its purchases may have bought.  An item once bought stays bought, which
makes the table independent of batches, repeats and restarts.

Of the stored tables a batch reads only the days that its events concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.operators.joins import skew_split_join
from shopmart.sources.schemas import WEB_EVENTS
from shopmart.streaming.jobs import _file_stream, _run, apply_keyed_batch, read_keyed_latest

# How long after an item is added a purchase can still buy it.
BUYING_TIME = "interval 24 hours"

ITEM_COLUMNS = ["event_id", "session_id", "customer_id", "product_id", "added_at"]
_ITEM_KEYS, _PURCHASE_KEYS = ["event_id", "added_at"], ["session_id", "bought_at"]


def abandoned_carts_stream(
    spark: SparkSession,
    landing_dir: str,
    target_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep the table of cart items and whether they were bought up to date with arriving events."""
    events = _file_stream(spark, WEB_EVENTS, landing_dir, max_files_per_trigger)
    carts = events.where(F.col("event_type").isin("add_to_cart", "purchase"))

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_cart_batch(spark, batch, batch_id, target_root, compact_every)

    return _run(carts, process, checkpoint_dir, available_now=available_now)


def _with_purchases(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """``items`` with ``is_bought``: whether their session has a purchase within the buying time.

    A purchase on the item's own day counts if the day's last one is later than
    the item, and one on the next day if the day's first one is early enough.
    So two times per session and day settle all items, however many there are.
    """
    c = F.col
    day = F.to_date("bought_at")
    times = purchases.groupBy("session_id", day.alias("day")).agg(F.min("bought_at").alias("first"), F.max("bought_at").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")
    own_day = F.struct(c("day").alias("cart_day"), c("last").alias("last_that_day"), none.alias("first_next_day"))
    day_before = F.struct(F.date_sub("day", 1).alias("cart_day"), none.alias("last_that_day"), c("first").alias("first_next_day"))
    by_cart_day = (
        times.select("session_id", F.inline(F.array(own_day, day_before)))
        .groupBy("session_id", "cart_day")
        .agg(F.max("last_that_day").alias("last_that_day"), F.max("first_next_day").alias("first_next_day"))
    )
    joined = skew_split_join(items, by_cart_day, "session_id", "left", F.to_date("added_at") == c("cart_day"))
    bought = (c("last_that_day") > c("added_at")) | (c("first_next_day") <= c("added_at") + F.expr(BUYING_TIME))
    return joined.select(*ITEM_COLUMNS, F.coalesce(bought, F.lit(False)).alias("is_bought"))


def apply_cart_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_root: str, compact_every: int = 10) -> None:
    """Record one batch of ``add_to_cart`` and ``purchase`` events.

    Applying the same batch id again reads the tables as they stood before it
    and rewrites the same changes.
    """
    c = F.col
    purchases_root, items_root = f"{target_root}/purchases", f"{target_root}/items"
    bought = batch.where(c("event_type") == "purchase").select("session_id", c("event_ts").alias("bought_at")).distinct()
    apply_keyed_batch(spark, bought, batch_id, purchases_root, _PURCHASE_KEYS, "bought_at", compact_every)

    items = batch.where(c("event_type") == "add_to_cart").withColumnRenamed("event_ts", "added_at").select(*ITEM_COLUMNS)
    earlier = read_keyed_latest(spark, items_root, _ITEM_KEYS, "batch_id", upto=batch_id)
    if earlier is not None:
        span = bought.agg(F.min("bought_at").alias("from"), F.max("bought_at").alias("to"))
        near = _between(earlier, "added_at", span, before=BUYING_TIME).where("not is_bought")
        items = items.union(near.join(bought, "session_id", "left_semi").select(*ITEM_COLUMNS))
    items = items.dropDuplicates(["event_id"])
    known = read_keyed_latest(spark, purchases_root, _PURCHASE_KEYS, "bought_at", upto=batch_id + 1)
    span = items.agg(F.min("added_at").alias("from"), F.max("added_at").alias("to"))
    judged = _with_purchases(items, _between(known, "bought_at", span, after=BUYING_TIME))
    changes = judged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    apply_keyed_batch(spark, changes, batch_id, items_root, _ITEM_KEYS, "batch_id", compact_every)


def _between(table: DataFrame, column: str, span: DataFrame, before: str = "interval 0 hours", after: str = "interval 0 hours") -> DataFrame:
    """Rows whose time lies in the one-row ``span``, widened; the bounds become filters of the scan."""
    first, last = span.select(
        (F.col("from") - F.expr(before)).cast("string"), (F.col("to") + F.expr(after)).cast("string")
    ).first()
    if first is None:
        return table.limit(0)
    return table.where(F.col(column).between(F.expr(f"timestamp_ntz'{first}'"), F.expr(f"timestamp_ntz'{last}'")))


def abandoned_carts_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Cart items that no purchase has bought so far."""
    table = read_keyed_latest(spark, f"{target_root}/items", _ITEM_KEYS, "batch_id")
    return None if table is None else table.where("not is_bought").select(*ITEM_COLUMNS)


# Reference SQL (DuckDB) for the table after all events have arrived.
ABANDONED_CARTS_SQL = """
select distinct event_id, session_id, customer_id, product_id, event_ts as added_at
from web_events i
where event_type = 'add_to_cart' and not exists (
  select 1 from web_events p
  where p.event_type = 'purchase' and p.session_id = i.session_id
    and p.event_ts > i.event_ts and p.event_ts <= i.event_ts + interval 24 hours
)
"""
