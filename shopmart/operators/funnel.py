"""Ordered funnels and site sessions from the clickstream.

A session reaches step 1 at its earliest step-1 event and step k at its
earliest step-k event strictly after it reached step k-1.  Each step is one
aggregate (earliest time per session) and one join of that step's events to
the sessions still in the funnel; nothing collects a session's events into
one row, and a session with very many events is split across tasks by
:func:`~shopmart.operators.joins.skew_split_join` rather than handled by one
task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import skew_split_join
from shopmart.session import reliable_checkpoint

# The shop's funnel steps, in order, as event types.
FUNNEL_STEPS = ("browse", "add_to_cart", "purchase", "complete")


def funnel_reach(
    events: DataFrame,
    entity: str | Sequence[str] = "session_id",
    ts: str = "event_ts",
    type_col: str = "event_type",
    steps: tuple[str, ...] = FUNNEL_STEPS,
    materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint,
) -> DataFrame:
    """One row per entity reaching step 1, with ``reached_<k>`` times (NULL if not reached).

    Event types match exactly; repeated deliveries of an event change no
    minimum, so they change nothing.  Each step's table (one row per entity
    that reached it, much smaller than the events) is passed through
    ``materialize`` (a reliable checkpoint by default), so the next step
    reads it from storage instead of recomputing every earlier step.
    ``entity`` may name several columns (say a user and a day); they are
    joined and grouped as one composite key.
    """
    c = F.col
    names = [entity] if isinstance(entity, str) else list(entity)
    key = c(names[0]) if len(names) == 1 else F.struct(*[c(n) for n in names])
    # Stored once, so that the events are scanned once for all steps.
    relevant = materialize(
        events.where(c(type_col).isin(*steps)).select(
            key.alias("entity"), c(type_col).alias("step_type"), c(ts).alias("ts")
        )
    )
    first = materialize(
        relevant.where(c("step_type") == steps[0]).groupBy("entity").agg(F.min("ts").alias("reached_1"))
    )
    reach = first
    previous = first.select("entity", c("reached_1").alias("prev_ts"))
    for k, step in enumerate(steps[1:], start=2):
        step_events = relevant.where(c("step_type") == step).select("entity", "ts")
        reached = materialize(
            skew_split_join(step_events, previous, "entity", "inner", extra_condition=c("ts") > c("prev_ts"))
            .groupBy("entity")
            .agg(F.min("ts").alias(f"reached_{k}"))
        )
        reach = reach.join(reached, "entity", "left")
        previous = reached.select("entity", c(f"reached_{k}").alias("prev_ts"))
    reached_cols = [f"reached_{k}" for k in range(1, len(steps) + 1)]
    if len(names) == 1:
        return reach.select(c("entity").alias(names[0]), *reached_cols)
    return reach.select(*[c(f"entity.{n}").alias(n) for n in names], *reached_cols)


def conversion_funnel(
    events: DataFrame,
    entity: str | Sequence[str] = "session_id",
    ts: str = "event_ts",
    type_col: str = "event_type",
    steps: tuple[str, ...] = FUNNEL_STEPS,
) -> DataFrame:
    """Entities reaching each step, with rates from the previous and the first step.

    Always one row per step; a step nobody reached has 0 entities.
    """
    reach = funnel_reach(events, entity, ts, type_col, steps)
    counts = reach.agg(
        *[F.count(f"reached_{k}").alias(f"n{k}") for k in range(1, len(steps) + 1)]
    )
    rows = []
    for k, step in enumerate(steps, start=1):
        sessions = F.col(f"n{k}")
        prev = F.col(f"n{k - 1}") if k > 1 else None
        first = F.col("n1")
        rows.append(
            F.struct(
                F.lit(k).cast("int").alias("step_number"),
                F.lit(step).alias("step_name"),
                sessions.cast("bigint").alias("sessions"),
                (F.when(prev != 0, sessions / prev) if prev is not None else F.lit(None))
                .cast("double")
                .alias("rate_from_previous"),
                F.when(first != 0, sessions / first).cast("double").alias("rate_from_first"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def event_sessions(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """One row per session: customer, time span, distinct events and deepest step."""
    c = F.col
    sessions = events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count_distinct("event_id").alias("events"),
    )
    reach = funnel_reach(events, steps=steps)
    deepest = F.lit(0)
    for k in range(1, len(steps) + 1):
        deepest = F.when(c(f"reached_{k}").isNotNull(), F.lit(k)).otherwise(deepest)
    depth = reach.select("session_id", deepest.cast("int").alias("deepest_step"))
    return sessions.join(depth, "session_id", "left").select(
        "session_id",
        "customer_id",
        "session_start",
        "session_end",
        c("events").cast("bigint").alias("events"),
        F.coalesce(c("deepest_step"), F.lit(0)).cast("int").alias("deepest_step"),
    )


_REACH_SQL = """
r1 as (select session_id, min(event_ts) as t from web_events where event_type = 'browse' group by 1),
r2 as (select r.session_id, min(e.event_ts) as t from r1 r join web_events e
       on e.session_id = r.session_id and e.event_type = 'add_to_cart' and e.event_ts > r.t group by 1),
r3 as (select r.session_id, min(e.event_ts) as t from r2 r join web_events e
       on e.session_id = r.session_id and e.event_type = 'purchase' and e.event_ts > r.t group by 1),
r4 as (select r.session_id, min(e.event_ts) as t from r3 r join web_events e
       on e.session_id = r.session_id and e.event_type = 'complete' and e.event_ts > r.t group by 1)
"""

CONVERSION_FUNNEL_SQL = f"""
with {_REACH_SQL},
counts as (
  select 1 as step_number, 'browse' as step_name, (select count(*) from r1) as sessions
  union all select 2, 'add_to_cart', (select count(*) from r2)
  union all select 3, 'purchase', (select count(*) from r3)
  union all select 4, 'complete', (select count(*) from r4)
)
select cast(step_number as integer) as step_number, step_name, cast(sessions as bigint) as sessions,
       case when step_number > 1 and lag(sessions) over (order by step_number) <> 0
            then sessions::double / lag(sessions) over (order by step_number) end
         as rate_from_previous,
       case when first_value(sessions) over (order by step_number) <> 0
            then sessions::double / first_value(sessions) over (order by step_number) end
         as rate_from_first
from counts
"""

EVENT_SESSIONS_SQL = f"""
with {_REACH_SQL},
s as (
  select session_id, min(customer_id) as customer_id, min(event_ts) as session_start,
         max(event_ts) as session_end, count(distinct event_id) as events
  from web_events group by 1
)
select s.session_id, s.customer_id, s.session_start, s.session_end, cast(s.events as bigint) as events,
       cast(case when r4.session_id is not null then 4 when r3.session_id is not null then 3
                 when r2.session_id is not null then 2 when r1.session_id is not null then 1
                 else 0 end as integer) as deepest_step
from s left join r1 using (session_id) left join r2 using (session_id)
       left join r3 using (session_id) left join r4 using (session_id)
"""
