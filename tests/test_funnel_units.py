"""Ordered funnel on hand-built events against a brute-force walk, with a composite entity."""

from __future__ import annotations

import datetime as dt

from shopmart.operators import funnel

STEPS = ("view", "click", "purchase", "signup")


def _t(day, minute):
    return dt.datetime(2024, 5, day, 12, minute)


# Made-up events: (user, day, type, ts), with out-of-order steps, repeats,
# a step before its predecessor and an entity that never starts.
EVENTS = [
    (1, 1, "view", _t(1, 5)), (1, 1, "click", _t(1, 3)), (1, 1, "click", _t(1, 9)),
    (1, 1, "purchase", _t(1, 9)), (1, 1, "purchase", _t(1, 10)), (1, 1, "signup", _t(1, 11)),
    (1, 2, "click", _t(2, 1)), (1, 2, "view", _t(2, 2)),
    (2, 1, "view", _t(1, 1)), (2, 1, "view", _t(1, 1)), (2, 1, "click", _t(1, 2)), (2, 1, "signup", _t(1, 3)),
    (3, 1, "purchase", _t(1, 1)), (3, 1, "other", _t(1, 2)),
]


def _brute(events):
    by_entity: dict = {}
    for user, day, kind, ts in events:
        by_entity.setdefault((user, day), []).append((kind, ts))
    depth = {}
    for ent, evs in by_entity.items():
        prev = None
        reached = 0
        for k, step in enumerate(STEPS):
            times = [t for kind, t in evs if kind == step and (prev is None or t > prev)]
            if not times:
                break
            prev = min(times)
            reached = k + 1
        depth[ent] = reached
    return depth


def test_composite_entity_funnel_matches_brute_force(spark):
    df = spark.createDataFrame(EVENTS, "user_id long, day int, event_type string, event_ts timestamp_ntz")
    reach = funnel.funnel_reach(df, ["user_id", "day"], "event_ts", "event_type", STEPS)
    assert reach.columns[:2] == ["user_id", "day"]
    got = {}
    for r in reach.collect():
        got[(r.user_id, r.day)] = sum(1 for k in range(1, 5) if r[f"reached_{k}"] is not None)
    expected = {e: d for e, d in _brute(EVENTS).items() if d > 0}
    assert got == expected
    counts = [r.sessions for r in funnel.conversion_funnel(df, ["user_id", "day"], "event_ts", "event_type", STEPS)
              .orderBy("step_number").collect()]
    assert counts == [sum(1 for d in expected.values() if d >= k) for k in range(1, 5)]
    assert counts == sorted(counts, reverse=True)


def test_composite_entity_through_split_hot_keys(spark):
    from shopmart.operators.joins import HOT_KEY_ROWS_CONF

    spark.conf.set(HOT_KEY_ROWS_CONF, "1")
    try:
        test_composite_entity_funnel_matches_brute_force(spark)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
