"""Hot-key splitting gives exactly the rows of a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmart.operators.joins import hot_keys, skew_split_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 holds a third of the facts, NULL keys a sixth, and
    # repeated identical rows occur; key 99 has no lookup row.
    facts = (
        [(i, 1, i % 7) for i in range(60)]
        + [(1000 + i, None, i % 3) for i in range(30)]
        + [(2000 + i, 2 + i % 9, i % 5) for i in range(80)]
        + [(3000, 99, 1), (3000, 99, 1), (3001, 2, 4), (3001, 2, 4)]
    )
    lookup = [(k, f"name-{k}", k % 4) for k in range(1, 11)]
    return (
        spark.createDataFrame(facts, "fact_id long, key long, level int"),
        spark.createDataFrame(lookup, "key long, name string, threshold int"),
    )


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("rows_per_split", [7, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how, rows_per_split):
    facts, lookup = skewed
    plain = facts.join(lookup, "key", how)
    if how in ("inner", "left"):
        plain = plain.select("fact_id", "key", "level", "name", "threshold")
    else:
        plain = plain.select(*facts.columns)
    split = skew_split_join(facts, lookup, "key", how, rows_per_split=rows_per_split)
    assert split.columns == plain.columns
    assert _bag(split) == _bag(plain)


def test_split_join_with_extra_condition(skewed):
    facts, lookup = skewed
    cond = F.col("level") > F.col("threshold")
    plain = facts.join(lookup, (facts.key == lookup.key) & (facts.level > lookup.threshold), "left").select(
        facts.fact_id, facts.key, facts.level, lookup.name, lookup.threshold
    )
    split = skew_split_join(facts, lookup, "key", "left", extra_condition=cond, rows_per_split=7)
    assert _bag(split) == _bag(plain)


def test_hot_keys_and_their_splits(skewed):
    facts, _ = skewed
    hot = {r["__hot_key"]: r["__splits"] for r in hot_keys(facts, "key", rows_per_split=7).collect()}
    counts: dict = {}
    for r in facts.collect():
        counts[r.key] = counts.get(r.key, 0) + 1
    expected = {k: -(-n // 7) for k, n in counts.items() if n > 7}
    assert hot == expected
    assert hot[1] == 9 and hot[None] == 5


def test_hot_key_rows_spread_over_salts(skewed):
    facts, lookup = skewed
    split = skew_split_join(facts, lookup, "key", "left", rows_per_split=7)
    assert split.where("key = 1").count() == 60
    hot = F.broadcast(hot_keys(facts, "key", 7))
    tagged = facts.join(hot, F.col("key").eqNullSafe(F.col("__hot_key"))).where("key = 1")
    salts = tagged.select(F.pmod(F.xxhash64("fact_id", "key", "level"), F.col("__splits")).alias("s"))
    assert salts.distinct().count() > 1
