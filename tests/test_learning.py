"""Churn model, value clusters and demand forecast: labels, quality and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmart.operators import learning
from shopmart.plans import jobs
from shopmart.plans.models import models_from_dir
from tests.helpers import duck_rows, schema_of


@pytest.fixture(scope="module")
def churn(spark, data_root):
    return jobs.customer_churn_model(spark, f"{data_root}/sf0.01").cache()


def test_churn_schema_and_labels(churn, data_root):
    assert schema_of(churn) == [
        ("customer_id", "bigint"), ("label", "int"), ("in_holdout", "boolean"),
        ("churn_probability", "double"),
    ]
    _, expected = duck_rows(
        """
        with o as (select customer_id, order_date from raw_orders
                   where customer_id in (select customer_id from raw_customers))
        select customer_id,
               case when count(*) filter (where order_date >= date '2024-07-01'
                                          and order_date < date '2024-07-01' + 180) > 0
                    then 0 else 1 end as label
        from o where customer_id in (select customer_id from o where order_date < date '2024-07-01')
        group by customer_id
        """,
        f"{data_root}/sf0.01",
    )
    got = {r.customer_id: (r.label, r.in_holdout) for r in churn.collect()}
    assert got == {cid: (label, cid % 5 == 0) for cid, label in expected}


def test_churn_quality_on_holdout(churn):
    probs = [r.churn_probability for r in churn.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = learning.area_under_roc(churn.where("in_holdout")).collect()[0].auc
    assert auc >= 0.65


def test_churn_is_deterministic(spark, data_root, churn):
    again = jobs.customer_churn_model(spark, f"{data_root}/sf0.01")
    first = {r.customer_id: r.churn_probability for r in churn.collect()}
    second = {r.customer_id: r.churn_probability for r in again.collect()}
    assert first == second


def test_area_under_roc_matches_brute_force(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.1), (1, 0.3), (0, 0.3), (0, 0.2)]
    df = spark.createDataFrame(rows, "label int, churn_probability double")
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert learning.area_under_roc(df).collect()[0].auc == pytest.approx(brute)


def test_value_clusters_cover_every_buyer(spark, data_root):
    df = jobs.customer_value_clusters(spark, f"{data_root}/odd")
    _, n = duck_rows(
        "select count(distinct customer_id) from raw_orders "
        "where order_date is not null and customer_id in (select customer_id from raw_customers)",
        f"{data_root}/odd",
    )
    assert df.count() == n[0][0] == df.select("customer_id").distinct().count()
    means = df.groupBy("value_rank").agg(F.avg("monetary").alias("m")).orderBy("value_rank").collect()
    assert [r.value_rank for r in means] == [1, 2, 3, 4]
    assert all(a.m >= b.m for a, b in zip(means, means[1:]))


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, data_root):
    m = models_from_dir(spark, f"{data_root}/sf0.1")
    weekly = learning.weekly_category_units(m.stg_order_items, m.stg_orders, m.stg_products).cache()
    end = dt.date(2024, 12, 30)  # regular orders end here; a few are dated later
    cut = end - dt.timedelta(weeks=12)
    forecast = learning.category_demand_forecast(weekly, cut, horizon=12)
    actual = {
        (r.category, r.week_start): r.units
        for r in weekly.where((F.col("week_start") > F.lit(cut)) & (F.col("week_start") <= F.lit(end))).collect()
    }
    history = weekly.where(F.col("week_start") <= F.lit(cut)).groupBy("category").agg(
        F.sum("units").alias("s"), F.countDistinct("week_start").alias("w")
    )
    flat = {r.category: r.s / r.w for r in history.collect()}
    model_err, flat_err = [], []
    for r in forecast.collect():
        truth = actual.get((r.category, r.week_start), 0.0)
        model_err.append(abs(r.forecast_units - truth))
        flat_err.append(abs(flat[r.category] - truth))
    assert len(model_err) == 12 * len(flat)
    assert np.mean(model_err) <= np.mean(flat_err)


def test_churn_does_not_depend_on_shuffle_partitions(spark, data_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = jobs.customer_churn_model(spark, f"{data_root}/sf0.01").collect()
            found.append({r.customer_id: r.churn_probability for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def _forecasts(spark, data_dir):
    return {r.customer_id: r for r in jobs.customer_spend_forecast(spark, data_dir).collect()}


def test_spend_forecast_finds_the_best_customers(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = _forecasts(spark, data_dir)
    _, rows = duck_rows(
        f"""
        with o as (select * from ({jobs.INT_ORDERS_ENRICHED_SQL}) where customer_id in (select customer_id from raw_customers)),
        s as (select *, case when is_completed then net_total else 0 end as spent from o)
        select customer_id,
               coalesce(sum(spent) filter (where order_date >= date '2024-07-01' and order_date < date '2024-07-01' + 180), 0),
               coalesce(sum(spent) filter (where order_date < date '2024-07-01' and order_date >= date '2024-07-01' - 180), 0)
        from s group by 1 having min(order_date) < date '2024-07-01'
        """,
        data_dir,
    )
    actual = {i: after for i, after, _ in rows}
    before = {i: spent for i, _, spent in rows}
    assert {i: r.actual_spend for i, r in got.items()} == actual
    assert all(r.forecast_spend >= 0 for r in got.values())
    total = float(sum(actual.values()))
    assert total / 2 <= sum(r.forecast_spend for r in got.values()) <= 2 * total

    def top(score):
        return sum(actual[i] for i in sorted(actual, key=lambda i: (-score(i), i))[: len(actual) // 10])

    assert float(top(lambda i: got[i].forecast_spend)) >= 1.02 * float(top(before.get))


def test_spend_forecast_is_repeatable_and_needs_no_history(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert _forecasts(spark, data_dir) == _forecasts(spark, data_dir)
    orders = jobs.int_orders_enriched(spark, data_dir).where("order_date >= date'2024-02-01'")
    recent = learning.customer_spend_forecast(jobs.stg_customers(spark, data_dir), orders, jobs.CHURN_CUTOFF).collect()
    assert recent and all(r.forecast_spend >= 0 for r in recent)
