"""Published staging views: their rows, and what they show after the raw files change."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs, views
from shopmart.sources.schemas import SEED_TABLES
from shopmart.sources.tables import read_source
from tests.helpers import assert_same_rows, schema_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_show_the_staging_models(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(views.publish_staging_views(spark, data_dir), views.PUBLISHED_VIEWS_SQL, data_dir) == 4
    for name in views.STAGING_VIEWS:
        assert_same_rows(spark.table(name), getattr(jobs, f"{name.upper()}_SQL"), data_dir)
        assert schema_of(spark.table(name)) == schema_of(getattr(jobs, name)(spark, data_dir))


@pytest.mark.parametrize("stored", [False, True])
def test_views_follow_the_raw_tables(spark, data_root, scratch_dir, stored):
    for table in SEED_TABLES:
        read_source(spark, f"{data_root}/sf0.001", table).limit(10).write.parquet(f"{scratch_dir}/{table}.parquet")
    if stored:
        for name in views.STAGING_VIEWS:  # session views would hide stored ones
            spark.catalog.dropTempView(name)
    published = views.publish_staging_views(spark, scratch_dir, stored)
    assert {r.view_name: r.row_count for r in published.collect()} == dict.fromkeys(views.STAGING_VIEWS, 10)
    more = read_source(spark, f"{data_root}/sf0.001", "raw_orders").limit(7)
    more.write.mode("append").parquet(f"{scratch_dir}/raw_orders.parquet")
    assert spark.table("stg_orders").count() == 17
    more.limit(0).write.mode("overwrite").parquet(f"{scratch_dir}/raw_orders.parquet")
    assert spark.table("stg_orders").count() == 0
    again = views.publish_staging_views(spark, f"{data_root}/sf0.001", stored)
    assert {r.view_name: r.row_count for r in again.collect()}["stg_orders"] > 10
    if stored:
        for name in views.STAGING_VIEWS:
            spark.sql(f"drop view {name}")
