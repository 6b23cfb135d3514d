"""Invariants on the dirty tables: grains hold and revenue agrees across levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmart.plans.models import models_from_dir
from shopmart.sources.tables import read_source


@pytest.fixture(scope="module")
def models(spark, data_root):
    return models_from_dir(spark, f"{data_root}/odd")


def test_joins_keep_their_grain(spark, data_root, models):
    raw = {n: read_source(spark, f"{data_root}/odd", n).count() for n in ("raw_customers", "raw_products", "raw_orders")}
    assert models.dim_customers.count() == raw["raw_customers"]
    assert models.dim_products.count() == raw["raw_products"]
    assert models.int_orders_enriched.count() == raw["raw_orders"]
    assert models.fct_orders.count() == raw["raw_orders"]
    assert models.fct_orders.select("order_id").distinct().count() == raw["raw_orders"]


def test_net_revenue_agrees_across_levels(models):
    lines = models.stg_order_items
    orders = models.stg_orders.select("order_id")
    line_net = lines.join(orders, "order_id", "left_semi").agg(F.sum("net_amount")).collect()[0][0]
    order_net = models.int_orders_enriched.agg(F.sum("net_total")).collect()[0][0]
    assert line_net == order_net
    products = models.stg_products.select("product_id")
    product_line_net = lines.join(products, "product_id", "left_semi").agg(F.sum("net_amount")).collect()[0][0]
    product_net = models.dim_products.agg(F.sum("total_revenue")).collect()[0][0]
    assert product_line_net == product_net


def test_lifetime_value_is_completed_net_of_known_customers(models):
    customers = models.stg_customers.select("customer_id")
    completed = (
        models.int_orders_enriched.where("is_completed")
        .join(customers, "customer_id", "left_semi")
        .agg(F.sum("net_total"))
        .collect()[0][0]
    )
    ltv = models.dim_customers.agg(F.sum("lifetime_value")).collect()[0][0]
    assert completed == ltv


def test_segment_report_adds_up(models):
    totals = models.dim_customers.agg(F.count(F.lit(1)), F.sum("lifetime_value")).collect()[0]
    from shopmart.operators.reports import rpt_customer_segments

    report = rpt_customer_segments(models.dim_customers).agg(F.sum("customer_count"), F.sum("total_ltv")).collect()[0]
    assert (report[0], report[1]) == (totals[0], totals[1])
