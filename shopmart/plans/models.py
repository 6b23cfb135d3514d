"""The model graph: raw tables to staging, intermediates and marts.

Models are lazy DataFrames composed in dependency order, so one action plans
the whole chain and Catalyst inlines the intermediates, prunes columns down
to the Parquet scans and pushes filters through the left joins' preserved
sides.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import customers, orders, products, staging
from shopmart.session import reliable_checkpoint
from shopmart.sources.schemas import SEED_TABLES
from shopmart.sources.tables import read_source

# Default clock of the shop's runs: the date standing in for today and the
# audit timestamp written into the marts.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def read_raw(spark: SparkSession, data_dir: str, names: tuple[str, ...] = SEED_TABLES) -> dict[str, DataFrame]:
    return {name: read_source(spark, data_dir, name) for name in names}


@dataclass
class Models:
    """Every model of the star schema over one set of raw tables."""

    raw: dict[str, DataFrame]
    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS
    # Store the enriched orders once (a reliable checkpoint) when both the
    # order fact and the customer dimension read them, so the line table is
    # scanned and aggregated once instead of once per branch.
    share_enriched: bool = False

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["raw_products"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        enriched = orders.int_orders_enriched(self.stg_orders, self.stg_order_items)
        return reliable_checkpoint(enriched) if self.share_enriched else enriched

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return customers.int_customer_orders(self.stg_customers, self.int_orders_enriched, self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.int_customer_orders, self.run_ts)

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.stg_products, self.stg_order_items, self.run_ts)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.fct_orders(self.int_orders_enriched, self.dim_customers, self.run_ts)


def models_from_dir(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    share_enriched: bool = False,
) -> Models:
    return Models(read_raw(spark, data_dir), as_of, run_ts, share_enriched)
