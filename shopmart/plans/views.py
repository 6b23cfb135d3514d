"""The staging models as named views over the raw tables' files.

A view made from a DataFrame keeps the list of files found when it was made.
These views are stored as SQL text instead, so each read by name looks at the
raw folder again and shows rows that were added or replaced since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.sources.tables import table_path

# What each view selects from the files of its raw table; `operators/staging.py` holds the same models as DataFrames.
STAGING_VIEWS = {
    "stg_customers": (
        "raw_customers",
        """
        select customer_id, first_name, last_name, country, cast(created_at as date) as customer_created_at,
               first_name || ' ' || last_name as full_name, lower(email) as email
        """,
    ),
    "stg_products": (
        "raw_products",
        """
        select product_id, product_name, category, price, cost,
               cast(price - cost as decimal(10,2)) as profit_margin, supplier_id,
               case when price <> 0 then
                 cast(sign(price - cost) * sign(price)
                      * ((abs(cast((price - cost) * 100 as bigint)) * 20000 + abs(cast(price * 100 as bigint)))
                         div (2 * abs(cast(price * 100 as bigint)))) as double) / 100
               end as profit_margin_percent
        """,
    ),
    "stg_orders": (
        "raw_orders",
        """
        select order_id, customer_id, cast(order_date as date) as order_date, status as order_status,
               shipping_method, status <=> 'completed' as is_completed
        """,
    ),
    "stg_order_items": (
        "raw_order_items",
        """
        select order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
               cast(round(quantity * unit_price, 2) as decimal(10,2)) as gross_amount,
               cast(round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) as decimal(10,2)) as net_amount,
               cast(round(quantity * unit_price * discount_percent * 0.01, 2) as decimal(10,2)) as discount_amount
        """,
    ),
}


def publish_staging_views(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Publish the four staging models by name, replacing earlier views; returns (view_name, row_count).

    The counts are read through the published names.  By default a view lives
    as long as the session; with ``stored`` it goes to the session's catalog,
    where other sessions find it too.
    """
    kind = "view" if stored else "temporary view"
    for name, (table, columns) in STAGING_VIEWS.items():
        path = table_path(data_dir, table).replace("`", "``")
        spark.sql(f"create or replace {kind} {name} as {columns} from parquet.`{path}`")
    counts = [f"select '{name}' as view_name, count(*) as row_count from {name}" for name in STAGING_VIEWS]
    return spark.sql(" union all ".join(counts))


PUBLISHED_VIEWS_SQL = " union all ".join(
    f"select '{name}' as view_name, count(*) as row_count from {table}" for name, (table, _) in STAGING_VIEWS.items()
)
