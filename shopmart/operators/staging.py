"""Staging: one cleaned row per raw row.

Each function is a narrow projection (no shuffle), so staging fuses into the
scan's whole-stage code and Catalyst prunes the columns a later job does not
use.  Nothing is trimmed, deduplicated or dropped here; cleaning rules that
drop rows live in the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions import money


def stg_customers(raw_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Full name joined by one space (NULL if a part is NULL), email lower-cased.

    ``keep`` names extra input columns carried through unchanged at the end.
    """
    c = F.col
    return raw_customers.select(
        c("customer_id"),
        c("first_name"),
        c("last_name"),
        c("country"),
        c("created_at").cast("date").alias("customer_created_at"),
        F.concat(c("first_name"), F.lit(" "), c("last_name")).alias("full_name"),
        F.lower(c("email")).alias("email"),
        *[c(name) for name in keep],
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Margin = price - cost; margin percent = margin / price x 100 to 2 places."""
    c = F.col
    return raw_products.select(
        c("product_id"),
        c("product_name"),
        c("category"),
        c("price").cast(money.MONEY).alias("price"),
        c("cost").cast(money.MONEY).alias("cost"),
        (c("price") - c("cost")).cast(money.MONEY).alias("profit_margin"),
        c("supplier_id"),
        money.margin_percent(c("price"), c("cost")).alias("profit_margin_percent"),
    )


def stg_orders(raw_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status renamed; ``is_completed`` is an exact match on 'completed', never NULL.

    ``keep`` names extra input columns carried through unchanged at the end.
    """
    c = F.col
    return raw_orders.select(
        c("order_id"),
        c("customer_id"),
        c("order_date").cast("date").alias("order_date"),
        c("status").alias("order_status"),
        c("shipping_method"),
        c("status").eqNullSafe(F.lit("completed")).alias("is_completed"),
        *[c(name) for name in keep],
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Gross, net and discount per line, each exact and rounded to cents on its own."""
    c = F.col
    qty, price, pct = c("quantity"), c("unit_price"), c("discount_percent")
    return raw_order_items.select(
        c("order_item_id"),
        c("order_id"),
        c("product_id"),
        qty,
        price.cast(money.MONEY).alias("unit_price"),
        pct.cast(money.PERCENT).alias("discount_percent"),
        money.gross_amount(qty, price).alias("gross_amount"),
        money.net_amount(qty, price, pct).alias("net_amount"),
        money.discount_amount(qty, price, pct).alias("discount_amount"),
    )


# Reference SQL (DuckDB) stating what each staging job returns.

STG_CUSTOMERS_SQL = """
select customer_id, first_name, last_name, country,
       created_at as customer_created_at,
       first_name || ' ' || last_name as full_name,
       lower(email) as email
from raw_customers
"""

MARGIN_PERCENT_SQL = """
case when price <> 0 then
  (sign(cast((price - cost) * 100 as bigint)) * sign(cast(price * 100 as bigint))
   * ((abs(cast((price - cost) * 100 as bigint)) * 20000 + abs(cast(price * 100 as bigint)))
      // (2 * abs(cast(price * 100 as bigint)))))::double / 100
end
"""

STG_PRODUCTS_SQL = f"""
select product_id, product_name, category, price, cost,
       cast(price - cost as decimal(10,2)) as profit_margin,
       supplier_id,
       {MARGIN_PERCENT_SQL} as profit_margin_percent
from raw_products
"""

STG_ORDERS_SQL = """
select order_id, customer_id, order_date, status as order_status, shipping_method,
       coalesce(status = 'completed', false) as is_completed
from raw_orders
"""

STG_ORDER_ITEMS_SQL = """
select order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
       cast(round(quantity * unit_price, 2) as decimal(10,2)) as gross_amount,
       cast(round(quantity * unit_price * (100 - discount_percent) * 0.01, 2)
            as decimal(10,2)) as net_amount,
       cast(round(quantity * unit_price * discount_percent * 0.01, 2)
            as decimal(10,2)) as discount_amount
from raw_order_items
"""
