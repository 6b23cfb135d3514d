"""Declared schemas of the raw tables the jobs receive.

Money is decimal(10,2), discounts decimal(5,2) on a 0-100 scale, dates are
DATE and arrival or event times are timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(10, 2)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", _MONEY),
        T.StructField("cost", _MONEY),
        T.StructField("supplier_id", T.LongType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
    ]
)

RAW_ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", _MONEY),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
    ]
)

ORDER_FEED = T.StructType(
    RAW_ORDERS.fields + [T.StructField("loaded_at", T.TimestampNTZType())]
)

CUSTOMER_EXTRACTS = T.StructType(
    RAW_CUSTOMERS.fields + [T.StructField("extracted_at", T.TimestampNTZType())]
)

ORDER_PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "order_feed": ORDER_FEED,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "order_payments": ORDER_PAYMENTS,
    "web_events": WEB_EVENTS,
}

SEED_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")
