"""Runnable jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables and
returns its result as a lazy DataFrame.  The ``*_SQL`` constants beside the
jobs state the same results in DuckDB SQL over the raw tables registered
under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.keys import NULL_KEY_TEXT
from shopmart.operators import (
    approx,
    calendar,
    customers,
    funnel,
    history,
    insights,
    learning,
    orders,
    products,
    quality,
    recommending,
    reports,
    staging,
    transforms,
    visits,
)
from shopmart.plans import closing, erasing, loads, marts, refreshing, views
from shopmart.plans.models import DEFAULT_AS_OF, DEFAULT_RUN_TS, Models, models_from_dir
from shopmart.session import new_work_dir, reliable_checkpoint
from shopmart.sources.schemas import RAW_SCHEMAS
from shopmart.sources.tables import read_source, table_path

# Day range of the daily sales calendar.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


# Session setting with the date (as 2025-01-31) that stands in for today.
AS_OF_CONF = "shopmart.asOf"


def _as_of(spark: SparkSession) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF.isoformat()))


def _models(spark: SparkSession, data_dir: str, share_enriched: bool = False) -> Models:
    as_of = _as_of(spark)
    return models_from_dir(spark, data_dir, as_of, dt.datetime.combine(as_of, DEFAULT_RUN_TS.time()), share_enriched)


def _fact_models(spark: SparkSession, data_dir: str) -> Models:
    """Models for jobs over the order fact, which reads the enriched orders twice."""
    return _models(spark, data_dir, share_enriched=True)


# Staging -------------------------------------------------------------------

def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers with the full name joined and the email lower-cased."""
    return _models(spark, data_dir).stg_customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products with profit margin and margin percent."""
    return _models(spark, data_dir).stg_products


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order headers with the status renamed and a completed-order flag."""
    return _models(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with exact gross, net and discount amounts."""
    return _models(spark, data_dir).stg_order_items


STG_CUSTOMERS_SQL = staging.STG_CUSTOMERS_SQL
STG_PRODUCTS_SQL = staging.STG_PRODUCTS_SQL
STG_ORDERS_SQL = staging.STG_ORDERS_SQL
STG_ORDER_ITEMS_SQL = staging.STG_ORDER_ITEMS_SQL


# Intermediates and marts ---------------------------------------------------

def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its line totals and value tier."""
    return _models(spark, data_dir).int_orders_enriched


def int_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with order counts, lifetime value, average order value and recency."""
    return _models(spark, data_dir).int_customer_orders


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: order statistics, value segment, activity status."""
    return _models(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: margins, sales over every order status, performance label."""
    return _models(spark, data_dir).dim_products


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact with each customer's current segment and country."""
    return _fact_models(spark, data_dir).fct_orders


def order_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-dimension attributes for every day from the first to the last order date."""
    bounds = read_source(spark, data_dir, "raw_orders").agg(
        F.min("order_date").alias("start"), F.max("order_date").alias("end")
    )
    return calendar.calendar_attributes(calendar.date_range_between(bounds), _as_of(spark))


INT_ORDERS_ENRICHED_SQL = orders.INT_ORDERS_ENRICHED_SQL
INT_CUSTOMER_ORDERS_SQL = customers.int_customer_orders_sql(DEFAULT_AS_OF)
DIM_CUSTOMERS_SQL = customers.dim_customers_sql(DEFAULT_AS_OF, DEFAULT_RUN_TS)
DIM_PRODUCTS_SQL = products.dim_products_sql(DEFAULT_RUN_TS)
FCT_ORDERS_SQL = f"""
select e.order_id, e.customer_id, e.order_date, e.order_status, e.shipping_method, e.is_completed,
       e.order_value_tier, e.total_line_items, e.total_units, e.gross_total, e.total_discount,
       e.net_total, d.customer_segment, d.country as customer_country,
       timestamp '{DEFAULT_RUN_TS.strftime("%Y-%m-%d %H:%M:%S")}' as updated_at
from ({INT_ORDERS_ENRICHED_SQL}) e
left join ({DIM_CUSTOMERS_SQL}) d on e.customer_id = d.customer_id
"""
DIM_DATES_SQL = calendar.dim_dates_sql(DEFAULT_AS_OF)
ORDER_DATE_CALENDAR_SQL = calendar.calendar_attributes_sql(
    DEFAULT_AS_OF,
    "select cast(unnest(generate_series(cast(min(order_date) as timestamp), "
    "cast(max(order_date) as timestamp), interval 1 day)) as date) as date_day from raw_orders",
)


# Reports -------------------------------------------------------------------

def rpt_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime value per segment, activity status and country."""
    return reports.rpt_customer_segments(_models(spark, data_dir).dim_customers)


def rpt_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units, revenue and profit per category."""
    return reports.rpt_category_performance(_models(spark, data_dir).dim_products)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup-month cohort buying in each later month."""
    m = _models(spark, data_dir)
    return reports.cohort_retention(m.stg_customers, m.stg_orders)


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, buyers and net revenue per order month and country."""
    m = _models(spark, data_dir)
    return reports.monthly_revenue_by_country(m.int_orders_enriched, m.stg_customers)


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and completed revenue on every day of the calendar range, zero-filled."""
    m = _models(spark, data_dir)
    return reports.daily_sales_calendar(spark, m.int_orders_enriched, CALENDAR_START, CALENDAR_END)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments disagree with their completed net total."""
    m = _models(spark, data_dir)
    payments = read_source(spark, data_dir, "order_payments")
    return reports.payment_reconciliation(payments, m.int_orders_enriched)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching browse, add to cart, purchase and complete in order."""
    return funnel.conversion_funnel(read_source(spark, data_dir, "web_events"))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site session with its span, events and deepest funnel step."""
    return funnel.event_sessions(read_source(spark, data_dir, "web_events"))


RPT_CUSTOMER_SEGMENTS_SQL = reports.rpt_customer_segments_sql(DIM_CUSTOMERS_SQL)
RPT_CATEGORY_PERFORMANCE_SQL = reports.rpt_category_performance_sql(DIM_PRODUCTS_SQL)
COHORT_RETENTION_SQL = reports.COHORT_RETENTION_SQL_TEMPLATE.format(
    stg_customers=STG_CUSTOMERS_SQL, stg_orders=STG_ORDERS_SQL
)
MONTHLY_REVENUE_BY_COUNTRY_SQL = reports.MONTHLY_REVENUE_BY_COUNTRY_SQL_TEMPLATE.format(fct=FCT_ORDERS_SQL)
DAILY_SALES_CALENDAR_SQL = reports.DAILY_SALES_CALENDAR_SQL_TEMPLATE.format(
    fct=FCT_ORDERS_SQL, start=CALENDAR_START.isoformat(), end=CALENDAR_END.isoformat()
)
PAYMENT_RECONCILIATION_SQL = reports.PAYMENT_RECONCILIATION_SQL_TEMPLATE.format(
    enriched=INT_ORDERS_ENRICHED_SQL
)
CONVERSION_FUNNEL_SQL = funnel.CONVERSION_FUNNEL_SQL
EVENT_SESSIONS_SQL = funnel.EVENT_SESSIONS_SQL


# Data-quality checks -------------------------------------------------------

# Parameters of the shop's standalone checks.
ORDER_STATUSES = ("completed", "cancelled", "pending", "returned")
ORDER_COUNT_BOUNDS = (1, 1_000_000)
NET_TOTAL_BOUNDS = (0, 10_000)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line ids that occur more than once."""
    return quality.check_unique(read_source(spark, data_dir, "raw_order_items"), "order_item_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without an email."""
    return quality.check_not_null(read_source(spark, data_dir, "raw_customers"), "email")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses outside the allowed list, with their counts."""
    return quality.check_accepted_values(read_source(spark, data_dir, "raw_orders"), "status", ORDER_STATUSES)


def check_positive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative line quantities."""
    return quality.check_positive_value(read_source(spark, data_dir, "raw_order_items"), "quantity")


def check_no_negative_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rows with a negative net total."""
    m = _models(spark, data_dir)
    # Filtered before customers join, so only the offending orders are stored.
    negative = reliable_checkpoint(quality.check_no_negative_order_totals(m.int_orders_enriched))
    return orders.fct_orders(negative, m.dim_customers, m.run_ts)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order customer ids that match no customer."""
    return quality.check_relationships(
        read_source(spark, data_dir, "raw_orders"),
        "customer_id",
        read_source(spark, data_dir, "raw_customers"),
        "customer_id",
        spread_by=["order_id"],
    )


def check_row_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order count when it falls outside one to a million."""
    return quality.check_row_count_between(read_source(spark, data_dir, "raw_orders"), *ORDER_COUNT_BOUNDS)


def check_values_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact net totals outside 0 to 10,000."""
    return quality.check_values_between(
        _models(spark, data_dir).int_orders_enriched, "net_total", *NET_TOTAL_BOUNDS, keep=["order_id"]
    )


def check_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored type of the order date when it is not a date."""
    return quality.check_column_type(spark.read.parquet(table_path(data_dir, "raw_orders")), "order_date", "date")


CHECK_UNIQUE_SQL = """
select order_item_id, count(*) as n_records from raw_order_items
where order_item_id is not null group by order_item_id having count(*) > 1
"""
CHECK_NOT_NULL_SQL = "select * from raw_customers where email is null"
CHECK_ACCEPTED_VALUES_SQL = f"""
select status, count(*) as n_records from raw_orders
where status is not null and status not in ({", ".join(f"'{v}'" for v in ORDER_STATUSES)})
group by status
"""
CHECK_POSITIVE_VALUE_SQL = "select quantity from raw_order_items where quantity < 0"
CHECK_NO_NEGATIVE_ORDER_TOTALS_SQL = f"select * from ({FCT_ORDERS_SQL}) f where net_total < 0"
CHECK_RELATIONSHIPS_SQL = """
select o.customer_id from raw_orders o
where o.customer_id is not null
  and not exists (select 1 from raw_customers c where c.customer_id = o.customer_id)
"""
CHECK_ROW_COUNT_BETWEEN_SQL = f"""
select count(*) as row_count from raw_orders
having count(*) not between {ORDER_COUNT_BOUNDS[0]} and {ORDER_COUNT_BOUNDS[1]}
"""
CHECK_VALUES_BETWEEN_SQL = f"""
select order_id, net_total from ({FCT_ORDERS_SQL}) f
where net_total < {NET_TOTAL_BOUNDS[0]} or net_total > {NET_TOTAL_BOUNDS[1]}
"""
CHECK_COLUMN_TYPE_SQL = """
select column_name::varchar as column_name, data_type::varchar as actual_type
from information_schema.columns
where table_name = 'raw_orders' and column_name = 'order_date' and data_type <> 'DATE'
"""


# Helpers over raw tables --------------------------------------------------

# Development filter settings: the target and the look-back in days.
DEV_TARGET = "dev"
DEV_DAYS = 3


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the last few days on the development target."""
    return transforms.recent_rows(
        read_source(spark, data_dir, "raw_orders"), "order_date", _as_of(spark), DEV_DAYS, DEV_TARGET
    )


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories by frequency."""
    return transforms.column_values(read_source(spark, data_dir, "raw_products"), "category")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a hashed key of order id and customer id."""
    orders_df = read_source(spark, data_dir, "raw_orders").select("order_id", "customer_id")
    return transforms.with_surrogate_key(orders_df, ["order_id", "customer_id"], "order_key")


def payments_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in dollars at two and at zero decimal places."""
    return transforms.payments_in_dollars(read_source(spark, data_dir, "order_payments"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    bounds = read_source(spark, data_dir, "raw_orders").agg(
        F.min("order_date").alias("start"), F.max("order_date").alias("end")
    )
    return calendar.date_range_between(bounds)


RECENT_ROWS_SQL = f"""
select * from raw_orders
where order_date >= date '{(DEFAULT_AS_OF - dt.timedelta(days=DEV_DAYS)).isoformat()}'
"""
COLUMN_VALUES_SQL = """
select category, count(*) as n_records,
       cast(row_number() over (order by count(*) desc, category asc nulls last) as integer) as position
from raw_products group by category
"""
SURROGATE_KEY_SQL = f"""
select order_id, customer_id,
       md5(coalesce(cast(order_id as varchar), '{NULL_KEY_TEXT}') || '-' ||
           coalesce(cast(customer_id as varchar), '{NULL_KEY_TEXT}')) as order_key
from raw_orders
"""
PAYMENTS_IN_DOLLARS_SQL = """
select payment_id, order_id,
       cast(round(cast(amount_cents as decimal(18,4)) * 0.01, 2) as decimal(18,2)) as amount_dollars,
       cast(round(cast(amount_cents as decimal(18,4)) * 0.01, 0) as decimal(18,0)) as amount_whole_dollars
from order_payments
"""
DATE_RANGE_SQL = """
with b as (select min(order_date) as s, max(order_date) as e from raw_orders)
select cast(unnest(generate_series(cast(s as timestamp), cast(e as timestamp), interval 1 day)) as date)
         as date_day
from b
"""


# Approximate aggregates ----------------------------------------------------

def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct orders per product."""
    return approx.approx_product_reach(read_source(spark, data_dir, "raw_order_items"))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and approximate distinct buyers per month."""
    return approx.approx_monthly_buyers(read_source(spark, data_dir, "raw_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per shipping method."""
    return approx.approx_order_value_quantiles(_models(spark, data_dir).int_orders_enriched)


# Stored builds ---------------------------------------------------------------

def build_marts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the five marts, replacing those in the target folder (a new one by default)."""
    return marts.build_marts(_models(spark, data_dir), target or new_work_dir(spark, "marts"))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen declared data tests with failure counts and status."""
    return marts.run_data_tests(_models(spark, data_dir))


def order_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined order lines; count lines per reason."""
    out = new_work_dir(spark, "order_lines")
    return marts.validate_order_lines(
        read_source(spark, data_dir, "raw_order_items"),
        read_source(spark, data_dir, "raw_orders"),
        read_source(spark, data_dir, "raw_products"),
        f"{out}/valid_lines",
        f"{out}/quarantined_lines",
    )


ORDER_LINES_VALIDATE_SQL = """
with o as (select distinct order_id from raw_orders),
p as (select distinct product_id from raw_products),
r as (
  select case
    when not exists (select 1 from o where o.order_id = i.order_id) then 'unknown_order'
    when i.product_id is null or not exists (select 1 from p where p.product_id = i.product_id)
      then 'unknown_product'
    when i.quantity is null or i.quantity < 0 then 'bad_quantity'
    when i.unit_price is null or i.unit_price < 0 then 'bad_price'
    when i.discount_percent is null or i.discount_percent < 0 or i.discount_percent > 100
      then 'bad_discount'
    else 'valid' end as reason
  from raw_order_items i
)
select reason, count(*) as row_count from r group by reason
"""


def _data_test_sql(test: quality.DataTest, relation_sql: str) -> str:
    col = test.column_name
    if test.test_name == "unique":
        failures = (
            f"select count(*) from (select {col} from ({relation_sql}) r where {col} is not null "
            f"group by {col} having count(*) > 1) d"
        )
    elif test.test_name == "not_null":
        failures = f"select count(*) from ({relation_sql}) r where {col} is null"
    elif test.test_name == "accepted_values":
        allowed = ", ".join(f"'{v}'" for v in test.values)
        failures = (
            f"select count(distinct {col}) from ({relation_sql}) r "
            f"where {col} is not null and {col} not in ({allowed})"
        )
    elif test.test_name == "positive_value":
        failures = f"select count(*) from ({relation_sql}) r where {col} < 0"
    else:
        failures = f"select count(*) from ({relation_sql}) r where net_total < 0"
    column = "null" if col is None else f"'{col}'"
    return (
        f"select '{test.relation}' as relation, '{test.test_name}' as test_name, "
        f"cast({column} as varchar) as column_name, cast(({failures}) as bigint) as failures"
    )


_TESTED_RELATION_SQL = {
    "raw_customers": "select * from raw_customers",
    "int_orders_enriched": INT_ORDERS_ENRICHED_SQL,
    "int_customer_orders": INT_CUSTOMER_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fct_orders": FCT_ORDERS_SQL,
}
RUN_DATA_TESTS_SQL = (
    "select *, case when failures = 0 then 'pass' else 'fail' end as status from ("
    + "\nunion all\n".join(
        _data_test_sql(t, _TESTED_RELATION_SQL[t.relation]) for t in quality.DECLARED_TESTS
    )
    + ") t"
)


# History and incremental loads ---------------------------------------------

# The moment the point-in-time customer view looks at.
HISTORY_AT = dt.datetime(2024, 11, 15, 0, 0, 0)


def customers_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run every extract not yet in the target's type-2 history through it, writing after each run."""
    extracts = read_source(spark, data_dir, "customer_extracts")
    return loads.snapshot_extract_runs(spark, extracts, target or new_work_dir(spark, "customers_snapshot"))


def customer_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recorded version at a past moment."""
    hist = loads.history_from_extracts(read_source(spark, data_dir, "customer_extracts"))
    return history.history_as_of(hist, HISTORY_AT).select(
        "customer_id", "full_name", "email", "country", "valid_from", "valid_to"
    )


def orders_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the customer's country as recorded on the order date."""
    hist = loads.history_from_extracts(read_source(spark, data_dir, "customer_extracts"))
    orders_df = read_source(spark, data_dir, "raw_orders").select("order_id", "customer_id", "order_date")
    return history.attribute_at_event(
        orders_df, hist, "customer_id", F.col("order_date"), "country", "country_at_order"
    )


def incremental_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load what the target (a new one by default) lacks of the change feed and return it."""
    feed = read_source(spark, data_dir, "order_feed")
    return loads.load_orders_incrementally(spark, feed, target or new_work_dir(spark, "incremental_orders"))


def incremental_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the incremental load offered but did not apply, with the reason."""
    return loads.skipped_feed_rows(read_source(spark, data_dir, "order_feed"))


_HISTORY_SQL = """
with s as (
  select customer_id, first_name, last_name, country, created_at as customer_created_at,
         first_name || ' ' || last_name as full_name, lower(email) as email, extracted_at
  from customer_extracts
),
p as (
  select *, lag(email) over w as prev_email, lag(country) over w as prev_country,
         row_number() over w as n
  from s window w as (partition by customer_id order by extracted_at)
),
v as (
  select * from p
  where n = 1 or email is distinct from prev_email or country is distinct from prev_country
)
select customer_id, first_name, last_name, country, customer_created_at, full_name, email,
       md5(cast(customer_id as varchar) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S')) as scd_id,
       extracted_at as updated_at, extracted_at as valid_from,
       lead(extracted_at) over (partition by customer_id order by extracted_at) as valid_to
from v
"""
CUSTOMERS_SNAPSHOT_SQL = _HISTORY_SQL
CUSTOMER_HISTORY_AS_OF_SQL = f"""
select customer_id, full_name, email, country, valid_from, valid_to
from ({_HISTORY_SQL}) h
where valid_from <= timestamp '{HISTORY_AT.isoformat(sep=" ")}'
  and (valid_to is null or timestamp '{HISTORY_AT.isoformat(sep=" ")}' < valid_to)
"""
ORDERS_COUNTRY_AT_ORDER_TIME_SQL = f"""
select o.order_id, o.customer_id, o.order_date, h.country as country_at_order
from raw_orders o left join ({_HISTORY_SQL}) h
  on o.customer_id = h.customer_id
 and h.valid_from <= cast(o.order_date as timestamp)
 and (h.valid_to is null or cast(o.order_date as timestamp) < h.valid_to)
"""
_PLANNED_FEED_SQL = """
with f as (
  select order_id, customer_id, order_date, status as order_status, shipping_method,
         coalesce(status = 'completed', false) as is_completed, loaded_at,
         cast(loaded_at as date) as run_day
  from order_feed
),
o as (
  select * exclude (rn) from (
    select *, row_number() over (partition by run_day, order_id order by loaded_at desc) as rn from f
  ) where rn = 1
),
d as (select run_day, max(order_date) as day_max from o group by run_day),
r as (
  select run_day,
         max(day_max) over (order by run_day rows between unbounded preceding and 1 preceding)
           as target_max_date,
         row_number() over (order by run_day) = 1 as is_first
  from d
),
pl as (
  select o.*, r.target_max_date, r.is_first,
         coalesce(r.is_first or (o.order_date is not null and o.order_date > r.target_max_date), false)
           as applied
  from o join r on o.run_day = r.run_day
)
"""
INCREMENTAL_ORDERS_SQL = _PLANNED_FEED_SQL + """
select order_id, customer_id, order_date, order_status, shipping_method, is_completed, loaded_at
from (
  select *, row_number() over (partition by order_id order by loaded_at desc) as rn2
  from pl where applied
) where rn2 = 1
"""
INCREMENTAL_SKIPPED_ROWS_SQL = _PLANNED_FEED_SQL + """
select order_id, order_date, order_status as status, loaded_at, target_max_date,
       case when order_date is null then 'null_date' else 'not_after_max' end as reason
from pl where not applied and not is_first
"""


# Learned views -----------------------------------------------------------------

# Cutoff of the churn model and its look-ahead in days.
CHURN_CUTOFF = dt.date(2024, 7, 1)
CHURN_HORIZON_DAYS = 180
FORECAST_WEEKS = 12


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per eligible customer from a model trained off the holdout."""
    m = _models(spark, data_dir)
    return learning.customer_churn_model(
        m.stg_customers, m.int_orders_enriched, CHURN_CUTOFF, CHURN_HORIZON_DAYS
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer is likely to spend in the half year after the cutoff, beside what they did spend."""
    m = _models(spark, data_dir, share_enriched=True)
    return learning.customer_spend_forecast(m.stg_customers, m.int_orders_enriched, CHURN_CUTOFF, CHURN_HORIZON_DAYS)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend, ranked by value."""
    m = _models(spark, data_dir)
    known = m.int_orders_enriched.join(m.stg_customers.select("customer_id"), "customer_id", "left_semi")
    return learning.customer_value_clusters(known, _as_of(spark))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units forecast per category for the weeks after the data ends."""
    m = _models(spark, data_dir)
    weekly = reliable_checkpoint(
        learning.weekly_category_units(m.stg_order_items, m.stg_orders, m.stg_products)
    )
    return learning.category_demand_forecast(weekly, horizon=FORECAST_WEEKS)


def category_counts_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per category for each supplier, one count column per category."""
    return transforms.pivot_counts(read_source(spark, data_dir, "raw_products"), ["supplier_id"], "category")


# Building blocks shown on their own ---------------------------------------------

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, units and gross, discount and net sums per order id of the lines."""
    return orders.order_totals(_models(spark, data_dir).stg_order_items)


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts, lifetime value, average order value and order dates per customer id."""
    return customers.customer_order_stats(_models(spark, data_dir).int_orders_enriched)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, units and net revenue per product id of the lines."""
    return products.product_sales(_models(spark, data_dir).stg_order_items)


def order_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net revenue per order value tier."""
    return reports.label_summary(
        _models(spark, data_dir).int_orders_enriched, "order_value_tier", "orders", "net_total", "net_revenue"
    )


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime value per value segment."""
    return reports.label_summary(
        _models(spark, data_dir).dim_customers, "customer_segment", "customers", "lifetime_value"
    )


def activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per activity status."""
    return reports.label_summary(_models(spark, data_dir).dim_customers, "activity_status", "customers")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue per performance label."""
    return reports.label_summary(
        _models(spark, data_dir).dim_products, "performance", "products", "total_revenue", "revenue"
    )


ORDER_TOTALS_SQL = f"""
with i as ({STG_ORDER_ITEMS_SQL})
select order_id, count(*) as total_line_items, sum(quantity) as total_units,
       cast(sum(gross_amount) as decimal(20,2)) as gross_total,
       cast(sum(discount_amount) as decimal(20,2)) as total_discount,
       cast(sum(net_amount) as decimal(20,2)) as net_total
from i group by order_id
"""
CUSTOMER_ORDER_STATS_SQL = f"""
select customer_id, count(*) as total_orders,
       count(*) filter (where is_completed) as completed_orders,
       count(*) filter (where order_status = 'cancelled') as cancelled_orders,
       count(*) filter (where order_status = 'returned') as returned_orders,
       cast(sum(case when is_completed then net_total else 0 end) as decimal(30,2)) as lifetime_value,
       min(order_date) as first_order_date, max(order_date) as last_order_date,
       cast(sum(case when is_completed then net_total else 0 end) as double) / count(*) as avg_order_value
from ({INT_ORDERS_ENRICHED_SQL}) e where customer_id is not null group by customer_id
"""
PRODUCT_SALES_SQL = f"""
select product_id, count(distinct order_id) as times_ordered, sum(quantity) as total_units_sold,
       cast(sum(net_amount) as decimal(20,2)) as total_revenue
from ({STG_ORDER_ITEMS_SQL}) i group by product_id
"""
ORDER_VALUE_TIER_SQL = f"""
select order_value_tier, count(*) as orders, cast(sum(net_total) as decimal(38,2)) as net_revenue
from ({INT_ORDERS_ENRICHED_SQL}) e group by 1
"""
CUSTOMER_SEGMENT_SQL = f"""
select customer_segment, count(*) as customers,
       cast(sum(lifetime_value) as decimal(38,2)) as lifetime_value
from ({DIM_CUSTOMERS_SQL}) d group by 1
"""
ACTIVITY_STATUS_SQL = f"""
select activity_status, count(*) as customers from ({DIM_CUSTOMERS_SQL}) d group by 1
"""
PRODUCT_PERFORMANCE_SQL = f"""
select performance, count(*) as products, cast(sum(total_revenue) as decimal(38,2)) as revenue
from ({DIM_PRODUCTS_SQL}) p group by 1
"""


BUILD_MARTS_SQL = f"""
select 'dim_customers' as table_name, count(*) as row_count from raw_customers
union all select 'dim_products', count(*) from raw_products
union all select 'fct_orders', count(*) from raw_orders
union all select 'dim_dates', count(*) from ({DIM_DATES_SQL}) d
union all select 'rpt_customer_segments', count(*) from (
  select distinct customer_segment, activity_status, country from ({DIM_CUSTOMERS_SQL}) c
) r
"""


def shipping_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and share of the month per shipping method."""
    return reports.shipping_mix_by_month(_models(spark, data_dir).stg_orders)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive completed orders, bucketed per customer segment."""
    m = _models(spark, data_dir)
    return reports.repeat_purchase_interval(m.stg_orders, m.dim_customers)


SHIPPING_MIX_BY_MONTH_SQL = reports.SHIPPING_MIX_BY_MONTH_SQL_TEMPLATE.format(stg_orders=STG_ORDERS_SQL)
REPEAT_PURCHASE_INTERVAL_SQL = reports.REPEAT_PURCHASE_INTERVAL_SQL_TEMPLATE.format(
    stg_orders=STG_ORDERS_SQL, dim_customers=DIM_CUSTOMERS_SQL
)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units, revenue and profit per supplier id, over every order status."""
    return reports.rpt_category_performance(_models(spark, data_dir).dim_products, by="supplier_id")


SUPPLIER_PERFORMANCE_SQL = reports.rpt_category_performance_sql(DIM_PRODUCTS_SQL, by="supplier_id")


def monthly_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured and refunded dollars per payment month and the refunded share."""
    return reports.monthly_refund_rate(read_source(spark, data_dir, "order_payments"))


MONTHLY_REFUND_RATE_SQL = reports.MONTHLY_REFUND_RATE_SQL


# Analyses across customers, baskets and months ------------------------------------

def activity_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between activity statuses from month to month."""
    m = _models(spark, data_dir)
    return insights.activity_migration(m.stg_customers, m.stg_orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products ordered together, with shares and lift."""
    return insights.products_bought_together(read_source(spark, data_dir, "raw_order_items"))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each customer account, by shared addresses."""
    return insights.customer_identities(
        read_source(spark, data_dir, "raw_customers"), read_source(spark, data_dir, "customer_extracts")
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and value range of every raw column."""
    profiles = [insights.column_profiles(read_source(spark, data_dir, name), name) for name in RAW_SCHEMAS]
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.union(profile)
    return result


def monthly_close(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Close finished months into the target table (a new one by default) and report corrections."""
    return closing.close_months(
        spark,
        read_source(spark, data_dir, "order_feed"),
        _models(spark, data_dir).stg_order_items,
        target or new_work_dir(spark, "monthly_close"),
    )


ACTIVITY_MIGRATION_SQL = insights.ACTIVITY_MIGRATION_SQL
PRODUCTS_BOUGHT_TOGETHER_SQL = insights.PRODUCTS_BOUGHT_TOGETHER_SQL
CUSTOMER_IDENTITIES_SQL = insights.CUSTOMER_IDENTITIES_SQL
MONTHLY_CLOSE_SQL = closing.MONTHLY_CLOSE_SQL_TEMPLATE.format(stg_order_items=STG_ORDER_ITEMS_SQL)


# Customers' next steps -----------------------------------------------------------

def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging models as named views that always show the current raw data, with their row counts."""
    return views.publish_staging_views(spark, data_dir)


def last_visit_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site visit that each order is credited to, with the page or campaign link where it began."""
    return visits.last_visit_before_order(read_source(spark, data_dir, "order_feed"), read_source(spark, data_dir, "web_events"))


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon customers order again after each order, counting those who haven't yet."""
    customers, orders = (read_source(spark, data_dir, name) for name in ("raw_customers", "raw_orders"))
    return visits.time_to_next_order(customers, orders, CALENDAR_END)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products that each customer is likeliest to buy next, learned from purchases before the cutoff."""
    orders, items, customers, products = (
        read_source(spark, data_dir, name) for name in ("raw_orders", "raw_order_items", "raw_customers", "raw_products")
    )
    purchases = (
        items.select("order_id", "product_id").join(orders.select("order_id", "customer_id", "order_date"), "order_id")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    return recommending.product_recommendations(purchases, CHURN_CUTOFF)


def order_fact_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The order fact after each month's order changes, with the months that added and last changed each row."""
    m = _models(spark, data_dir)
    feed = read_source(spark, data_dir, "order_feed")
    return refreshing.refresh_order_fact(
        spark, feed, m.stg_order_items, m.stg_customers, target or new_work_dir(spark, "order_fact_refresh")
    )


# Customers last active before this day are erased.
ERASED_BEFORE = dt.date(2023, 1, 1)


def erase_inactive_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write copies of the customer tables without the personal data of long inactive customers."""
    names = ("raw_customers", "raw_orders", "customer_extracts", "web_events")
    raw = {name: read_source(spark, data_dir, name) for name in names}
    return erasing.erase_inactive_customers(raw, ERASED_BEFORE, target or new_work_dir(spark, "erased"))


PUBLISH_STAGING_VIEWS_SQL = views.PUBLISHED_VIEWS_SQL
LAST_VISIT_BEFORE_ORDER_SQL = visits.LAST_VISIT_BEFORE_ORDER_SQL
TIME_TO_NEXT_ORDER_SQL = visits.TIME_TO_NEXT_ORDER_SQL_TEMPLATE.format(as_of=CALENDAR_END)
ORDER_FACT_REFRESH_SQL = refreshing.ORDER_FACT_REFRESH_SQL_TEMPLATE.format(stg_order_items=STG_ORDER_ITEMS_SQL)
ERASE_INACTIVE_CUSTOMERS_SQL = erasing.ERASE_INACTIVE_CUSTOMERS_SQL_TEMPLATE.format(
    history=CUSTOMERS_SNAPSHOT_SQL, before=ERASED_BEFORE
)
