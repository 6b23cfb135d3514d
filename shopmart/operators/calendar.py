"""Day series and the date dimension.

Days are generated with ``spark.range`` and ``date_add``, which splits into
as many partitions as the session's parallelism and never builds a series
in one row or on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions import calendar as cal


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start``, the end excluded; empty if end <= start."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n_days = max((end_d - start_d).days, 0)
    return spark.range(n_days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date_day")
    )


def date_range(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if start > end."""
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return date_spine(spark, start, end_d + dt.timedelta(days=1))


def date_range_between(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Inclusive day series for bounds held in a one-row DataFrame.

    The bounds stay in Spark: the row is exploded into ``spark.range``-style
    chunks of days, so neither the driver nor one task builds the series.
    A NULL bound or start after end gives no rows.
    """
    chunk = 1000
    b = bounds.select(
        F.col(start_col).alias("s"), F.datediff(F.col(end_col), F.col(start_col)).alias("span")
    ).where(F.col("span") >= 0)
    chunks = b.select(
        "s",
        "span",
        F.explode(F.sequence(F.lit(0), (F.col("span") / chunk).cast("int"))).alias("chunk"),
    ).repartition(F.col("chunk"))
    days = chunks.select(
        "s",
        "span",
        F.explode(
            F.sequence(
                F.col("chunk") * chunk,
                F.least(F.col("chunk") * chunk + chunk - 1, F.col("span")),
            )
        ).alias("offset"),
    )
    return days.select(F.date_add(F.col("s"), F.col("offset")).alias("date_day"))


def dim_dates(
    spark: SparkSession,
    as_of: dt.date,
    start: dt.date | str = "2020-01-01",
    end: dt.date | str = "2030-12-31",
) -> DataFrame:
    """Calendar attributes for every day of the spine (the end excluded).

    ``as_of`` stands in for today in the today, yesterday and days-ago
    columns.  First days of month, quarter and year are dates.
    """
    return calendar_attributes(date_spine(spark, start, end), as_of)


def calendar_attributes(days: DataFrame, as_of: dt.date) -> DataFrame:
    """The date dimension's columns for each ``date_day`` of ``days``."""
    d = F.col("date_day")
    today = F.lit(as_of)
    return days.select(
        cal.date_key(d).alias("date_key"),
        d,
        cal.day_of_week(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        cal.iso_year_week(d).alias("year_week"),
        F.month(d).alias("month_number"),
        cal.month_name(d).alias("month_name"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("first_day_of_year"),
        cal.is_weekend(d).alias("is_weekend"),
        (~cal.is_weekend(d)).alias("is_weekday"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == today).alias("is_today"),
        (d == F.date_sub(today, 1)).alias("is_yesterday"),
        F.datediff(today, d).alias("days_ago"),
    )


def dim_dates_sql(as_of: dt.date, start: str = "2020-01-01", end: str = "2030-12-31") -> str:
    """Reference SQL (DuckDB) for :func:`dim_dates`."""
    days = f"select cast(d as date) as date_day from range(date '{start}', date '{end}', interval 1 day) t(d)"
    return calendar_attributes_sql(as_of, days)


def calendar_attributes_sql(as_of: dt.date, days_sql: str) -> str:
    """Reference SQL (DuckDB) for :func:`calendar_attributes` over the days of ``days_sql``."""
    return f"""
with days as ({days_sql})
select cast(strftime(date_day, '%Y%m%d') as integer) as date_key, date_day,
       cast(dayofweek(date_day) as integer) as day_of_week,
       dayname(date_day) as day_name,
       day(date_day) as day_of_month, dayofyear(date_day) as day_of_year,
       week(date_day) as week_of_year, yearweek(date_day) as year_week,
       month(date_day) as month_number, monthname(date_day) as month_name,
       cast(date_trunc('month', date_day) as date) as first_day_of_month,
       last_day(date_day) as last_day_of_month,
       quarter(date_day) as quarter_number, 'Q' || quarter(date_day) as quarter_name,
       cast(date_trunc('quarter', date_day) as date) as first_day_of_quarter,
       year(date_day) as year_number,
       cast(date_trunc('year', date_day) as date) as first_day_of_year,
       dayofweek(date_day) in (0, 6) as is_weekend,
       dayofweek(date_day) not in (0, 6) as is_weekday,
       day(date_day) = 1 as is_month_start,
       date_day = last_day(date_day) as is_month_end,
       date_day = date '{as_of.isoformat()}' as is_today,
       date_day = date '{as_of.isoformat()}' - 1 as is_yesterday,
       cast(date '{as_of.isoformat()}' - date_day as integer) as days_ago
from days
"""
