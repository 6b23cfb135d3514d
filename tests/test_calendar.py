"""Date dimension: row count, known days and parity with reference SQL."""

from __future__ import annotations

import datetime as dt

import duckdb

from shopmart.operators import calendar
from tests.helpers import _close

AS_OF = dt.date(2024, 3, 1)


def test_dim_dates_rows_and_known_days(spark):
    df = calendar.dim_dates(spark, AS_OF)
    assert df.count() == 4017
    rows = {r.date_day: r for r in df.collect()}
    assert min(rows) == dt.date(2020, 1, 1) and max(rows) == dt.date(2030, 12, 30)
    golden = {
        dt.date(2020, 1, 1): (20200101, 3, "Wednesday", 1, 202001, False, False),
        dt.date(2021, 1, 3): (20210103, 0, "Sunday", 53, 202053, True, False),
        dt.date(2024, 2, 29): (20240229, 4, "Thursday", 9, 202409, False, True),
    }
    for day, expected in golden.items():
        r = rows[day]
        assert (r.date_key, r.day_of_week, r.day_name, r.week_of_year, r.year_week, r.is_weekend,
                r.is_month_end) == expected
    assert rows[AS_OF].is_today and rows[AS_OF - dt.timedelta(days=1)].is_yesterday
    assert rows[dt.date(2024, 2, 1)].days_ago == 29


def test_dim_dates_matches_reference_sql(spark):
    df = calendar.dim_dates(spark, AS_OF)
    cur = duckdb.connect().execute(calendar.dim_dates_sql(AS_OF))
    cols = [d[0] for d in cur.description]
    expected = {r[1]: r for r in cur.fetchall()}
    assert df.columns == cols
    got = {r.date_day: tuple(r) for r in df.collect()}
    assert got.keys() == expected.keys()
    for day, row in got.items():
        assert all(_close(a, b) for a, b in zip(row, expected[day])), (row, expected[day])


def test_spine_and_range_bounds(spark):
    d = dt.date(2024, 2, 28)
    assert calendar.date_spine(spark, d, d).count() == 0
    assert calendar.date_range(spark, d, d).count() == 1
    assert calendar.date_range(spark, d, d - dt.timedelta(days=1)).count() == 0
    days = [r.date_day for r in calendar.date_range(spark, d, dt.date(2024, 3, 1)).orderBy("date_day").collect()]
    assert days == [d, dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
