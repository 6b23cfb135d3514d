"""CSV seeds: quoting, blanks, NULLs and type failures."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopmart.plans.build import load_seeds
from shopmart.sources.tables import write_csv

# A made-up seed file with awkward fields: a trailing space, a quoted comma,
# an embedded quote and line break, a NULL (empty) and an empty string.
CUSTOMERS_CSV = (
    "customer_id,first_name,last_name,email,created_at,country\n"
    '1,"Ann ",Lee,ANN@X.COM,2024-01-02,USA\n'
    '2,Bo,"Kim, Jr.","bo""q@x.com",2024-01-03,"United\nKingdom"\n'
    '3,明,,"",2024-01-04,usa\n'
)


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    return f"{folder}/{name}"


def test_csv_fields_survive_loading(spark, scratch_dir):
    path = _write(scratch_dir, "raw_customers", CUSTOMERS_CSV)
    counts = load_seeds(spark, {"raw_customers": path}, f"{scratch_dir}/raw").collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("raw_customers", 3)]
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/raw/raw_customers.parquet").collect())
    assert rows == [
        (1, "Ann ", "Lee", "ANN@X.COM", dt.date(2024, 1, 2), "USA"),
        (2, "Bo", "Kim, Jr.", 'bo"q@x.com', dt.date(2024, 1, 3), "United\nKingdom"),
        (3, "明", None, "", dt.date(2024, 1, 4), "usa"),
    ]


def test_written_csv_reads_back_identically(spark, scratch_dir):
    from shopmart.sources.schemas import RAW_PRODUCTS

    rows = [
        (1, " lead space", "Gift Cards", Decimal("0.00"), None, None),
        (2, 'quote " and, comma', None, Decimal("12.50"), Decimal("13.00"), 7),
        (3, "", "electronics", Decimal("99999999.99"), Decimal("0.01"), 60),
    ]
    df = spark.createDataFrame(rows, RAW_PRODUCTS)
    write_csv(df, f"{scratch_dir}/csv/raw_products")
    load_seeds(spark, {"raw_products": f"{scratch_dir}/csv/raw_products"}, f"{scratch_dir}/raw").collect()
    back = spark.read.parquet(f"{scratch_dir}/raw/raw_products.parquet")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_unparseable_field_fails_the_load(spark, scratch_dir):
    bad = CUSTOMERS_CSV + "4,Di,Ng,d@x.com,not-a-date,UK\n"
    path = _write(scratch_dir, "raw_customers", bad)
    with pytest.raises(Exception):
        load_seeds(spark, {"raw_customers": path}, f"{scratch_dir}/raw").collect()
