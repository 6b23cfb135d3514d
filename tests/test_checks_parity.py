"""Checks, helpers, the test suite and the line quarantine against reference SQL."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs
from tests.helpers import assert_same_rows, duck_rows, schema_of

CASES = {
    "check_unique": (jobs.check_unique, jobs.CHECK_UNIQUE_SQL,
                     [("order_item_id", "bigint"), ("n_records", "bigint")]),
    "check_not_null": (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL,
                       [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                        ("email", "string"), ("created_at", "date"), ("country", "string")]),
    "check_accepted_values": (jobs.check_accepted_values, jobs.CHECK_ACCEPTED_VALUES_SQL,
                              [("status", "string"), ("n_records", "bigint")]),
    "check_positive_value": (jobs.check_positive_value, jobs.CHECK_POSITIVE_VALUE_SQL,
                             [("quantity", "bigint")]),
    "check_no_negative_order_totals": (jobs.check_no_negative_order_totals,
                                       jobs.CHECK_NO_NEGATIVE_ORDER_TOTALS_SQL, None),
    "check_relationships": (jobs.check_relationships, jobs.CHECK_RELATIONSHIPS_SQL,
                            [("customer_id", "bigint")]),
    "check_row_count_between": (jobs.check_row_count_between, jobs.CHECK_ROW_COUNT_BETWEEN_SQL,
                                [("row_count", "bigint")]),
    "check_values_between": (jobs.check_values_between, jobs.CHECK_VALUES_BETWEEN_SQL,
                             [("order_id", "bigint"), ("net_total", "decimal(20,2)")]),
    "check_column_type": (jobs.check_column_type, jobs.CHECK_COLUMN_TYPE_SQL,
                          [("column_name", "string"), ("actual_type", "string")]),
    "recent_rows": (jobs.recent_rows, jobs.RECENT_ROWS_SQL,
                    [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                     ("status", "string"), ("shipping_method", "string")]),
    "column_values": (jobs.column_values, jobs.COLUMN_VALUES_SQL,
                      [("category", "string"), ("n_records", "bigint"), ("position", "int")]),
    "surrogate_key": (jobs.surrogate_key, jobs.SURROGATE_KEY_SQL,
                      [("order_id", "bigint"), ("customer_id", "bigint"), ("order_key", "string")]),
    "payments_in_dollars": (jobs.payments_in_dollars, jobs.PAYMENTS_IN_DOLLARS_SQL,
                            [("payment_id", "bigint"), ("order_id", "bigint"),
                             ("amount_dollars", "decimal(18,2)"),
                             ("amount_whole_dollars", "decimal(18,0)")]),
    "date_range": (jobs.date_range, jobs.DATE_RANGE_SQL, [("date_day", "date")]),
    "run_data_tests": (jobs.run_data_tests, jobs.RUN_DATA_TESTS_SQL,
                       [("relation", "string"), ("test_name", "string"), ("column_name", "string"),
                        ("failures", "bigint"), ("status", "string")]),
    "order_lines_validate": (jobs.order_lines_validate, jobs.ORDER_LINES_VALIDATE_SQL,
                             [("reason", "string"), ("row_count", "bigint")]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_reference_sql(spark, data_root, folder, name):
    job, sql, schema = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    if schema is not None:
        assert schema_of(df) == schema
    assert_same_rows(df, sql, data_dir)


def test_suite_flags_the_declared_status_list(spark, data_root):
    """The declared activity list lacks 'Never Ordered', so that test fails when such customers exist."""
    rows = {(r.relation, r.test_name, r.column_name): r for r in jobs.run_data_tests(spark, f"{data_root}/sf0.01").collect()}
    assert len(rows) == 18
    status = rows[("dim_customers", "accepted_values", "activity_status")]
    _, never = duck_rows(
        f"select count(*) from ({jobs.DIM_CUSTOMERS_SQL}) d where activity_status = 'Never Ordered'",
        f"{data_root}/sf0.01",
    )
    assert (status.failures > 0) == (never[0][0] > 0)
    assert rows[("raw_customers", "unique", "customer_id")].status == "pass"


def test_quarantine_counts_cover_every_line(spark, data_root):
    data_dir = f"{data_root}/odd"
    total = sum(r.row_count for r in jobs.order_lines_validate(spark, data_dir).collect())
    _, n = duck_rows("select count(*) from raw_order_items", data_dir)
    assert total == n[0][0]


def test_pivot_counts_match_brute_force(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    jobs.category_counts_by_supplier(spark, data_dir).write.parquet(f"{scratch_dir}/pivot")
    got = spark.read.parquet(f"{scratch_dir}/pivot")
    _, rows = duck_rows("select supplier_id, category, count(*) from raw_products group by 1, 2", data_dir)
    _, totals = duck_rows("select category from raw_products group by 1 order by count(*) desc, 1 nulls last", data_dir)
    categories = [t[0] for t in totals]
    assert [c.rsplit("_", 1)[0].lower() for c in got.columns[1:]] == [(c or "null").lower() for c in categories]
    expected = {(s, c): n for s, c, n in rows}
    found = got.collect()
    assert len(found) == len({s for s, _, _ in rows})
    for r in found:
        assert list(r)[1:] == [expected.get((r.supplier_id, c), 0) for c in categories]


def test_stored_type_of_the_order_date(spark, data_root, scratch_dir):
    orders = spark.read.parquet(f"{data_root}/odd/raw_orders.parquet")
    orders.withColumn("order_date", orders.order_date.cast("string")).write.parquet(f"{scratch_dir}/text/raw_orders.parquet")
    orders.drop("order_date").write.parquet(f"{scratch_dir}/none/raw_orders.parquet")
    assert jobs.check_column_type(spark, f"{data_root}/odd").count() == 0
    assert [tuple(r) for r in jobs.check_column_type(spark, f"{scratch_dir}/text").collect()] == [("order_date", "string")]
    assert [tuple(r) for r in jobs.check_column_type(spark, f"{scratch_dir}/none").collect()] == [("order_date", None)]
