"""Data-quality checks.

Each check returns a DataFrame of violations and passes when it is empty.
Checks filter or aggregate on the executors; only the suite's per-test
counts ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmart.functions.labels import CUSTOMER_SEGMENTS
from shopmart.operators.joins import skew_split_join


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact, case-sensitive), with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_positive_value(df: DataFrame, column: str) -> DataFrame:
    """The column's values below zero, one row per offending row; 0 and NULL pass."""
    return df.where(F.col(column) < 0).select(column)


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Whole rows for which ``predicate`` is true."""
    return df.where(predicate)


def check_no_negative_order_totals(fct_orders: DataFrame) -> DataFrame:
    """Order fact rows with a negative net total; zero passes."""
    return failing_rows(fct_orders, F.col("net_total") < 0)


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """One row per child row whose non-NULL ``column`` matches no parent ``field``.

    An anti join against the parent's distinct keys; a child key holding many
    rows is split across tasks by :func:`~shopmart.operators.joins.skew_split_join`,
    for which ``spread_by`` names columns that tell its rows apart.
    """
    parent_keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    children = child.select(column, *spread_by).where(F.col(column).isNotNull())
    return skew_split_join(children, parent_keys, column, "left_anti").select(column)


def check_row_count_between(df: DataFrame, min_value: int, max_value: int) -> DataFrame:
    """One row with the row count when it lies outside [min_value, max_value]."""
    return (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .where(~F.col("row_count").between(min_value, max_value))
    )


def check_values_between(
    df: DataFrame, column: str, min_value, max_value, keep: Sequence[str] = ()
) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    return df.where((c < F.lit(min_value)) | (c > F.lit(max_value))).select(*keep, column)


def check_column_type(df: DataFrame, column: str, expected: T.DataType | str) -> DataFrame:
    """One row when ``column``'s type in ``df`` differs from ``expected``.

    Only the schema is read.  A missing column reports a NULL type.
    """
    expected_name = expected if isinstance(expected, str) else expected.simpleString()
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    actual = fields.get(column)
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("actual_type", T.StringType())]
    )
    rows = [] if actual == expected_name.lower() else [(column, actual)]
    return df.sparkSession.createDataFrame(rows, schema)


# The suite ------------------------------------------------------------------

@dataclass(frozen=True)
class DataTest:
    """One declared test: a relation, a test kind and its column."""

    relation: str
    test_name: str
    column_name: str | None
    values: tuple[str, ...] = ()


# The shop's declared tests.
ACCEPTED_SEGMENTS = CUSTOMER_SEGMENTS
DECLARED_ACTIVITY_STATUSES = ("Active", "At Risk", "Dormant", "Churned", "Never Purchased")

DECLARED_TESTS: tuple[DataTest, ...] = (
    DataTest("raw_customers", "unique", "customer_id"),
    DataTest("raw_customers", "not_null", "customer_id"),
    DataTest("int_orders_enriched", "unique", "order_id"),
    DataTest("int_orders_enriched", "not_null", "order_id"),
    DataTest("int_customer_orders", "unique", "customer_id"),
    DataTest("int_customer_orders", "not_null", "customer_id"),
    DataTest("dim_customers", "unique", "customer_id"),
    DataTest("dim_customers", "not_null", "customer_id"),
    DataTest("dim_customers", "accepted_values", "customer_segment", ACCEPTED_SEGMENTS),
    DataTest("dim_customers", "accepted_values", "activity_status", DECLARED_ACTIVITY_STATUSES),
    DataTest("dim_products", "unique", "product_id"),
    DataTest("dim_products", "not_null", "product_id"),
    DataTest("dim_products", "not_null", "price"),
    DataTest("dim_products", "positive_value", "price"),
    DataTest("fct_orders", "unique", "order_id"),
    DataTest("fct_orders", "not_null", "order_id"),
    DataTest("fct_orders", "not_null", "net_total"),
    DataTest("fct_orders", "no_negative_order_totals", None),
)


def _relation_failures(relation: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Failure counts of every test on one relation, in one pass over it.

    Row rules (NULLs, negatives, values outside a list) are flags summed by
    one aggregate; the uniqueness rule groups by the key first, and the
    row flags ride along as partial sums, so the relation is read once.
    """
    c = F.col
    key_tests = [t for t in tests if t.test_name == "unique"]
    key = key_tests[0].column_name if key_tests else None
    flags: dict[int, Column] = {}
    value_tests: dict[int, Column] = {}
    for i, t in enumerate(tests):
        if t.test_name == "not_null":
            flags[i] = c(t.column_name).isNull()
        elif t.test_name == "positive_value":
            flags[i] = c(t.column_name) < 0
        elif t.test_name == "no_negative_order_totals":
            flags[i] = c("net_total") < 0
        elif t.test_name == "accepted_values":
            value_tests[i] = F.when(
                c(t.column_name).isNotNull() & ~c(t.column_name).isin(*t.values), c(t.column_name)
            )
    if key is not None:
        grouped = df.groupBy(c(key).alias("__key")).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(flag).alias(f"__f{i}") for i, flag in flags.items()],
        )
        agg_exprs = [F.count_if(c("__key").isNotNull() & (c("__n") > 1)).alias("__unique")]
        agg_exprs += [F.sum(f"__f{i}").alias(f"__f{i}") for i in flags]
        totals = grouped.agg(*agg_exprs)
    else:
        totals = df.agg(*[F.count_if(flag).alias(f"__f{i}") for i, flag in flags.items()])
    if value_tests:
        values = df.agg(*[F.count_distinct(expr).alias(f"__f{i}") for i, expr in value_tests.items()])
        totals = totals.unionByName(values, allowMissingColumns=True).agg(
            *[F.max(col).alias(col) for col in totals.columns + [f"__f{i}" for i in value_tests]]
        )
    rows = []
    for i, t in enumerate(tests):
        count_col = "__unique" if t.test_name == "unique" else f"__f{i}"
        rows.append(
            F.struct(
                F.lit(t.relation).alias("relation"),
                F.lit(t.test_name).alias("test_name"),
                F.lit(t.column_name).cast("string").alias("column_name"),
                F.coalesce(c(count_col), F.lit(0)).cast("bigint").alias("failures"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def run_checks(relations: dict[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """One row per test: relation, test_name, column_name, failures, status."""
    by_relation: dict[str, list[DataTest]] = {}
    for t in tests:
        by_relation.setdefault(t.relation, []).append(t)
    parts = [_relation_failures(rel, relations[rel], ts) for rel, ts in by_relation.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


# Quarantine of order lines ------------------------------------------------------

# Reasons a raw order line is quarantined, in the order they are tried.
LINE_REASONS = ("unknown_order", "unknown_product", "bad_quantity", "bad_price", "bad_discount")


def classify_order_lines(raw_order_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: its first failing rule, or 'valid'.

    Parent existence is a left join against each parent's distinct keys
    flagged with a marker column; a product holding a large share of lines is
    split across tasks by
    :func:`~shopmart.operators.joins.skew_split_join`.
    """
    c = F.col
    orders = raw_orders.select("order_id").distinct().withColumn("__order_found", F.lit(True))
    products = raw_products.select("product_id").distinct().withColumn("__product_found", F.lit(True))
    lines = raw_order_items.join(orders, "order_id", "left")
    lines = skew_split_join(lines, products, "product_id", "left")
    reason = (
        F.when(c("__order_found").isNull(), "unknown_order")
        .when(c("product_id").isNull() | c("__product_found").isNull(), "unknown_product")
        .when(c("quantity").isNull() | (c("quantity") < 0), "bad_quantity")
        .when(c("unit_price").isNull() | (c("unit_price") < 0), "bad_price")
        .when(
            c("discount_percent").isNull() | (c("discount_percent") < 0) | (c("discount_percent") > 100),
            "bad_discount",
        )
        .otherwise("valid")
    )
    return lines.select(*[c(name) for name in raw_order_items.columns], reason.alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))

