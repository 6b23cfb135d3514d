"""Reading and writing tables.

Raw tables are Parquet files named after the table; reads select the declared
columns so Catalyst prunes the scan, and filters written later reach it as
pushed-down predicates.  Writes replace a table as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopmart.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared columns.

    The declared schema is handed to the reader, so no job is spent
    inferring it from file footers, and only the declared columns are read.
    Tables without a declared schema are read as stored.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    With a schema every field must parse as its declared type or the job
    fails, and the header must name the declared columns; an empty field is
    NULL and a quoted empty field an empty string.  Without a schema the
    types are inferred.  Quoted fields may span lines, which makes each file
    one read task, so large inputs should arrive as many files.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field takes the null marker; a NUL character never
        # occurs in text, so a quoted empty field stays an empty string.
        .option("nullValue", "\u0000")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return (
        reader.schema(schema)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, quoting fields that need it.

    A NULL becomes an empty field and an empty string a quoted one, so the
    two stay distinct when read back.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", None)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the whole table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
