"""Raw table schemas, readers and writers."""

from shopmart.sources.schemas import RAW_SCHEMAS, SEED_TABLES
from shopmart.sources.tables import (
    load_csv,
    read_source,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "SEED_TABLES",
    "load_csv",
    "read_source",
    "table_path",
    "write_csv",
    "write_table",
]
