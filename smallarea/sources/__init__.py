"""Table schemas, readers and writers."""

from smallarea.sources.files import read_csv, write_csv, write_parquet, write_partitioned
from smallarea.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table", "read_csv", "write_csv", "write_parquet", "write_partitioned"]
