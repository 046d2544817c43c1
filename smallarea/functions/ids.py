"""Area ids as text, so ids stored as numbers join ids stored as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_text(column: str | Column, data_type: T.DataType) -> Column:
    """Decimal text of an id column of the given type; nulls stay null.

    Integers cast straight to text. Floating ids pass through bigint first,
    because Spark writes the double 35180017.0 as ``3.5180017E7``.
    """
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return col.cast("bigint").cast("string")
    return col.cast("string")


def normalize_id(df: DataFrame, column: str = "area_id") -> DataFrame:
    """Replace ``column`` with its decimal text, whatever its stored type."""
    return df.withColumn(column, id_text(column, df.schema[column].dataType))
