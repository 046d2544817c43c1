"""CSV and Parquet readers and writers with the conventions the jobs share.

Writes replace earlier output. Spark's file committer moves task output into
place only when the job commits, so a job stopped part-way leaves no
``_SUCCESS`` marker and a rerun replaces the partial folder with one complete
output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Text is written and read as it is, and an empty text (quoted) stays apart from null (nothing at all).
# A quote inside a text is doubled, as spreadsheets have it, and a backslash means itself.
_FORMAT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# A text may hold line breaks, so a file is read by one task. Written files are kept small enough for that.
_READ = _FORMAT | {"nullValue": "\u0000", "multiLine": True}
_WRITE = _FORMAT | {"maxRecordsPerFile": 1_000_000}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True) -> DataFrame:
    """Read CSV files with a header row, with a declared schema, inferred types or (without ``infer``) as text.

    Quoted values may hold line breaks.
    """
    reader = spark.read.options(**_READ)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV with a header and no row index, replacing earlier output.

    ``compression``, such as ``gzip``, is for tables far larger than their input; readers know it by the file names.
    """
    df.write.mode("overwrite").options(**_WRITE, compression=compression).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet") -> None:
    """Write a dataset partitioned by ``columns`` (one folder per value), replacing earlier output.

    Readers that filter on the partition columns then read only the matching folders.
    """
    writer = df.write.mode("overwrite").partitionBy(*columns)
    if fmt == "csv":
        writer.options(**_WRITE).csv(path)
    else:
        writer.format(fmt).save(path)
