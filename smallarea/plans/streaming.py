"""Streaming queries over the postal table: the stream runs to the end of the table, then the kept result is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smallarea.session import scratch_path
from smallarea.sources.tables import SCHEMAS, table_path
from smallarea.streaming import postal


def _postal_source(spark: SparkSession, tables_dir: str, table: str = "postal_codes") -> DataFrame:
    # The glob lets the file source read a table stored as one Parquet file as well as a folder of them.
    glob = table_path(tables_dir, table)[:-1] + "[t]"
    return postal.postal_stream(spark, glob, base_path=tables_dir, schema=SCHEMAS[table])


def streaming_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone row and area counts kept by a stream over the postal table."""
    root = scratch_path(spark, "zone-counts")
    postal.run_zone_counts_stream(_postal_source(spark, tables_dir), root).awaitTermination()
    return postal.streamed_zone_counts(spark, root)


def streaming_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk kept current by a stream over the postal table."""
    root = scratch_path(spark, "crosswalk")
    postal.run_crosswalk_stream(_postal_source(spark, tables_dir), root).awaitTermination()
    return postal.streamed_crosswalk(spark, root)


def corrected_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk kept right by a stream over the dated postal files."""
    root = scratch_path(spark, "corrected-crosswalk")
    postal.run_corrected_crosswalk_stream(_postal_source(spark, tables_dir, "postal_updates"), root).awaitTermination()
    return postal.corrected_crosswalk(spark, root)
