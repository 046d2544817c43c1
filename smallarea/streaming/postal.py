"""Postal-code links read as a stream: per-zone counts and the area-to-zone crosswalk kept current.

Spark's state store holds the running values: row counts per zone and area, or
the newest state of every link. After each micro-batch the table that follows
from them replaces the one before, as plain Parquet. Nothing is read back, so
a batch that is repeated after a stop writes the same table again. Source
offsets and state lie in the checkpoint folder, from which a stopped job goes
on without losing or double-counting rows.

Read the tables between batches: while one is being replaced it is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smallarea.functions.values import ratio
from smallarea.operators.crosswalk import pair_counts
from smallarea.operators.relational import sum_or_zero
from smallarea.sources.files import write_parquet
from smallarea.sources.tables import POSTAL_CODES

ZONE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_areas", T.LongType()),
        T.StructField("null_area_rows", T.LongType()),
    ]
)


def _crosswalk_schema(count: str, total: str) -> T.StructType:
    texts = [T.StructField(name, T.StringType()) for name in ("area_id", "zone_id")]
    return T.StructType([*texts, T.StructField(count, T.LongType()), T.StructField(total, T.LongType()), T.StructField("weight", T.DoubleType())])


CROSSWALK_SCHEMA = _crosswalk_schema("n_codes", "total_codes")
CORRECTED_SCHEMA = _crosswalk_schema("n_links", "total_links")


def postal_stream(
    spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None, schema: T.StructType = POSTAL_CODES
) -> DataFrame:
    """Postal rows read as a stream of Parquet files with the table's declared schema.

    ``path`` may be a folder or a glob; ``base_path`` is the folder a glob
    is relative to.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _keep(
    values: DataFrame,
    table_of: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    root: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    """Start a stream that keeps ``<root>/table`` at what ``table_of`` makes of all current values."""
    path = f"{root}/table"
    # A stream without any row yet has an empty table.
    values.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def replace(current: DataFrame, batch_id: int) -> None:
        write_parquet(table_of(current), path)

    writer = values.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(replace)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _zone_counts(pairs: DataFrame) -> DataFrame:
    """Rows, distinct areas and rows without an area of each zone."""
    return (
        pairs.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.sum("n_codes").alias("n_rows"),
            F.count("area_id").alias("n_areas"),
            sum_or_zero(F.when(F.col("area_id").isNull(), F.col("n_codes"))).alias("null_area_rows"),
        )
    )


def _weights(pairs: DataFrame, count: str, total: str) -> DataFrame:
    """The crosswalk from counts per area and zone; null zones count in the area's total only."""
    totals = pairs.withColumn(total, F.sum(count).over(Window.partitionBy("area_id")))
    weighted = totals.where(F.col("area_id").isNotNull() & F.col("zone_id").isNotNull())
    return weighted.select("area_id", "zone_id", count, total, ratio(count, total).alias("weight"))


def _weights_of_links(links: DataFrame) -> DataFrame:
    """The crosswalk of the links that are not withdrawn."""
    standing = links.select("state.*").where(~F.col("withdrawn"))
    return _weights(standing.groupBy("area_id", "zone_id").agg(F.count(F.lit(1)).alias("n_links")), "n_links", "total_links")


def run_zone_counts_stream(postal: DataFrame, state_root: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep rows and areas per zone current as postal rows arrive.

    ``state_root`` holds the checkpoint and the table; restarting with the
    same root resumes where the last committed batch ended.
    """
    return _keep(pair_counts(postal, keep_null_areas=True), _zone_counts, ZONE_COUNTS_SCHEMA, state_root, available_now, processing_time)


def streamed_zone_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Per-zone rows, distinct areas and rows without an area, as they stand."""
    return spark.read.schema(ZONE_COUNTS_SCHEMA).parquet(f"{state_root}/table")


def run_crosswalk_stream(postal: DataFrame, state_root: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the crosswalk current as postal rows arrive."""
    return _keep(
        pair_counts(postal), lambda pairs: _weights(pairs, "n_codes", "total_codes"), CROSSWALK_SCHEMA, state_root, available_now, processing_time
    )


def streamed_crosswalk(spark: SparkSession, state_root: str) -> DataFrame:
    """The crosswalk as it stands."""
    return spark.read.schema(CROSSWALK_SCHEMA).parquet(f"{state_root}/table")


def run_corrected_crosswalk_stream(
    updates: DataFrame, state_root: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the crosswalk right while dated files bring corrections, withdrawals and late rows.

    The state store holds each link's row of the latest file, so a late row of
    an earlier file changes nothing. A pair that lost its last link has no row.
    """
    links = updates.groupBy("link_id").agg(F.max_by(F.struct("area_id", "zone_id", "withdrawn"), "file_date").alias("state"))
    return _keep(links, _weights_of_links, CORRECTED_SCHEMA, state_root, available_now, processing_time)


def corrected_crosswalk(spark: SparkSession, state_root: str) -> DataFrame:
    """The crosswalk of the links as they now stand."""
    return spark.read.schema(CORRECTED_SCHEMA).parquet(f"{state_root}/table")


# DuckDB statement of the per-zone counts the stream converges to, over the postal table.
STREAMED_ZONE_COUNTS_SQL = """
SELECT zone_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT area_id) AS BIGINT) AS n_areas,
       CAST(count(*) FILTER (WHERE area_id IS NULL) AS BIGINT) AS null_area_rows
FROM postal_codes WHERE zone_id IS NOT NULL GROUP BY 1
"""
