"""Exports read back: the crosswalk through CSV, and the method distributions through a partitioned dataset.

Each query writes its result under a fresh folder in the checkpoint
location, then reads it back the way a downstream user would, so the
writers, the declared-schema reader and partition pruning are exercised on
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.plans.index import IndexInputs
from smallarea.session import scratch_path
from smallarea.sources.files import read_csv, write_csv, write_partitioned
from smallarea.sources.tables import read_table


def crosswalk_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk written as CSV with a header and read back with its schema."""
    crosswalk = cw.build_crosswalk(read_table(spark, tables_dir, "postal_codes"))
    path = scratch_path(spark, "crosswalk-csv")
    write_csv(crosswalk, path)
    return read_csv(spark, path, crosswalk.schema)


def distributions_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three methods' distributions written partitioned by method and dimension, read back method by method.

    Each read filters on the partition column, so it lists and reads only
    that method's folders.
    """
    d = IndexInputs.load(spark, tables_dir).distributions()
    tagged = dist.tag_methods(d["count"], d["dominant"], d["allocated"])
    path = scratch_path(spark, "distributions")
    write_partitioned(tagged, path, ["method", "dimension"])
    written = spark.read.schema(tagged.schema).parquet(path)
    parts = [written.where(F.col("method") == m) for m in dist.METHODS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(*tagged.columns)


def _tagged_sql() -> str:
    methods = {
        "count": dist.COUNT_DISTRIBUTION_SQL,
        "dominant": dist.DOMINANT_DISTRIBUTION_SQL,
        "allocated": dist.ALLOCATED_DISTRIBUTION_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{m}' AS method, dimension, zone_id, quintile, CAST(amount AS DOUBLE) AS amount, "
        f"CAST(total AS DOUBLE) AS total, proportion, pct FROM ({sql})"
        for m, sql in methods.items()
    )


# DuckDB statements of what the round trips return: the tables they wrote.
CROSSWALK_CSV_ROUND_TRIP_SQL = cw.CROSSWALK_BUILD_SQL
DISTRIBUTIONS_ROUND_TRIP_SQL = _tagged_sql()
