"""Mixing documents of several sources so that each source gets a target number of words.

The share of the mix that a source should have comes from its weight, but a
source can be repeated only so often. What a small source cannot fill is
shared among the others.

Documents are then drawn by systematic sampling: with every document of a
source expected ``r`` times, the expected copies are summed along the source
and one random offset is added; a document is taken once for each whole number
its stretch of the sum crosses. That gives each document ``r`` copies rounded
up or down. Along the sum, documents lie in order of size, and of ``OFFSETS``
evenly spaced offsets a source takes the one that brings its words closest to
the target; with few documents, one long text more or less would show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smallarea.operators.ranking import ordered_positions
from smallarea.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
# Offsets that a source may start from, all multiples of 1/64, so that sums of whole copies stay exact.
OFFSETS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the sizes per ``source``.

    Sources in order of code points, null last, take the weights in turn. The
    mix is ``mix_share`` of all sizes, and no target exceeds ``most_repeats``
    times its source. In order of what a source can hold per unit of weight,
    sources are full as long as an even share of what is left overfills them;
    the rest share by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    room = weighed.withColumn("room", F.lit(float(most_repeats)) * F.col("source_size"))
    every = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fullest_first.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(float(mix_share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    level = room.withColumn("level", left / F.sum("weight").over(onwards))
    full = level.withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    # The first source that is not full sets the level for all that follow.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "level"))).over(every)["level"]
    target = F.when(F.col("full"), F.col("room")).otherwise(common * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def plan_copies(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """``documents`` (with ``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``.

    The same rows always give the same copies. Null sources form one source;
    a source without any words takes no copies. Equal rows may differ in
    their copies by one.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, mix_share, most_repeats).withColumnRenamed("source", "_source")
    placed = ordered_positions(rows, ["source"], [F.col("size").asc(), F.xxhash64("doc_id").asc(), F.col("doc_id").asc()])
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def crossed(offset):
        return F.floor(F.col("position") * rate + offset) - F.floor((F.col("position") - 1) * rate + offset)

    offsets = [(i + 0.5) / OFFSETS for i in range(OFFSETS)]
    taken = joined.groupBy("source", "target").agg(*[F.sum(crossed(F.lit(o)) * F.col("size")).alias(f"_{i}") for i, o in enumerate(offsets)])
    errors = [F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("error"), F.lit(o).alias("offset")) for i, o in enumerate(offsets)]
    best = taken.select(F.col("source").alias("_source"), F.array_min(F.array(*errors))["offset"].alias("_offset"))
    drawn = joined.join(best, F.col("source").eqNullSafe(F.col("_source")))
    return drawn.select(*documents.columns, "source_size", "target", crossed(F.col("_offset")).cast("int").alias("copies"))


def word_count(text: str = "text"):
    """Number of words of a text, null as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(documents: DataFrame, **how) -> DataFrame:
    """The mix itself: every document as many times as it is taken, columns as before.

    ``how`` are the options of ``plan_copies``.
    """
    key = F.xxhash64("doc_id", "source", "text")
    sized = documents.select("doc_id", "source", word_count().alias("size"), key.alias("_key"))
    copies = plan_copies(sized, **how).where("copies > 0").groupBy("_key").agg(F.sum("copies").cast("int").alias("_copies"))
    # Equal rows have one key; the copies of all of them are counted there.
    # A row goes along as one column, so that its names cannot clash with those used here.
    numbered = documents.select(key.alias("_key"), F.struct("*").alias("row"))
    place = F.row_number().over(Window.partitionBy("_key").orderBy("row.doc_id"))
    taken = numbered.join(copies, "_key").withColumn("_place", place).where("_place = 1")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    planned = plan_copies(documents.select("doc_id", "source", word_count().alias("size")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
