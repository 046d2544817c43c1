"""Raking (iterative proportional fitting) of area age-sex counts to two sets of margins.

Cells are an area's base population by band and sex. One margin is each
area's census population, the other each region, band and sex's control
total. The fit has the form raked = pop × f(area) × g(group), so the state
of the iteration is the group factor g alone: each area's factor follows
from g by f = target / Σ pop × g over the area's cells.

The cells are hash-partitioned by area and sorted once, then persisted; a
persisted table keeps its partitioning, so the area sums of every round are
computed inside the partitions, with no shuffle. Each round is one Spark
job whose only shuffle carries one partial sum per group and task. Its
result, the new g, has one number for each row of the control table and comes
back to the driver, which also receives the largest margin error of the
previous state; the loop stops when that error is small. Every round
joins the same persisted cells to a new table of factors, so the lineage does
not grow with the rounds, and a lost cache partition is rebuilt from the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.values import ratio
from smallarea.operators.projection import GROUP
from smallarea.session import scratch_path


def raking_cells(prepared: DataFrame, control: DataFrame, population: DataFrame) -> DataFrame:
    """Cells to rake, with each area's target scaled to its region's control total.

    Cells are prepared base rows with pop above 0 whose group has a control
    row. An area's target is the sum of pop over its distinct population
    rows; areas whose target is null, 0 or absent are dropped. Targets are
    scaled within each region so they sum to the control total over the
    groups that keep cells.
    """
    controls = control.select(*GROUP, "control_pop")
    targets = population.distinct().groupBy("area_id").agg(F.sum("pop").alias("target"))
    path = scratch_path(prepared.sparkSession, "raking-cells")
    met = prepared.where(F.col("pop") > 0).join(controls, GROUP).join(targets.where(F.col("target") > 0), "area_id")
    met.write.parquet(path)
    cells = prepared.sparkSession.read.parquet(path)
    kept_groups = cells.select(*GROUP, "control_pop").distinct()
    region_control = kept_groups.groupBy("region").agg(F.sum("control_pop").alias("region_control"))
    area_targets = cells.select("area_id", "region", "target").distinct()
    region_targets = area_targets.groupBy("region").agg(F.sum("target").alias("region_target"))
    scale = ratio("region_control", "region_target")
    return (
        cells.join(region_control, "region")
        .join(region_targets, "region")
        .withColumn("area_target", F.col("target") * scale)
        .withColumn("group_key", F.concat_ws("|", *GROUP))
        .select("area_id", *GROUP, "group_key", "pop", "area_target", "control_pop")
    )


@dataclass
class RakeResult:
    """The raked cells (with their margins, in ``fitted``), the rounds run and the largest margin error."""

    fitted: DataFrame
    rounds: int
    max_error: float

    @property
    def raked(self) -> DataFrame:
        return self.fitted.select("area_id", "region", "age_band", "sex", "pop", "raked_pop")


def _with_factors(cells: DataFrame, factors: list[tuple[str, float, float]]) -> DataFrame:
    """Cells with their group's factor ``g`` and its value before, ``g_before``, and the area sums that follow from either."""
    columns = zip(*factors) if factors else ([], [], [])
    # An Arrow table becomes a local relation, which needs no job of its own.
    kinds = {"group_key": pa.string(), "g": pa.float64(), "g_before": pa.float64()}
    table = cells.sparkSession.createDataFrame(pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)}))
    by_area = Window.partitionBy("area_id")
    return (
        cells.join(F.broadcast(table), "group_key")
        .withColumn("_sum", F.sum(F.col("pop") * F.col("g")).over(by_area))
        .withColumn("_sum_before", F.sum(F.col("pop") * F.col("g_before")).over(by_area))
    )


def rake(cells: DataFrame, tolerance: float = 1e-10, max_rounds: int = 10_000) -> RakeResult:
    """Fit raked_pop = pop × f(area) × g(group) to both margins by alternating rescaling.

    ``max_error`` is the largest relative error left on the area targets, at
    most ``tolerance``; the group controls are met exactly by the last
    rescaling. Cells whose error is still larger after ``max_rounds`` are an error.
    """
    stable = cells.repartition("area_id").sortWithinPartitions("area_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        factors = [(r.group_key, 1.0, None) for r in stable.select("group_key").distinct().collect()]
        for rounds in range(max_rounds + 1):
            # With the area factors of the round before, an area's cells sum to target × sum / sum before.
            sums = (
                _with_factors(stable, factors)
                .groupBy("group_key")
                .agg(
                    F.sum(F.col("pop") * ratio("area_target", "_sum")).alias("s"),
                    F.max("control_pop").alias("c"),
                    F.max(F.abs(ratio("_sum", "_sum_before") - 1)).alias("err"),
                    F.first("g").alias("g"),
                )
                .collect()
            )
            error = max((r.err for r in sums if r.err is not None), default=float("inf") if sums and not rounds else 0.0)
            if error <= tolerance:
                break
            if rounds == max_rounds:
                raise RuntimeError(f"after {max_rounds} rounds of raking an area still misses its target by {error:.3g} of it")
            factors = [(r.group_key, r.c / r.s if r.s else 0.0, r.g) for r in sums]
    finally:
        stable.unpersist()
    fitted = _with_factors(cells, factors).withColumn("raked_pop", F.col("pop") * ratio("area_target", "_sum_before") * F.col("g"))
    return RakeResult(fitted.select(*cells.columns, "raked_pop"), rounds, error)


def margin_errors(fitted: DataFrame) -> DataFrame:
    """Largest relative error of raked cells against the area targets and against the group controls."""
    areas = fitted.groupBy("area_id").agg(F.sum("raked_pop").alias("s"), F.max("area_target").alias("t"))
    groups = fitted.groupBy(*GROUP).agg(F.sum("raked_pop").alias("s"), F.max("control_pop").alias("t"))
    err = F.max(ratio(F.abs(F.col("s") - F.col("t")), "t"))
    return areas.agg(err.alias("max_area_error")).unionByName(
        groups.agg(err.alias("max_group_error")), allowMissingColumns=True
    ).agg(F.max("max_area_error").alias("max_area_error"), F.max("max_group_error").alias("max_group_error"))
