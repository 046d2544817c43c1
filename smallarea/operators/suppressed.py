"""Estimates for census age-sex counts that were suppressed.

An area's counts are taken to follow the usual age-sex structure, scaled to
the area: the scale is the sum of its known counts over what these usually
sum to. An area of which nothing is known is taken to be of average size.
Estimating needs one average per variable and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.values import ratio
from smallarea.operators.census import age_sex_variables, band_sex_groups
from smallarea.operators.crosswalk import AREA

# One known count in so many is held out to measure the error.
HOLD_OUT = 10


def _total(terms: Sequence[Column]) -> Column:
    return F.aggregate(F.array(*terms), F.lit(0.0), lambda a, b: a + b)


def _with_estimates(census: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``census`` with ``scale``, the size of an area against the average one, and the average of every variable as ``usual_<variable>``."""
    means = census.agg(*[F.coalesce(F.avg(v), F.lit(0.0)).alias(f"usual_{v}") for v in variables])
    rows = census.crossJoin(F.broadcast(means))
    known = _total([F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in variables])
    usual = _total([F.when(F.col(v).isNotNull(), F.col(f"usual_{v}")).otherwise(0.0) for v in variables])
    return rows.withColumn("scale", F.coalesce(ratio(known, usual), F.lit(1.0)))


def _estimate(variable: str) -> Column:
    return F.col(f"usual_{variable}") * F.col("scale")


def estimate_suppressed(census: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row per area and suppressed count, with the persons expected there."""
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).isNull().alias("missing"), _estimate(v).alias("estimate")) for v in variables])
    long = _with_estimates(census, variables).select(AREA, F.inline(cells))
    return long.where("missing").select(AREA, "variable", "estimate")


def completed_base(census: DataFrame, catalog: DataFrame) -> DataFrame:
    """Base rows (area, band, sex, pop) with every suppressed count replaced by its estimate."""
    groups = band_sex_groups(age_sex_variables(catalog, census))
    rows = _with_estimates(census, [v for vs in groups.values() for v in vs])
    cells = [
        F.struct(F.lit(band).alias("age_band"), F.lit(sex).alias("sex"), _total([F.coalesce(F.col(v).cast("double"), _estimate(v)) for v in vs]).alias("pop"))
        for (band, sex), vs in groups.items()
    ]
    return rows.select(AREA, F.inline(F.array(*cells)))


@dataclass
class EstimateError:
    """Mean absolute error on counts held out, and that of guessing each variable's median."""

    estimates: float
    medians: float


def held_out_error(census: DataFrame, variables: Sequence[str]) -> EstimateError:
    """Hide a tenth of the known counts, estimate them from the others and compare."""
    hidden = {v: F.pmod(F.xxhash64(AREA, F.lit(v)), F.lit(HOLD_OUT)) == 0 for v in variables}
    others = [c for c in census.columns if c not in variables]
    kept = census.select(*others, *[F.when(~hidden[v], F.col(v)).alias(v) for v in variables], *[F.when(hidden[v], F.col(v)).alias(f"true_{v}") for v in variables])
    medians = kept.agg(*[F.median(v).alias(f"median_{v}") for v in variables])
    cells = F.array(*[F.struct(F.col(f"true_{v}").alias("true"), _estimate(v).alias("estimate"), F.col(f"median_{v}").alias("median")) for v in variables])
    errors = _with_estimates(kept, variables).crossJoin(F.broadcast(medians)).select(F.inline(cells)).where(F.col("true").isNotNull())
    row = errors.agg(F.avg(F.abs(F.col("estimate") - F.col("true"))), F.avg(F.abs(F.col("median") - F.col("true")))).first()
    return EstimateError(*row)
