"""Approximate sizes and quantiles for quick sizing, with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``. Both aggregate
map-side into fixed-size sketches, so a zone holding a large share of all
rows costs one sketch per task, not a sort of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smallarea.operators.crosswalk import ZONE

# Relative standard deviation of the distinct-count sketch; 1% keeps every zone well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Probabilities of the quintile cut points.
QUINTILE_PROBABILITIES: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)


def approx_zone_postal_codes(postal: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per zone: exact rows and the approximate number of distinct postal codes."""
    return postal.where(F.col(ZONE).isNotNull()).groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("postal_code", rsd).alias("approx_codes")
    )


def approx_group_median(rows: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact row count and an approximate median of ``value``."""
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
    )


def approx_quantiles(
    rows: DataFrame, value: str, probabilities: Sequence[float] = QUINTILE_PROBABILITIES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability: the exact number of non-null values and an approximate cut point."""
    values = rows.where(F.col(value).isNotNull())
    summary = values.agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("cuts"),
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return summary.select(
        F.inline(F.arrays_zip(probs.alias("p"), F.col("cuts").alias("cut"))), "n_values"
    ).select("p", "n_values", "cut")
