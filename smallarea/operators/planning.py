"""The planning sheet: each catchment zone's main figures side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.values import percent
from smallarea.operators.crosswalk import ZONE
from smallarea.operators.distribution import ALLOCATED_DISTRIBUTION_SQL, DIMENSIONS
from smallarea.operators.ranking import SENIOR_BANDS
from smallarea.operators.zones import ZONE_AGE_SEX_PROFILE_SQL, ZONE_POPULATION_SQL, ZONE_PROJECTION_SQL


def _sum_where(condition: Column, value: str) -> Column:
    """Sum over the rows that meet the condition; 0 if none does."""
    return F.when(F.count_if(condition) == 0, F.lit(0.0)).otherwise(F.sum(F.when(condition, F.col(value))))


def zone_planning_profile(
    catchment: DataFrame,
    population: DataFrame,
    age_sex: DataFrame,
    deprivation: DataFrame,
    projection: DataFrame,
    start_year: int = 2023,
    end_year: int = 2051,
) -> DataFrame:
    """One row per catchment zone; figures that a zone lacks are null.

    The other tables are those of ``zone_population``, ``zone_age_sex_profile``,
    ``allocated_distribution`` and ``zone_projection``.
    """
    seniors = age_sex.groupBy(ZONE).agg(_sum_where(F.col("age_band").isin(*SENIOR_BANDS), "share_of_zone").alias("senior_share"))
    most_deprived = (
        deprivation.groupBy(ZONE, "dimension")
        .agg(_sum_where(F.col("quintile") == 5, "pct").alias("pct"))
        .groupBy(ZONE)
        .agg(*[F.max(F.when(F.col("dimension") == name, F.col("pct"))).alias(f"{name}_q5_pct") for name, _ in DIMENSIONS])
    )
    ends = (start_year, end_year)
    projected = (
        projection.where(F.col("year").isin(*ends))
        .groupBy(ZONE)
        .agg(*[F.sum(F.when(F.col("year") == y, F.col("projected_pop"))).alias(f"projected_{y}") for y in ends])
    )
    first, last = F.col(f"projected_{start_year}"), F.col(f"projected_{end_year}")
    return (
        catchment.select(ZONE)
        .join(population.select(ZONE, F.col("pop_allocated").alias("population")), ZONE, "left")
        .join(seniors, ZONE, "left")
        .join(most_deprived, ZONE, "left")
        .join(projected, ZONE, "left")
        .withColumn("growth_pct", percent(last - first, first))
    )


# DuckDB statement of the planning sheet, over the statements of its parts.
ZONE_PLANNING_PROFILE_SQL = f"""
WITH pop AS ({ZONE_POPULATION_SQL}), ages AS ({ZONE_AGE_SEX_PROFILE_SQL}), dep AS ({ALLOCATED_DISTRIBUTION_SQL}), proj AS ({ZONE_PROJECTION_SQL}),
s AS (SELECT zone_id, sum(CASE WHEN age_band IN ('65-84', '85+') THEN share_of_zone ELSE 0 END) AS senior_share FROM ages GROUP BY 1),
d AS (
    SELECT zone_id, {", ".join(f"sum(CASE WHEN quintile = 5 THEN pct ELSE 0 END) FILTER (dimension = '{n}') AS {n}_q5_pct" for n, _ in DIMENSIONS)}
    FROM dep GROUP BY 1
), p AS (
    SELECT zone_id, sum(projected_pop) FILTER (year = 2023) AS projected_2023, sum(projected_pop) FILTER (year = 2051) AS projected_2051
    FROM proj GROUP BY 1
)
SELECT c.zone_id, pop.pop_allocated AS population, senior_share, {", ".join(f"{n}_q5_pct" for n, _ in DIMENSIONS)},
       projected_2023, projected_2051, (projected_2051 - projected_2023) / nullif(projected_2023, 0) * 100 AS growth_pct
FROM catchment_zones c LEFT JOIN pop USING (zone_id) LEFT JOIN s USING (zone_id) LEFT JOIN d USING (zone_id) LEFT JOIN p USING (zone_id)
"""
