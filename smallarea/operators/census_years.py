"""Comparisons of two censuses, on areas that both of them report.

An area's rows of both years are brought together by one aggregation, in which
repeated rows count once: taking the largest of equal values changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ages import AGE_BANDS
from smallarea.functions.values import percent, ratio
from smallarea.operators.census import age_sex_variables, band_sex_groups
from smallarea.operators.crosswalk import AREA, ZONE
from smallarea.operators.projection import GROUP, in_scope_regions
from smallarea.operators.relational import sum_or_zero
from smallarea.operators.zones import long_by_variable

YEARS = (2016, 2021)


def _in_year(year: int, value: Column) -> Column:
    return F.max(F.when(F.col("census_year") == year, value))


def area_age_sex_counts(history: DataFrame, catalog: DataFrame, regions: DataFrame, years=YEARS, bands=AGE_BANDS) -> DataFrame:
    """Each projected area's population by band and sex, as counted in two censuses.

    A band and sex for which either census lacks a count of the area is left
    out, and so are areas that only one census has.
    """
    groups = band_sex_groups(age_sex_variables(catalog, history), bands)
    counts = {key: reduce(add, [F.col(v) for v in vs]) for key, vs in groups.items()}
    both = (
        history.where(F.col("census_year").isin(*years))
        .groupBy(AREA)
        .agg(*[_in_year(y, c).alias(f"{i}_{end}") for i, c in enumerate(counts.values()) for y, end in zip(years, ("first", "last"))])
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(band).alias("age_band"),
                F.lit(sex).alias("sex"),
                F.col(f"{i}_first").cast("bigint").alias("first_pop"),
                F.col(f"{i}_last").cast("bigint").alias("last_pop"),
            )
            for i, (band, sex) in enumerate(counts)
        ]
    )
    lookup = in_scope_regions(regions).select("region_code", "region")
    return (
        both.withColumn("region_code", F.substring(AREA, 1, 4))
        .join(lookup, "region_code")
        .select(AREA, "region", F.inline(cells))
        .where(F.col("first_pop").isNotNull() & F.col("last_pop").isNotNull())
    )


def expected_by_fixed_shares(counts: DataFrame) -> DataFrame:
    """Each area's later population as its earlier share of the region, band and sex would have it, beside the counted one."""
    totals = counts.groupBy(*GROUP).agg(F.sum("first_pop").alias("first_total"), F.sum("last_pop").alias("last_total"))
    expected = ratio("first_pop", "first_total") * F.col("last_total")
    return counts.join(F.broadcast(totals), GROUP).withColumn("expected", expected)


def fixed_share_backtest(expected: DataFrame) -> DataFrame:
    """Per region, band and sex, the part of the later population that fixed shares place in the right area."""
    placed = F.when(F.col("expected").isNotNull(), F.least("expected", F.col("last_pop").cast("double")))
    return (
        expected.groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("n_areas"),
            F.sum("first_pop").alias("total_2016"),
            F.sum("last_pop").alias("total_2021"),
            F.sum(placed).alias("placed"),
        )
        .select(*GROUP, "n_areas", "total_2016", "total_2021", percent("placed", "total_2021").alias("placed_pct"))
    )


def zone_census_change(history: DataFrame, variables: Sequence[str], crosswalk: DataFrame, years=YEARS) -> DataFrame:
    """Census counts of two years carried onto zones by the same weights, over areas that have both.

    ``n_left_out`` counts a zone's other areas, such as new, retired or suppressed ones.
    """
    first, last = years
    areas = (
        history.where(F.col("census_year").isin(first, last))
        .groupBy(AREA)
        .agg(*[_in_year(y, F.col(v)).alias(f"{v}_{y}") for v in variables for y in years])
    )
    aggs = []
    for v in variables:
        both = F.col(f"{v}_{first}").isNotNull() & F.col(f"{v}_{last}").isNotNull()
        aggs += [F.count_if(both).alias(f"{v}__n_areas"), F.count_if(~both).alias(f"{v}__n_left_out")]
        aggs += [sum_or_zero(F.when(both, F.col(f"{v}_{y}") * F.col("weight"))).alias(f"{v}__value_{y}") for y in years]
    wide = areas.join(crosswalk.select(AREA, ZONE, "weight"), AREA).groupBy(ZONE).agg(*aggs)
    long = long_by_variable(wide, [ZONE], variables, ["n_areas", "n_left_out", f"value_{first}", f"value_{last}"])
    return long.withColumn("ratio", ratio(f"value_{last}", f"value_{first}"))


def _long_history_sql() -> str:
    from smallarea.sources.tables import CENSUS_COUNT_VARIABLES

    parts = [f"SELECT area_id, census_year, '{v}' AS variable, {v} AS value FROM h" for v in CENSUS_COUNT_VARIABLES]
    return (
        "h AS (SELECT DISTINCT * FROM census_history WHERE census_year IN (2016, 2021)), long AS ("
        + " UNION ALL ".join(parts)
        + """), b AS (
    SELECT area_id, variable, max(value) FILTER (census_year = 2016) AS first, max(value) FILTER (census_year = 2021) AS last
    FROM long GROUP BY 1, 2
)"""
    )


# DuckDB statements of the comparisons, over tables registered under their own names.
FIXED_SHARE_BACKTEST_SQL = (
    "WITH "
    + _long_history_sql()
    + """, cat AS (
    SELECT variable, sex, CASE WHEN age_hi <= 17 THEN '0-17' WHEN age_hi <= 44 THEN '18-44' WHEN age_hi <= 64 THEN '45-64'
                               WHEN age_hi <= 84 THEN '65-84' ELSE '85+' END AS age_band
    FROM census_variables WHERE sex IS NOT NULL AND age_lo IS NOT NULL AND age_hi IS NOT NULL
), c AS (
    SELECT region, age_band, cat.sex, area_id, sum(first) AS f, sum(last) AS l
    FROM b JOIN cat USING (variable) JOIN health_regions r ON r.in_scope AND r.region_code = left(area_id, 4)
    GROUP BY ALL HAVING count(first) = count(*) AND count(last) = count(*)
), t AS (SELECT *, sum(f) OVER g AS tf, sum(l) OVER g AS tl FROM c WINDOW g AS (PARTITION BY region, age_band, sex))
SELECT region, age_band, sex, count(*) AS n_areas, CAST(max(tf) AS BIGINT) AS total_2016, CAST(max(tl) AS BIGINT) AS total_2021,
       CASE WHEN max(tf) > 0 AND max(tl) > 0
            THEN 100 * (sum(least(CAST(f AS DOUBLE) / tf * tl, CAST(l AS DOUBLE))) / max(tl)) END AS placed_pct
FROM t GROUP BY 1, 2, 3"""
)


def _zone_census_change_sql() -> str:
    from smallarea.operators.zones import CROSSWALK_CTE

    return (
        "WITH "
        + CROSSWALK_CTE
        + ", "
        + _long_history_sql()
        + """, j AS (
    SELECT zone_id, variable, first, last, weight, first IS NOT NULL AND last IS NOT NULL AS both_years
    FROM b JOIN crosswalk USING (area_id) WHERE variable IN (SELECT variable FROM census_variables WHERE unit = 'count')
), s AS (
    SELECT zone_id, variable, count(*) FILTER (both_years) AS n_areas, count(*) FILTER (NOT both_years) AS n_left_out,
           coalesce(sum(first * weight) FILTER (both_years), 0.0) AS value_2016,
           coalesce(sum(last * weight) FILTER (both_years), 0.0) AS value_2021
    FROM j GROUP BY 1, 2
)
SELECT *, value_2021 / nullif(value_2016, 0) AS ratio FROM s"""
    )


ZONE_CENSUS_CHANGE_SQL = _zone_census_change_sql()
