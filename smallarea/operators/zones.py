"""Area measures carried onto postal zones by crosswalk weight.

An area's additive measure reaches each of its zones as measure × weight.
Areas absent from the crosswalk contribute nothing, and the share of an
area on null-zone postal rows reaches no zone.

Where the measure is itself a product of a regional figure and a fixed area
share, as projections are, the weights are applied to the shares first:
the zone's share of each region, band and sex is aggregated once, and only
then multiplied by every projected year. The result is the same sum, but the
large area-by-year table is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.ids import normalize_id
from smallarea.functions.values import percent, ratio
from smallarea.operators.crosswalk import AREA, CROSSWALK_BUILD_SQL, ZONE
from smallarea.operators.distribution import DIMENSIONS
from smallarea.operators.projection import GROUP, PROJECTION_DISAGGREGATION_SQL, SEXES, with_region
from smallarea.operators.relational import broadcast_if_planned_small, stack_dimensions, sum_or_zero

YOUNG_BANDS: tuple[str, ...] = ("0-17",)
WORKING_BANDS: tuple[str, ...] = ("18-44", "45-64")
OLD_BANDS: tuple[str, ...] = ("65-84", "85+")


def zone_population(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Population of each zone, straddling areas split by weight, with the areas contributing.

    Repeated population rows of an area are summed before the crosswalk
    join, so each area meets its zones once.
    """
    per_area = population.where(F.col("pop").isNotNull()).groupBy(AREA).agg(F.sum("pop").alias("pop"))
    return (
        per_area.join(crosswalk.select(AREA, ZONE, "weight"), AREA)
        .groupBy(ZONE)
        .agg(F.sum(F.col("pop") * F.col("weight")).alias("pop_allocated"), F.count(F.lit(1)).alias("n_areas"))
    )


def zone_age_sex_profile(base: DataFrame, crosswalk: DataFrame, sexes: Sequence[str] = SEXES) -> DataFrame:
    """Base population of each zone by band and sex, split by weight, with each cell's share of the zone."""
    rows = base.where(F.col("pop").isNotNull() & F.col("sex").isin(*sexes))
    cells = (
        rows.join(crosswalk.select(AREA, ZONE, "weight"), AREA)
        .groupBy(ZONE, "age_band", "sex")
        .agg(F.sum(F.col("pop") * F.col("weight")).alias("pop"))
    )
    zone_total = F.sum("pop").over(Window.partitionBy(ZONE))
    return cells.withColumn("share_of_zone", ratio(F.col("pop"), zone_total))


def zone_shares(shares: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each zone's weighted share of every region, band and sex: the sum of share × weight over its areas."""
    return (
        shares.where(F.col("share").isNotNull())
        .join(crosswalk.select(AREA, ZONE, "weight"), AREA)
        .groupBy(ZONE, *GROUP)
        .agg(F.sum(F.col("share") * F.col("weight")).alias("zone_share"))
    )


def zone_projection(normalized: DataFrame, shares: DataFrame, regions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Projected population of each zone by year, band and sex."""
    projected = broadcast_if_planned_small(with_region(normalized, regions).where(F.col("region").isNotNull()), normalized)
    return (
        zone_shares(shares, crosswalk)
        .join(projected, GROUP)
        .groupBy("year", ZONE, "age_band", "sex")
        .agg(F.sum(F.col("pop") * F.col("zone_share")).alias("projected_pop"))
    )


def zone_deprivation_projection(normalized: DataFrame, shares: DataFrame, regions: DataFrame, crosswalk: DataFrame, index: DataFrame) -> DataFrame:
    """Projected people of each zone by year, band and index quintile, for every dimension.

    An area keeps its quintiles in every year. ``total`` also counts areas
    without a quintile, so a zone's percentages can sum to under 100.
    """
    sources = [source for _, source in DIMENSIONS]
    known = shares.where(F.col("share").isNotNull()).select(AREA, *GROUP, "share").join(crosswalk.select(AREA, ZONE, "weight"), AREA)
    placed = known.join(normalize_id(index.select(AREA, *sources)), AREA, "left").withColumn("part", F.col("share") * F.col("weight"))
    parts = stack_dimensions(placed, [ZONE, *GROUP, "part"], DIMENSIONS).groupBy("dimension", ZONE, "quintile", *GROUP).agg(F.sum("part").alias("part"))
    projected = broadcast_if_planned_small(with_region(normalized, regions).where(F.col("region").isNotNull()), normalized)
    keys = ["year", "dimension", ZONE, "age_band"]
    people = parts.join(projected, GROUP).groupBy(*keys, "quintile").agg(F.sum(F.col("pop") * F.col("part")).alias("projected_pop"))
    whole = people.withColumn("total", F.sum("projected_pop").over(Window.partitionBy(*keys)))
    return whole.where(F.col("quintile").isNotNull()).select(*keys, "quintile", "projected_pop", "total", percent("projected_pop", "total").alias("pct"))


def catchment_projection(zone_proj: DataFrame, catchment: DataFrame) -> DataFrame:
    """Projected population of the catchment as a whole by year, band and sex, with the zones contributing.

    Zone projections hold one row per year, zone, band and sex, so counting
    rows counts distinct zones.
    """
    zones = catchment.select(ZONE).distinct()
    return (
        zone_proj.join(zones, ZONE, "left_semi")
        .groupBy("year", "age_band", "sex")
        .agg(F.sum("projected_pop").alias("projected_pop"), F.count(F.lit(1)).alias("n_zones"))
    )


def zone_dependency_ratio(
    zone_proj: DataFrame,
    young: Sequence[str] = YOUNG_BANDS,
    working: Sequence[str] = WORKING_BANDS,
    old: Sequence[str] = OLD_BANDS,
) -> DataFrame:
    """Per year and zone: young, working-age and old population and (young + old) / working."""

    def part(bands):
        return sum_or_zero(F.when(F.col("age_band").isin(*bands), F.col("projected_pop")))

    return (
        zone_proj.groupBy("year", ZONE)
        .agg(part(young).alias("young"), part(working).alias("working"), part(old).alias("old"))
        .withColumn("ratio", ratio(F.col("young") + F.col("old"), "working"))
    )


def catchment_dependency_ratio(
    catchment_proj: DataFrame,
    young: Sequence[str] = YOUNG_BANDS,
    working: Sequence[str] = WORKING_BANDS,
    old: Sequence[str] = OLD_BANDS,
) -> DataFrame:
    """Per year: the catchment's young, working-age and old population and (young + old) / working."""
    as_zone = catchment_proj.withColumn(ZONE, F.lit("catchment"))
    return zone_dependency_ratio(as_zone, young, working, old).drop(ZONE)


def long_by_variable(wide: DataFrame, keys: Sequence[str], variables: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Unpivot per-variable aggregate columns named ``<variable>__<field>`` into one row per variable."""
    cells = F.array(
        *[
            F.struct(F.lit(v).alias("variable"), *[F.col(f"{v}__{f}").alias(f) for f in fields])
            for v in variables
        ]
    )
    return wide.select(*keys, F.inline(cells))


def census_zone_allocation(census: DataFrame, variables: Sequence[str], crosswalk: DataFrame) -> DataFrame:
    """Every census count variable carried from areas to zones by weight, with the areas missing it.

    The wide census rows meet the crosswalk once; each zone then aggregates
    all variables in one pass, and only the aggregated rows are turned long.
    """
    joined = census.select(AREA, *variables).join(crosswalk.select(AREA, ZONE, "weight"), AREA)
    aggs = []
    for v in variables:
        aggs.append(sum_or_zero(F.col(v) * F.col("weight")).alias(f"{v}__value"))
        aggs.append(F.count_if(F.col(v).isNull()).alias(f"{v}__n_missing"))
    wide = joined.groupBy(ZONE).agg(*aggs)
    return long_by_variable(wide, [ZONE], variables, ["value", "n_missing"])


def catchment_census_totals(census: DataFrame, variables: Sequence[str], catchment_areas: DataFrame) -> DataFrame:
    """Census count totals of the catchment, each area weighted by its share of postal rows inside it."""
    joined = census.select(AREA, *variables).join(catchment_areas.select(AREA, "catchment_weight"), AREA)
    aggs = [F.count(F.lit(1)).alias("n_areas")]
    for v in variables:
        aggs.append(sum_or_zero(F.col(v) * F.col("catchment_weight")).alias(f"{v}__value"))
        aggs.append(F.count_if(F.col(v).isNull()).alias(f"{v}__n_missing"))
    wide = joined.agg(*aggs)
    long = long_by_variable(wide, ["n_areas"], variables, ["value", "n_missing"])
    return long.select("variable", "value", "n_areas", "n_missing")


# DuckDB statements of the zone queries, over tables registered under their own names.
CROSSWALK_CTE = """
xcounts AS (
    SELECT area_id, zone_id, count(*) AS n FROM postal_codes WHERE area_id IS NOT NULL GROUP BY 1, 2
), crosswalk AS (
    SELECT * FROM (
        SELECT area_id, zone_id, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY area_id) AS weight FROM xcounts
    ) WHERE zone_id IS NOT NULL
)"""


def _census_long_cte() -> str:
    from smallarea.sources.tables import CENSUS_PROFILE

    parts = [
        f"SELECT area_id, '{f.name}' AS variable, CAST({f.name} AS DOUBLE) AS value FROM census_profile"
        for f in CENSUS_PROFILE.fields
        if f.name != "area_id"
    ]
    return "census_long AS (" + " UNION ALL ".join(parts) + "), count_vars AS (SELECT variable FROM census_variables WHERE unit = 'count')"


ZONE_POPULATION_SQL = (
    "WITH "
    + CROSSWALK_CTE
    + """
SELECT x.zone_id, sum(p.pop * x.weight) AS pop_allocated, CAST(count(DISTINCT p.area_id) AS BIGINT) AS n_areas
FROM area_population p JOIN crosswalk x ON x.area_id = p.area_id WHERE p.pop IS NOT NULL GROUP BY 1"""
)

ZONE_AGE_SEX_PROFILE_SQL = (
    "WITH "
    + CROSSWALK_CTE
    + """, g AS (
    SELECT x.zone_id, b.age_band, b.sex, sum(b.pop * x.weight) AS pop
    FROM base_population b JOIN crosswalk x ON x.area_id = b.area_id
    WHERE b.pop IS NOT NULL AND b.sex IN ('M', 'F') GROUP BY 1, 2, 3
)
SELECT *, pop / nullif(sum(pop) OVER (PARTITION BY zone_id), 0) AS share_of_zone FROM g"""
)


def _zone_projection_body() -> str:
    from smallarea.operators.projection import PROJECTION_CTE, disaggregate_sql

    return (
        "WITH "
        + PROJECTION_CTE
        + ", "
        + CROSSWALK_CTE
        + ", d AS ("
        + disaggregate_sql("shares")
        + """), zp AS (
    SELECT d.year, x.zone_id, d.age_band, d.sex, sum(d.projected_pop * x.weight) AS projected_pop
    FROM d JOIN crosswalk x ON x.area_id = d.area_id
    WHERE d.area_id IS NOT NULL AND d.projected_pop IS NOT NULL GROUP BY 1, 2, 3, 4
)"""
    )


ZONE_PROJECTION_SQL = _zone_projection_body() + " SELECT * FROM zp"

CATCHMENT_PROJECTION_SQL = (
    _zone_projection_body()
    + """
SELECT year, age_band, sex, sum(projected_pop) AS projected_pop, CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones
FROM zp WHERE zone_id IN (SELECT zone_id FROM catchment_zones) GROUP BY 1, 2, 3"""
)

ZONE_DEPENDENCY_RATIO_SQL = (
    _zone_projection_body()
    + """, g AS (
    SELECT year, zone_id,
           coalesce(sum(projected_pop) FILTER (WHERE age_band = '0-17'), 0.0) AS young,
           coalesce(sum(projected_pop) FILTER (WHERE age_band IN ('18-44', '45-64')), 0.0) AS working,
           coalesce(sum(projected_pop) FILTER (WHERE age_band IN ('65-84', '85+')), 0.0) AS old
    FROM zp GROUP BY 1, 2
)
SELECT year, zone_id, young, working, old, (young + old) / nullif(working, 0) AS ratio FROM g"""
)

CENSUS_ZONE_ALLOCATION_SQL = (
    "WITH "
    + CROSSWALK_CTE
    + ", "
    + _census_long_cte()
    + """
SELECT x.zone_id, l.variable, coalesce(sum(l.value * x.weight), 0.0) AS value,
       CAST(count(*) FILTER (WHERE l.value IS NULL) AS BIGINT) AS n_missing
FROM census_long l JOIN count_vars v ON v.variable = l.variable JOIN crosswalk x ON x.area_id = l.area_id
GROUP BY 1, 2"""
)


def _catchment_census_sql() -> str:
    from smallarea.operators.crosswalk import CATCHMENT_AREAS_SQL

    return (
        "WITH "
        + _census_long_cte()
        + ", ca AS ("
        + CATCHMENT_AREAS_SQL
        + """)
SELECT l.variable, coalesce(sum(l.value * ca.catchment_weight), 0.0) AS value,
       CAST(count(DISTINCT l.area_id) AS BIGINT) AS n_areas,
       CAST(count(*) FILTER (WHERE l.value IS NULL) AS BIGINT) AS n_missing
FROM census_long l JOIN count_vars v ON v.variable = l.variable JOIN ca ON ca.area_id = l.area_id
GROUP BY 1"""
    )


CATCHMENT_CENSUS_TOTALS_SQL = _catchment_census_sql()

CATCHMENT_DEPENDENCY_RATIO_SQL = (
    _zone_projection_body()
    + """, c AS (
    SELECT year, age_band, sum(projected_pop) AS p FROM zp WHERE zone_id IN (SELECT zone_id FROM catchment_zones)
    GROUP BY 1, 2
), g AS (
    SELECT year, coalesce(sum(p) FILTER (WHERE age_band = '0-17'), 0.0) AS young,
           coalesce(sum(p) FILTER (WHERE age_band IN ('18-44', '45-64')), 0.0) AS working,
           coalesce(sum(p) FILTER (WHERE age_band IN ('65-84', '85+')), 0.0) AS old
    FROM c GROUP BY 1
)
SELECT year, young, working, old, (young + old) / nullif(working, 0) AS ratio FROM g"""
)

ZONE_DEPRIVATION_PROJECTION_SQL = f"""
WITH d AS ({PROJECTION_DISAGGREGATION_SQL}), x AS ({CROSSWALK_BUILD_SQL}), placed AS (
    SELECT d.year, x.zone_id, d.age_band, d.projected_pop * x.weight AS people,
           instability_q, deprivation_q, dependency_q, concentration_q
    FROM d JOIN x ON x.area_id = d.area_id LEFT JOIN area_index i ON CAST(i.area_id AS VARCHAR) = d.area_id
    WHERE d.projected_pop IS NOT NULL
), long AS (
    SELECT year, zone_id, age_band, people, unnest(['instability', 'deprivation', 'dependency', 'concentration']) AS dimension,
           unnest([instability_q, deprivation_q, dependency_q, concentration_q]) AS quintile FROM placed
), grouped AS (
    SELECT year, dimension, zone_id, age_band, quintile, sum(people) AS projected_pop FROM long GROUP BY 1, 2, 3, 4, 5
), whole AS (
    SELECT *, sum(projected_pop) OVER (PARTITION BY year, dimension, zone_id, age_band) AS total FROM grouped
)
SELECT *, projected_pop / nullif(total, 0) * 100 AS pct FROM whole WHERE quintile IS NOT NULL"""
