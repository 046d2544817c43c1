"""Splitting regional population projections down to small areas.

Projections arrive per year, region, single age or ready-made band and sex.
They are cleaned and banded (``normalize_projection``), base-year census
rows are given their region (``prepare_base``), each area gets a fixed share
of its region's total per band and sex (``area_shares``), and every
projected year is multiplied out by those shares (``disaggregate``).

The projection and lookup tables are bounded: years times regions times
bands times sexes. They are broadcast if Spark's plan shows them to be small,
so the large area-level side is never shuffled for them; a left join that must
keep unmatched projection rows is built as a broadcast inner join plus the
unmatched rows found against the distinct share keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ages import AGE_BANDS, age_label_band, band_names, parse_age
from smallarea.functions.values import ratio, recode
from smallarea.operators.relational import broadcast_if_planned_small, drop_nulls

GROUP = ["region", "age_band", "sex"]
PROJECTION_KEYS = ["year", "region_name", "age_band", "sex"]
# Sex codes of the projections: females published as W are recoded to F, then only M and F are kept.
SEX_RECODE: Mapping[str, str] = {"W": "F"}
SEXES: tuple[str, ...] = ("M", "F")


def normalize_projection(
    projection: DataFrame,
    bands=AGE_BANDS,
    sex_recode: Mapping[str, str] = SEX_RECODE,
    sexes: Sequence[str] = SEXES,
) -> DataFrame:
    """Complete rows, sex recoded, ages banded, summed by year, region, band and sex.

    Numeric labels are banded by closed ranges; other labels keep their text,
    so a ready-made band adds to the single ages and labels such as ``90+``
    or ``All ages`` fall out with the unknown ages.
    """
    names = band_names(bands)
    return (
        drop_nulls(projection, ["year", "region_name", "age_label", "sex", "pop"])
        .withColumn("sex", recode("sex", sex_recode))
        .where(F.col("sex").isin(*sexes))
        .withColumn("age_band", age_label_band("age_label", bands))
        .where(F.col("age_band").isin(*names))
        .groupBy(*PROJECTION_KEYS)
        .agg(F.sum("pop").alias("pop"))
    )


def in_scope_regions(regions: DataFrame) -> DataFrame:
    """Regions that are projected."""
    return regions.where(F.col("in_scope"))


def prepare_base(base: DataFrame, regions: DataFrame, sexes: Sequence[str] = SEXES, prefix_length: int = 4) -> DataFrame:
    """Complete base rows coded M or F, each with the in-scope region named by its id prefix.

    Rows of areas outside the projected regions are dropped; W and other sex
    codes are dropped, not recoded.
    """
    lookup = broadcast_if_planned_small(in_scope_regions(regions).select(F.col("region_code"), "region"))
    return (
        drop_nulls(base, ["area_id", "age_band", "sex", "pop"])
        .where(F.col("sex").isin(*sexes))
        .withColumn("region_code", F.substring("area_id", 1, prefix_length))
        .join(lookup, "region_code")
        .select("area_id", "age_band", "sex", "pop", "region")
    )


def baseline_totals(prepared: DataFrame) -> DataFrame:
    """Each prepared row with the total of all listed areas of its region, band and sex.

    The totals have one row for each region, band and sex, so they are
    aggregated once and broadcast back, whatever limit the session sets for
    choosing that by itself. Base rows are not shuffled.
    """
    totals = prepared.groupBy(*GROUP).agg(F.sum("pop").alias("baseline_pop"))
    return prepared.join(F.broadcast(totals), GROUP).select("area_id", "age_band", "sex", "pop", "region", "baseline_pop")


def area_shares(prepared: DataFrame, control: DataFrame) -> DataFrame:
    """share = pop / control_pop of the area's region, band and sex; null without a positive control."""
    lookup = broadcast_if_planned_small(control.select(*GROUP, "control_pop"))
    return prepared.join(lookup, GROUP, "left").select(
        "area_id", "region", "age_band", "sex", "pop", "control_pop", ratio("pop", "control_pop").alias("share")
    )


def baseline_shares(prepared: DataFrame) -> DataFrame:
    """share = pop / baseline_pop, the area's part of the listed areas' own total."""
    return baseline_totals(prepared).select(
        "area_id", "region", "age_band", "sex", "pop", ratio("pop", "baseline_pop").alias("share")
    )


def with_region(normalized: DataFrame, regions: DataFrame) -> DataFrame:
    """Normalized rows with the short name of the in-scope region of the same long name, else null."""
    lookup = (
        in_scope_regions(regions).where(F.col("region_name").isNotNull()).select("region_name", "region")
    )
    return normalized.join(lookup, "region_name", "left")


OUTPUT_COLUMNS = ["year", "region_name", "age_band", "sex", "pop", "region", "area_id", "share", "projected_pop"]


def disaggregate(normalized: DataFrame, shares: DataFrame, regions: DataFrame) -> DataFrame:
    """Every normalized row times every share of its region, band and sex; shares fixed over years.

    A projection row whose region, band and sex has no share row is kept once
    with null area, share and projected population.
    """
    projected = broadcast_if_planned_small(with_region(normalized, regions), normalized)
    paired = shares.select(*GROUP, "area_id", "share").join(projected, GROUP).withColumn(
        "projected_pop", F.col("pop") * F.col("share")
    )
    share_keys = shares.select(*GROUP).distinct()
    unmatched = (
        projected.join(share_keys, GROUP, "left_anti")
        .withColumn("area_id", F.lit(None).cast("string"))
        .withColumn("share", F.lit(None).cast("double"))
        .withColumn("projected_pop", F.lit(None).cast("double"))
    )
    return paired.select(*OUTPUT_COLUMNS).unionByName(unmatched.select(*OUTPUT_COLUMNS))


def age_label_bands(projection: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Each distinct age label, the band it maps to, whether it is kept, and its rows."""
    names = band_names(bands)
    mapped = age_label_band("age_label", bands)
    band = F.when(parse_age("age_label").isNotNull(), mapped).when(F.col("age_label").isin(*names), F.col("age_label"))
    return (
        projection.where(F.col("age_label").isNotNull())
        .groupBy("age_label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("age_band", band)
        .select("age_label", "age_band", F.coalesce(F.col("age_band").isin(*names), F.lit(False)).alias("kept"), "n_rows")
    )


def projection_region_map(projection: DataFrame, regions: DataFrame) -> DataFrame:
    """Each projection region name with the region it maps to (null when none) and its rows."""
    names = projection.groupBy("region_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_region(names, regions).select("region_name", "region", "n_rows")


def area_regions(base: DataFrame, regions: DataFrame, prefix_length: int = 4) -> DataFrame:
    """Every base area with its region code, its in-scope region (or null) and whether it is projected."""
    lookup = in_scope_regions(regions).select("region_code", "region")
    areas = base.where(F.col("area_id").isNotNull()).select("area_id").distinct()
    return (
        areas.withColumn("region_code", F.substring("area_id", 1, prefix_length))
        .join(lookup, "region_code", "left")
        .select("area_id", "region_code", "region", F.col("region").isNotNull().alias("in_scope"))
    )


def region_area_counts(prepared: DataFrame) -> DataFrame:
    """Per projected region: prepared rows, distinct areas and population."""
    return prepared.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("area_id").alias("n_areas"), F.sum("pop").alias("pop")
    )


def region_projection_growth(normalized: DataFrame, start_year: int = 2023, end_year: int = 2051) -> DataFrame:
    """Per region name and band: population in the first and last year, and growth in percent."""
    by_band = normalized.where(F.col("year").isin(start_year, end_year)).groupBy("region_name", "age_band").agg(
        F.sum(F.when(F.col("year") == start_year, F.col("pop"))).alias("pop_start"),
        F.sum(F.when(F.col("year") == end_year, F.col("pop"))).alias("pop_end"),
    )
    growth = ratio(F.col("pop_end") - F.col("pop_start"), "pop_start") * F.lit(100.0)
    return by_band.select(
        "region_name",
        "age_band",
        F.col("pop_start").alias(f"pop_{start_year}"),
        F.col("pop_end").alias(f"pop_{end_year}"),
        growth.alias("growth_pct"),
    )


def area_projection_totals(projected: DataFrame) -> DataFrame:
    """Per area and year: projected population over all bands and sexes, the cells summed, the region."""
    return (
        projected.where(F.col("area_id").isNotNull())
        .groupBy("area_id", "year")
        .agg(F.sum("projected_pop").alias("projected_pop"), F.count(F.lit(1)).alias("n_cells"), F.max("region").alias("region"))
        .select("area_id", "year", "region", "projected_pop", "n_cells")
    )


def area_projection_growth(totals: DataFrame, start_year: int = 2023, end_year: int = 2051) -> DataFrame:
    """Per area: projected population in the first and last year and the growth in percent.

    Built on the per-area yearly totals; an area missing a year, or with no
    projected population in the first year, has null growth.
    """
    wide = totals.where(F.col("year").isin(start_year, end_year)).groupBy("area_id").agg(
        F.max("region").alias("region"),
        F.sum(F.when(F.col("year") == start_year, F.col("projected_pop"))).alias("pop_start"),
        F.sum(F.when(F.col("year") == end_year, F.col("projected_pop"))).alias("pop_end"),
    )
    growth = ratio(F.col("pop_end") - F.col("pop_start"), "pop_start") * F.lit(100.0)
    return wide.select(
        "area_id",
        "region",
        F.col("pop_start").alias(f"pop_{start_year}"),
        F.col("pop_end").alias(f"pop_{end_year}"),
        growth.alias("growth_pct"),
    )


# DuckDB statements of the projection queries, over tables registered under their own names.
# PROJECTION_CTE names the shared steps: normalized projection (norm), prepared base (prep),
# control shares (shares), baseline shares (bshares), region lookup (reg) and the projection
# rows with their region (normr).
PROJECTION_CTE = """
banded AS (
    SELECT year, region_name, CASE WHEN sex = 'W' THEN 'F' ELSE sex END AS sex, pop,
           CASE WHEN regexp_full_match(age_label, '[0-9]+(\\.[0-9]+)?') THEN
                CASE WHEN CAST(age_label AS DOUBLE) BETWEEN 0 AND 17 THEN '0-17'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 18 AND 44 THEN '18-44'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 45 AND 64 THEN '45-64'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 65 AND 84 THEN '65-84'
                     WHEN CAST(age_label AS DOUBLE) >= 85 THEN '85+' ELSE 'Unknown' END
                ELSE age_label END AS age_band
    FROM pop_projection
    WHERE year IS NOT NULL AND region_name IS NOT NULL AND age_label IS NOT NULL AND sex IS NOT NULL
          AND pop IS NOT NULL
), norm AS (
    SELECT year, region_name, age_band, sex, CAST(sum(pop) AS BIGINT) AS pop FROM banded
    WHERE sex IN ('M', 'F') AND age_band IN ('0-17', '18-44', '45-64', '65-84', '85+')
    GROUP BY 1, 2, 3, 4
), reg AS (
    SELECT region_code, region, region_name FROM health_regions WHERE in_scope
), prep AS (
    SELECT b.area_id, b.age_band, b.sex, b.pop, r.region
    FROM base_population b JOIN reg r ON substr(b.area_id, 1, 4) = r.region_code
    WHERE b.area_id IS NOT NULL AND b.age_band IS NOT NULL AND b.sex IN ('M', 'F') AND b.pop IS NOT NULL
), shares AS (
    SELECT p.area_id, p.region, p.age_band, p.sex, p.pop, c.control_pop,
           CAST(p.pop AS DOUBLE) / nullif(c.control_pop, 0) AS share
    FROM prep p LEFT JOIN control_totals c ON c.region = p.region AND c.age_band = p.age_band AND c.sex = p.sex
), btot AS (
    SELECT region, age_band, sex, sum(pop) AS baseline_pop FROM prep GROUP BY 1, 2, 3
), bshares AS (
    SELECT p.area_id, p.region, p.age_band, p.sex, p.pop, CAST(p.pop AS DOUBLE) / nullif(t.baseline_pop, 0) AS share
    FROM prep p JOIN btot t ON t.region = p.region AND t.age_band = p.age_band AND t.sex = p.sex
), normr AS (
    SELECT n.*, r.region FROM norm n LEFT JOIN reg r ON r.region_name = n.region_name
)"""


def disaggregate_sql(shares: str) -> str:
    return f"""
SELECT n.year, n.region_name, n.age_band, n.sex, n.pop, n.region, s.area_id, s.share, n.pop * s.share AS projected_pop
FROM normr n LEFT JOIN {shares} s ON s.region = n.region AND s.age_band = n.age_band AND s.sex = n.sex"""


NORMALIZE_PROJECTION_SQL = "WITH " + PROJECTION_CTE + " SELECT * FROM norm"
PREPARE_BASE_SQL = "WITH " + PROJECTION_CTE + " SELECT * FROM prep"
BASELINE_TOTALS_SQL = (
    "WITH " + PROJECTION_CTE + """
SELECT p.area_id, p.age_band, p.sex, p.pop, p.region, CAST(t.baseline_pop AS BIGINT) AS baseline_pop
FROM prep p JOIN btot t ON t.region = p.region AND t.age_band = p.age_band AND t.sex = p.sex"""
)
AREA_SHARES_SQL = "WITH " + PROJECTION_CTE + " SELECT * FROM shares"
PROJECTION_DISAGGREGATION_SQL = "WITH " + PROJECTION_CTE + disaggregate_sql("shares")
BASELINE_SHARE_PROJECTION_SQL = "WITH " + PROJECTION_CTE + disaggregate_sql("bshares")

AGE_LABEL_BANDS_SQL = """
WITH l AS (SELECT age_label, count(*) AS n FROM pop_projection WHERE age_label IS NOT NULL GROUP BY 1),
b AS (
    SELECT age_label, n,
           CASE WHEN regexp_full_match(age_label, '[0-9]+(\\.[0-9]+)?') THEN
                CASE WHEN CAST(age_label AS DOUBLE) BETWEEN 0 AND 17 THEN '0-17'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 18 AND 44 THEN '18-44'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 45 AND 64 THEN '45-64'
                     WHEN CAST(age_label AS DOUBLE) BETWEEN 65 AND 84 THEN '65-84'
                     WHEN CAST(age_label AS DOUBLE) >= 85 THEN '85+' ELSE 'Unknown' END
                WHEN age_label IN ('0-17', '18-44', '45-64', '65-84', '85+') THEN age_label END AS age_band
    FROM l
)
SELECT age_label, age_band, coalesce(age_band IN ('0-17', '18-44', '45-64', '65-84', '85+'), false) AS kept,
       CAST(n AS BIGINT) AS n_rows
FROM b
"""

PROJECTION_REGION_MAP_SQL = """
WITH n AS (SELECT region_name, count(*) AS c FROM pop_projection GROUP BY 1)
SELECT n.region_name, r.region, CAST(n.c AS BIGINT) AS n_rows
FROM n LEFT JOIN (SELECT region_name, region FROM health_regions WHERE in_scope AND region_name IS NOT NULL) r
  ON r.region_name = n.region_name
"""

AREA_REGIONS_SQL = """
WITH a AS (SELECT DISTINCT area_id FROM base_population WHERE area_id IS NOT NULL)
SELECT a.area_id, substr(a.area_id, 1, 4) AS region_code, r.region, r.region IS NOT NULL AS in_scope
FROM a LEFT JOIN (SELECT region_code, region FROM health_regions WHERE in_scope) r
  ON r.region_code = substr(a.area_id, 1, 4)
"""

REGION_AREA_COUNTS_SQL = (
    "WITH " + PROJECTION_CTE + """
SELECT region, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT area_id) AS BIGINT) AS n_areas,
       CAST(sum(pop) AS BIGINT) AS pop
FROM prep GROUP BY 1"""
)

REGION_PROJECTION_GROWTH_SQL = (
    "WITH " + PROJECTION_CTE + """, g AS (
    SELECT region_name, age_band, sum(pop) FILTER (WHERE year = 2023) AS p0, sum(pop) FILTER (WHERE year = 2051) AS p1
    FROM norm WHERE year IN (2023, 2051) GROUP BY 1, 2
)
SELECT region_name, age_band, CAST(p0 AS BIGINT) AS pop_2023, CAST(p1 AS BIGINT) AS pop_2051,
       CAST(p1 - p0 AS DOUBLE) / nullif(p0, 0) * 100.0 AS growth_pct
FROM g"""
)

AREA_PROJECTION_TOTALS_SQL = (
    "WITH " + PROJECTION_CTE + ", d AS (" + disaggregate_sql("shares") + """)
SELECT area_id, year, max(region) AS region, sum(projected_pop) AS projected_pop, CAST(count(*) AS BIGINT) AS n_cells
FROM d WHERE area_id IS NOT NULL GROUP BY area_id, year"""
)

SHARE_COVERAGE_SQL = (
    "WITH " + PROJECTION_CTE + """
SELECT coalesce(t.region, c.region) AS region, coalesce(t.age_band, c.age_band) AS age_band,
       coalesce(t.sex, c.sex) AS sex, CAST(t.baseline_pop AS BIGINT) AS baseline_pop, c.control_pop,
       CAST(t.baseline_pop AS DOUBLE) / nullif(c.control_pop, 0) AS share_sum
FROM btot t FULL JOIN control_totals c ON c.region = t.region AND c.age_band = t.age_band AND c.sex = t.sex"""
)

PROJECTION_ROLLUP_SQL = (
    "WITH " + PROJECTION_CTE + ", d AS (" + disaggregate_sql("shares") + """)
SELECT year, region_name, age_band, sex, coalesce(sum(projected_pop), 0.0) AS projected_total,
       max(pop) AS regional_pop, coalesce(sum(projected_pop), 0.0) / nullif(max(pop), 0) AS coverage
FROM d GROUP BY 1, 2, 3, 4"""
)

AREA_PROJECTION_GROWTH_SQL = (
    "WITH " + PROJECTION_CTE + ", d AS (" + disaggregate_sql("shares") + """),
t AS (
    SELECT area_id, year, max(region) AS region, sum(projected_pop) AS p FROM d WHERE area_id IS NOT NULL GROUP BY 1, 2
), g AS (
    SELECT area_id, max(region) AS region, sum(p) FILTER (WHERE year = 2023) AS p0, sum(p) FILTER (WHERE year = 2051) AS p1
    FROM t WHERE year IN (2023, 2051) GROUP BY 1
)
SELECT area_id, region, p0 AS pop_2023, p1 AS pop_2051, (p1 - p0) / nullif(p0, 0) * 100.0 AS growth_pct FROM g"""
)
