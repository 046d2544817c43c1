"""Data-quality reports: input profiles, join coverage and reconciliation checks.

Each report is a small DataFrame built from ordinary aggregates, so it runs
as part of the same distributed plan as the data it checks. One-row reports
are assembled by ``side_by_side``, which unions single-row aggregates and
folds them into one row instead of joining them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ids import normalize_id
from smallarea.functions.values import ratio
from smallarea.operators.crosswalk import AREA, ZONE
from smallarea.operators.distribution import DIMENSIONS
from smallarea.operators.distribution import (
    ALLOCATED_DISTRIBUTION_SQL,
    COUNT_DISTRIBUTION_SQL,
    DOMINANT_DISTRIBUTION_SQL,
    INDEX_INPUTS_CTE,
)
from smallarea.operators.relational import distinct_key_text, sum_or_zero


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Fold one-row frames with disjoint columns into one row, in argument order."""
    columns = [c for df in frames for c in df.columns]
    union = frames[0]
    for df in frames[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def input_profiles(index: DataFrame, population: DataFrame, postal: DataFrame) -> DataFrame:
    """Rows, columns, null ids, null measures and distinct ids of the three index-method inputs."""
    any_null_quintile = None
    for _, col in DIMENSIONS:
        cond = F.col(col).isNull()
        any_null_quintile = cond if any_null_quintile is None else any_null_quintile | cond
    inputs = [
        ("area_index", index, any_null_quintile),
        ("area_population", population, F.col("pop").isNull()),
        ("postal_codes", postal, F.col(ZONE).isNull()),
    ]
    parts = [
        df.agg(
            F.lit(name).alias("input"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.count_if(F.col(AREA).isNull()).alias("null_ids"),
            F.count_if(measure_null).alias("null_measures"),
            F.count_distinct(AREA).alias("distinct_ids"),
        )
        for name, df, measure_null in inputs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def join_coverage(index: DataFrame, population: DataFrame, dominant: DataFrame) -> DataFrame:
    """Rows before, after and unmatched at the population lookup, then at the dominant-zone lookup.

    The population rows of an area are counted first, so that one row for
    each index row tells how both lookups go. ``dominant`` has one row per area.
    """
    idx = normalize_id(index.select(AREA))
    rows = population.groupBy(AREA).agg(F.count(F.lit(1)).alias("n"), F.count("pop").alias("n_known"))
    both = idx.join(rows, AREA, "left").join(dominant.select(AREA, ZONE), AREA, "left")
    found, known = F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)), F.coalesce("n_known", F.lit(0))
    counts = both.agg(
        F.count(F.lit(1)).alias("index_rows"),
        sum_or_zero(found).alias("found"),
        sum_or_zero(known).alias("known"),
        sum_or_zero(F.when(F.col(ZONE).isNull(), known)).alias("without_zone"),
    )
    steps = [
        ("population", F.col("index_rows"), F.col("found"), F.col("found") - F.col("known")),
        ("dominant_zone", F.col("known"), F.col("known"), F.col("without_zone")),
    ]
    rows = [F.struct(F.lit(s).alias("step"), b.alias("rows_before"), a.alias("rows_after"), m.alias("missing")) for s, b, a, m in steps]
    return counts.select(F.inline(F.array(*rows)))


def population_check(index: DataFrame, population: DataFrame, tolerance: int = 1000) -> DataFrame:
    """Total population before and after the index lookup; passes when the gap is under ``tolerance``."""
    idx = normalize_id(index.select(AREA))
    after = idx.join(population.select(AREA, "pop"), AREA, "left")
    both = side_by_side(
        population.agg(F.sum("pop").alias("pop_before")),
        after.agg(F.sum("pop").alias("pop_after")),
    )
    gap = F.abs(F.col("pop_before") - F.col("pop_after"))
    return both.select("pop_before", "pop_after", gap.alias("gap"), (gap < tolerance).alias("passed"))


def count_check(count_dist: DataFrame) -> DataFrame:
    """Per dimension: zones, zones whose quintile counts do not add up to their total, and pass."""
    per_zone = count_dist.groupBy("dimension", ZONE).agg(
        F.sum("amount").alias("summed"), F.max("total").alias("total")
    )
    return (
        per_zone.groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("n_zones"), F.count_if(F.col("summed") != F.col("total")).alias("n_failing"))
        .withColumn("passed", F.col("n_failing") == 0)
    )


def percentage_check(distributions: Mapping[str, DataFrame]) -> DataFrame:
    """Per method and dimension: mean and minimum over zones of the zone's summed percentages."""
    parts = [
        df.groupBy("dimension", ZONE).agg(F.sum("pct").alias("pct_sum")).select(
            F.lit(method).alias("method"), "dimension", "pct_sum"
        )
        for method, df in distributions.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("method", "dimension").agg(
        F.avg("pct_sum").alias("mean_pct_sum"),
        F.count("pct_sum").alias("n_zones"),
        F.min("pct_sum").alias("min_pct_sum"),
    )


def allocation_check(index_pop: DataFrame, allocated: DataFrame) -> DataFrame:
    """Population entering the weight allocation beside what it allocates, and the difference."""
    both = side_by_side(
        index_pop.agg(F.sum("pop").alias("source_pop")),
        allocated.agg(F.sum("allocated_pop").alias("allocated_pop")),
    )
    return both.withColumn("lost_pop", F.col("source_pop") - F.col("allocated_pop"))


def run_summary(areas: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: areas, zones per method, population, and the mean and median areas per zone.

    ``areas`` are the index areas with their population, ``pairs`` the ranked
    zones of every area. Figures per zone are taken once and summed up.
    """
    met = areas.select(AREA, "pop").join(pairs.where(F.col(ZONE).isNotNull()).select(AREA, ZONE, "zone_rank"), AREA)
    assigned = (F.col("zone_rank") == 1) & F.col("pop").isNotNull()
    per_zone = met.groupBy(ZONE).agg(F.count_if(assigned).alias("n"), F.sum(F.when(assigned, F.col("pop"))).alias("pop"))
    n = F.when(F.col("n") > 0, F.col("n"))
    return per_zone.agg(
        sum_or_zero("n").alias("n_areas"),
        F.count(n).alias("n_zones_dominant"),
        F.count(F.lit(1)).alias("n_zones_allocated"),
        F.sum("pop").alias("total_pop"),
        F.avg(n).alias("mean_areas_per_zone"),
        F.median(n).cast("double").alias("median_areas_per_zone"),
    )


def duplicate_keys(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values held by more than one row, per table, and whether those rows are identical.

    Equal rows are counted first, then the different ones of each key. Null
    key values match each other, as in the grouping.
    """
    parts = []
    for name, df, key in tables:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        keys = rows.groupBy(*key).agg(F.sum("_n").alias("n_rows"), (F.count(F.lit(1)) == 1).alias("identical"))
        parts.append(keys.where(F.col("n_rows") > 1).select(F.lit(name).alias("table"), distinct_key_text(list(key)).alias("key"), "n_rows", "identical"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def population_consistency(population: DataFrame, base: DataFrame) -> DataFrame:
    """Each area's census population beside the sum of its base population rows."""
    census = population.where(F.col(AREA).isNotNull()).groupBy(AREA).agg(F.sum("pop").alias("census_pop"))
    based = base.where(F.col(AREA).isNotNull()).groupBy(AREA).agg(F.sum("pop").alias("base_pop"))
    return census.join(based, AREA, "full").select(
        AREA, "census_pop", "base_pop", (F.col("census_pop") - F.col("base_pop")).alias("diff")
    )


def share_coverage(prepared: DataFrame, control: DataFrame) -> DataFrame:
    """Per region, band and sex: the listed areas' total against the control total."""
    keys = ["region", "age_band", "sex"]
    baseline = prepared.groupBy(*keys).agg(F.sum("pop").alias("baseline_pop"))
    return baseline.join(control.select(*keys, "control_pop"), keys, "full").select(
        *keys, "baseline_pop", "control_pop", ratio("baseline_pop", "control_pop").alias("share_sum")
    )


def projection_rollup(projected: DataFrame) -> DataFrame:
    """Area projections summed back to year, region, band and sex beside the regional figure."""
    keys = ["year", "region_name", "age_band", "sex"]
    return (
        projected.groupBy(*keys)
        .agg(
            sum_or_zero("projected_pop").alias("projected_total"),
            F.max("pop").alias("regional_pop"),
        )
        .withColumn("coverage", ratio("projected_total", "regional_pop"))
    )


# DuckDB statements of the quality reports, over tables registered under their own names.
INPUT_PROFILES_SQL = """
SELECT 'area_index' AS input, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_columns,
       CAST(count(*) FILTER (WHERE area_id IS NULL) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE instability_q IS NULL OR deprivation_q IS NULL OR dependency_q IS NULL
                             OR concentration_q IS NULL) AS BIGINT) AS null_measures,
       CAST(count(DISTINCT area_id) AS BIGINT) AS distinct_ids
FROM area_index
UNION ALL
SELECT 'area_population', count(*), 2, count(*) FILTER (WHERE area_id IS NULL),
       count(*) FILTER (WHERE pop IS NULL), count(DISTINCT area_id)
FROM area_population
UNION ALL
SELECT 'postal_codes', count(*), 8, count(*) FILTER (WHERE area_id IS NULL),
       count(*) FILTER (WHERE zone_id IS NULL), count(DISTINCT area_id)
FROM postal_codes
"""

JOIN_COVERAGE_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + """, wp AS (SELECT i.area_id, p.pop FROM idx i LEFT JOIN area_population p ON p.area_id = i.area_id),
kept AS (SELECT * FROM wp WHERE pop IS NOT NULL),
wz AS (SELECT k.*, d.zone_id FROM kept k LEFT JOIN dom d ON d.area_id = k.area_id)
SELECT 'population' AS step, CAST((SELECT count(*) FROM idx) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM wp) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM wp WHERE pop IS NULL) AS BIGINT) AS missing
UNION ALL
SELECT 'dominant_zone', (SELECT count(*) FROM kept), (SELECT count(*) FROM wz),
       (SELECT count(*) FROM wz WHERE zone_id IS NULL)
"""
)

POPULATION_CHECK_SQL = """
WITH idx AS (SELECT CAST(area_id AS VARCHAR) AS area_id FROM area_index),
b AS (SELECT sum(pop) AS v FROM area_population),
a AS (SELECT sum(p.pop) AS v FROM idx i LEFT JOIN area_population p ON p.area_id = i.area_id)
SELECT CAST(b.v AS BIGINT) AS pop_before, CAST(a.v AS BIGINT) AS pop_after,
       CAST(abs(b.v - a.v) AS BIGINT) AS gap, abs(b.v - a.v) < 1000 AS passed
FROM a, b
"""

COUNT_CHECK_SQL = (
    "WITH d AS ("
    + COUNT_DISTRIBUTION_SQL
    + """), z AS (SELECT dimension, zone_id, sum(amount) AS s, max(total) AS t FROM d GROUP BY 1, 2)
SELECT dimension, CAST(count(*) AS BIGINT) AS n_zones, CAST(count(*) FILTER (WHERE s <> t) AS BIGINT) AS n_failing,
       count(*) FILTER (WHERE s <> t) = 0 AS passed
FROM z GROUP BY 1
"""
)

PERCENTAGE_CHECK_SQL = (
    "WITH u AS (SELECT 'dominant' AS method, dimension, zone_id, pct FROM ("
    + DOMINANT_DISTRIBUTION_SQL
    + ") UNION ALL SELECT 'allocated', dimension, zone_id, pct FROM ("
    + ALLOCATED_DISTRIBUTION_SQL
    + """)), z AS (SELECT method, dimension, zone_id, sum(pct) AS s FROM u GROUP BY 1, 2, 3)
SELECT method, dimension, avg(s) AS mean_pct_sum, CAST(count(s) AS BIGINT) AS n_zones, min(s) AS min_pct_sum
FROM z GROUP BY 1, 2
"""
)

ALLOCATION_CHECK_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + """, s AS (SELECT sum(p.pop) AS v FROM idx i JOIN area_population p ON p.area_id = i.area_id),
a AS (SELECT sum(allocated_pop) AS v FROM allocated)
SELECT CAST(s.v AS BIGINT) AS source_pop, CAST(a.v AS DOUBLE) AS allocated_pop, CAST(s.v AS DOUBLE) - a.v AS lost_pop
FROM s, a
"""
)

RUN_SUMMARY_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + """, pz AS (SELECT zone_id, count(*) AS n FROM assigned GROUP BY 1)
SELECT CAST((SELECT count(*) FROM assigned) AS BIGINT) AS n_areas,
       CAST((SELECT count(DISTINCT zone_id) FROM assigned) AS BIGINT) AS n_zones_dominant,
       CAST((SELECT count(DISTINCT zone_id) FROM allocated) AS BIGINT) AS n_zones_allocated,
       CAST((SELECT sum(pop) FROM assigned) AS BIGINT) AS total_pop,
       CAST((SELECT avg(n) FROM pz) AS DOUBLE) AS mean_areas_per_zone,
       CAST((SELECT median(n) FROM pz) AS DOUBLE) AS median_areas_per_zone
"""
)


def _duplicate_sql(table: str, key: Sequence[str]) -> str:
    text = ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS \"table\", concat_ws('|', {text}) AS key, CAST(count(*) AS BIGINT) AS n_rows, "
        f"count(DISTINCT t) = 1 AS identical FROM {table} t GROUP BY {cols} HAVING count(*) > 1"
    )


# Tables whose joins assume one row per key, with that key.
KEYED_TABLES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("area_index", ("area_id",)),
    ("area_population", ("area_id",)),
    ("census_profile", ("area_id",)),
    ("requested_areas", ("area_id",)),
    ("base_population", ("area_id", "age_band", "sex")),
    ("control_totals", ("region", "age_band", "sex")),
    ("pop_projection", ("year", "region_name", "age_label", "sex")),
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(_duplicate_sql(t, k) for t, k in KEYED_TABLES)

POPULATION_CONSISTENCY_SQL = """
WITH c AS (SELECT area_id, sum(pop) AS census_pop FROM area_population WHERE area_id IS NOT NULL GROUP BY 1),
b AS (SELECT area_id, sum(pop) AS base_pop FROM base_population WHERE area_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.area_id, b.area_id) AS area_id, CAST(census_pop AS BIGINT) AS census_pop,
       CAST(base_pop AS BIGINT) AS base_pop, CAST(census_pop - base_pop AS BIGINT) AS diff
FROM c FULL JOIN b ON c.area_id = b.area_id
"""
