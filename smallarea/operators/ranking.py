"""Exact positions under a total order, without putting a whole group into one task.

A window ``row_number()`` over ``partitionBy(group)`` sends every row of a
group to one task, and an ordered window with no partition sends the whole
table to one task. Here the rows are instead sorted globally, which range
partitions them so that even one huge group is spread over many tasks. Each
row then takes its partition number and its place inside the partition from
``monotonically_increasing_id``; a small table of row counts per group and
partition gives each partition's offset within the group, and the position
is offset plus place. The sorted rows are checkpointed before the ids are
read, so a lost executor recomputes nothing that could renumber them.

Largest-remainder rounding and quantile ranking of areas build on this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.values import ratio
from smallarea.operators.relational import sum_or_zero
from smallarea.session import checkpoint_dir, scratch_path

_ROW_BITS = 33
# Fractional parts are summed as two whole numbers of this many bits each, so the order of summation makes no difference.
_LIMB_BITS = 30
FRACTION_BUCKETS = 32


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``position`` (1-based, within the group, under ``order``) and ``group_size``.

    ``order`` must make the order total within each group, for instance by
    ending with a unique key, so that positions do not depend on partitioning.
    """
    checkpoint_dir(df.sparkSession)
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ordered = df.orderBy(*sort_keys).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stable = ordered.checkpoint()
    finally:
        ordered.unpersist()
    placed = stable.withColumn("_part", F.shiftrightunsigned("_row_id", _ROW_BITS)).withColumn(
        "_place", F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    runs = placed.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "group_size", F.sum("_n").over(whole)
    )
    keys = [f"_key{i}" for i in range(len(group_cols))]
    runs = (
        runs.select(
            *[F.col(c).alias(k) for c, k in zip(group_cols, keys)],
            F.col("_part").alias("_run_part"),
            "_offset",
            "_first",
            "group_size",
        )
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)] + [F.col("_part") == F.col("_run_part")]
    joined = placed.join(runs, cond)
    position = F.col("_offset") + (F.col("_place") - F.col("_first")) + F.lit(1)
    return joined.select(*df.columns, position.alias("position"), "group_size")


def largest_remainder(df: DataFrame, group_cols: Sequence[str], value: str, tie_key: str, out: str) -> DataFrame:
    """Round ``value`` to integers so that each group keeps its rounded total.

    Each row starts at floor(value); the group's target floor(sum + 0.5)
    minus the sum of floors is handed out one unit each to the rows with the
    largest fractional parts, ties to the smaller ``tie_key``, which must be
    unique within the group. Fractional parts are summed as whole numbers, so
    a total lying on a half is rounded the same way whatever order the
    partitions are summed in.

    Counts of fractional parts in buckets show in which bucket a group's last
    unit falls, and only the rows of that bucket are stored and sorted. So
    ``df`` is read three times and must give the same rows each time.
    """
    whole = F.floor(value).cast("bigint")
    rows = df.withColumn("_frac", F.col(value) - whole).withColumn("_bucket", F.floor(F.col("_frac") * FRACTION_BUCKETS))
    scaled = F.col("_frac") * (1 << _LIMB_BITS)
    high = F.floor(scaled)
    counts = rows.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(high).alias("_high"), F.sum(F.floor((scaled - high) * (1 << _LIMB_BITS))).alias("_low")
    )
    group = Window.partitionBy(*group_cols)
    fractions = F.sum("_high").over(group) + F.shiftright(F.sum("_low").over(group), _LIMB_BITS)
    units = F.shiftright(fractions + F.lit(1 << (_LIMB_BITS - 1)), _LIMB_BITS)
    above = F.sum("_n").over(group.orderBy(F.col("_bucket").desc())) - F.col("_n")
    left = counts.withColumn("_left", units - above).where(F.col("_left").between(1, F.col("_n"))).select(*group_cols, "_bucket", "_left")
    near = rows.join(F.broadcast(left), [*group_cols, "_bucket"]).select(*group_cols, "_frac", tie_key, "_left")
    path = scratch_path(df.sparkSession, "rows-at-the-cut")
    near.write.parquet(path)
    ranked = ordered_positions(df.sparkSession.read.parquet(path), group_cols, [F.col("_frac").desc(), F.col(tie_key).asc()])
    last = ranked.where(F.col("position") == F.col("_left")).select(*group_cols, F.col("_frac").alias("_last"), F.col(tie_key).alias("_last_key"))
    gains = (F.col("_frac") > F.col("_last")) | ((F.col("_frac") == F.col("_last")) & (F.col(tie_key) <= F.col("_last_key")))
    rounded = rows.join(F.broadcast(last), list(group_cols), "left").withColumn(out, whole + F.when(gains, F.lit(1)).otherwise(F.lit(0)))
    return rounded.select(*df.columns, out)


def quantile_groups(df: DataFrame, order: Sequence[Column], n_groups: int, out: str) -> DataFrame:
    """Split rows into ``n_groups`` equal-count groups by position k of n: floor(n_groups × (k − 1) / n) + 1."""
    ranked = ordered_positions(df, [], order)
    group = F.floor(F.lit(n_groups) * (F.col("position") - 1) / F.col("group_size")).cast("int") + F.lit(1)
    return ranked.withColumn(out, group).drop("position", "group_size")


SENIOR_BANDS: tuple[str, ...] = ("65-84", "85+")


def senior_share_quintiles(base: DataFrame, senior_bands: Sequence[str] = SENIOR_BANDS, sexes=("M", "F")) -> DataFrame:
    """Areas ranked into quintiles by the share of their base population in the senior bands."""
    rows = base.where(F.col("pop").isNotNull() & F.col("sex").isin(*sexes))
    per_area = (
        rows.groupBy("area_id")
        .agg(
            F.sum("pop").alias("total"),
            sum_or_zero(F.when(F.col("age_band").isin(*senior_bands), F.col("pop"))).alias("seniors"),
        )
        .where(F.col("total") > 0)
        .withColumn("senior_share", ratio("seniors", "total"))
    )
    return quantile_groups(per_area, [F.col("senior_share").asc(), F.col("area_id").asc()], 5, "quintile").select(
        "area_id", "total", "seniors", "senior_share", "quintile"
    )


def integer_projection(projected: DataFrame) -> DataFrame:
    """Area projections rounded to whole persons, each year, region, band and sex keeping its rounded total."""
    keys = ["year", "region_name", "age_band", "sex"]
    rows = projected.where(F.col("projected_pop").isNotNull()).select(*keys, "area_id", "projected_pop")
    return largest_remainder(rows, keys, "projected_pop", "area_id", "persons").select(
        *keys, "area_id", "projected_pop", "persons"
    )


def zone_integer_projection(zone_proj: DataFrame) -> DataFrame:
    """Zone projections in whole persons, each year, band and sex keeping its rounded total over zones."""
    keys = ["year", "age_band", "sex"]
    # Sums of shares can differ in the last digit from one reading to the next, so they are written once.
    path = scratch_path(zone_proj.sparkSession, "zone-projection")
    zone_proj.where(F.col("projected_pop").isNotNull()).select(*keys, "zone_id", "projected_pop").write.parquet(path)
    rows = zone_proj.sparkSession.read.parquet(path)
    return largest_remainder(rows, keys, "projected_pop", "zone_id", "persons").select(
        "year", "zone_id", "age_band", "sex", "projected_pop", "persons"
    )


# DuckDB statements of the ranking queries, over tables registered under their own names.
SENIOR_SHARE_QUINTILES_SQL = """
WITH a AS (
    SELECT area_id, sum(pop) AS total,
           coalesce(sum(pop) FILTER (WHERE age_band IN ('65-84', '85+')), 0) AS seniors
    FROM base_population WHERE pop IS NOT NULL AND sex IN ('M', 'F') GROUP BY 1
), k AS (
    SELECT *, CAST(seniors AS DOUBLE) / total AS senior_share FROM a WHERE total > 0
), r AS (
    SELECT *, row_number() OVER (ORDER BY senior_share, area_id) AS pos, count(*) OVER () AS n FROM k
)
SELECT area_id, CAST(total AS BIGINT) AS total, CAST(seniors AS BIGINT) AS seniors, senior_share,
       CAST(floor(5 * (pos - 1) / n) + 1 AS INTEGER) AS quintile
FROM r
"""


def _integer_projection_sql() -> str:
    from smallarea.operators.projection import PROJECTION_CTE, disaggregate_sql

    return (
        "WITH "
        + PROJECTION_CTE
        + ", d AS ("
        + disaggregate_sql("shares")
        + """), r AS (
    SELECT year, region_name, age_band, sex, area_id, projected_pop, floor(projected_pop) AS fl,
           projected_pop - floor(projected_pop) AS fr
    FROM d WHERE projected_pop IS NOT NULL
), g AS (
    SELECT year, region_name, age_band, sex,
           floor(sum(CAST(projected_pop AS DECIMAL(38, 18))) + 0.5) - sum(fl) AS extra
    FROM r GROUP BY 1, 2, 3, 4
), k AS (
    SELECT r.*, row_number() OVER (PARTITION BY year, region_name, age_band, sex ORDER BY fr DESC, area_id) AS rk FROM r
)
SELECT k.year, k.region_name, k.age_band, k.sex, k.area_id, k.projected_pop,
       CAST(k.fl + CASE WHEN k.rk <= g.extra THEN 1 ELSE 0 END AS BIGINT) AS persons
FROM k JOIN g ON g.year = k.year AND g.region_name = k.region_name AND g.age_band = k.age_band AND g.sex = k.sex"""
    )


INTEGER_PROJECTION_SQL = _integer_projection_sql()


def _zone_integer_projection_sql() -> str:
    from smallarea.operators.zones import _zone_projection_body

    return (
        _zone_projection_body()
        + """, r AS (
    SELECT year, zone_id, age_band, sex, projected_pop, floor(projected_pop) AS fl,
           projected_pop - floor(projected_pop) AS fr
    FROM zp WHERE projected_pop IS NOT NULL
), g AS (
    SELECT year, age_band, sex, floor(sum(CAST(projected_pop AS DECIMAL(38, 18))) + 0.5) - sum(fl) AS extra
    FROM r GROUP BY 1, 2, 3
), k AS (
    SELECT r.*, row_number() OVER (PARTITION BY year, age_band, sex ORDER BY fr DESC, zone_id) AS rk FROM r
)
SELECT k.year, k.zone_id, k.age_band, k.sex, k.projected_pop,
       CAST(k.fl + CASE WHEN k.rk <= g.extra THEN 1 ELSE 0 END AS BIGINT) AS persons
FROM k JOIN g ON g.year = k.year AND g.age_band = k.age_band AND g.sex = k.sex"""
    )


ZONE_INTEGER_PROJECTION_SQL = _zone_integer_projection_sql()
