"""Weighted crosswalk between census areas and postal zones, built from postal-code links.

An area's weight in a zone is the share of the area's postal rows that fall
in the zone. Rows are counted as rows, so a repeated row counts each time,
and rows without a zone stay in the area's total: such an area's weights sum
to less than one. Rows without an area are ignored.

Every operator here starts from one aggregation of the postal table to
(area, zone) row counts. That aggregation combines rows map-side before the
shuffle, so even a zone or area holding a large share of all rows sends only
one partial count per task; the windows and joins that follow run on those
aggregated pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.values import ratio
from smallarea.operators.relational import sum_or_zero

AREA, ZONE = "area_id", "zone_id"


def pair_counts(postal: DataFrame, keep_null_areas: bool = False) -> DataFrame:
    """Postal rows per (area_id, zone_id); a null zone is kept as its own group.

    Rows with a null area are dropped unless ``keep_null_areas``.
    """
    rows = postal if keep_null_areas else postal.where(F.col(AREA).isNotNull())
    return rows.groupBy(AREA, ZONE).agg(F.count(F.lit(1)).alias("n_codes"))


def ranked_pairs(postal: DataFrame) -> DataFrame:
    """(area, zone) row counts with the area's total and each zone's rank within the area.

    One window over the aggregated pairs, partitioned by area, gives both the
    area total (null zones included) and the rank by most rows, ties to the
    smaller zone id, null zones last. The crosswalk and the dominant zone are
    both filters of this one table, so a job using both shuffles the postal
    rows once.
    """
    counts = pair_counts(postal)
    by_rank = Window.partitionBy(AREA).orderBy(F.col(ZONE).isNull(), F.col("n_codes").desc(), F.col(ZONE))
    whole = by_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("total_codes", F.sum("n_codes").over(whole)).withColumn(
        "zone_rank", F.row_number().over(by_rank)
    )


def build_crosswalk(postal: DataFrame) -> DataFrame:
    """One row per (area_id, zone_id), both non-null, with n_codes, total_codes and weight.

    total_codes counts every row of the area, null zones included, so the
    null-zone group is dropped only after the area total is taken.
    """
    return (
        ranked_pairs(postal)
        .where(F.col(ZONE).isNotNull())
        .select(AREA, ZONE, "n_codes", "total_codes", ratio("n_codes", "total_codes").alias("weight"))
    )


def build_crosswalk_distinct_codes(postal: DataFrame) -> DataFrame:
    """As build_crosswalk, counting distinct postal codes instead of rows.

    A code in two zones of one area counts in both numerators but once in
    the area's total.
    """
    triples = postal.where(F.col(AREA).isNotNull()).select(AREA, ZONE, "postal_code").distinct()
    # Of a code's rows in an area, one counts for the area.
    nth = F.row_number().over(Window.partitionBy(AREA, "postal_code").orderBy(ZONE))
    named = F.col("postal_code").isNotNull()
    per_pair = (
        triples.withColumn("first", (nth == 1) & named)
        .groupBy(AREA, ZONE)
        .agg(F.count(F.lit(1)).alias("n_codes"), F.count_if("first").alias("n_first"))
        .withColumn("total_codes", F.sum("n_first").over(Window.partitionBy(AREA)))
    )
    return per_pair.where(F.col(ZONE).isNotNull()).select(
        AREA, ZONE, "n_codes", "total_codes", ratio("n_codes", "total_codes").alias("weight")
    )


def straddling_areas(postal: DataFrame) -> DataFrame:
    """Areas whose rows carry more than one distinct non-null zone, with that count."""
    return (
        pair_counts(postal)
        .groupBy(AREA)
        .agg(F.count(ZONE).alias("n_zones"))
        .where(F.col("n_zones") > 1)
    )


def dominant_zone(postal: DataFrame) -> DataFrame:
    """One zone per area: the zone with most of the area's rows, ties to the smallest zone id.

    n_codes is the area's rows in that zone, total_codes all its rows. Areas
    whose rows all lack a zone get no row.
    """
    return (
        ranked_pairs(postal)
        .where((F.col("zone_rank") == 1) & F.col(ZONE).isNotNull())
        .select(AREA, ZONE, "n_codes", "total_codes")
    )


def dominant_in_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """``dominant_zone`` from a finished crosswalk."""
    first = F.min(F.struct((-F.col("n_codes")).alias("rank"), ZONE, "n_codes", "total_codes")).alias("first")
    return crosswalk.groupBy(AREA).agg(first).select(AREA, f"first.{ZONE}", "first.n_codes", "first.total_codes")


def weight_shortfall_areas(postal: DataFrame) -> DataFrame:
    """Areas with some null-zone rows, whose crosswalk weights therefore sum to under one."""
    return (
        pair_counts(postal)
        .groupBy(AREA)
        .agg(
            sum_or_zero(F.when(F.col(ZONE).isNull(), F.col("n_codes"))).alias("null_zone_rows"),
            F.sum("n_codes").alias("total_codes"),
        )
        .where(F.col("null_zone_rows") > 0)
        .withColumn("weight_sum", ratio(F.col("total_codes") - F.col("null_zone_rows"), "total_codes"))
    )


def unlinked_postal_rows(postal: DataFrame) -> DataFrame:
    """Postal rows lacking an area or a zone, unchanged, with the reason."""
    no_area, no_zone = F.col(AREA).isNull(), F.col(ZONE).isNull()
    reason = (
        F.when(no_area & no_zone, F.lit("no_area_zone"))
        .when(no_area, F.lit("no_area"))
        .otherwise(F.lit("no_zone"))
    )
    return postal.where(no_area | no_zone).withColumn("reason", reason)


def _mark_catchment(pairs: DataFrame, catchment: DataFrame) -> DataFrame:
    zones = catchment.select(F.col(ZONE)).distinct().withColumn("in_catchment", F.lit(True))
    return pairs.join(zones, ZONE, "left").withColumn("in_catchment", F.coalesce("in_catchment", F.lit(False)))


def crosswalk_summary(postal: DataFrame, catchment: DataFrame) -> DataFrame:
    """Five coverage counts: zones, catchment zones present, areas, areas touching the catchment, straddlers.

    Straddlers are counted over all areas, not only those in the catchment.
    """
    pairs = _mark_catchment(pair_counts(postal, keep_null_areas=True), catchment)
    zones_of_area = F.count(ZONE).over(Window.partitionBy(AREA))
    area_ok = F.col(AREA).isNotNull()
    return (
        pairs.withColumn("zones_of_area", zones_of_area)
        .agg(
            F.count_distinct(ZONE).alias("n_zones"),
            F.count_distinct(F.when(F.col("in_catchment"), F.col(ZONE))).alias("n_catchment_zones"),
            F.count_distinct(AREA).alias("n_areas"),
            F.count_distinct(F.when(F.col("in_catchment") & area_ok, F.col(AREA))).alias("n_catchment_areas"),
            F.count_distinct(F.when((F.col("zones_of_area") > 1) & area_ok, F.col(AREA))).alias("n_straddling"),
        )
    )


def catchment_areas(postal: DataFrame, catchment: DataFrame) -> DataFrame:
    """Areas with a row in a catchment zone: their zones, rows inside, all rows, and the share inside."""
    pairs = _mark_catchment(pair_counts(postal), catchment)
    return (
        pairs.groupBy(AREA)
        .agg(
            F.count(ZONE).alias("n_zones"),
            sum_or_zero(F.when(F.col("in_catchment"), F.col("n_codes"))).alias("catchment_codes"),
            F.sum("n_codes").alias("total_codes"),
        )
        .where(F.col("catchment_codes") > 0)
        .withColumn("catchment_weight", ratio("catchment_codes", "total_codes"))
    )


def zone_links(postal: DataFrame) -> DataFrame:
    """Unordered pairs of zones sharing an area, with the shared areas and their rows in either zone.

    The self-join runs on (area, zone) pairs, so an area contributes one row
    per pair of its own distinct zones, never per pair of postal rows.
    """
    pairs = pair_counts(postal).where(F.col(ZONE).isNotNull())
    a = pairs.select(AREA, F.col(ZONE).alias("zone_a"), F.col("n_codes").alias("n_a"))
    b = pairs.select(AREA, F.col(ZONE).alias("zone_b"), F.col("n_codes").alias("n_b"))
    return (
        a.join(b, AREA)
        .where(F.col("zone_a") < F.col("zone_b"))
        .groupBy("zone_a", "zone_b")
        .agg(F.count(F.lit(1)).alias("n_areas"), F.sum(F.col("n_a") + F.col("n_b")).alias("shared_codes"))
    )


def zone_area_counts(postal: DataFrame) -> DataFrame:
    """Per zone: areas it dominates, areas it touches, and its rows with an area."""
    return (
        ranked_pairs(postal)
        .where(F.col(ZONE).isNotNull())
        .groupBy(ZONE)
        .agg(F.count_if(F.col("zone_rank") == 1).alias("n_dominant"), F.count(F.lit(1)).alias("n_touching"), F.sum("n_codes").alias("n_codes"))
    )


def crosswalk_preview(crosswalk: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` crosswalk rows in area, then zone order."""
    return crosswalk.orderBy(AREA, ZONE).limit(n)


# DuckDB statements of what each crosswalk query returns, over tables registered under their own names.
CROSSWALK_BUILD_SQL = """
WITH counts AS (
    SELECT area_id, zone_id, count(*) AS n FROM postal_codes WHERE area_id IS NOT NULL GROUP BY area_id, zone_id
), totals AS (
    SELECT area_id, sum(n) AS t FROM counts GROUP BY area_id
)
SELECT c.area_id, c.zone_id, CAST(c.n AS BIGINT) AS n_codes, CAST(t.t AS BIGINT) AS total_codes,
       CAST(c.n AS DOUBLE) / CAST(t.t AS DOUBLE) AS weight
FROM counts c JOIN totals t ON c.area_id = t.area_id
WHERE c.zone_id IS NOT NULL
"""

CROSSWALK_DISTINCT_CODES_SQL = """
WITH rows_ AS (SELECT DISTINCT area_id, zone_id, postal_code FROM postal_codes WHERE area_id IS NOT NULL),
pairs AS (SELECT area_id, zone_id, count(*) AS n FROM rows_ WHERE zone_id IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT area_id, count(DISTINCT postal_code) AS t FROM rows_ GROUP BY 1)
SELECT p.area_id, p.zone_id, CAST(p.n AS BIGINT) AS n_codes, CAST(t.t AS BIGINT) AS total_codes,
       CAST(p.n AS DOUBLE) / CAST(t.t AS DOUBLE) AS weight
FROM pairs p JOIN totals t ON p.area_id = t.area_id
"""

STRADDLING_AREAS_SQL = """
SELECT area_id, CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones
FROM postal_codes WHERE area_id IS NOT NULL
GROUP BY area_id HAVING count(DISTINCT zone_id) > 1
"""

DOMINANT_ZONE_SQL = """
WITH counts AS (
    SELECT area_id, zone_id, count(*) AS n FROM postal_codes WHERE area_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY area_id) AS t,
           row_number() OVER (PARTITION BY area_id ORDER BY (zone_id IS NULL), n DESC, zone_id) AS rk
    FROM counts
)
SELECT area_id, zone_id, CAST(n AS BIGINT) AS n_codes, CAST(t AS BIGINT) AS total_codes
FROM ranked WHERE rk = 1 AND zone_id IS NOT NULL
"""

WEIGHT_SHORTFALL_AREAS_SQL = """
SELECT area_id, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS null_zone_rows,
       CAST(count(*) AS BIGINT) AS total_codes,
       CAST(count(*) - count(*) FILTER (WHERE zone_id IS NULL) AS DOUBLE) / count(*) AS weight_sum
FROM postal_codes WHERE area_id IS NOT NULL
GROUP BY area_id HAVING count(*) FILTER (WHERE zone_id IS NULL) > 0
"""

UNLINKED_POSTAL_ROWS_SQL = """
SELECT *, CASE WHEN area_id IS NULL AND zone_id IS NULL THEN 'no_area_zone'
               WHEN area_id IS NULL THEN 'no_area' ELSE 'no_zone' END AS reason
FROM postal_codes WHERE area_id IS NULL OR zone_id IS NULL
"""

CROSSWALK_SUMMARY_SQL = """
WITH z AS (SELECT DISTINCT zone_id FROM catchment_zones),
straddlers AS (
    SELECT area_id FROM postal_codes WHERE area_id IS NOT NULL GROUP BY area_id HAVING count(DISTINCT zone_id) > 1
)
SELECT CAST((SELECT count(DISTINCT zone_id) FROM postal_codes) AS BIGINT) AS n_zones,
       CAST((SELECT count(DISTINCT p.zone_id) FROM postal_codes p JOIN z ON p.zone_id = z.zone_id) AS BIGINT)
           AS n_catchment_zones,
       CAST((SELECT count(DISTINCT area_id) FROM postal_codes) AS BIGINT) AS n_areas,
       CAST((SELECT count(DISTINCT p.area_id) FROM postal_codes p JOIN z ON p.zone_id = z.zone_id) AS BIGINT)
           AS n_catchment_areas,
       CAST((SELECT count(*) FROM straddlers) AS BIGINT) AS n_straddling
"""

CATCHMENT_AREAS_SQL = """
WITH z AS (SELECT DISTINCT zone_id FROM catchment_zones)
SELECT p.area_id, CAST(count(DISTINCT p.zone_id) AS BIGINT) AS n_zones,
       CAST(count(z.zone_id) AS BIGINT) AS catchment_codes, CAST(count(*) AS BIGINT) AS total_codes,
       CAST(count(z.zone_id) AS DOUBLE) / count(*) AS catchment_weight
FROM postal_codes p LEFT JOIN z ON p.zone_id = z.zone_id
WHERE p.area_id IS NOT NULL
GROUP BY p.area_id HAVING count(z.zone_id) > 0
"""

ZONE_LINKS_SQL = """
WITH pairs AS (
    SELECT area_id, zone_id, count(*) AS n FROM postal_codes
    WHERE area_id IS NOT NULL AND zone_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, CAST(count(*) AS BIGINT) AS n_areas,
       CAST(sum(a.n + b.n) AS BIGINT) AS shared_codes
FROM pairs a JOIN pairs b ON a.area_id = b.area_id AND a.zone_id < b.zone_id
GROUP BY 1, 2
"""

ZONE_AREA_COUNTS_SQL = (
    """
WITH dom AS ("""
    + DOMINANT_ZONE_SQL
    + """),
touch AS (
    SELECT zone_id, count(DISTINCT area_id) AS n_touching, count(*) AS n_codes
    FROM postal_codes WHERE zone_id IS NOT NULL AND area_id IS NOT NULL GROUP BY 1
)
SELECT t.zone_id, CAST(coalesce((SELECT count(*) FROM dom WHERE dom.zone_id = t.zone_id), 0) AS BIGINT)
       AS n_dominant, CAST(t.n_touching AS BIGINT) AS n_touching, CAST(t.n_codes AS BIGINT) AS n_codes
FROM touch t
"""
)

CROSSWALK_PREVIEW_SQL = (
    "SELECT * FROM (" + CROSSWALK_BUILD_SQL + ") ORDER BY area_id, zone_id LIMIT 10"
)
