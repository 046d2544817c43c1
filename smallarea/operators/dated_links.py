"""Postal-code links published in dated files that restate, correct, withdraw or bring back earlier ones.

On any date, a link's state is its row in the latest file up to that date,
whenever that file arrived. Repeated rows of a file count once. A link has one
row per file, so windows over a link stay small however large the table is;
windows over an area or a pair run on counts per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.values import ratio
from smallarea.operators.crosswalk import AREA, ZONE

LINK, FILE_DATE = "link_id", "file_date"


def postal_file_report(updates: DataFrame) -> DataFrame:
    """Per file: its links, each as new, corrected, withdrawn or merely restated.

    A link is compared with its row in the latest earlier file. One brought
    back after a withdrawal is a correction.
    """
    state = F.struct("postal_code", AREA, ZONE, "withdrawn")
    rows = updates.dropDuplicates([LINK, FILE_DATE]).select(LINK, FILE_DATE, "withdrawn", state.alias("state"))
    before = F.lag("state").over(Window.partitionBy(LINK).orderBy(FILE_DATE))
    kind = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("withdrawn") & ~F.col("before.withdrawn"), "withdrawn")
        .when(F.col("before").eqNullSafe(F.col("state")), "restated")
        .otherwise("corrected")
    )
    kinds = rows.withColumn("before", before).select(FILE_DATE, kind.alias("kind"))
    return kinds.groupBy(FILE_DATE).agg(
        F.count(F.lit(1)).alias("n_links"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("new", "corrected", "withdrawn", "restated")],
    )


def crosswalk_history(updates: DataFrame) -> DataFrame:
    """Every area-to-zone weight with the period in which it held.

    Each file changes a link's contribution: it ends where the link was and
    starts where the link is now. Summed by area, zone and date, these changes
    give the running counts of every pair. ``valid_to`` is null while the
    weight still holds.
    """
    by_link = Window.partitionBy(LINK).orderBy(FILE_DATE)
    place = F.when(~F.col("withdrawn"), F.struct(AREA, ZONE))
    moves = (
        updates.dropDuplicates([LINK, FILE_DATE])
        .select(LINK, FILE_DATE, place.alias("now"))
        .withColumn("before", F.lag("now").over(by_link))
        .where(~F.col("now").eqNullSafe(F.col("before")))
    )
    change = F.array(F.struct(F.col("now").alias("at"), F.lit(1).alias("n")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("n")))
    pair_changes = (
        moves.select(FILE_DATE, F.inline(change))
        .where(F.col(f"at.{AREA}").isNotNull())
        .groupBy(F.col(f"at.{AREA}").alias(AREA), F.col(f"at.{ZONE}").alias(ZONE), FILE_DATE)
        .agg(F.sum("n").alias("links"))
        .where(F.col("links") != 0)
    )
    area_changes = pair_changes.groupBy(AREA, FILE_DATE).agg(F.sum("links").alias("total")).where(F.col("total") != 0)
    pairs = pair_changes.where(F.col(ZONE).isNotNull()).select(AREA, ZONE).distinct()
    changes = (
        pair_changes.where(F.col(ZONE).isNotNull())
        .withColumn("total", F.lit(0).cast("bigint"))
        .unionByName(pairs.join(area_changes, AREA).withColumn("links", F.lit(0).cast("bigint")))
        .groupBy(AREA, ZONE, FILE_DATE)
        .agg(F.sum("links").alias("links"), F.sum("total").alias("total"))
    )
    by_pair = Window.partitionBy(AREA, ZONE).orderBy(FILE_DATE)
    so_far = by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.select(
            AREA,
            ZONE,
            F.col(FILE_DATE).alias("valid_from"),
            F.lead(FILE_DATE).over(by_pair).alias("valid_to"),
            F.sum("links").over(so_far).alias("n_links"),
            F.sum("total").over(so_far).alias("total_links"),
        )
        .where(F.col("n_links") > 0)
        .withColumn("weight", ratio("n_links", "total_links"))
    )


def crosswalk_update_impact(updates: DataFrame, population: DataFrame) -> DataFrame:
    """Per file but the first and zone: its people before and after, and how many changed links alone brought or took.

    An area's people are the same on all dates, so nothing here is growth.
    Repeated population rows of an area count once; areas without one have no people.
    """
    dates = updates.select(FILE_DATE).distinct().withColumn("last_date", F.lag(FILE_DATE).over(Window.orderBy(FILE_DATE)))

    def holds(day: str):
        return (F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(day)))

    people = population.groupBy(AREA).agg(F.max("pop").alias("pop"))
    periods = crosswalk_history(updates).join(people, AREA, "left").withColumn("pop", F.coalesce("pop", F.lit(0)))
    # One row per published file.
    compared = periods.join(F.broadcast(dates.where(F.col("last_date").isNotNull())), holds(FILE_DATE) | holds("last_date"))
    before, after = (F.sum(F.when(holds(day), F.col("weight")).otherwise(0.0)) for day in ("last_date", FILE_DATE))
    pairs = compared.groupBy(FILE_DATE, ZONE, AREA).agg(F.max("pop").alias("pop"), before.alias("before"), after.alias("after"))
    had, has = F.col("pop") * F.col("before"), F.col("pop") * F.col("after")
    return pairs.groupBy(FILE_DATE, ZONE).agg(
        F.sum(had).alias("people_before"),
        F.sum(has).alias("people_after"),
        F.sum(F.greatest(has - had, F.lit(0.0))).alias("gained"),
        F.sum(F.greatest(had - has, F.lit(0.0))).alias("lost"),
        F.count_if(F.col("before") != F.col("after")).alias("n_areas"),
    )


# DuckDB statements of the queries on dated links, over the table of postal updates.
POSTAL_FILE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM postal_updates), p AS (
    SELECT n.*, o.link_id IS NULL AS is_new, o.withdrawn AS was_withdrawn,
           n.postal_code = o.postal_code AND n.area_id IS NOT DISTINCT FROM o.area_id
           AND n.zone_id IS NOT DISTINCT FROM o.zone_id AND n.withdrawn = o.withdrawn AS same
    FROM d n LEFT JOIN d o ON o.link_id = n.link_id
        AND o.file_date = (SELECT max(file_date) FROM d e WHERE e.link_id = n.link_id AND e.file_date < n.file_date)
), k AS (
    SELECT file_date, CASE WHEN is_new THEN 'n' WHEN withdrawn AND NOT was_withdrawn THEN 'w' WHEN same THEN 'r' ELSE 'c' END AS kind
    FROM p
)
SELECT file_date, count(*) AS n_links, count(*) FILTER (kind = 'n') AS n_new, count(*) FILTER (kind = 'c') AS n_corrected,
       count(*) FILTER (kind = 'w') AS n_withdrawn, count(*) FILTER (kind = 'r') AS n_restated
FROM k GROUP BY 1
"""

# The crosswalk of every file date, built from scratch.
_CROSSWALKS_BY_DATE_CTE = """
d AS (SELECT DISTINCT * FROM postal_updates), dates AS (SELECT DISTINCT file_date AS day FROM d), state AS (
    SELECT day, area_id, zone_id, withdrawn FROM dates JOIN d ON d.file_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, link_id ORDER BY file_date DESC) = 1
), counts AS (
    SELECT day, area_id, zone_id, count(*) AS n_links FROM state
    WHERE NOT withdrawn AND area_id IS NOT NULL GROUP BY 1, 2, 3
), totals AS (
    SELECT *, CAST(sum(n_links) OVER (PARTITION BY day, area_id) AS BIGINT) AS total_links FROM counts
)"""

CORRECTED_CROSSWALK_SQL = (
    "WITH "
    + _CROSSWALKS_BY_DATE_CTE
    + """
SELECT area_id, zone_id, n_links, total_links, CAST(n_links AS DOUBLE) / total_links AS weight
FROM totals WHERE zone_id IS NOT NULL AND day = (SELECT max(day) FROM dates)"""
)

CROSSWALK_HISTORY_SQL = (
    "WITH "
    + _CROSSWALKS_BY_DATE_CTE
    + """, numbered AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM dates), runs AS (
    SELECT t.*, i, i - row_number() OVER (PARTITION BY area_id, zone_id, n_links, total_links ORDER BY i) AS run
    FROM totals t JOIN numbered USING (day) WHERE zone_id IS NOT NULL
), periods AS (
    SELECT area_id, zone_id, n_links, total_links, min(day) AS valid_from, max(i) AS last
    FROM runs GROUP BY area_id, zone_id, n_links, total_links, run
)
SELECT area_id, zone_id, valid_from, n.day AS valid_to, n_links, total_links, CAST(n_links AS DOUBLE) / total_links AS weight
FROM periods LEFT JOIN numbered n ON n.i = last + 1"""
)

CROSSWALK_UPDATE_IMPACT_SQL = (
    "WITH "
    + _CROSSWALKS_BY_DATE_CTE
    + """, p AS (SELECT area_id, max(pop) AS pop FROM area_population GROUP BY 1), w AS (
    SELECT t.day, t.area_id, t.zone_id, CAST(n_links AS DOUBLE) / total_links AS weight, coalesce(pop, 0) AS pop
    FROM totals t LEFT JOIN p ON p.area_id = t.area_id WHERE t.zone_id IS NOT NULL
), steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS last_day FROM dates), sides AS (
    SELECT s.day, area_id, zone_id, pop, 0.0 AS before, weight AS after FROM w JOIN steps s ON s.day = w.day
    UNION ALL SELECT s.day, area_id, zone_id, pop, weight, 0.0 FROM w JOIN steps s ON s.last_day = w.day
), pairs AS (
    SELECT day, zone_id, area_id, max(pop) AS pop, sum(before) AS before, sum(after) AS after
    FROM sides WHERE day > (SELECT min(day) FROM dates) GROUP BY 1, 2, 3
)
SELECT day AS file_date, zone_id, sum(pop * before) AS people_before, sum(pop * after) AS people_after,
       sum(greatest(pop * after - pop * before, 0.0)) AS gained, sum(greatest(pop * before - pop * after, 0.0)) AS lost,
       count(*) FILTER (before <> after) AS n_areas
FROM pairs GROUP BY 1, 2"""
)
