"""The likely deprivation of a postal code, for client records that hold nothing else of an address.

An area's people are spread evenly over its postal rows. A code's rows can lie
in areas of different quintiles; it takes the quintile that most of its
people live in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ids import normalize_id
from smallarea.functions.values import ratio
from smallarea.operators.crosswalk import AREA
from smallarea.operators.distribution import DIMENSIONS, QUINTILES
from smallarea.operators.relational import sum_or_zero

CODE = "postal_code"
# Sums of people this close, relative to the larger, are a tie.
TIE = 1e-9


def _likely(source: str) -> Column:
    """The quintile with most people, ties to more rows and then to the lower quintile; null if no row has one."""
    held = F.filter(F.array(*[F.struct(F.col(f"{source}_{q}_people").alias("people"), F.col(f"{source}_{q}_rows").alias("rows"), F.lit(q).alias("quintile")) for q in QUINTILES]), lambda h: h["rows"] > 0)
    most = F.array_max(F.transform(held, lambda h: h["people"]))
    tied = F.filter(held, lambda h: h["people"] >= most * (1 - TIE))
    return F.array_min(F.transform(tied, lambda h: F.struct((-h["rows"]).alias("order"), h["quintile"].alias("quintile"), h["people"].alias("people"))))


def postal_code_index(postal: DataFrame, population: DataFrame, index: DataFrame) -> DataFrame:
    """Per postal code and index dimension: its people, their most common quintile and the share that lives in it.

    Rows without an area, and those of areas without a population, carry
    nobody. Repeated population rows of an area count once. Postal rows are
    counted per code and area before anything is joined to them.
    """
    rows = postal.groupBy(CODE, AREA).agg(F.count(F.lit(1)).alias("n"))
    people = population.groupBy(AREA).agg(F.max("pop").alias("pop"))
    per_area = postal.where(F.col(AREA).isNotNull()).groupBy(AREA).agg(F.count(F.lit(1)).alias("area_rows"))
    sources = [source for _, source in DIMENSIONS]
    areas = per_area.join(people, AREA, "left").join(normalize_id(index.select(AREA, *sources)), AREA, "left")
    carried = rows.join(areas, AREA, "left").withColumn("people", F.coalesce(ratio(F.col("pop") * F.col("n"), "area_rows"), F.lit(0.0)))
    sums = []
    for source in sources:
        for q in QUINTILES:
            own = F.col(source) == q
            sums += [sum_or_zero(F.when(own, F.col("people"))).alias(f"{source}_{q}_people"), sum_or_zero(F.when(own, F.col("n"))).alias(f"{source}_{q}_rows")]
    per_code = carried.groupBy(CODE).agg(F.sum("people").alias("people"), *sums)
    likely = F.array(*[F.struct(F.lit(name).alias("dimension"), _likely(source).alias("likely")) for name, source in DIMENSIONS])
    return per_code.select(CODE, "people", F.inline(likely)).select(
        CODE, "dimension", "people", F.col("likely.quintile").alias("quintile"), ratio("likely.people", "people").alias("share")
    )


# DuckDB statement of the lookup, over tables registered under their own names.
POSTAL_CODE_INDEX_SQL = """
WITH p AS (SELECT area_id, max(pop) AS pop FROM area_population GROUP BY 1), rows AS (
    SELECT c.postal_code, coalesce(p.pop / count(*) OVER (PARTITION BY c.area_id), 0.0) AS people, i.*
    FROM postal_codes c LEFT JOIN p ON p.area_id = c.area_id LEFT JOIN area_index i ON CAST(i.area_id AS VARCHAR) = c.area_id
), long AS (
    SELECT postal_code, people, unnest(['instability', 'deprivation', 'dependency', 'concentration']) AS dimension,
           unnest([instability_q, deprivation_q, dependency_q, concentration_q]) AS quintile FROM rows
), held AS (
    SELECT postal_code, dimension, quintile, sum(people) AS held, count(*) AS n FROM long GROUP BY 1, 2, 3
), best AS (
    SELECT * FROM (SELECT *, max(held) OVER (PARTITION BY postal_code, dimension) AS most FROM held WHERE quintile IS NOT NULL)
    WHERE held >= most * (1 - 1e-9) QUALIFY row_number() OVER (PARTITION BY postal_code, dimension ORDER BY n DESC, quintile) = 1
)
SELECT t.postal_code, t.dimension, t.people, b.quintile, b.held / nullif(t.people, 0) AS share
FROM (SELECT postal_code, dimension, sum(people) AS people FROM long GROUP BY 1, 2) t
LEFT JOIN best b ON b.postal_code = t.postal_code AND b.dimension = t.dimension"""
