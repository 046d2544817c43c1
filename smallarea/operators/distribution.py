"""Moving an area-level deprivation index onto postal zones, by three methods.

Method 1 (count) counts each area once in its dominant zone. Method 2
(dominant) counts each area's whole population in its dominant zone. Method 3
(allocated) splits each area's population across all its zones by crosswalk
weight. Each method gives, per dimension, zone and quintile, an amount, the
zone's total and the percentage.

Totals include rows whose quintile is null, and the null-quintile group is
dropped only afterwards, so a zone's percentages can sum to under 100. The
four dimensions are stacked into one long table and aggregated in one pass;
the aggregation is combined map-side, and the per-zone total is a window over
the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smallarea.functions.ids import normalize_id
from smallarea.functions.values import percent, ratio
from smallarea.operators.crosswalk import AREA, ZONE
from smallarea.operators.relational import stack_dimensions, sum_or_zero

# The four index dimensions: output name and the index column holding its quintile (1 least, 5 most).
DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("instability", "instability_q"),
    ("deprivation", "deprivation_q"),
    ("dependency", "dependency_q"),
    ("concentration", "concentration_q"),
)
QUINTILES: tuple[int, ...] = (1, 2, 3, 4, 5)
# The three methods, in comparison order.
METHODS: tuple[str, ...] = ("count", "dominant", "allocated")


def _quintile_columns(dimensions: Sequence[tuple[str, str]]) -> list[str]:
    return [src for _, src in dimensions]


def index_population(index: DataFrame, population: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Index rows paired with every population row of the same area (ids compared as text).

    Repeated population rows multiply the index row; pop may be null.
    """
    idx = normalize_id(index.select(AREA, *_quintile_columns(dimensions)))
    return idx.join(population.select(AREA, "pop"), AREA)


def assign_areas(
    index: DataFrame, population: DataFrame, dominant: DataFrame, dimensions=DIMENSIONS
) -> DataFrame:
    """Index areas with a non-null population and a dominant zone, as methods 1 and 2 use them."""
    with_pop = index_population(index, population, dimensions).where(F.col("pop").isNotNull())
    return with_pop.join(dominant.select(AREA, ZONE), AREA).select(
        AREA, *_quintile_columns(dimensions), "pop", ZONE
    )


def allocate(areas: DataFrame, crosswalk: DataFrame, measure: str = "pop") -> DataFrame:
    """Split an additive measure of each area across all its zones: allocated_<measure> = measure × weight."""
    out = f"allocated_{measure}"
    joined = areas.join(crosswalk.select(AREA, ZONE, "weight"), AREA)
    return joined.withColumn(out, F.col(measure) * F.col("weight"))


def allocate_population(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame, dimensions=DIMENSIONS
) -> DataFrame:
    """Index rows with their population split across every crosswalk zone of the area."""
    allocated = allocate(index_population(index, population, dimensions), crosswalk)
    return allocated.select(AREA, ZONE, *_quintile_columns(dimensions), "pop", "weight", "allocated_pop")


def _distribution(long: DataFrame, amount: Column, zero_empty: bool) -> DataFrame:
    keys = ["dimension", ZONE]
    grouped = long.groupBy(*keys, "quintile").agg(amount.alias("amount"))
    total = F.sum("amount").over(Window.partitionBy(*keys))
    if zero_empty:
        total = F.coalesce(total, F.lit(0.0))
    return (
        grouped.withColumn("total", total)
        .where(F.col("quintile").isNotNull())
        .withColumn("proportion", ratio("amount", "total"))
        .withColumn("pct", F.col("proportion") * F.lit(100.0))
        .select(*keys, "quintile", "amount", "total", "proportion", "pct")
    )


def count_distribution(assigned: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Method 1: share of each zone's areas in each quintile, per dimension."""
    long = stack_dimensions(assigned, [ZONE], dimensions)
    return _distribution(long, F.count(F.lit(1)), zero_empty=False)


def dominant_distribution(assigned: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Method 2: share of each zone's population in each quintile, areas counted whole in their dominant zone."""
    long = stack_dimensions(assigned, [ZONE, "pop"], dimensions)
    return _distribution(long, F.sum("pop"), zero_empty=False)


def allocated_distribution(allocated: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Method 3: share of each zone's weight-allocated population in each quintile."""
    long = stack_dimensions(allocated, [ZONE, "allocated_pop"], dimensions)
    return _distribution(long, sum_or_zero("allocated_pop"), zero_empty=True)


def tag_methods(count: DataFrame, dominant: DataFrame, allocated: DataFrame) -> DataFrame:
    """The three methods' rows in one table with a ``method`` column; amounts as doubles."""
    parts = []
    for name, df in zip(METHODS, (count, dominant, allocated)):
        parts.append(
            df.select(
                F.lit(name).alias("method"),
                "dimension",
                ZONE,
                "quintile",
                F.col("amount").cast("double").alias("amount"),
                F.col("total").cast("double").alias("total"),
                "proportion",
                "pct",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def comparison_columns(methods: Sequence[str] = METHODS, quintiles: Sequence[int] = QUINTILES) -> list[str]:
    return [f"q{q}_{m}_pct" for m in methods for q in quintiles]


def compare_methods(
    tagged: DataFrame, methods: Sequence[str] = METHODS, quintiles: Sequence[int] = QUINTILES
) -> DataFrame:
    """One row per dimension and zone with each method's percentage per quintile, gaps filled with 0.

    The pivot is given its values, so the schema is fixed and no job runs to
    discover them; a zone missing from one method shows zeros there.
    """
    cells = comparison_columns(methods, quintiles)
    wide = (
        tagged.withColumn("cell", F.concat(F.lit("q"), F.col("quintile").cast("string"), F.lit("_"), "method", F.lit("_pct")))
        .groupBy("dimension", ZONE)
        .pivot("cell", cells)
        .agg(F.max("pct"))
    )
    return wide.select("dimension", ZONE, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cells])


# Method pairs compared for disagreement, in tie-break order.
METHOD_PAIRS: tuple[tuple[str, str], ...] = (("count", "dominant"), ("count", "allocated"), ("dominant", "allocated"))


def method_disagreement(
    comparison: DataFrame, quintiles: Sequence[int] = QUINTILES, pairs=METHOD_PAIRS
) -> DataFrame:
    """Per dimension and zone, the largest gap between two methods' percentages and where it lies.

    Ties go to the lowest quintile, then to the earlier method pair.
    """
    candidates = []
    order = 0
    for q in quintiles:
        for a, b in pairs:
            gap = F.abs(F.col(f"q{q}_{a}_pct") - F.col(f"q{q}_{b}_pct"))
            candidates.append(
                F.struct(gap.alias("gap"), F.lit(-order).alias("neg_order"), F.lit(q).alias("q"), F.lit(f"{a}-{b}").alias("pair"))
            )
            order += 1
    worst = F.greatest(*candidates)
    return comparison.select(
        "dimension",
        ZONE,
        worst.getField("gap").alias("max_gap"),
        worst.getField("q").alias("worst_quintile"),
        worst.getField("pair").alias("methods"),
    )


def quintile_frequencies(assigned: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Assigned rows per dimension and non-null quintile."""
    long = stack_dimensions(assigned, [], dimensions)
    return long.where(F.col("quintile").isNotNull()).groupBy("dimension", "quintile").agg(
        F.count(F.lit(1)).alias("n_areas")
    )


def catchment_index_profile(allocated: DataFrame, catchment: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Method 3 for the catchment taken as one unit: share of its allocated population per quintile."""
    zones = catchment.select(ZONE).distinct()
    inside = allocated.join(zones, ZONE, "left_semi")
    long = stack_dimensions(inside, ["allocated_pop"], dimensions)
    grouped = long.groupBy("dimension", "quintile").agg(sum_or_zero("allocated_pop").alias("amount"))
    return (
        grouped.withColumn("total", F.sum("amount").over(Window.partitionBy("dimension")))
        .where(F.col("quintile").isNotNull())
        .select("dimension", "quintile", "amount", "total", percent("amount", "total").alias("pct"))
    )


def index_coverage_by_zone(allocated: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Per dimension and zone, allocated population in areas without a quintile, and its share."""
    long = stack_dimensions(allocated, [ZONE, "allocated_pop"], dimensions)
    return (
        long.groupBy("dimension", ZONE)
        .agg(
            sum_or_zero("allocated_pop").alias("allocated"),
            sum_or_zero(F.when(F.col("quintile").isNull(), F.col("allocated_pop"))).alias(
                "null_quintile_pop"
            ),
        )
        .withColumn("null_share", ratio("null_quintile_pop", "allocated"))
    )


def straddler_impact(areas: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per zone, the share of allocated population coming from areas split across zones.

    Whether an area is split is told from its crosswalk rows, before they meet the population.
    """
    weights = crosswalk.select(AREA, ZONE, "weight", (F.count(F.lit(1)).over(Window.partitionBy(AREA)) > 1).alias("straddles"))
    flagged = areas.join(weights, AREA).withColumn("allocated_pop", F.col("pop") * F.col("weight"))
    split = F.col("straddles")
    return (
        flagged.groupBy(ZONE)
        .agg(
            sum_or_zero("allocated_pop").alias("allocated"),
            sum_or_zero(F.when(split, F.col("allocated_pop"))).alias("from_straddlers"),
            F.count_distinct(F.when(split, F.col(AREA))).alias("n_straddlers"),
        )
        .select(ZONE, "allocated", "from_straddlers", ratio("from_straddlers", "allocated").alias("straddler_share"), "n_straddlers")
    )


def catchment_method_comparison(
    assigned: DataFrame, allocated: DataFrame, catchment: DataFrame, dimensions=DIMENSIONS
) -> DataFrame:
    """All three methods for the catchment taken as one unit: each method's percentage per quintile and dimension.

    Methods 1 and 2 take the assigned areas whose dominant zone is in the
    catchment; method 3 takes the allocated rows in catchment zones. The
    catchment then stands in for a zone, so the per-zone operators apply.
    """
    zones = catchment.select(ZONE).distinct()
    as_one = F.lit("catchment").alias(ZONE)

    def inside(df: DataFrame) -> DataFrame:
        return df.join(zones, ZONE, "left_semi").select(*[c for c in df.columns if c != ZONE], as_one)

    members, pieces = inside(assigned), inside(allocated)
    tagged = tag_methods(
        count_distribution(members, dimensions),
        dominant_distribution(members, dimensions),
        allocated_distribution(pieces, dimensions),
    )
    return compare_methods(tagged).drop(ZONE)


def zone_index_bivariate(allocated: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Per zone and pair of dimensions: allocated population by the two quintiles together.

    Each allocated row is paired with itself once per dimension pair (six
    pairs for four dimensions), a fixed fan-out, and aggregated map-side
    before the shuffle. Rows missing either quintile are left out; null
    population counts as 0.
    """
    pairs = [(a, b) for i, a in enumerate(dimensions) for b in dimensions[i + 1 :]]
    cells = F.array(
        *[
            F.struct(
                F.lit(na).alias("dimension_a"),
                F.lit(nb).alias("dimension_b"),
                F.col(ca).alias("quintile_a"),
                F.col(cb).alias("quintile_b"),
            )
            for (na, ca), (nb, cb) in pairs
        ]
    )
    long = allocated.select(ZONE, "allocated_pop", F.inline(cells))
    return (
        long.where(F.col("quintile_a").isNotNull() & F.col("quintile_b").isNotNull())
        .groupBy("dimension_a", "dimension_b", ZONE, "quintile_a", "quintile_b")
        .agg(sum_or_zero("allocated_pop").alias("pop"))
    )


def zone_index_profile(allocated: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Per dimension and zone: the allocated-population-weighted mean quintile, and the population it covers.

    Rows without a quintile or without population are left out of both; the
    mean is null where no population has a quintile.
    """
    long = stack_dimensions(allocated, [ZONE, "allocated_pop"], dimensions)
    known = F.col("quintile").isNotNull() & F.col("allocated_pop").isNotNull()
    return (
        long.groupBy("dimension", ZONE)
        .agg(
            sum_or_zero(F.when(known, F.col("allocated_pop"))).alias("indexed_pop"),
            F.sum(F.when(known, F.col("allocated_pop") * F.col("quintile"))).alias("_weighted"),
        )
        .select("dimension", ZONE, ratio("_weighted", "indexed_pop").alias("mean_quintile"), "indexed_pop")
    )


# DuckDB statements of the index-method queries, over tables registered under their own names.
# INDEX_INPUTS_CTE names the shared inputs: dominant zones, crosswalk, index with text ids, and the
# rows of methods 1-2 (assigned) and method 3 (allocated).
INDEX_INPUTS_CTE = """
counts AS (
    SELECT area_id, zone_id, count(*) AS n FROM postal_codes WHERE area_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY (zone_id IS NULL), n DESC, zone_id) AS rk
    FROM counts
), dom AS (
    SELECT area_id, zone_id FROM ranked WHERE rk = 1 AND zone_id IS NOT NULL
), xw AS (
    SELECT c.area_id, c.zone_id, CAST(c.n AS DOUBLE) / sum(c.n) OVER (PARTITION BY c.area_id) AS weight
    FROM counts c
), crosswalk AS (
    SELECT * FROM xw WHERE zone_id IS NOT NULL
), idx AS (
    SELECT CAST(area_id AS VARCHAR) AS area_id, instability_q, deprivation_q, dependency_q, concentration_q
    FROM area_index
), assigned AS (
    SELECT i.*, p.pop, d.zone_id
    FROM idx i JOIN area_population p ON p.area_id = i.area_id AND p.pop IS NOT NULL
    JOIN dom d ON d.area_id = i.area_id
), allocated AS (
    SELECT i.area_id, x.zone_id, i.instability_q, i.deprivation_q, i.dependency_q, i.concentration_q,
           p.pop, x.weight, p.pop * x.weight AS allocated_pop
    FROM idx i JOIN area_population p ON p.area_id = i.area_id JOIN crosswalk x ON x.area_id = i.area_id
)"""


def _long_sql(source: str, measure: str) -> str:
    parts = [
        f"SELECT zone_id, {measure} AS m, '{name}' AS dimension, {col} AS quintile FROM {source}"
        for name, col in DIMENSIONS
    ]
    return " UNION ALL ".join(parts)


ASSIGN_AREAS_SQL = "WITH " + INDEX_INPUTS_CTE + " SELECT * FROM assigned"

ALLOCATE_POPULATION_SQL = "WITH " + INDEX_INPUTS_CTE + " SELECT * FROM allocated"

COUNT_DISTRIBUTION_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("assigned", "1")
    + """), g AS (
    SELECT dimension, zone_id, quintile, count(*) AS amount FROM long GROUP BY 1, 2, 3
), t AS (SELECT *, sum(amount) OVER (PARTITION BY dimension, zone_id) AS total FROM g)
SELECT dimension, zone_id, quintile, CAST(amount AS BIGINT) AS amount, CAST(total AS BIGINT) AS total,
       CAST(amount AS DOUBLE) / total AS proportion, CAST(amount AS DOUBLE) / total * 100.0 AS pct
FROM t WHERE quintile IS NOT NULL
"""
)

DOMINANT_DISTRIBUTION_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("assigned", "pop")
    + """), g AS (
    SELECT dimension, zone_id, quintile, sum(m) AS amount FROM long GROUP BY 1, 2, 3
), t AS (SELECT *, sum(amount) OVER (PARTITION BY dimension, zone_id) AS total FROM g)
SELECT dimension, zone_id, quintile, CAST(amount AS BIGINT) AS amount, CAST(total AS BIGINT) AS total,
       CAST(amount AS DOUBLE) / nullif(total, 0) AS proportion,
       CAST(amount AS DOUBLE) / nullif(total, 0) * 100.0 AS pct
FROM t WHERE quintile IS NOT NULL
"""
)

ALLOCATED_DISTRIBUTION_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("allocated", "allocated_pop")
    + """), g AS (
    SELECT dimension, zone_id, quintile, coalesce(sum(m), 0.0) AS amount FROM long GROUP BY 1, 2, 3
), t AS (SELECT *, sum(amount) OVER (PARTITION BY dimension, zone_id) AS total FROM g)
SELECT dimension, zone_id, quintile, CAST(amount AS DOUBLE) AS amount, CAST(total AS DOUBLE) AS total,
       amount / nullif(total, 0) AS proportion, amount / nullif(total, 0) * 100.0 AS pct
FROM t WHERE quintile IS NOT NULL
"""
)

QUINTILE_FREQUENCIES_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("assigned", "1")
    + """)
SELECT dimension, quintile, CAST(count(*) AS BIGINT) AS n_areas FROM long WHERE quintile IS NOT NULL GROUP BY 1, 2
"""
)


def _comparison_sql() -> str:
    methods = {
        "count": COUNT_DISTRIBUTION_SQL,
        "dominant": DOMINANT_DISTRIBUTION_SQL,
        "allocated": ALLOCATED_DISTRIBUTION_SQL,
    }
    union = " UNION ALL ".join(
        f"SELECT '{m}' AS method, dimension, zone_id, quintile, pct FROM ({sql})" for m, sql in methods.items()
    )
    cells = ", ".join(
        f"coalesce(max(pct) FILTER (WHERE method = '{m}' AND quintile = {q}), 0.0) AS q{q}_{m}_pct"
        for m in METHODS
        for q in QUINTILES
    )
    return f"WITH tagged AS ({union}) SELECT dimension, zone_id, {cells} FROM tagged GROUP BY dimension, zone_id"


INDEX_METHOD_COMPARISON_SQL = _comparison_sql()


def _disagreement_sql() -> str:
    rows = []
    order = 0
    for q in QUINTILES:
        for a, b in METHOD_PAIRS:
            rows.append(
                f"SELECT dimension, zone_id, abs(q{q}_{a}_pct - q{q}_{b}_pct) AS gap, {q} AS q, "
                f"'{a}-{b}' AS pair, {order} AS ord FROM cmp"
            )
            order += 1
    return (
        f"WITH cmp AS ({INDEX_METHOD_COMPARISON_SQL}), gaps AS ({' UNION ALL '.join(rows)}), "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension, zone_id ORDER BY gap DESC, ord) AS rk "
        "FROM gaps) SELECT dimension, zone_id, gap AS max_gap, CAST(q AS INTEGER) AS worst_quintile, "
        "pair AS methods FROM ranked WHERE rk = 1"
    )


METHOD_DISAGREEMENT_SQL = _disagreement_sql()

CATCHMENT_INDEX_PROFILE_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", inside AS (SELECT * FROM allocated WHERE zone_id IN (SELECT zone_id FROM catchment_zones)), long AS ("
    + _long_sql("inside", "allocated_pop")
    + """), g AS (
    SELECT dimension, quintile, coalesce(sum(m), 0.0) AS amount FROM long GROUP BY 1, 2
), t AS (SELECT *, sum(amount) OVER (PARTITION BY dimension) AS total FROM g)
SELECT dimension, quintile, CAST(amount AS DOUBLE) AS amount, CAST(total AS DOUBLE) AS total,
       100.0 * (amount / nullif(total, 0)) AS pct
FROM t WHERE quintile IS NOT NULL
"""
)

INDEX_COVERAGE_BY_ZONE_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("allocated", "allocated_pop")
    + """), g AS (
    SELECT dimension, zone_id, coalesce(sum(m), 0.0) AS allocated,
           coalesce(sum(m) FILTER (WHERE quintile IS NULL), 0.0) AS null_quintile_pop
    FROM long GROUP BY 1, 2
)
SELECT dimension, zone_id, allocated, null_quintile_pop, null_quintile_pop / nullif(allocated, 0) AS null_share FROM g
"""
)

STRADDLER_IMPACT_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + """, straddlers AS (SELECT area_id FROM crosswalk GROUP BY 1 HAVING count(*) > 1),
f AS (SELECT a.*, s.area_id IS NOT NULL AS split FROM allocated a LEFT JOIN straddlers s ON a.area_id = s.area_id),
g AS (
    SELECT zone_id, coalesce(sum(allocated_pop), 0.0) AS allocated,
           coalesce(sum(allocated_pop) FILTER (WHERE split), 0.0) AS from_straddlers,
           count(DISTINCT area_id) FILTER (WHERE split) AS n_straddlers
    FROM f GROUP BY 1
)
SELECT zone_id, allocated, from_straddlers, from_straddlers / nullif(allocated, 0) AS straddler_share,
       CAST(n_straddlers AS BIGINT) AS n_straddlers
FROM g
"""
)

ZONE_INDEX_PROFILE_SQL = (
    "WITH "
    + INDEX_INPUTS_CTE
    + ", long AS ("
    + _long_sql("allocated", "allocated_pop")
    + """), g AS (
    SELECT dimension, zone_id, coalesce(sum(m) FILTER (WHERE quintile IS NOT NULL AND m IS NOT NULL), 0.0) AS p,
           sum(m * quintile) FILTER (WHERE quintile IS NOT NULL AND m IS NOT NULL) AS w
    FROM long GROUP BY 1, 2
)
SELECT dimension, zone_id, w / nullif(p, 0) AS mean_quintile, p AS indexed_pop FROM g
"""
)


def _catchment_comparison_sql() -> str:
    inside = (
        "WITH "
        + INDEX_INPUTS_CTE
        + ", cz AS (SELECT DISTINCT zone_id FROM catchment_zones)"
        + ", members AS (SELECT * FROM assigned WHERE zone_id IN (SELECT zone_id FROM cz))"
        + ", pieces AS (SELECT * FROM allocated WHERE zone_id IN (SELECT zone_id FROM cz))"
    )
    parts = {
        "count": ("members", "1", "count(*)"),
        "dominant": ("members", "pop", "sum(m)"),
        "allocated": ("pieces", "allocated_pop", "coalesce(sum(m), 0.0)"),
    }
    ctes, unions = [], []
    for method, (source, measure, agg) in parts.items():
        long = " UNION ALL ".join(
            f"SELECT {measure} AS m, '{name}' AS dimension, {col} AS quintile FROM {source}" for name, col in DIMENSIONS
        )
        ctes.append(
            f"{method}_g AS (SELECT dimension, quintile, {agg} AS amount FROM ({long}) GROUP BY 1, 2), "
            f"{method}_t AS (SELECT *, sum(amount) OVER (PARTITION BY dimension) AS total FROM {method}_g)"
        )
        unions.append(
            f"SELECT '{method}' AS method, dimension, quintile, CAST(amount AS DOUBLE) / nullif(total, 0) * 100.0 AS pct "
            f"FROM {method}_t WHERE quintile IS NOT NULL"
        )
    cells = ", ".join(
        f"coalesce(max(pct) FILTER (WHERE method = '{m}' AND quintile = {q}), 0.0) AS q{q}_{m}_pct"
        for m in METHODS
        for q in QUINTILES
    )
    return (
        inside
        + ", "
        + ", ".join(ctes)
        + ", tagged AS ("
        + " UNION ALL ".join(unions)
        + f") SELECT dimension, {cells} FROM tagged GROUP BY dimension"
    )


CATCHMENT_METHOD_COMPARISON_SQL = _catchment_comparison_sql()


def _bivariate_sql() -> str:
    pairs = [(a, b) for i, a in enumerate(DIMENSIONS) for b in DIMENSIONS[i + 1 :]]
    parts = [
        f"SELECT '{na}' AS dimension_a, '{nb}' AS dimension_b, zone_id, {ca} AS quintile_a, {cb} AS quintile_b, "
        f"allocated_pop FROM allocated WHERE {ca} IS NOT NULL AND {cb} IS NOT NULL"
        for (na, ca), (nb, cb) in pairs
    ]
    return (
        "WITH "
        + INDEX_INPUTS_CTE
        + ", long AS ("
        + " UNION ALL ".join(parts)
        + ") SELECT dimension_a, dimension_b, zone_id, quintile_a, quintile_b, coalesce(sum(allocated_pop), 0.0) AS pop "
        "FROM long GROUP BY 1, 2, 3, 4, 5"
    )


ZONE_INDEX_BIVARIATE_SQL = _bivariate_sql()
