"""Census extracts: requested variables for requested areas, and age-sex counts reshaped into base rows.

The variable catalog decides the output columns, so its rows about columns of
the census are read on the driver, which holds those columns anyway. The census table itself stays distributed: the extract is a
semi-join and a projection, and the age-sex reshaping is a per-row
expression followed by a stack, with no shuffle at all, because the census
holds one row per area.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ages import AGE_BANDS
from smallarea.operators.crosswalk import AREA

# How many of the variables that a census lacks an error names.
NAMED_IN_ERRORS = 20


def _catalog_rows(catalog: DataFrame, census: DataFrame, *columns: str) -> list:
    """Catalog rows about columns of the census, in code order."""
    known = catalog.where(F.col("variable").isin(*census.columns)).select("variable", *columns).distinct()
    return sorted(known.collect(), key=lambda row: row.variable)


def _require_in_census(catalog: DataFrame, census: DataFrame) -> None:
    unknown = catalog.where(~F.col("variable").isin(*census.columns)).select("variable").distinct()
    check_variables(census, [r.variable for r in unknown.orderBy("variable").take(NAMED_IN_ERRORS)])


def requested_variables(catalog: DataFrame, census: DataFrame) -> list[str]:
    """Distinct requested variable codes, in code order; one that the census lacks is an error."""
    requested = catalog.where(F.col("requested"))
    _require_in_census(requested, census)
    return [r.variable for r in _catalog_rows(requested, census)]


def count_variables(catalog: DataFrame, census: DataFrame) -> list[str]:
    """Variables counted in persons or households (unit ``count``) that the census holds, in code order."""
    return [r.variable for r in _catalog_rows(catalog.where(F.col("unit") == "count"), census)]


def check_variables(census: DataFrame, variables: Sequence[str]) -> None:
    missing = [v for v in variables if v not in census.columns]
    if missing:
        raise ValueError(f"census lacks requested variable(s): {', '.join(missing)}")


def census_extract(census: DataFrame, areas: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Requested areas (each once) with the requested variables as stored; unknown areas give no row.

    The request list is de-duplicated before the join, combined map-side, so
    an id requested many times does not pile onto one reducer.
    """
    check_variables(census, variables)
    requested = areas.select(AREA).distinct()
    return census.join(requested, AREA, "left_semi").select(AREA, *variables)


def labelled_extract(census: DataFrame, areas: DataFrame, catalog: DataFrame) -> DataFrame:
    """The requested variables of the requested areas, one row each, with the catalog's label and unit."""
    requested = catalog.where(F.col("requested"))
    _require_in_census(requested, census)
    rows = _catalog_rows(requested, census, "label", "unit")
    cells = F.array(
        *[
            F.struct(
                F.lit(r.variable).alias("variable"),
                F.lit(r.label).alias("label"),
                F.lit(r.unit).alias("unit"),
                F.col(r.variable).cast("double").alias("value"),
            )
            for r in rows
        ]
    )
    return census_extract(census, areas, [r.variable for r in rows]).select(AREA, F.inline(cells))


def with_labelled_headers(extract: DataFrame, catalog: DataFrame) -> DataFrame:
    """An extract whose columns are headed by code and label, such as ``v_100: Total population``."""
    labels = {r.variable: r.label for r in _catalog_rows(catalog, extract, "label")}
    return extract.toDF(*[f"{c}: {labels[c]}" if c in labels else c for c in extract.columns])


@dataclass(frozen=True)
class AgeSexVariable:
    variable: str
    sex: str
    age_lo: int
    age_hi: int


def age_sex_variables(catalog: DataFrame, census: DataFrame) -> list[AgeSexVariable]:
    """Catalog variables with a sex and an age range, the others being no age-sex counts; one that the census lacks is an error."""
    complete = catalog.where(F.col("sex").isNotNull() & F.col("age_lo").isNotNull() & F.col("age_hi").isNotNull())
    _require_in_census(complete, census)
    return [AgeSexVariable(*row) for row in _catalog_rows(complete, census, "sex", "age_lo", "age_hi")]


def band_of_range(lo: int, hi: int, bands=AGE_BANDS) -> str:
    """The band holding the whole range lo..hi; a range crossing a band edge is an error."""
    for name, b_lo, b_hi in bands:
        if lo >= b_lo and (b_hi is None or hi <= b_hi):
            return name
    raise ValueError(f"age range {lo} to {hi} crosses a band edge")


def band_sex_groups(variables: Sequence[AgeSexVariable], bands=AGE_BANDS) -> dict[tuple[str, str], list[str]]:
    """Variables grouped by the (band, sex) they count, bands in order."""
    order = {name: i for i, (name, _, _) in enumerate(bands)}
    groups: dict[tuple[str, str], list[str]] = {}
    for v in variables:
        groups.setdefault((band_of_range(v.age_lo, v.age_hi, bands), v.sex), []).append(v.variable)
    return dict(sorted(groups.items(), key=lambda kv: (order[kv[0][0]], kv[0][1])))


def _sum_present(columns: Sequence[str]) -> Column:
    expr = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0))
        expr = term if expr is None else expr + term
    return expr.cast("bigint")


def census_to_base(census: DataFrame, catalog: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Base rows (area, band, sex, pop) from the census's wide age-sex counts, nulls counted as 0."""
    groups = band_sex_groups(age_sex_variables(catalog, census), bands)
    cells = F.array(
        *[
            F.struct(F.lit(band).alias("age_band"), F.lit(sex).alias("sex"), _sum_present(vs).alias("pop"))
            for (band, sex), vs in groups.items()
        ]
    )
    return census.select(AREA, F.inline(cells))


def census_population(census: DataFrame, catalog: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Area population as the sum of its age-sex counts; census rounding is kept."""
    groups = band_sex_groups(age_sex_variables(catalog, census), bands)
    variables = [v for vs in groups.values() for v in vs]
    return census.select(AREA, _sum_present(variables).alias("pop"))


# DuckDB statements of the census queries, over tables registered under their own names.
# CENSUS_CELLS_CTE turns the census long (nulls dropped) and bands the catalog's age-sex variables.
CENSUS_CELLS_CTE = """
long AS (
    SELECT * FROM (UNPIVOT census_profile ON COLUMNS(* EXCLUDE (area_id)) INTO NAME variable VALUE value)
), cat AS (
    SELECT variable, sex,
           CASE WHEN age_lo >= 0 AND age_hi <= 17 THEN '0-17' WHEN age_lo >= 18 AND age_hi <= 44 THEN '18-44'
                WHEN age_lo >= 45 AND age_hi <= 64 THEN '45-64' WHEN age_lo >= 65 AND age_hi <= 84 THEN '65-84'
                WHEN age_lo >= 85 THEN '85+' END AS age_band
    FROM census_variables WHERE sex IS NOT NULL AND age_lo IS NOT NULL AND age_hi IS NOT NULL
), cells AS (
    SELECT a.area_id, c.age_band, c.sex FROM census_profile a, (SELECT DISTINCT age_band, sex FROM cat) c
), base AS (
    SELECT cells.area_id, cells.age_band, cells.sex, CAST(coalesce(sum(l.value), 0) AS BIGINT) AS pop
    FROM cells JOIN cat ON cat.age_band = cells.age_band AND cat.sex = cells.sex
    LEFT JOIN long l ON l.area_id = cells.area_id AND l.variable = cat.variable
    GROUP BY 1, 2, 3
)"""

CENSUS_TO_BASE_SQL = "WITH " + CENSUS_CELLS_CTE + " SELECT * FROM base"

CENSUS_POPULATION_SQL = (
    "WITH " + CENSUS_CELLS_CTE + " SELECT area_id, CAST(sum(pop) AS BIGINT) AS pop FROM base GROUP BY area_id"
)

# Lists the requested variables of the catalog these tables carry (flag ``requested``).
CENSUS_PULL_SQL = (
    "SELECT area_id, "
    + ", ".join([f"v_{n}" for n in range(100, 125)] + ["v_130", "v_131", "v_132", "v_133"])
    + " FROM census_profile WHERE area_id IN (SELECT area_id FROM requested_areas)"
)

LABELLED_EXTRACT_SQL = """
WITH long AS (
    SELECT * FROM (SELECT area_id, CAST(COLUMNS(* EXCLUDE (area_id)) AS DOUBLE) FROM census_profile)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (area_id))))
)
SELECT area_id, variable, label, unit, value FROM long JOIN census_variables USING (variable)
WHERE requested AND area_id IN (SELECT area_id FROM requested_areas)
"""
