"""Declared column types of the input tables and a reader that applies them.

A table keeps the columns that its file has, so that checks for missing ones
see what is really there; declared columns get the types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smallarea.operators.relational import clean_headers

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTAL_CODES = _schema(
    ("postal_code", S),
    ("area_id", S),
    ("zone_id", S),
    ("subdivision_id", S),
    ("community", S),
    ("delivery_mode", S),
    ("latitude", D),
    ("longitude", D),
)
AREA_INDEX = _schema(
    ("area_id", L), ("instability_q", I), ("deprivation_q", I), ("dependency_q", I), ("concentration_q", I)
)
AREA_POPULATION = _schema(("area_id", S), ("pop", L))
BASE_POPULATION = _schema(("area_id", S), ("age_band", S), ("sex", S), ("pop", L))
CENSUS_COUNT_VARIABLES = [f"v_{n}" for n in range(100, 125)] + ["v_130", "v_131", "v_132"]
CENSUS_PROFILE = _schema(
    ("area_id", S), *[(v, L) for v in CENSUS_COUNT_VARIABLES], ("v_133", D), ("v_134", D)
)
REQUESTED_AREAS = _schema(("area_id", S))
CENSUS_VARIABLES = _schema(
    ("variable", S), ("label", S), ("sex", S), ("age_lo", I), ("age_hi", I), ("unit", S), ("requested", B)
)
HEALTH_REGIONS = _schema(("region_code", S), ("region", S), ("region_name", S), ("in_scope", B))
CATCHMENT_ZONES = _schema(("zone_id", S))
CONTROL_TOTALS = _schema(("region", S), ("age_band", S), ("sex", S), ("control_pop", L))
POP_PROJECTION = _schema(("year", I), ("region_name", S), ("age_label", S), ("sex", S), ("pop", L))
CENSUS_HISTORY = _schema(("area_id", S), ("census_year", I), *[(f.name, f.dataType) for f in CENSUS_PROFILE.fields[1:]])
POSTAL_UPDATES = _schema(
    ("link_id", L), ("file_date", T.DateType()), ("postal_code", S), ("area_id", S), ("zone_id", S), ("withdrawn", B)
)

SCHEMAS: dict[str, T.StructType] = {
    "postal_codes": POSTAL_CODES,
    "area_index": AREA_INDEX,
    "area_population": AREA_POPULATION,
    "base_population": BASE_POPULATION,
    "census_profile": CENSUS_PROFILE,
    "requested_areas": REQUESTED_AREAS,
    "census_variables": CENSUS_VARIABLES,
    "health_regions": HEALTH_REGIONS,
    "catchment_zones": CATCHMENT_ZONES,
    "control_totals": CONTROL_TOTALS,
    "pop_projection": POP_PROJECTION,
    "census_history": CENSUS_HISTORY,
    "postal_updates": POSTAL_UPDATES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` with clean headers, and the columns declared for table ``name`` in their declared types."""
    declared = {field.name: field.dataType for field in SCHEMAS[name]}
    # Columns that are right already stay untouched, so that Spark recognises repeated scans as one.
    clean = df if clean_headers(df).columns == df.columns else clean_headers(df)
    others = {f.name: declared[f.name] for f in clean.schema if declared.get(f.name, f.dataType) != f.dataType}
    return clean.withColumns({column: F.col(f"`{column}`").cast(kind) for column, kind in others.items()}) if others else clean


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its own columns, declared ones in their declared types."""
    return as_declared(spark.read.parquet(table_path(tables_dir, name)), name)
