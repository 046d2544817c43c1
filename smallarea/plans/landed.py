"""Jobs that start from workbooks and CSV files as they are published, under their own headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators.relational import clean_headers, require_columns
from smallarea.plans.projection import run_projection_job
from smallarea.sources.files import read_csv, write_csv
from smallarea.sources.tables import SCHEMAS
from smallarea.sources.workbook import read_sheets

# Headers of the published files, once cleaned, and the columns they hold.
POSTAL_HEADERS = {"DAuid": "area_id", "FSA": "zone_id"}
INDEX_HEADERS = {
    "DAUID": "area_id",
    "households_dwellings_q_DA21": "instability_q",
    "material_resources_q_DA21": "deprivation_q",
    "age_labourforce_q_DA21": "dependency_q",
    "racialized_NC_pop_q_DA21": "concentration_q",
}
POPULATION_HEADERS = {"DA_UID": "area_id", "Sum_of_Pop": "pop"}
PROJECTION_HEADERS = {"YEAR_(JULY_1)": "year", "REGION_NAME": "region_name", "AgeGroup": "age_label", "Sex": "sex", "Pop": "pop"}
BASE_HEADERS = {"DA_UID": "area_id", "AgeGroup": "age_band", "Sex": "sex", "Sum_of_Pop": "pop"}
PROJECTION_SHEET, BASE_SHEET = "Projection_cleaned", "DA x Age x Sex"


def _as_table(df: DataFrame, headers: Mapping[str, str], table: str) -> DataFrame:
    types = {f.name: f.dataType for f in SCHEMAS[table]}
    return df.select(*[F.col(f"`{header}`").cast(types[name]).alias(name) for header, name in headers.items()])


def _sheet(spark: SparkSession, folder: str, sheet: str | int, headers: Mapping[str, str], table: str) -> DataFrame:
    return _as_table(read_sheets(spark, folder, sheet, list(headers)), headers, table)


def run_index_from_files(
    spark: SparkSession, postal_folder: str, index_folder: str, index_sheet: str, population_csv: str, crosswalk_path: str, comparison_path: str
) -> DataFrame:
    """Build the crosswalk from the postal workbooks' first sheets, then compare the three index methods per zone.

    Crosswalk and comparison are written as CSV with a header, replacing
    earlier output; the methods use the crosswalk as written. A file that
    lacks a required column is an error that names it.
    """
    built = cw.build_crosswalk(_sheet(spark, postal_folder, 1, POSTAL_HEADERS, "postal_codes"))
    write_csv(built, crosswalk_path)
    crosswalk = read_csv(spark, crosswalk_path, built.schema)
    index = _sheet(spark, index_folder, index_sheet, INDEX_HEADERS, "area_index")
    # Inferred types would drop leading zeros of ids.
    landed = clean_headers(read_csv(spark, population_csv, infer=False))
    population = _as_table(require_columns(landed, POPULATION_HEADERS, population_csv), POPULATION_HEADERS, "area_population")
    assigned = dist.assign_areas(index, population, cw.dominant_in_crosswalk(crosswalk))
    methods = dist.tag_methods(
        dist.count_distribution(assigned),
        dist.dominant_distribution(assigned),
        dist.allocated_distribution(dist.allocate_population(index, population, crosswalk)),
    )
    comparison = dist.compare_methods(methods)
    write_csv(comparison, comparison_path)
    return read_csv(spark, comparison_path, comparison.schema)


def run_projection_from_files(
    spark: SparkSession, projection_folder: str, base_folder: str, control: DataFrame, regions: DataFrame, out_path: str
) -> tuple[str, list[dict]]:
    """Split the projections of published workbooks down to areas; returns the path written and the roll-up."""
    projection = _sheet(spark, projection_folder, PROJECTION_SHEET, PROJECTION_HEADERS, "pop_projection")
    base = _sheet(spark, base_folder, BASE_SHEET, BASE_HEADERS, "base_population")
    done = run_projection_job(projection, base, control, regions, out_path)
    return done.output_path, done.rollup
