"""Projection queries and the job that splits regional projections down to areas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smallarea.operators import projection as proj
from smallarea.operators import quality
from smallarea.operators.relational import require_columns
from smallarea.sources.files import read_csv, write_csv
from smallarea.sources.tables import read_table

PROJECTION_COLUMNS = ["year", "region_name", "age_label", "sex", "pop"]
BASE_COLUMNS = ["area_id", "age_band", "sex", "pop"]


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.prepare_base(read_table(spark, tables_dir, "base_population"), read_table(spark, tables_dir, "health_regions"))


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.normalize_projection(read_table(spark, tables_dir, "pop_projection"))


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.area_shares(_prepared(spark, tables_dir), read_table(spark, tables_dir, "control_totals"))


def normalize_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projections cleaned, banded and summed by year, region, band and sex."""
    return _normalized(spark, tables_dir)


def prepare_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with their projected region."""
    return _prepared(spark, tables_dir)


def baseline_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with the listed areas' total of their region, band and sex."""
    return proj.baseline_totals(_prepared(spark, tables_dir))


def area_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's share of its region's control total per band and sex."""
    return _shares(spark, tables_dir)


def projection_disaggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional projections split to areas by fixed control shares."""
    return proj.disaggregate(_normalized(spark, tables_dir), _shares(spark, tables_dir), read_table(spark, tables_dir, "health_regions"))


def baseline_share_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional projections split to areas by shares of the listed areas' own total."""
    return proj.disaggregate(
        _normalized(spark, tables_dir),
        proj.baseline_shares(_prepared(spark, tables_dir)),
        read_table(spark, tables_dir, "health_regions"),
    )


def projection_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area projections summed back beside the regional figure."""
    return quality.projection_rollup(projection_disaggregation(spark, tables_dir))


def share_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed areas' totals against the control totals."""
    return quality.share_coverage(_prepared(spark, tables_dir), read_table(spark, tables_dir, "control_totals"))


def age_label_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each projection age label and whether it is kept."""
    return proj.age_label_bands(read_table(spark, tables_dir, "pop_projection"))


def projection_region_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short region of each projection region name."""
    return proj.projection_region_map(read_table(spark, tables_dir, "pop_projection"), read_table(spark, tables_dir, "health_regions"))


def area_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of every base area by id prefix."""
    return proj.area_regions(read_table(spark, tables_dir, "base_population"), read_table(spark, tables_dir, "health_regions"))


def region_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows, areas and population per region."""
    return proj.region_area_counts(_prepared(spark, tables_dir))


def region_projection_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each region's population by band over the projection horizon."""
    return proj.region_projection_growth(_normalized(spark, tables_dir))


def area_projection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected population per area and year."""
    return proj.area_projection_totals(projection_disaggregation(spark, tables_dir))


def area_projection_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected growth of each area's population over the projection horizon."""
    return proj.area_projection_growth(area_projection_totals(spark, tables_dir))


def population_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census population beside the sum of base rows, per area."""
    return quality.population_consistency(
        read_table(spark, tables_dir, "area_population"), read_table(spark, tables_dir, "base_population")
    )


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one row in tables whose joins assume unique keys."""
    return quality.duplicate_keys(
        [(name, read_table(spark, tables_dir, name), key) for name, key in quality.KEYED_TABLES]
    )


@dataclass
class ProjectionRun:
    """What the projection job wrote and reported."""

    output_path: str
    rollup: list[dict]


def run_projection_job(
    projection: DataFrame, base: DataFrame, control: DataFrame, regions: DataFrame, out_path: str
) -> ProjectionRun:
    """Split regional projections to areas and write them as gzipped CSV with a header.

    Every base row is written once for each projected year, so the output is
    far larger than the input, and much of it repeats. Fails naming any
    required column missing from the projection or base input. The CSV
    replaces earlier output: Spark's committer publishes it only when the job
    commits, so a rerun after a stop leaves one complete output. The roll-up
    of the written area projections against the regional figures is returned
    for the run log.
    """
    require_columns(projection, PROJECTION_COLUMNS, "projection input")
    require_columns(base, BASE_COLUMNS, "base population input")
    projected = proj.disaggregate(
        proj.normalize_projection(projection), proj.area_shares(proj.prepare_base(base, regions), control), regions
    )
    write_csv(projected, out_path, compression="gzip")
    rollup = quality.projection_rollup(read_csv(projected.sparkSession, out_path, projected.schema))
    return ProjectionRun(out_path, [r.asDict() for r in rollup.collect()])
