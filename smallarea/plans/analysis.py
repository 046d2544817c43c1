"""Queries that rank, round, rake, estimate and impute on top of the core jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smallarea.operators import approx, imputation, raking, ranking
from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import projection as proj
from smallarea.plans.projection import area_shares, normalize_projection
from smallarea.plans.zones import zone_projection
from smallarea.session import scratch_path
from smallarea.sources.tables import read_table


def integer_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area projections in whole persons, each group keeping its rounded total.

    Rounding reads the projections several times, so the regional figures,
    one row for each year, region, band and sex, are summed up and stored first.
    """
    path = scratch_path(spark, "regional-projection")
    normalize_projection(spark, tables_dir).write.parquet(path)
    regions = read_table(spark, tables_dir, "health_regions")
    return ranking.integer_projection(proj.disaggregate(spark.read.parquet(path), area_shares(spark, tables_dir), regions))


def zone_integer_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone projections in whole persons, each year, band and sex keeping its rounded total."""
    return ranking.zone_integer_projection(zone_projection(spark, tables_dir))


def senior_share_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas in quintiles of their share of people aged 65 and over."""
    return ranking.senior_share_quintiles(read_table(spark, tables_dir, "base_population"))


@dataclass
class RakedBase:
    """Raked cells, the rounds the fit took and the largest margin error left."""

    raked: DataFrame
    rounds: int
    max_error: float
    margins: dict


def run_raking(spark: SparkSession, tables_dir: str) -> RakedBase:
    """Rake base age-sex counts to the control totals and each area's census population; report the margins."""
    regions = read_table(spark, tables_dir, "health_regions")
    prepared = proj.prepare_base(read_table(spark, tables_dir, "base_population"), regions)
    cells = raking.raking_cells(
        prepared, read_table(spark, tables_dir, "control_totals"), read_table(spark, tables_dir, "area_population")
    )
    result = raking.rake(cells)
    margins = raking.margin_errors(result.fitted).first().asDict()
    return RakedBase(result.raked, result.rounds, result.max_error, margins)


def raked_base_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base age-sex counts raked to both the control totals and area populations."""
    return run_raking(spark, tables_dir).raked


def approx_zone_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct postal codes per zone."""
    return approx.approx_zone_postal_codes(read_table(spark, tables_dir, "postal_codes"))


def approx_zone_pop_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median area population per dominant zone."""
    postal = read_table(spark, tables_dir, "postal_codes")
    assigned = dist.assign_areas(
        read_table(spark, tables_dir, "area_index"), read_table(spark, tables_dir, "area_population"), cw.dominant_zone(postal)
    )
    return approx.approx_group_median(assigned, "zone_id", "pop")


def approx_area_pop_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quintile cut points of area population."""
    return approx.approx_quantiles(read_table(spark, tables_dir, "area_population"), "pop")


def run_imputation(spark: SparkSession, tables_dir: str) -> imputation.Imputation:
    """Fit the dependency model and report held-out accuracy beside the most-frequent-quintile baseline."""
    return imputation.impute_dependency(
        read_table(spark, tables_dir, "area_index"),
        read_table(spark, tables_dir, "census_profile"),
        read_table(spark, tables_dir, "census_variables"),
    )


def impute_missing_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted dependency quintile of index areas missing one."""
    return run_imputation(spark, tables_dir).predictions
