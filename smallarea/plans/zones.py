"""Queries that carry area populations, projections and census counts onto postal zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smallarea.operators import census as cen
from smallarea.operators import census_years as years
from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import planning
from smallarea.operators import projection as proj
from smallarea.operators import zones
from smallarea.sources.files import write_csv
from smallarea.sources.tables import read_table


def _crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cw.build_crosswalk(read_table(spark, tables_dir, "postal_codes"))


def zone_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population of each zone, straddling areas split by weight."""
    return zones.zone_population(read_table(spark, tables_dir, "area_population"), _crosswalk(spark, tables_dir))


def zone_age_sex_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base population of each zone by band and sex."""
    return zones.zone_age_sex_profile(read_table(spark, tables_dir, "base_population"), _crosswalk(spark, tables_dir))


def zone_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected population of each zone by year, band and sex."""
    regions = read_table(spark, tables_dir, "health_regions")
    prepared = proj.prepare_base(read_table(spark, tables_dir, "base_population"), regions)
    shares = proj.area_shares(prepared, read_table(spark, tables_dir, "control_totals"))
    normalized = proj.normalize_projection(read_table(spark, tables_dir, "pop_projection"))
    return zones.zone_projection(normalized, shares, regions, _crosswalk(spark, tables_dir))


def catchment_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected population of the catchment by year, band and sex."""
    return zones.catchment_projection(zone_projection(spark, tables_dir), read_table(spark, tables_dir, "catchment_zones"))


def zone_dependency_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected dependency ratio of each zone by year."""
    return zones.zone_dependency_ratio(zone_projection(spark, tables_dir))


def catchment_dependency_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected dependency ratio of the catchment as a whole, by year."""
    return zones.catchment_dependency_ratio(catchment_projection(spark, tables_dir))


def census_zone_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census count variables carried onto zones by weight."""
    census = read_table(spark, tables_dir, "census_profile")
    variables = cen.count_variables(read_table(spark, tables_dir, "census_variables"), census)
    return zones.census_zone_allocation(census, variables, _crosswalk(spark, tables_dir))


def catchment_census_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census count totals of the catchment, areas weighted by their rows inside it."""
    census = read_table(spark, tables_dir, "census_profile")
    variables = cen.count_variables(read_table(spark, tables_dir, "census_variables"), census)
    inside = cw.catchment_areas(read_table(spark, tables_dir, "postal_codes"), read_table(spark, tables_dir, "catchment_zones"))
    return zones.catchment_census_totals(census, variables, inside)


def zone_census_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census counts of two years per zone, over areas that both censuses report."""
    history = read_table(spark, tables_dir, "census_history")
    variables = cen.count_variables(read_table(spark, tables_dir, "census_variables"), history)
    return years.zone_census_change(history, variables, _crosswalk(spark, tables_dir))


def zone_planning_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population, seniors, deprivation and projected growth of each catchment zone, side by side."""
    catchment = read_table(spark, tables_dir, "catchment_zones")
    # Weights are per area and zone, so other zones can go before anything is carried over.
    weights = _crosswalk(spark, tables_dir).join(catchment, cw.ZONE, "left_semi")
    population, base = read_table(spark, tables_dir, "area_population"), read_table(spark, tables_dir, "base_population")
    regions = read_table(spark, tables_dir, "health_regions")
    shares = proj.area_shares(proj.prepare_base(base, regions), read_table(spark, tables_dir, "control_totals"))
    normalized = proj.normalize_projection(read_table(spark, tables_dir, "pop_projection"))
    return planning.zone_planning_profile(
        catchment,
        zones.zone_population(population, weights),
        zones.zone_age_sex_profile(base, weights),
        dist.allocated_distribution(dist.allocate_population(read_table(spark, tables_dir, "area_index"), population, weights)),
        zones.zone_projection(normalized, shares, regions, weights),
    )


def run_planning_profile_job(profile: DataFrame, out_path: str) -> str:
    """Write the planning sheet as CSV with a header, replacing earlier output."""
    write_csv(profile, out_path)
    return out_path


def zone_deprivation_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected people of each zone by year, age band and index quintile."""
    regions = read_table(spark, tables_dir, "health_regions")
    prepared = proj.prepare_base(read_table(spark, tables_dir, "base_population"), regions)
    return zones.zone_deprivation_projection(
        proj.normalize_projection(read_table(spark, tables_dir, "pop_projection")),
        proj.area_shares(prepared, read_table(spark, tables_dir, "control_totals")),
        regions,
        _crosswalk(spark, tables_dir),
        read_table(spark, tables_dir, "area_index"),
    )


def run_deprivation_projection_job(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the deprivation projection as CSV with a header, replacing earlier output."""
    write_csv(zone_deprivation_projection(spark, tables_dir), out_path)
    return out_path
