"""Census queries and the jobs that extract census variables and build base tables from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators import census as cen
from smallarea.operators import census_years as years
from smallarea.operators import suppressed
from smallarea.sources.files import write_csv, write_parquet
from smallarea.sources.tables import read_table


def census_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested census variables for the requested areas."""
    census = read_table(spark, tables_dir, "census_profile")
    variables = cen.requested_variables(read_table(spark, tables_dir, "census_variables"), census)
    return cen.census_extract(census, read_table(spark, tables_dir, "requested_areas"), variables)


def census_to_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows by area, band and sex from wide census age-sex counts."""
    return cen.census_to_base(read_table(spark, tables_dir, "census_profile"), read_table(spark, tables_dir, "census_variables"))


def census_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area population from census age-sex counts."""
    return cen.census_population(
        read_table(spark, tables_dir, "census_profile"), read_table(spark, tables_dir, "census_variables")
    )


def labelled_census_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested census variables for the requested areas, one row each, with labels and units."""
    names = ("census_profile", "requested_areas", "census_variables")
    return cen.labelled_extract(*[read_table(spark, tables_dir, n) for n in names])


def fixed_share_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the area shares of one census place the population counted in the next."""
    names = ("census_history", "census_variables", "health_regions")
    counts = years.area_age_sex_counts(*[read_table(spark, tables_dir, n) for n in names])
    return years.fixed_share_backtest(years.expected_by_fixed_shares(counts))


def suppressed_census_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of the age-sex counts that the census leaves out."""
    census, catalog = (read_table(spark, tables_dir, name) for name in ("census_profile", "census_variables"))
    return suppressed.estimate_suppressed(census, [v.variable for v in cen.age_sex_variables(catalog, census)])


def run_completed_base_job(census: DataFrame, catalog: DataFrame, base_path: str) -> suppressed.EstimateError:
    """Write the base table with suppressed counts estimated, and return the error on counts held out beside that of medians."""
    write_parquet(suppressed.completed_base(census, catalog), base_path)
    return suppressed.held_out_error(census, [v.variable for v in cen.age_sex_variables(catalog, census)])


def run_fixed_share_backtest_job(history: DataFrame, catalog: DataFrame, regions: DataFrame, areas_path: str) -> DataFrame:
    """Write each area's expected and counted population by band and sex, and return the report summed from it.

    Fails on a catalog age range that crosses a band edge.
    """
    write_parquet(years.expected_by_fixed_shares(years.area_age_sex_counts(history, catalog, regions)), areas_path)
    return years.fixed_share_backtest(history.sparkSession.read.parquet(areas_path))


def run_labelled_extract_job(census: DataFrame, areas: DataFrame, catalog: DataFrame, out_path: str) -> str:
    """Write the extract as CSV with one row per area and headers of code and label, replacing earlier output."""
    extract = cen.census_extract(census, areas, cen.requested_variables(catalog, census))
    write_csv(cen.with_labelled_headers(extract, catalog), out_path)
    return out_path


def run_census_pull_job(census: DataFrame, areas: DataFrame, catalog: DataFrame, out_path: str) -> str:
    """Extract the requested variables for the requested areas and write them as CSV with a header.

    Fails naming any requested variable the census lacks; replaces earlier output.
    """
    write_csv(cen.census_extract(census, areas, cen.requested_variables(catalog, census)), out_path)
    return out_path


@dataclass
class BaseTables:
    base_path: str
    population_path: str


def run_census_to_base_job(census: DataFrame, catalog: DataFrame, base_path: str, population_path: str) -> BaseTables:
    """Write the base table (area, band, sex, pop) and the area population table summed from it.

    Fails on a catalog age range that crosses a band edge. The population
    table is summed from the written base table, so both always agree.
    """
    write_parquet(cen.census_to_base(census, catalog), base_path)
    base = census.sparkSession.read.parquet(base_path)
    write_parquet(base.groupBy("area_id").agg(F.sum("pop").alias("pop")), population_path)
    return BaseTables(base_path, population_path)
