"""Crosswalk queries and the crosswalk job over the postal-code table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smallarea.operators import crosswalk as cw
from smallarea.operators import dated_links
from smallarea.operators.graph import zone_clusters as _zone_clusters
from smallarea.operators.relational import clean_headers, require_columns
from smallarea.sources.files import read_csv, write_csv, write_parquet
from smallarea.sources.tables import read_table


def _postal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postal_codes")


def crosswalk_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-to-zone weights: share of each area's postal rows lying in each zone."""
    return cw.build_crosswalk(_postal(spark, tables_dir))


def crosswalk_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-to-zone weights counted by distinct postal codes."""
    return cw.build_crosswalk_distinct_codes(_postal(spark, tables_dir))


def crosswalk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage counts of the postal table against the catchment."""
    return cw.crosswalk_summary(_postal(spark, tables_dir), read_table(spark, tables_dir, "catchment_zones"))


def crosswalk_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten crosswalk rows in area, then zone order."""
    return cw.crosswalk_preview(crosswalk_build(spark, tables_dir))


def straddling_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas in more than one zone."""
    return cw.straddling_areas(_postal(spark, tables_dir))


def dominant_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's zone with most of its postal rows."""
    return cw.dominant_zone(_postal(spark, tables_dir))


def weight_shortfall_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose weights sum to under one because of null-zone rows."""
    return cw.weight_shortfall_areas(_postal(spark, tables_dir))


def unlinked_postal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal rows without an area or a zone, with the reason."""
    return cw.unlinked_postal_rows(_postal(spark, tables_dir))


def catchment_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas touching the catchment with their share of rows inside it."""
    return cw.catchment_areas(_postal(spark, tables_dir), read_table(spark, tables_dir, "catchment_zones"))


def zone_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone pairs sharing straddling areas."""
    return cw.zone_links(_postal(spark, tables_dir))


def zone_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: areas dominated, areas touched, linked rows."""
    return cw.zone_area_counts(_postal(spark, tables_dir))


def zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of zones linked through shared areas."""
    return _zone_clusters(_postal(spark, tables_dir))


def postal_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published postal file, its new, corrected, withdrawn and restated links."""
    return dated_links.postal_file_report(read_table(spark, tables_dir, "postal_updates"))


def crosswalk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area-to-zone weight with the dates between which it held."""
    return dated_links.crosswalk_history(read_table(spark, tables_dir, "postal_updates"))


@dataclass
class CrosswalkRun:
    """What the crosswalk job wrote and reported."""

    crosswalk_path: str
    summary: dict
    preview: list


def run_crosswalk_job(postal: DataFrame, catchment: DataFrame, out_path: str) -> CrosswalkRun:
    """Build the crosswalk from a landed postal table and write it as CSV.

    Column names are cleaned first (outer whitespace stripped, inner spaces
    to underscores), and the job fails naming any missing key column. The
    CSV replaces earlier output; the summary counts and the first ten rows
    are returned for the run log.
    """
    postal = require_columns(clean_headers(postal), [cw.AREA, cw.ZONE], "postal table")
    crosswalk = cw.build_crosswalk(postal)
    write_csv(crosswalk, out_path)
    summary = cw.crosswalk_summary(postal, catchment).first().asDict()
    preview = [row.asDict() for row in cw.crosswalk_preview(read_csv(postal.sparkSession, out_path, crosswalk.schema)).collect()]
    return CrosswalkRun(out_path, summary, preview)


def run_quarantine_job(postal: DataFrame, out_path: str) -> str:
    """Write postal rows lacking an area or a zone to a quarantine table, replacing earlier output."""
    write_parquet(cw.unlinked_postal_rows(clean_headers(postal)), out_path)
    return out_path


def crosswalk_update_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People each zone gains or loses in every postal file through changed links alone."""
    return dated_links.crosswalk_update_impact(read_table(spark, tables_dir, "postal_updates"), read_table(spark, tables_dir, "area_population"))
