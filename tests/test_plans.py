"""Physical plans: bounded lookups broadcast, aggregation combined before shuffles, scans pruned, no Python."""

import contextlib
import io
import re

import pytest

from smallarea.operators import projection as proj
from smallarea.plans import analysis, census, crosswalk, index, projection, zones


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


RELATIONAL = [
    crosswalk.crosswalk_build,
    crosswalk.crosswalk_summary,
    crosswalk.zone_links,
    index.index_method_comparison,
    index.run_summary,
    projection.projection_disaggregation,
    projection.duplicate_keys,
    zones.zone_projection,
    zones.census_zone_allocation,
    census.census_to_base,
    analysis.approx_zone_postal_codes,
]


@pytest.mark.parametrize("query", RELATIONAL, ids=[q.__name__ for q in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in text


def test_crosswalk_combines_rows_before_the_shuffle_and_prunes_columns(spark, sf001):
    text = plan(crosswalk.crosswalk_build(spark, sf001))
    assert "partial_count" in text
    assert "ReadSchema: struct<area_id:string,zone_id:string>" in text
    assert "IsNotNull(area_id)" in text


def test_disaggregation_broadcasts_the_projection(spark, sf001):
    text = plan(projection.projection_disaggregation(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_zone_projection_joins_projection_after_zone_shares(spark, sf001):
    text = plan(zones.zone_projection(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_census_to_base_needs_no_shuffle(spark, sf001):
    text = plan(census.census_to_base(spark, sf001))
    assert "Exchange" not in text
    assert "Generate" in text


def test_projection_filters_reach_the_scan(spark, sf001):
    text = plan(projection.normalize_projection(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(region_name), IsNotNull(age_label), IsNotNull(sex), IsNotNull(pop)" in text


def test_method_comparison_scans_postal_rows_once(spark, sf001):
    df = index.index_method_comparison(spark, sf001)
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    postal_scans = [line for line in final.splitlines() if "FileScan parquet" in line and "postal_codes" in line]
    assert len(postal_scans) == 1, postal_scans


ONE_SCAN_EACH = [index.join_coverage, index.run_summary, crosswalk.zone_area_counts, crosswalk.crosswalk_distinct_codes]


@pytest.mark.parametrize("query", ONE_SCAN_EACH, ids=[q.__name__ for q in ONE_SCAN_EACH])
def test_each_table_is_scanned_once(spark, sf001, query):
    tables = re.findall(r"Location: .*/(\w+)\.parquet", plan(query(spark, sf001)).split("== Final Plan ==")[-1])
    assert tables and len(tables) == len(set(tables))


def test_building_a_disaggregation_runs_no_job_but_for_schemas(spark, sf001):
    base, regions, control, projected = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("base_population", "health_regions", "control_totals", "pop_projection"))
    spark.sparkContext.setJobGroup("build", "build")
    try:
        proj.disaggregate(proj.normalize_projection(projected), proj.area_shares(proj.prepare_base(base, regions), control), regions)
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("build") == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_group_totals_are_broadcast_whatever_the_limit(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (projection.baseline_totals, projection.area_shares):
            assert "SortMergeJoin" not in plan(query(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
