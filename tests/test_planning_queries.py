"""Postal-code lookup, link changes, suppressed counts and projected deprivation. Rows built here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smallarea.operators import dated_links, postal_index, suppressed, zones
from smallarea.plans import census, crosswalk, index
from smallarea.plans import zones as zone_plans
from smallarea.sources.tables import read_table
from tests.oracle import check_query

CASES = [
    (crosswalk.crosswalk_update_impact, dated_links.CROSSWALK_UPDATE_IMPACT_SQL),
    (index.postal_code_index, postal_index.POSTAL_CODE_INDEX_SQL),
    (zone_plans.zone_deprivation_projection, zones.ZONE_DEPRIVATION_PROJECTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    assert len(check_query(spark, query, sql, request.getfixturevalue(which)))


def test_likely_quintile_by_hand(spark):
    # Area 1 has 30 people on three rows, area 2 has 20 on two, area 3 none; code T has a tie.
    postal = [("C", "1"), ("C", "1"), ("C", "2"), ("T", "1"), ("T", "2"), ("N", "3"), ("N", None), ("U", None)]
    people, quintiles = [("1", 30), ("2", 20), ("2", 20), ("3", None)], [(1, 5), (2, 2), (3, 4)]
    areas = spark.createDataFrame(quintiles, "area_id long, instability_q int").withColumns({c: F.lit(None).cast("int") for c in ("deprivation_q", "dependency_q", "concentration_q")})
    found = postal_index.postal_code_index(spark.createDataFrame(postal, "postal_code string, area_id string"), spark.createDataFrame(people, "area_id string, pop long"), areas)
    rows = {r.postal_code: (r.people, r.quintile, r.share) for r in found.where("dimension = 'instability'").collect()}
    assert rows == {"C": (30.0, 5, pytest.approx(2 / 3)), "T": (20.0, 2, 0.5), "N": (0.0, 4, None), "U": (0.0, None, None)}
    assert found.where("dimension = 'dependency' and quintile is not null").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suppressed_counts(spark, request, which, tmp_out):
    tables = request.getfixturevalue(which)
    profile, catalog = (read_table(spark, tables, name) for name in ("census_profile", "census_variables"))
    estimates = census.suppressed_census_counts(spark, tables)
    names = [r.variable for r in catalog.where("sex is not null and age_lo is not null and age_hi is not null").collect()]
    missing = profile.agg(F.sum(sum(F.col(v).isNull().cast("int") for v in names))).first()[0]
    assert estimates.count() == missing == estimates.where("estimate >= 0 and not isnan(estimate)").count()
    error = census.run_completed_base_job(profile, catalog, f"{tmp_out}/base")
    assert error.estimates < 0.75 * error.medians
    added = estimates.agg(F.sum("estimate")).first()[0]
    before = census.census_to_base(spark, tables).agg(F.sum("pop")).first()[0]
    assert spark.read.parquet(f"{tmp_out}/base").agg(F.sum("pop")).first()[0] == pytest.approx(before + added)


def test_an_area_without_any_count_gets_the_average(spark):
    rows = spark.createDataFrame([("a", 10, 30), ("b", 20, None), ("c", None, None)], "area_id string, v_1 long, v_2 long")
    found = {(r.area_id, r.variable): r.estimate for r in suppressed.estimate_suppressed(rows, ["v_1", "v_2"]).collect()}
    assert found == {("b", "v_2"): pytest.approx(40), ("c", "v_1"): 15, ("c", "v_2"): 30}
