"""Each quality report on clean input and on input with one fault; all rows are made up for the test."""

import math

from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import projection as proj
from smallarea.operators import quality

ONE_DIM = (("instability", "instability_q"),)


def _inputs(spark, quintile_a2=2, pop_a2=200, duplicate=False):
    postal = spark.createDataFrame(
        [("p", "a1", "X"), ("p", "a1", "X"), ("p", "a1", "Y"), ("p", "a2", "X"), ("p", "a3", "X")],
        "postal_code string, area_id string, zone_id string",
    )
    index = spark.createDataFrame([("a1", 1), ("a2", quintile_a2), ("a3", 3)], "area_id string, instability_q int")
    rows = [("a1", 300), ("a2", pop_a2), ("a3", 100)] + ([("a1", 300)] if duplicate else [])
    population = spark.createDataFrame(rows, "area_id string, pop bigint")
    return postal, index, population


def test_count_check_passes_clean_and_fails_with_null_quintile(spark):
    for q, passed in ((2, True), (None, False)):
        postal, index, population = _inputs(spark, quintile_a2=q)
        assigned = dist.assign_areas(index, population, cw.dominant_zone(postal), ONE_DIM)
        assert quality.count_check(dist.count_distribution(assigned, ONE_DIM)).first().passed is passed


def test_percentage_check_near_100_clean_and_lower_with_null_quintile(spark):
    for q, low in ((2, False), (None, True)):
        postal, index, population = _inputs(spark, quintile_a2=q)
        allocated = dist.allocate_population(index, population, cw.build_crosswalk(postal), ONE_DIM)
        row = quality.percentage_check({"allocated": dist.allocated_distribution(allocated, ONE_DIM)}).first()
        assert (row.min_pct_sum < 99.999) is low
        assert math.isclose(row.mean_pct_sum, 100.0) is not low


def test_allocation_check_loses_nothing_clean_and_shows_null_zone_share(spark):
    postal, index, population = _inputs(spark)
    allocated = dist.allocate_population(index, population, cw.build_crosswalk(postal), ONE_DIM)
    row = quality.allocation_check(dist.index_population(index, population, ONE_DIM), allocated).first()
    assert math.isclose(row.lost_pop, 0.0, abs_tol=1e-9)
    faulty = postal.unionByName(spark.createDataFrame([("p", "a3", None)], postal.schema))
    allocated = dist.allocate_population(index, population, cw.build_crosswalk(faulty), ONE_DIM)
    row = quality.allocation_check(dist.index_population(index, population, ONE_DIM), allocated).first()
    assert math.isclose(row.lost_pop, 50.0)


def test_join_coverage_and_duplicates(spark):
    postal, index, population = _inputs(spark)
    clean = {r.step: r for r in quality.join_coverage(index, population, cw.dominant_zone(postal)).collect()}
    assert clean["population"].rows_after == 3 and clean["population"].missing == 0
    postal, index, population = _inputs(spark, duplicate=True, pop_a2=None)
    faulty = {r.step: r for r in quality.join_coverage(index, population, cw.dominant_zone(postal)).collect()}
    assert faulty["population"].rows_after == 4 and faulty["population"].missing == 1
    assert faulty["dominant_zone"].rows_before == 3
    dups = quality.duplicate_keys([("area_population", population, ["area_id"])]).collect()
    assert [(r.key, r.n_rows, r.identical) for r in dups] == [("a1", 2, True)]


def test_input_profiles_expose_repeated_keys(spark):
    postal, index, population = _inputs(spark, duplicate=True)
    rows = {r.input: r for r in quality.input_profiles(
        index.withColumn("deprivation_q", index.instability_q).withColumn("dependency_q", index.instability_q)
        .withColumn("concentration_q", index.instability_q), population, postal).collect()}
    assert rows["area_population"].n_rows - rows["area_population"].distinct_ids == 1
    assert rows["postal_codes"].null_measures == 0


def test_share_coverage_and_rollup(spark):
    regions = spark.createDataFrame([("1111", "R", "Region", True)], "region_code string, region string, region_name string, in_scope boolean")
    base = spark.createDataFrame([("1111000001", "0-17", "M", 40), ("1111000002", "0-17", "M", 60)],
                                 "area_id string, age_band string, sex string, pop bigint")
    control = spark.createDataFrame([("R", "0-17", "M", 200), ("R", "85+", "F", 10)],
                                    "region string, age_band string, sex string, control_pop bigint")
    prepared = proj.prepare_base(base, regions)
    cover = {(r.age_band, r.sex): r.share_sum for r in quality.share_coverage(prepared, control).collect()}
    assert cover == {("0-17", "M"): 0.5, ("85+", "F"): None}
    projection = spark.createDataFrame([(2030, "Region", "3", "M", 1000)], "year int, region_name string, age_label string, sex string, pop bigint")
    projected = proj.disaggregate(proj.normalize_projection(projection), proj.area_shares(prepared, control), regions)
    rollup = quality.projection_rollup(projected).first()
    assert math.isclose(rollup.coverage, 0.5) and rollup.regional_pop == 1000
