"""End-to-end jobs: inputs checked, outputs written and replaced, reports returned.

Small catalogs and census rows built here are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from smallarea.operators import census as cen
from smallarea.operators import projection as proj
from smallarea.plans import census as census_plans
from smallarea.plans import crosswalk as crosswalk_plans
from smallarea.plans import projection as projection_plans
from smallarea.plans.index import IndexInputs, run_index_job
from smallarea.sources.files import read_csv
from smallarea.sources.tables import read_table


def test_crosswalk_job_writes_and_replaces(spark, sf001, tmp_out):
    postal = read_table(spark, sf001, "postal_codes").withColumnRenamed("area_id", " area id ")
    catchment = read_table(spark, sf001, "catchment_zones")
    out = os.path.join(tmp_out, "crosswalk")
    first = crosswalk_plans.run_crosswalk_job(postal, catchment, out)
    second = crosswalk_plans.run_crosswalk_job(postal, catchment, out)
    expected = crosswalk_plans.crosswalk_build(spark, sf001)
    written = read_csv(spark, out, expected.schema)
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0
    assert first.summary == second.summary and len(second.preview) == 10
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_crosswalk_job_names_missing_column(spark, sf001, tmp_out):
    postal = read_table(spark, sf001, "postal_codes").drop("zone_id")
    with pytest.raises(ValueError, match="zone_id"):
        crosswalk_plans.run_crosswalk_job(postal, read_table(spark, sf001, "catchment_zones"), tmp_out + "/x")


def test_quarantine_job(spark, odd, tmp_out):
    out = crosswalk_plans.run_quarantine_job(read_table(spark, odd, "postal_codes"), tmp_out + "/quarantine")
    assert spark.read.parquet(out).count() == crosswalk_plans.unlinked_postal_rows(spark, odd).count()


def test_index_job(spark, sf001, tmp_out):
    run = run_index_job(IndexInputs.load(spark, sf001), tmp_out + "/dist", tmp_out + "/cmp")
    folders = sorted(os.listdir(tmp_out + "/dist"))
    assert [f for f in folders if f.startswith("method=")] == ["method=allocated", "method=count", "method=dominant"]
    assert len([d for d in os.listdir(tmp_out + "/dist/method=count") if d.startswith("dimension=")]) == 4
    comparison = spark.read.option("header", True).option("inferSchema", True).csv(tmp_out + "/cmp")
    assert comparison.count() == _comparison_rows(spark, sf001)
    assert set(run.reports) == {
        "input_profiles", "join_coverage", "population_check", "count_check",
        "percentage_check", "allocation_check", "run_summary",
    }
    assert len(run.reports["join_coverage"]) == 2


def _comparison_rows(spark, sf001):
    from smallarea.plans.index import index_method_comparison

    return index_method_comparison(spark, sf001).count()


def test_projection_job(spark, sf001, tmp_out):
    args = [read_table(spark, sf001, n) for n in ("pop_projection", "base_population", "control_totals", "health_regions")]
    run = projection_plans.run_projection_job(*args, tmp_out + "/projected")
    expected = projection_plans.projection_disaggregation(spark, sf001)
    written = spark.read.option("header", True).schema(expected.schema).csv(tmp_out + "/projected")
    assert written.count() == expected.count()
    assert len(run.rollup) == projection_plans.projection_rollup(spark, sf001).count()
    with pytest.raises(ValueError, match="age_label"):
        projection_plans.run_projection_job(args[0].drop("age_label"), *args[1:], tmp_out + "/p2")
    with pytest.raises(ValueError, match="sex"):
        projection_plans.run_projection_job(args[0], args[1].drop("sex"), *args[2:], tmp_out + "/p3")


def test_area_projections_take_little_room(spark, tmp_out):
    # Made-up figures: 200 areas of one region over 30 years.
    regions = spark.createDataFrame([("5901", "A", "Region A", True)], "region_code string, region string, region_name string, in_scope boolean")
    control = spark.createDataFrame([("A", "0-17", "F", 9973)], "region string, age_band string, sex string, control_pop bigint")
    base = spark.createDataFrame([(f"5901{i:04d}", "0-17", "F", 31 + i % 50) for i in range(200)], "area_id string, age_band string, sex string, pop bigint")
    years = [(2021 + y, "Region A", "0-17", "F", 10_007 + 13 * y) for y in range(30)]
    projection = spark.createDataFrame(years, "year int, region_name string, age_label string, sex string, pop bigint")
    run = projection_plans.run_projection_job(projection, base, control, regions, tmp_out + "/projected")
    shares = proj.area_shares(proj.prepare_base(base, regions), control)
    expected = proj.disaggregate(proj.normalize_projection(projection), shares, regions)
    written = read_csv(spark, run.output_path, expected.schema)
    assert written.count() == 6000 and written.exceptAll(expected).isEmpty()
    files = spark.read.format("binaryFile").load(run.output_path).agg(F.sum("length")).first()[0]
    assert files < 6000 * 40


def test_census_pull_job_rejects_unknown_variable(spark, sf001, tmp_out):
    census = read_table(spark, sf001, "census_profile")
    areas = read_table(spark, sf001, "requested_areas")
    catalog = read_table(spark, sf001, "census_variables")
    out = census_plans.run_census_pull_job(census, areas, catalog, tmp_out + "/pull")
    assert spark.read.option("header", True).csv(out).count() == census_plans.census_pull(spark, sf001).count()
    extra = spark.createDataFrame([("v_999", "made up", None, None, None, "count", True)], catalog.schema)
    with pytest.raises(ValueError, match="v_999"):
        census_plans.run_census_pull_job(census, areas, catalog.unionByName(extra), tmp_out + "/pull2")


def test_census_extract_repeats_and_unknown_areas(spark):
    census = spark.createDataFrame([("a", 1, 2), ("b", 3, None)], "area_id string, v_1 bigint, v_2 bigint")
    areas = spark.createDataFrame([("a",), ("a",), ("b",), ("zz",)], "area_id string")
    got = sorted(tuple(r) for r in cen.census_extract(census, areas, ["v_1", "v_2"]).collect())
    assert got == [("a", 1, 2), ("b", 3, None)]


def test_census_to_base_bands_and_rejects_crossing_range(spark, tmp_out):
    census = spark.createDataFrame([("a", 10, 3, 5, 700)], "area_id string, m1 bigint, m2 bigint, f1 bigint, tot bigint")
    catalog = spark.createDataFrame(
        [("m1", "M", 0, 14), ("m2", "M", 15, 17), ("f1", "F", 18, 44), ("tot", None, None, None)],
        "variable string, sex string, age_lo int, age_hi int",
    )
    got = sorted(tuple(r) for r in cen.census_to_base(census, catalog).collect())
    assert got == [("a", "0-17", "M", 13), ("a", "18-44", "F", 5)]
    out = census_plans.run_census_to_base_job(census, catalog, tmp_out + "/base", tmp_out + "/pop")
    assert spark.read.parquet(out.population_path).first().pop == 18
    bad = catalog.unionByName(spark.createDataFrame([("m3", "M", 15, 19)], catalog.schema))
    with pytest.raises(ValueError, match="15 to 19"):
        cen.census_to_base(census.withColumn("m3", F.lit(1)), bad)
