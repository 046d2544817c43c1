"""Hand-computed cases on small tables built here; every id and number is made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from smallarea.functions.ages import age_band, age_label_band, parse_age
from smallarea.functions.ids import normalize_id
from smallarea.functions.values import map_values, percent, ratio, recode, region_from_prefix
from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import projection as proj
from smallarea.operators import quality
from smallarea.operators.relational import clean_headers, require_columns

POSTAL = "postal_code string, area_id string, zone_id string"
ONE_DIM = (("instability", "instability_q"),)


@pytest.fixture
def seven_areas(spark):
    rows = (
        [("c", "a1", "X")] * 3 + [("c", "a1", "Y")]
        + [("c", "a2", "X")] * 2
        + [("c", "a3", "X"), ("c", "a3", "Y")]
        + [("c", "a4", "Y")] * 3 + [("c", "a4", "W")]
        + [("c", "a5", "Y"), ("c", "a5", None)]
        + [("c", "a6", "Y")]
    )
    postal = spark.createDataFrame(rows, POSTAL)
    index = spark.createDataFrame(
        [("a1", 1), ("a2", 2), ("a3", 1), ("a4", 5), ("a5", None), ("a6", 3), ("a7", 4)],
        "area_id string, instability_q int",
    )
    population = spark.createDataFrame(
        [("a1", 400), ("a2", 200), ("a3", 100), ("a4", 800), ("a5", 200), ("a6", None), ("a7", 50)],
        "area_id string, pop bigint",
    )
    return postal, index, population


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_weights_and_dominant_zone(seven_areas):
    postal, _, _ = seven_areas
    weights = _rows(cw.build_crosswalk(postal), "area_id", "zone_id", "weight")
    assert weights == {
        ("a1", "X"): 0.75, ("a1", "Y"): 0.25, ("a2", "X"): 1.0, ("a3", "X"): 0.5, ("a3", "Y"): 0.5,
        ("a4", "Y"): 0.75, ("a4", "W"): 0.25, ("a5", "Y"): 0.5, ("a6", "Y"): 1.0,
    }
    dominant = _rows(cw.dominant_zone(postal), "area_id", "zone_id")
    assert dominant == {("a1",): "X", ("a2",): "X", ("a3",): "X", ("a4",): "Y", ("a5",): "Y", ("a6",): "Y"}


def test_three_methods(seven_areas):
    postal, index, population = seven_areas
    assigned = dist.assign_areas(index, population, cw.dominant_zone(postal), ONE_DIM)
    allocated = dist.allocate_population(index, population, cw.build_crosswalk(postal), ONE_DIM)
    m1 = _rows(dist.count_distribution(assigned, ONE_DIM), "zone_id", "quintile", "pct")
    m2 = _rows(dist.dominant_distribution(assigned, ONE_DIM), "zone_id", "quintile", "pct")
    m3 = _rows(dist.allocated_distribution(allocated, ONE_DIM), "zone_id", "quintile", "pct")
    expect1 = {("X", 1): 200 / 3, ("X", 2): 100 / 3, ("Y", 5): 50.0}
    expect2 = {("X", 1): 500 / 7, ("X", 2): 200 / 7, ("Y", 5): 80.0}
    expect3 = {("W", 5): 100.0, ("X", 1): 350 / 5.5, ("X", 2): 200 / 5.5, ("Y", 1): 150 / 8.5, ("Y", 3): 0.0, ("Y", 5): 600 / 8.5}
    for got, want in ((m1, expect1), (m2, expect2), (m3, expect3)):
        assert got.keys() == want.keys()
        for k in want:
            assert math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-12), (k, got[k], want[k])


def test_summary_and_checks(spark, seven_areas):
    postal, index, population = seven_areas
    catchment = spark.createDataFrame([("X",), ("Q",)], "zone_id string")
    summary = cw.crosswalk_summary(postal, catchment).first().asDict()
    assert summary == {"n_zones": 3, "n_catchment_zones": 1, "n_areas": 6, "n_catchment_areas": 3, "n_straddling": 3}
    assigned = dist.assign_areas(index, population, cw.dominant_zone(postal), ONE_DIM)
    counts = quality.count_check(dist.count_distribution(assigned, ONE_DIM)).first()
    assert counts.passed is False and counts.n_failing == 1
    allocated = dist.allocate_population(index, population, cw.build_crosswalk(postal), ONE_DIM)
    check = quality.allocation_check(dist.index_population(index, population, ONE_DIM), allocated).first()
    assert check.source_pop == 1750 and math.isclose(check.allocated_pop, 1600.0)


def test_percentages_as_published(spark):
    # Populations chosen to give ratios that appear in a published comparison table.
    df = spark.createDataFrame([(127, 350), (119, 350), (104, 350), (403, 484), (81, 484), (7, 25)], "a bigint, t bigint")
    got = [r.p for r in df.select(percent("a", "t").alias("p")).collect()]
    assert got == [36.285714285714285, 34.0, 29.714285714285715, 83.26446280991735, 16.735537190082646, 28.000000000000004]


def test_projection_case(spark):
    regions = spark.createDataFrame(
        [("3518", "East", "East Health Unit", True), ("3519", "West", "West Health Unit", True), ("3520", "Out", None, False)],
        "region_code string, region string, region_name string, in_scope boolean",
    )
    base = spark.createDataFrame(
        [("35180001", "0-17", "F", 30), ("35180002", "0-17", "F", 10), ("35190001", "85+", "M", 8),
         ("35180002", "0-17", "W", 5), ("35200001", "0-17", "F", 99)],
        "area_id string, age_band string, sex string, pop bigint",
    )
    control = spark.createDataFrame([("East", "0-17", "F", 200), ("West", "85+", "M", 16)],
                                    "region string, age_band string, sex string, control_pop bigint")
    projection = spark.createDataFrame(
        [(2030, "East Health Unit", "5", "W", 100), (2030, "East Health Unit", "17", "F", 150),
         (2030, "East Health Unit", "5", "T", 999), (2030, "West Health Unit", "85", "M", 20),
         (2030, "West Health Unit", "90+", "M", 7), (2030, "Elsewhere", "18-44", "F", 60)],
        "year int, region_name string, age_label string, sex string, pop bigint",
    )
    prepared = proj.prepare_base(base, regions)
    assert sorted(r.area_id for r in prepared.collect()) == ["35180001", "35180002", "35190001"]
    normalized = proj.normalize_projection(projection)
    assert _rows(normalized, "region_name", "age_band", "sex", "pop") == {
        ("East Health Unit", "0-17", "F"): 250, ("West Health Unit", "85+", "M"): 20, ("Elsewhere", "18-44", "F"): 60,
    }
    projected = proj.disaggregate(normalized, proj.area_shares(prepared, control), regions)
    got = {r.area_id: (r.share, r.projected_pop) for r in projected.collect()}
    assert got == {"35180001": (0.15, 37.5), "35180002": (0.05, 12.5), "35190001": (0.5, 10.0), None: (None, None)}
    baseline = proj.disaggregate(normalized, proj.baseline_shares(prepared), regions)
    assert {r.area_id: r.projected_pop for r in baseline.collect()} == {
        "35180001": 187.5, "35180002": 62.5, "35190001": 20.0, None: None,
    }
    rollup = _rows(quality.projection_rollup(projected), "region_name", "projected_total")
    assert rollup == {("East Health Unit",): 50.0, ("West Health Unit",): 10.0, ("Elsewhere",): 0.0}


def test_scalar_edges(spark):
    ages = spark.createDataFrame([(None if a is None else float(a),) for a in [0, 17, 18, 44, 45, 64, 65, 84, 85, 120, -1, 17.5, None]], "a double")
    assert [r.b for r in ages.select(age_band("a").alias("b")).collect()] == [
        "0-17", "0-17", "18-44", "18-44", "45-64", "45-64", "65-84", "65-84", "85+", "85+", "Unknown", "Unknown", None,
    ]
    labels = spark.createDataFrame([(s,) for s in ["90+", "NaN", "17d", None, "17.5", "42", "18-44"]], "s string")
    out = labels.select(parse_age("s").alias("n"), age_label_band("s").alias("b")).collect()
    assert [r.n for r in out] == [None, None, None, None, 17.5, 42.0, None]
    assert [r.b for r in out] == ["90+", "NaN", "17d", None, "Unknown", "18-44", "18-44"]
    ids = spark.createDataFrame([(35180001, 35180001.0, "35180001"), (None, None, None)], "i bigint, d double, s string")
    for c in ("i", "d", "s"):
        assert [r[c] for r in normalize_id(ids, c).collect()] == ["35180001", None]
    vals = spark.createDataFrame([("W",), ("Q",), (None,)], "v string")
    assert [r.x for r in vals.select(recode("v", {"W": "F"}).alias("x")).collect()] == ["F", "Q", None]
    assert [r.x for r in vals.select(map_values("v", {"W": "F"}).alias("x")).collect()] == ["F", None, None]
    div = spark.createDataFrame([(0, 0), (5, 0), (1, 4)], "a bigint, b bigint")
    assert [r.x for r in div.select(ratio("a", "b").alias("x")).collect()] == [None, None, 0.25]
    regions = spark.createDataFrame([("35180001",), ("35190002",), ("35200003",)], "a string")
    got = [r.x for r in regions.select(region_from_prefix("a", {"3518": "East", "3519": "West"}).alias("x")).collect()]
    assert got == ["East", "West", None]


def test_headers_and_required_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Postal Code ` int, `zone id` int")
    assert clean_headers(df).columns == ["Postal_Code", "zone_id"]
    with pytest.raises(ValueError, match="area_id"):
        require_columns(df, ["area_id", "zone id"], "postal table")


def test_population_check_tolerance(spark):
    index = spark.createDataFrame([(1,), (2,)], "area_id bigint")
    for missing, passed in ((999, True), (1000, False)):
        population = spark.createDataFrame([("1", 10), ("2", 5), ("3", missing)], "area_id string, pop bigint")
        row = quality.population_check(index, population).first()
        assert row.gap == missing and row.passed is passed
