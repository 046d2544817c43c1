"""Properties that hold for any input, checked on small generated tables (all values made up)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import projection as proj

ONE_DIM = (("instability", "instability_q"),)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

areas = st.sampled_from([f"a{i}" for i in range(6)])
zones = st.sampled_from(["X", "Y", "Z", "W"])
links = st.lists(st.tuples(areas, zones), min_size=1, max_size=40)


def _postal(spark, rows):
    return spark.createDataFrame([("p", a, z) for a, z in rows], "postal_code string, area_id string, zone_id string")


@SETTINGS
@given(rows=links, parts=st.integers(1, 5))
def test_weights_sum_to_one_and_ignore_partitioning(spark, rows, parts):
    postal = _postal(spark, rows)
    one = cw.build_crosswalk(postal)
    many = cw.build_crosswalk(postal.repartition(parts))
    sums = one.groupBy("area_id").agg(F.sum("weight").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in sums)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


@SETTINGS
@given(rows=links, pops=st.lists(st.integers(0, 500), min_size=6, max_size=6), qs=st.lists(st.integers(1, 5), min_size=6, max_size=6))
def test_allocation_conserves_population_and_percentages_add_up(spark, rows, pops, qs):
    postal = _postal(spark, rows)
    ids = [f"a{i}" for i in range(6)]
    index = spark.createDataFrame(list(zip(ids, qs)), "area_id string, instability_q int")
    population = spark.createDataFrame(list(zip(ids, pops)), "area_id string, pop bigint")
    crosswalk = cw.build_crosswalk(postal)
    allocated = dist.allocate_population(index, population, crosswalk, ONE_DIM)
    linked = {a for a, _ in rows}
    expected = sum(p for a, p in zip(ids, pops) if a in linked)
    got = allocated.agg(F.sum("allocated_pop")).first()[0] or 0.0
    assert math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    shares = dist.allocated_distribution(allocated, ONE_DIM).groupBy("zone_id").agg(
        F.sum("pct").alias("s"), F.max("total").alias("t")
    )
    for r in shares.collect():
        if r.t > 0:
            assert math.isclose(r.s, 100.0, rel_tol=1e-9)


@SETTINGS
@given(assign=st.lists(zones, min_size=6, max_size=6), pops=st.lists(st.integers(1, 500), min_size=6, max_size=6),
       qs=st.lists(st.integers(1, 5), min_size=6, max_size=6), reps=st.lists(st.integers(1, 4), min_size=6, max_size=6))
def test_without_straddlers_methods_two_and_three_agree(spark, assign, pops, qs, reps):
    ids = [f"a{i}" for i in range(6)]
    postal = _postal(spark, [(a, z) for a, z, k in zip(ids, assign, reps) for _ in range(k)])
    index = spark.createDataFrame(list(zip(ids, qs)), "area_id string, instability_q int")
    population = spark.createDataFrame(list(zip(ids, pops)), "area_id string, pop bigint")
    assigned = dist.assign_areas(index, population, cw.dominant_zone(postal), ONE_DIM)
    m2 = {(r.zone_id, r.quintile): r.pct for r in dist.dominant_distribution(assigned, ONE_DIM).collect()}
    allocated = dist.allocate_population(index, population, cw.build_crosswalk(postal), ONE_DIM)
    m3 = {(r.zone_id, r.quintile): r.pct for r in dist.allocated_distribution(allocated, ONE_DIM).collect()}
    assert m2.keys() == m3.keys()
    assert all(math.isclose(m2[k], m3[k], rel_tol=1e-9) for k in m2)


@SETTINGS
@given(pops=st.lists(st.integers(0, 300), min_size=4, max_size=4), regional=st.integers(1, 10_000))
def test_baseline_shares_add_back_to_the_region(spark, pops, regional):
    regions = spark.createDataFrame([("1111", "R", "Region One", True)], "region_code string, region string, region_name string, in_scope boolean")
    base = spark.createDataFrame([(f"1111{i:06d}", "0-17", "M", p) for i, p in enumerate(pops)], "area_id string, age_band string, sex string, pop bigint")
    projection = spark.createDataFrame([(2030, "Region One", "5", "M", regional)], "year int, region_name string, age_label string, sex string, pop bigint")
    projected = proj.disaggregate(proj.normalize_projection(projection), proj.baseline_shares(proj.prepare_base(base, regions)), regions)
    total = projected.agg(F.sum("projected_pop")).first()[0]
    if sum(pops) > 0:
        assert math.isclose(total, regional, rel_tol=1e-9)
    else:
        assert total is None
