import pytest

from smallarea.operators import distribution as dist
from smallarea.operators import quality
from smallarea.plans import index as plans
from tests.oracle import check_query

CASES = [
    (plans.zone_index_bivariate, dist.ZONE_INDEX_BIVARIATE_SQL),
    (plans.catchment_method_comparison, dist.CATCHMENT_METHOD_COMPARISON_SQL),
    (plans.zone_index_profile, dist.ZONE_INDEX_PROFILE_SQL),
    (plans.assign_areas, dist.ASSIGN_AREAS_SQL),
    (plans.allocate_population, dist.ALLOCATE_POPULATION_SQL),
    (plans.count_distribution, dist.COUNT_DISTRIBUTION_SQL),
    (plans.dominant_distribution, dist.DOMINANT_DISTRIBUTION_SQL),
    (plans.allocated_distribution, dist.ALLOCATED_DISTRIBUTION_SQL),
    (plans.quintile_frequencies, dist.QUINTILE_FREQUENCIES_SQL),
    (plans.index_method_comparison, dist.INDEX_METHOD_COMPARISON_SQL),
    (plans.method_disagreement, dist.METHOD_DISAGREEMENT_SQL),
    (plans.catchment_index_profile, dist.CATCHMENT_INDEX_PROFILE_SQL),
    (plans.index_coverage_by_zone, dist.INDEX_COVERAGE_BY_ZONE_SQL),
    (plans.straddler_impact, dist.STRADDLER_IMPACT_SQL),
    (plans.input_profiles, quality.INPUT_PROFILES_SQL),
    (plans.join_coverage, quality.JOIN_COVERAGE_SQL),
    (plans.population_check, quality.POPULATION_CHECK_SQL),
    (plans.count_check, quality.COUNT_CHECK_SQL),
    (plans.percentage_check, quality.PERCENTAGE_CHECK_SQL),
    (plans.allocation_check, quality.ALLOCATION_CHECK_SQL),
    (plans.run_summary, quality.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))
