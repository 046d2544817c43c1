import pytest

from smallarea.operators import census as cen
from smallarea.operators import projection as proj
from smallarea.operators import quality
from smallarea.operators import zones
from smallarea.plans import census as census_plans
from smallarea.plans import projection as plans
from smallarea.plans import zones as zone_plans
from tests.oracle import check_query

CASES = [
    (plans.area_projection_growth, proj.AREA_PROJECTION_GROWTH_SQL),
    (zone_plans.catchment_dependency_ratio, zones.CATCHMENT_DEPENDENCY_RATIO_SQL),
    (plans.normalize_projection, proj.NORMALIZE_PROJECTION_SQL),
    (plans.prepare_base, proj.PREPARE_BASE_SQL),
    (plans.baseline_totals, proj.BASELINE_TOTALS_SQL),
    (plans.area_shares, proj.AREA_SHARES_SQL),
    (plans.projection_disaggregation, proj.PROJECTION_DISAGGREGATION_SQL),
    (plans.baseline_share_projection, proj.BASELINE_SHARE_PROJECTION_SQL),
    (plans.age_label_bands, proj.AGE_LABEL_BANDS_SQL),
    (plans.projection_region_map, proj.PROJECTION_REGION_MAP_SQL),
    (plans.area_regions, proj.AREA_REGIONS_SQL),
    (plans.region_area_counts, proj.REGION_AREA_COUNTS_SQL),
    (plans.region_projection_growth, proj.REGION_PROJECTION_GROWTH_SQL),
    (plans.area_projection_totals, proj.AREA_PROJECTION_TOTALS_SQL),
    (plans.share_coverage, proj.SHARE_COVERAGE_SQL),
    (plans.projection_rollup, proj.PROJECTION_ROLLUP_SQL),
    (plans.population_consistency, quality.POPULATION_CONSISTENCY_SQL),
    (plans.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (zone_plans.zone_population, zones.ZONE_POPULATION_SQL),
    (zone_plans.zone_age_sex_profile, zones.ZONE_AGE_SEX_PROFILE_SQL),
    (zone_plans.zone_projection, zones.ZONE_PROJECTION_SQL),
    (zone_plans.catchment_projection, zones.CATCHMENT_PROJECTION_SQL),
    (zone_plans.zone_dependency_ratio, zones.ZONE_DEPENDENCY_RATIO_SQL),
    (zone_plans.census_zone_allocation, zones.CENSUS_ZONE_ALLOCATION_SQL),
    (zone_plans.catchment_census_totals, zones.CATCHMENT_CENSUS_TOTALS_SQL),
    (census_plans.census_pull, cen.CENSUS_PULL_SQL),
    (census_plans.census_to_base, cen.CENSUS_TO_BASE_SQL),
    (census_plans.census_population, cen.CENSUS_POPULATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))
