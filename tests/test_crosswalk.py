import pytest

from smallarea.operators import crosswalk as cw
from smallarea.operators import graph
from smallarea.plans import crosswalk as plans
from tests.oracle import check_query

CASES = [
    (plans.crosswalk_build, cw.CROSSWALK_BUILD_SQL),
    (plans.crosswalk_distinct_codes, cw.CROSSWALK_DISTINCT_CODES_SQL),
    (plans.straddling_areas, cw.STRADDLING_AREAS_SQL),
    (plans.dominant_zone, cw.DOMINANT_ZONE_SQL),
    (plans.weight_shortfall_areas, cw.WEIGHT_SHORTFALL_AREAS_SQL),
    (plans.unlinked_postal_rows, cw.UNLINKED_POSTAL_ROWS_SQL),
    (plans.crosswalk_summary, cw.CROSSWALK_SUMMARY_SQL),
    (plans.catchment_areas, cw.CATCHMENT_AREAS_SQL),
    (plans.zone_links, cw.ZONE_LINKS_SQL),
    (plans.zone_area_counts, cw.ZONE_AREA_COUNTS_SQL),
    (plans.crosswalk_preview, cw.CROSSWALK_PREVIEW_SQL),
    (plans.zone_clusters, graph.ZONE_CLUSTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))
