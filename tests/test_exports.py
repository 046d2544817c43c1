import pytest

from smallarea.plans import exports
from tests.oracle import check_query


@pytest.mark.parametrize(
    "query,sql",
    [
        (exports.crosswalk_csv_round_trip, exports.CROSSWALK_CSV_ROUND_TRIP_SQL),
        (exports.distributions_round_trip, exports.DISTRIBUTIONS_ROUND_TRIP_SQL),
    ],
    ids=["crosswalk_csv_round_trip", "distributions_round_trip"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_round_trip_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))
