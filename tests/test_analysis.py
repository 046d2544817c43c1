import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from smallarea.operators import ranking
from smallarea.plans import analysis
from tests.oracle import check_query, duckdb_frame


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (analysis.integer_projection, ranking.INTEGER_PROJECTION_SQL),
        (analysis.senior_share_quintiles, ranking.SENIOR_SHARE_QUINTILES_SQL),
        (analysis.zone_integer_projection, ranking.ZONE_INTEGER_PROJECTION_SQL),
    ],
    ids=["integer_projection", "senior_share_quintiles", "zone_integer_projection"],
)
def test_ranking_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))


def test_integer_projection_keeps_rounded_totals(spark, sf001):
    out = analysis.integer_projection(spark, sf001).toPandas()
    assert (abs(out["persons"] - out["projected_pop"]) < 1).all()
    groups = out.groupby(["year", "region_name", "age_band", "sex"])
    totals = groups["persons"].sum()
    exact = out.assign(d=out["projected_pop"].map(lambda v: Decimal(v).quantize(Decimal("1e-18"))))
    targets = exact.groupby(["year", "region_name", "age_band", "sex"])["d"].sum().apply(
        lambda s: math.floor(s + Decimal("0.5"))
    )
    assert (totals == targets).all()


def test_positions_do_not_depend_on_partitioning(spark):
    # Made-up groups and values.
    rows = [(g, f"a{i:03d}", (i * 37 % 11) / 11.0) for g in ("x", "y") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, area_id string, v double")
    one = ranking.ordered_positions(df.repartition(1), ["g"], [df["v"].desc(), df["area_id"].asc()]).toPandas()
    many = ranking.ordered_positions(df.repartition(7), ["g"], [df["v"].desc(), df["area_id"].asc()]).toPandas()
    key = ["g", "area_id"]
    merged = one.merge(many, on=key, suffixes=("_1", "_7"))
    assert len(merged) == 120
    assert (merged["position_1"] == merged["position_7"]).all()
    expected = df.toPandas().sort_values(["g", "v", "area_id"], ascending=[True, False, True])
    expected["position"] = expected.groupby("g").cumcount() + 1
    check = expected.merge(one, on=key)
    assert (check["position_x"] == check["position_y"]).all()


def test_positions_in_a_hot_group_spread_over_partitions(spark):
    # One group holds almost every row, as a hot region would; values are made up.
    rows = [("hot", f"h{i:05d}", (i * 7919 % 1000) / 1000.0) for i in range(3000)] + [
        ("cold", f"c{i}", i / 10.0) for i in range(5)
    ]
    df = spark.createDataFrame(rows, "g string, area_id string, v double").repartition(9)
    got = ranking.ordered_positions(df, ["g"], [df["v"].desc(), df["area_id"].asc()]).toPandas()
    expected = df.toPandas().sort_values(["g", "v", "area_id"], ascending=[True, False, True])
    expected["position"] = expected.groupby("g").cumcount() + 1
    merged = expected.merge(got, on=["g", "area_id"])
    assert len(merged) == len(rows)
    assert (merged["position_x"] == merged["position_y"]).all()
    assert set(got.loc[got["g"] == "hot", "group_size"]) == {3000}


def _exact_distinct_codes(tables_dir):
    return duckdb_frame(
        tables_dir,
        "SELECT zone_id, count(*) AS n_rows, count(DISTINCT postal_code) AS exact FROM postal_codes "
        "WHERE zone_id IS NOT NULL GROUP BY 1",
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_zone_postal_codes_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    approx = analysis.approx_zone_postal_codes(spark, tables).toPandas()
    exact = _exact_distinct_codes(tables)
    merged = approx.merge(exact, on="zone_id")
    assert len(merged) == len(exact) == len(approx)
    assert (merged["n_rows_x"] == merged["n_rows_y"]).all()
    assert (abs(merged["approx_codes"] - merged["exact"]) <= 0.05 * merged["exact"]).all()


def _rank_ok(values, candidate, target_rank, slack):
    ordered = np.sort(np.asarray(values))
    lo = np.searchsorted(ordered, candidate, side="left") + 1
    hi = np.searchsorted(ordered, candidate, side="right")
    return lo <= hi and lo - slack <= target_rank + 0 and hi + slack >= target_rank


def test_approx_quantiles_within_rank_bound(spark, sf001):
    out = analysis.approx_area_pop_quantiles(spark, sf001).toPandas()
    values = duckdb_frame(sf001, "SELECT pop FROM area_population WHERE pop IS NOT NULL")["pop"].to_numpy()
    n = len(values)
    assert sorted(out["p"].tolist()) == [0.2, 0.4, 0.6, 0.8]
    for row in out.itertuples():
        assert row.n_values == n
        assert _rank_ok(values, row.cut, math.ceil(row.p * n), math.ceil(0.01 * n))


def test_approx_zone_median_within_rank_bound(spark, sf001):
    from smallarea.operators.distribution import ASSIGN_AREAS_SQL

    out = analysis.approx_zone_pop_median(spark, sf001).toPandas()
    assigned = duckdb_frame(sf001, ASSIGN_AREAS_SQL)
    assert len(out) == assigned["zone_id"].nunique()
    for row in out.itertuples():
        values = assigned.loc[assigned["zone_id"] == row.zone_id, "pop"].to_numpy()
        assert row.n_areas == len(values)
        assert _rank_ok(values, row.approx_median, math.ceil(len(values) / 2), math.ceil(0.01 * len(values)))


def _brute_force_rake(cells: pd.DataFrame, rounds: int = 2000) -> pd.Series:
    raked = cells["pop"].astype(float).to_numpy().copy()
    area = cells["area_id"].to_numpy()
    group = (cells["region"] + "|" + cells["age_band"] + "|" + cells["sex"]).to_numpy()
    area_target = cells["area_target"].to_numpy()
    control = cells["control_pop"].astype(float).to_numpy()
    for _ in range(rounds):
        s = pd.Series(raked).groupby(area).transform("sum").to_numpy()
        raked *= area_target / s
        s = pd.Series(raked).groupby(group).transform("sum").to_numpy()
        raked *= control / s
    return pd.Series(raked, index=cells.index)


def test_raking_meets_margins_and_matches_brute_force(spark, sf0001):
    from smallarea.operators import projection as proj
    from smallarea.operators import raking
    from smallarea.sources.tables import read_table

    regions = read_table(spark, sf0001, "health_regions")
    prepared = proj.prepare_base(read_table(spark, sf0001, "base_population"), regions)
    cells = raking.raking_cells(
        prepared, read_table(spark, sf0001, "control_totals"), read_table(spark, sf0001, "area_population")
    )
    result = raking.rake(cells)
    margins = raking.margin_errors(result.fitted).first()
    assert margins.max_area_error < 1e-6 and margins.max_group_error < 1e-6
    local = cells.toPandas().sort_values(["area_id", "age_band", "sex"]).reset_index(drop=True)
    expected = _brute_force_rake(local)
    got = result.raked.toPandas().sort_values(["area_id", "age_band", "sex"]).reset_index(drop=True)
    assert len(got) == len(local)
    assert np.allclose(got["raked_pop"].to_numpy(), expected.to_numpy(), rtol=1e-6)


def test_imputation_beats_most_frequent_quintile(spark, sf001):
    result = analysis.run_imputation(spark, sf001)
    assert result.accuracy > result.baseline
    predictions = result.predictions.toPandas()
    assert predictions["predicted_q"].between(1, 5).all()
    missing = duckdb_frame(
        sf001,
        "SELECT count(*) AS n FROM area_index i JOIN census_profile c ON c.area_id = CAST(i.area_id AS VARCHAR) "
        "WHERE i.dependency_q IS NULL",
    )["n"][0]
    assert len(predictions) == missing
