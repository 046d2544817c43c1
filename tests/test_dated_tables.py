"""Queries on dated postal files and on two censuses. All rows built here are made up."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smallarea.operators import census as cen
from smallarea.operators import census_years, dated_links, planning
from smallarea.plans import census, crosswalk, streaming, zones
from smallarea.sources.files import read_csv
from smallarea.sources.tables import POSTAL_UPDATES
from smallarea.streaming import postal
from tests.oracle import assert_same_rows, check_query, duckdb_frame

CASES = [
    (crosswalk.postal_file_report, dated_links.POSTAL_FILE_REPORT_SQL),
    (crosswalk.crosswalk_history, dated_links.CROSSWALK_HISTORY_SQL),
    (streaming.corrected_crosswalk, dated_links.CORRECTED_CROSSWALK_SQL),
    (census.labelled_census_extract, cen.LABELLED_EXTRACT_SQL),
    (census.fixed_share_backtest, census_years.FIXED_SHARE_BACKTEST_SQL),
    (zones.zone_census_change, census_years.ZONE_CENSUS_CHANGE_SQL),
    (zones.zone_planning_profile, planning.ZONE_PLANNING_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(which))


def _day(n: int) -> datetime.date:
    return datetime.date(2021, n, 1)


@pytest.fixture
def updates(spark):
    rows = [
        (2, _day(3), "c", "a", "Y", False),  # moves from X to Y
        (1, _day(1), "c", "a", "X", False),
        (1, _day(1), "c", "a", "X", False),
        (2, _day(1), "c", "a", "X", False),
        (1, _day(2), "c", "a", "X", False),
        (2, _day(2), "c", "a", "X", True),
        (3, _day(3), "c", None, "X", False),
    ]
    return spark.createDataFrame(rows, POSTAL_UPDATES)


def test_file_report_by_hand(updates):
    found = sorted(tuple(r) for r in dated_links.postal_file_report(updates).collect())
    # Links, then new, corrected, withdrawn and restated ones.
    assert found == [(_day(1), 2, 2, 0, 0, 0), (_day(2), 2, 0, 0, 1, 1), (_day(3), 2, 1, 1, 0, 0)]


def test_history_by_hand(updates):
    found = sorted(tuple(r) for r in dated_links.crosswalk_history(updates).select("zone_id", "valid_from", "valid_to", "n_links", "weight").collect())
    assert found == [("X", _day(1), _day(2), 2, 1.0), ("X", _day(2), _day(3), 1, 1.0), ("X", _day(3), None, 1, 0.5), ("Y", _day(3), None, 1, 0.5)]


def test_corrections_in_any_order_and_after_a_restart(spark, odd):
    table = pq.read_table(os.path.join(odd, "postal_updates.parquet"))
    folder, root = tempfile.mkdtemp(prefix="run-updates-", dir="/tmp"), tempfile.mkdtemp(prefix="run-state-", dir="/tmp")
    size = -(-table.num_rows // 4)
    for part in (3, 1, 0, 2):
        pq.write_table(table.slice(part * size, size), f"{folder}/{part}.parquet")
        stream = postal.postal_stream(spark, folder, schema=POSTAL_UPDATES)
        postal.run_corrected_crosswalk_stream(stream, root).awaitTermination()
    assert_same_rows(postal.corrected_crosswalk(spark, root).toPandas(), duckdb_frame(odd, dated_links.CORRECTED_CROSSWALK_SQL))


@pytest.mark.parametrize("written", [False, True], ids=["before the table", "after the table"])
def test_a_stop_in_any_batch_leaves_the_right_table(spark, tmp_out, monkeypatch, written):
    # Made-up links: one moves from area a1 to a3, one is withdrawn and comes back, one stays.
    batches = [
        [(1, _day(1), "c", "a1", "X", False), (2, _day(1), "c", "a2", "X", False), (3, _day(1), "c", "a2", "Y", False)],
        [(1, _day(2), "c", "a3", "X", False), (2, _day(3), "c", "a2", "X", True)],
        [(2, _day(4), "c", "a2", "Z", False), (3, _day(1), "c", "a2", "Y", False)],
    ]
    expected = [{("a1", "X", 1.0), ("a2", "X", 0.5), ("a2", "Y", 0.5)}, {("a3", "X", 1.0), ("a2", "Y", 1.0)}, {("a3", "X", 1.0), ("a2", "Y", 0.5), ("a2", "Z", 0.5)}]
    write = postal.write_parquet

    def stopped(table, path):
        if written:
            write(table, path)
        raise RuntimeError("stopped")

    folder, root = f"{tmp_out}/files", f"{tmp_out}/state"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POSTAL_UPDATES).coalesce(1).write.mode("append").parquet(folder)
        stream = postal.postal_stream(spark, folder, schema=POSTAL_UPDATES)
        monkeypatch.setattr(postal, "write_parquet", stopped)
        with pytest.raises(StreamingQueryException):
            postal.run_corrected_crosswalk_stream(stream, root).awaitTermination()
        monkeypatch.setattr(postal, "write_parquet", write)
        postal.run_corrected_crosswalk_stream(stream, root).awaitTermination()
        assert {(r.area_id, r.zone_id, r.weight) for r in postal.corrected_crosswalk(spark, root).collect()} == expected[i]


def test_extract_headed_by_labels(spark, tmp_out):
    profile = spark.createDataFrame([("1", 5, 2), ("2", None, 3)], "area_id string, v_1 long, v_2 long")
    catalog = spark.createDataFrame([("v_1", "Women, all", "count", True), ("v_2", "Women, all", "count", True)], "variable string, label string, unit string, requested boolean")
    areas = spark.createDataFrame([("2",), ("2",), ("9",)], "area_id string")
    written = read_csv(spark, census.run_labelled_extract_job(profile, areas, catalog, f"{tmp_out}/extract"))
    assert written.columns == ["area_id", "v_1: Women, all", "v_2: Women, all"]
    assert [tuple(r) for r in written.collect()] == [(2, None, 3)]
    long = cen.labelled_extract(profile, areas, catalog)
    assert sorted(tuple(r) for r in long.collect()) == [("2", "v_1", "Women, all", "count", None), ("2", "v_2", "Women, all", "count", 3.0)]


def test_fixed_shares_by_hand(spark):
    counts = spark.createDataFrame(
        [("a", "r", "0-17", "F", 50, 80), ("b", "r", "0-17", "F", 50, 20), ("a", "r", "0-17", "M", 0, 5)],
        "area_id string, region string, age_band string, sex string, first_pop long, last_pop long",
    )
    found = census_years.fixed_share_backtest(census_years.expected_by_fixed_shares(counts)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [("F", 2, 100, 100, 70.0), ("M", 1, 0, 5, None)]
