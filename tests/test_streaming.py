import os
import tempfile

import pyarrow.parquet as pq

from smallarea.plans import crosswalk as crosswalk_plans
from smallarea.plans import streaming as streaming_plans
from smallarea.streaming import postal
from tests.oracle import assert_same_rows, duckdb_frame

ZONE_COUNTS_SQL = """
SELECT zone_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT area_id) AS BIGINT) AS n_areas,
       CAST(count(*) FILTER (WHERE area_id IS NULL) AS BIGINT) AS null_area_rows
FROM postal_codes WHERE zone_id IS NOT NULL GROUP BY 1
"""


def _split(tables_dir: str, parts: int, order: list[int]) -> tuple[str, list[str]]:
    """Cut the postal table into ``parts`` files, named so the source lists them in ``order``."""
    table = pq.read_table(os.path.join(tables_dir, "postal_codes.parquet"))
    folder = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    size = -(-table.num_rows // parts)
    paths = []
    for rank, i in enumerate(order):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{rank:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return folder, paths


def test_zone_counts_stream_over_batches_and_restart(spark, sf001):
    folder, paths = _split(sf001, 5, [3, 0, 4, 1, 2])
    staging = tempfile.mkdtemp(prefix="run-stream-in-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-state-", dir="/tmp")
    for p in paths[:2]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    postal.run_zone_counts_stream(postal.postal_stream(spark, staging, max_files_per_trigger=1), root).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    postal.run_zone_counts_stream(postal.postal_stream(spark, staging, max_files_per_trigger=1), root).awaitTermination()
    assert_same_rows(postal.streamed_zone_counts(spark, root).toPandas(), duckdb_frame(sf001, ZONE_COUNTS_SQL))


def test_crosswalk_stream_matches_batch_crosswalk(spark, odd):
    folder, _ = _split(odd, 4, [2, 0, 3, 1])
    root = tempfile.mkdtemp(prefix="run-stream-state-", dir="/tmp")
    postal.run_crosswalk_stream(postal.postal_stream(spark, folder, max_files_per_trigger=1), root).awaitTermination()
    expected = crosswalk_plans.crosswalk_build(spark, odd).toPandas()
    assert_same_rows(postal.streamed_crosswalk(spark, root).toPandas(), expected)


def test_streaming_queries_over_whole_table(spark, sf001):
    assert_same_rows(streaming_plans.streaming_zone_counts(spark, sf001).toPandas(), duckdb_frame(sf001, ZONE_COUNTS_SQL))
    expected = crosswalk_plans.crosswalk_build(spark, sf001).toPandas()
    assert_same_rows(streaming_plans.streaming_crosswalk(spark, sf001).toPandas(), expected)


def test_a_stream_without_rows_has_an_empty_table(spark, tmp_out):
    os.makedirs(f"{tmp_out}/files")
    for run, read in ((postal.run_crosswalk_stream, postal.streamed_crosswalk), (postal.run_zone_counts_stream, postal.streamed_zone_counts)):
        root = f"{tmp_out}/{run.__name__}"
        run(postal.postal_stream(spark, f"{tmp_out}/files"), root).awaitTermination()
        assert read(spark, root).count() == 0
