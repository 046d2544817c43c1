"""Approximate nearest neighbours through several space-filling curves.

Every vector is projected to a few dimensions and placed along a Hilbert curve
through them. Vectors close to each other mostly lie close along the curve, but
some are cut off by the curve's turns; a second curve through another
projection, shifted against the first, cuts elsewhere. Each curve is sorted and
range-partitioned by Spark and divided into chunks. A query is compared with
the chunks within its window on every curve, and the best of all curves are
ranked by their exact cosine.

The window is a share of the curve. Vectors without any structure need a wide
one: on random directions in 64 dimensions the defaults look at about four
fifths of all vectors and find 96% of the true neighbours. Clustered vectors
do with much less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smallarea.operators.ranking import ordered_positions

CURVES = 8
DIMENSIONS, BITS = 3, 10
WINDOW_SHARE = 0.1
# The least vectors on either side that a query is compared with, and the vectors of a chunk.
LEAST_WINDOW = 200
CHUNK = 2000
# Places of a curve whose queries meet a chunk together, so that no group grows with the data.
QUERY_BLOCK = 100_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of non-negative coordinates below ``2 ** bits``.

    Going down from the largest cubes, each coordinate's bit says which half a
    point is in; the halves are mirrored or have axes exchanged so that the
    curve goes on where it left the cube before. The bits then form a Gray code.
    """
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    keys, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision; very large and small ones neither overflow nor vanish."""
    scaled = vectors.astype(float)
    scaled = scaled / np.abs(scaled).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each vector's direction on every curve."""
    for batch in batches:
        for size in pc.unique(batch["size"]).to_pylist():
            own = batch.filter(pc.equal(batch["size"], size))
            vectors = _directions(own["embedding"].flatten().to_numpy().reshape(-1, size))
            for curve in range(CURVES):
                rng = np.random.default_rng([curve, size])
                flat = vectors @ rng.normal(size=(size, DIMENSIONS))
                # The projections of a direction are about standard normal; this spreads them evenly over the cube.
                even = (1 / (1 + np.exp(-1.7 * flat)) + rng.random(DIMENSIONS) / 8) / 1.125
                keys = hilbert_keys((even * ((1 << BITS) - 1)).astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays(
                    [own["size"], pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys), own["first_id"]],
                    ["size", "curve", "key", "first_id"],
                )


def _nearest_in_chunk(queries: pa.Table, chunk: pa.Table, k: int) -> pa.Table:
    """For each query, the ``k`` vectors of the chunk with the largest cosine; ties at the end are kept."""
    schema = pa.schema([("query_first", pa.int64()), ("first_id", pa.int64())])
    if not queries.num_rows or not chunk.num_rows:
        return schema.empty_table()
    q, c = (_directions(np.stack(t["embedding"].combine_chunks().to_numpy(zero_copy_only=False))) for t in (queries, chunk))
    ids = chunk["first_id"].to_numpy()
    out = []
    for at in range(0, len(q), 500):
        scores = q[at : at + 500] @ c.T
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else scores.min(1)
        row, column = np.nonzero(scores >= least[:, None] - 1e-12)
        out.append((queries["query_first"].to_numpy()[at + row], ids[column]))
    return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], schema=schema)


def _cosine(a: str, b: str):
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda u, v: u.cast("double") * v.cast("double")), F.lit(0.0), lambda s, p: s + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 5, window_share: float = WINDOW_SHARE, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearness is the cosine, ties
    go to the smaller ``vec_id``, and a row is no neighbour of itself. Rows
    whose id or vector is null, or whose vector is zero or has a null or
    non-finite component, take no part. Vectors are compared with those of
    their own length. Gives ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    # Copies of a vector are one point; its k + 1 smallest ids are all that can be asked for.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = good.withColumn("place", place).where(F.col("place") <= k + 1)
    points = few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(
        F.col("ids")[0].alias("first_id"), "ids", "embedding", F.size("embedding").alias("size")
    ).checkpoint()
    asked = good.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").join(
        points.select("embedding", F.col("first_id").alias("query_first")), "embedding"
    ).select("query_id", "query_first")

    curves = points.select("size", "first_id", "embedding").mapInArrow(_on_curves, "size int, curve int, key bigint, first_id bigint")
    placed = ordered_positions(curves, ["size", "curve"], [F.col("key").asc(), F.col("first_id").asc()])
    on_curve = placed.select("size", "curve", "first_id", (F.col("position") - 1).alias("at"), "group_size")
    reach = F.greatest(F.ceil(F.col("group_size") * window_share), F.lit(LEAST_WINDOW))
    last = F.col("group_size") - 1
    low, high = (F.floor(at / CHUNK) for at in (F.greatest(F.col("at") - reach, F.lit(0)), F.least(F.col("at") + reach, last)))
    sought = on_curve.join(asked.select(F.col("query_first").alias("first_id")).distinct(), "first_id").join(
        points.select("first_id", "embedding"), "first_id"
    ).select("size", "curve", F.floor(F.col("at") / query_block), F.explode(F.sequence(low, high)), "first_id", "embedding")
    # A chunk goes to each block that has places within a window of it.
    chunk = F.floor(F.col("at") / CHUNK)
    before, after = F.greatest(chunk * CHUNK - reach, F.lit(0)), F.least((chunk + 1) * CHUNK - 1 + reach, last)
    blocks = F.sequence(F.floor(before / query_block), F.floor(after / query_block))
    chunks = on_curve.join(points.select("first_id", "embedding"), "first_id").select(
        "size", "curve", F.explode(blocks), chunk, "first_id", "embedding"
    )
    # New names keep the two sides, which come from one table, apart.
    sought = sought.toDF("q_size", "q_curve", "q_block", "q_chunk", "query_first", "embedding")
    chunks = chunks.toDF("c_size", "c_curve", "c_block", "c_chunk", "first_id", "embedding")
    found = sought.groupBy("q_size", "q_curve", "q_block", "q_chunk").cogroup(
        chunks.groupBy("c_size", "c_curve", "c_block", "c_chunk")
    ).applyInArrow(lambda q, c: _nearest_in_chunk(q, c, k + 1), "query_first bigint, first_id bigint").distinct()

    exact = found.join(points.select(F.col("first_id").alias("query_first"), F.col("embedding").alias("q")), "query_first").join(
        points.select("first_id", "ids", "embedding"), "first_id"
    ).select("query_first", "ids", _cosine("q", "embedding").alias("score"))
    best = Window.partitionBy("query_first").orderBy(F.col("score").desc(), F.col("ids")[0])
    few_points = exact.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2 * k + 2)
    rows = asked.join(few_points, "query_first").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
