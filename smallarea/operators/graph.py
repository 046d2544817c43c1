"""Connected components of a graph, and clusters of zones linked through the areas they share.

Components are found by alternating two rewrites of the link table. In the
first, every node hands its larger neighbours to the smallest node it knows;
in the second, it hands on its smaller neighbours in the same way. Paths
shorten by a constant factor each time, so the number of rounds grows with
the logarithm of the longest chain. Every round is aggregations and joins
over links, never a collected neighbour list, so a node with very many links
is spread over tasks. The links are checkpointed each round; the driver only
sees a count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smallarea.operators.crosswalk import AREA, ZONE, pair_counts
from smallarea.session import checkpoint_dir


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """One round: (node, parent) links with parent < node, rewritten towards the smallest known node."""
    both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    raised = (
        both.join(smallest, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        .distinct()
    )
    lowest = raised.groupBy("node").agg(F.min("parent").alias("low"))
    handed = (
        raised.join(lowest, "node")
        .where(F.col("parent") != F.col("low"))
        .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    )
    return handed.union(lowest.select("node", F.col("low").alias("parent"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per ``node`` of ``edges``, with the smallest node it is connected to as ``component``.

    ``edges`` has two columns of one type. Direction, repeats and self-links
    make no difference; rows with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    src, dst = edges.columns
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    pairs = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct().checkpoint()
    nodes = pairs.select("node").union(pairs.select("parent")).distinct()
    links = pairs.where(F.col("node") != F.col("parent"))
    state = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())
        if now == state or now[0] == 0:
            break
        state = now
        links = _point_to_smallest(links).checkpoint()
    return nodes.join(links, "node", "left").select("node", F.coalesce("parent", "node").alias("component"))


def zone_clusters(postal: DataFrame) -> DataFrame:
    """One row per zone with an area: its cluster (smallest zone id in it), zones and areas in the cluster.

    Each area links its zones to the smallest of them, which leaves one small
    table of distinct zone pairs for the search.
    """
    checkpoint_dir(postal.sparkSession)
    pairs = pair_counts(postal).where(F.col(ZONE).isNotNull()).select(AREA, ZONE).checkpoint()
    first_zone = pairs.groupBy(AREA).agg(F.min(ZONE).alias("first_zone"))
    links = pairs.join(first_zone, AREA).select(ZONE, "first_zone").distinct()
    labels = connected_components(links).withColumnsRenamed({"node": ZONE, "component": "cluster"})
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_zones"))
    areas = (
        first_zone.join(labels, F.col("first_zone") == F.col(ZONE)).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_areas"))
    )
    return labels.join(sizes, "cluster").join(areas, "cluster").select(ZONE, "cluster", "n_zones", "n_areas")


# DuckDB statement of the cluster result, by recursive reachability over zone links.
ZONE_CLUSTERS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT area_id, zone_id FROM postal_codes WHERE area_id IS NOT NULL AND zone_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.zone_id AS src, b.zone_id AS dst FROM pairs a JOIN pairs b ON a.area_id = b.area_id
), reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), clusters AS (
    SELECT src AS zone_id, min(dst) AS cluster FROM reach GROUP BY src
)
SELECT c.zone_id, c.cluster,
       CAST((SELECT count(*) FROM clusters c2 WHERE c2.cluster = c.cluster) AS BIGINT) AS n_zones,
       CAST((SELECT count(DISTINCT p.area_id) FROM pairs p JOIN clusters c3 ON p.zone_id = c3.zone_id
             WHERE c3.cluster = c.cluster) AS BIGINT) AS n_areas
FROM clusters c
"""
