"""A manifest of a dataset as a tree of hashes, with a proof for every document.

Each document is a leaf, and its hash covers every column. Within a source
the leaves stand in order of their ids; every run of ``RUN`` nodes has a parent
whose hash covers theirs, up to one node per source. The sources' nodes are
the leaves of one more tree, whose root stands for the whole dataset.

Nodes are labelled with the interval of leaf ranks below them. A node's
ancestor on a level is the one whose interval contains its own; all intervals of
a level are equally wide, so the width gives the bucket in which to look. The
siblings are the parent's interval without the node's own: what lies before it
and what lies after it. Going down from the root, every node passes on the
hashes beside its way up, so a proof needs no more than the document's own row.

Only hashes and ids are shuffled, never texts. A run has ``RUN`` nodes at most,
however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators.ranking import ordered_positions
from smallarea.session import scratch_path

RUN = 16
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# The hashes before and after a node on each level of its way to the root, lowest level first.
_WAY = "array<struct<before: string, after: string>>"


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written once to the cluster's shared folder."""
    path = scratch_path(rows.sparkSession, "hash-tree")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and its UTF-8 text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def recomputed_root(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf's hash and the hashes beside its way up."""
    return F.aggregate(way, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def proof_digest(way: Column) -> Column:
    """SHA-256 of all hashes beside the way up, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(way, lambda level: F.concat(level["before"], level["after"])), "").cast("binary"), 256)


def _children(node: Column) -> Column:
    return F.array_join(F.transform(node, lambda child: child["digest"]), "")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes one level up, each over ``width`` leaves; a tree of one node keeps it as it is."""
    runs = nodes.groupBy("tree", "size", F.expr(f"low div {width}").alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("low", "high", "digest", "row"))).alias("children")
    )
    whole = F.col("size") <= width // RUN
    digest = F.when(whole, F.col("children")[0]["digest"]).otherwise(F.sha2(_children("children").cast("binary"), 256))
    return runs.select(
        "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
        digest.alias("digest"), F.lit(None).cast(nodes.schema["row"].dataType).alias("row"), "children",
    )


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The levels above the leaves, up to the one on which the tree with most leaves has a single node."""
    levels, nodes, width = [], leaves, 1
    while width < largest or not levels:
        width *= RUN
        nodes = _stored(_parents(nodes, width))
        levels.append(nodes)
    return levels


def _descended(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The leaves' ``row`` with ``way``, ``top`` and ``root``, from the same of each tree's top node."""
    above = tops
    for level in range(len(levels), 0, -1):
        width = RUN ** (level - 1)
        contained = (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to"))
        ways = above.select("tree", F.col("low").alias("from"), F.col("high").alias("to"), F.expr(f"low div {width * RUN}").alias("bucket"), "way", "top", "root")
        own = levels[level - 1].withColumn("bucket", F.expr(f"low div {width * RUN}")).join(ways, ["tree", "bucket"]).where(contained)
        child = F.col("child")
        before = _children(F.filter("children", lambda c: c["high"] <= child["low"]))
        after = _children(F.filter("children", lambda c: c["low"] >= child["high"]))
        step = F.when(F.col("size") <= width, F.array().cast(_WAY)).otherwise(F.array(F.struct(before.alias("before"), after.alias("after"))))
        above = own.withColumn("child", F.explode("children")).select("tree", "child.*", F.concat(step, "way").alias("way"), "top", "root")
    return above


def hash_tree(documents: DataFrame) -> DataFrame:
    """Each document's ``leaf``, its source's ``subroot``, the ``root`` and ``way``, its proof.

    ``changed`` is the leaf's hash if the text had its capitals A to Z in lower
    case. Each row is a leaf, repeated ones included; equal ids stand in order
    of their hashes, null ids first. An empty table gives an empty one. Other
    columns than ``COLUMNS`` are left out and do not count.
    """
    text = documents["text"]
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    others = [F.col(c) for c in COLUMNS if c != "text"]
    leaves = _stored(documents.select(
        # Sources in order of their bytes, null first.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id", digest_of(*others, text).alias("digest"), digest_of(*others, lower).alias("changed"),
    ))
    placed = ordered_positions(leaves, ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()])
    low = F.col("position") - 1
    ranked = placed.select("tree", F.col("group_size").alias("size"), low.alias("low"), (low + 1).alias("high"), "digest", F.struct("doc_id", "changed").alias("row"))
    levels = _levels(ranked, leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0)

    subroots = levels[-1].select("tree", "digest")
    ordered = ordered_positions(subroots, [], [F.col("tree").asc()])
    tops = ordered.select(
        F.lit("").alias("tree"), F.col("group_size").alias("size"), low.alias("low"), (low + 1).alias("high"), "digest", F.struct("tree").alias("row")
    )
    upper = _levels(tops, subroots.count())
    root = upper[-1].select("tree", "low", "high", F.array().cast(_WAY).alias("way"), F.lit(None).cast("string").alias("top"), F.col("digest").alias("root"))
    trees = _descended(root, upper).select(F.col("row.tree").alias("tree"), "way", F.col("digest").alias("top"), "root")
    sources = levels[-1].select("tree", "low", "high").join(trees, "tree")
    return _descended(sources, levels).select(
        "row.doc_id", F.col("digest").alias("leaf"), "row.changed", F.col("top").alias("subroot"), "root", "way"
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof digests of all documents, and whether each still leads to the root when a fifth of them are tampered with."""
    tree = hash_tree(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    offered = F.when(tampered, F.col("changed")).otherwise(F.col("leaf"))
    folded = tree.withColumn("proof_sha256", proof_digest(F.col("way"))).withColumn("folded_root", recomputed_root(offered, F.col("way")))
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
