"""The best documents for each text of a query set, by the words they share.

A document is a vector of impacts, one per term, which grow with the term's
count and shrink with the document's length; a query is a vector of term
weights, rare terms weighing more. The score is their inner product, so the
longest vectors are the most promising:

1. Documents are ordered by the length of their vectors and cut into buckets.
2. The top of that order is searched first. The scores found there are a
   threshold that every other result must reach.
3. Length of query times length of document bounds the score, so whole buckets
   are left out. Inside a bucket only documents with one of the query's heaviest
   terms can reach the threshold, and of those only the ones whose part score so
   far, with the bound on the rest, does.
4. What is left is scored exactly, in integers.

Bounds are only used to leave out what cannot be among the results, so these
are exact. Lengths count a term by its weight, which makes the bounds tight:
words that nearly all documents have add hardly anything.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smallarea.llm.batches import pieces, stretches
from smallarea.session import scratch_path

BEST = 10
BUCKET = 4096
# Share of the documents, those with the longest vectors, that give the threshold for the others.
FIRST_SEARCHED = 1 / 32
# Queries are taken in blocks of about so many bytes of text; each block reads the documents once.
BLOCK_BYTES = 16 << 20

_DELIMITERS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))
# Leaves room for rounding in the bounds, which are not integers.
_SLACK = 1 + 1e-9


def terms_of(text: str) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return text.encode().lower().translate(_TO_SPACES).split()


@dataclass(frozen=True)
class Query:
    """A query's terms by falling weight: numbers, exact weights, and the lengths of the vector and of what is left after each term."""

    terms: np.ndarray
    weights: np.ndarray
    rest: np.ndarray


def _term_vectors(documents: DataFrame, vocabulary: dict[bytes, int], text: str) -> DataFrame:
    """Per document ``size``, its number of terms, and those in the vocabulary with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, texts in pieces(batches, text):
            found = [terms_of(t) for t in texts]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            numbers = np.fromiter((known.get(term, -1) for terms in found for term in terms), np.int64, int(sizes.sum()))
            keys = np.repeat(np.arange(len(found)), sizes) * len(known) + numbers
            keys, counts = np.unique(keys[numbers >= 0], return_counts=True)
            row, term = np.divmod(keys, max(len(known), 1))
            ends = pa.array(np.searchsorted(row, np.arange(len(found) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(part, pa.int32())) for part in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), *lists], ["doc_id", "size", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text).mapInArrow(count, f"doc_id {kind}, size bigint, terms array<int>, counts array<int>")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _impact_vectors(vectors: DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> DataFrame:
    """``vectors`` with impacts in place of counts, and the ``length`` of each."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, lengths = _flat(batch["counts"])
            terms, _ = _flat(batch["terms"])
            size = 25 + 75 * batch["size"].to_numpy() * n_documents // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, lengths))
            squares = np.concatenate([[0.0], np.cumsum(weights[terms] * impacts.astype(float) ** 2)])
            ends = np.concatenate([[0], np.cumsum(lengths)])
            # Differences of running sums can be off by some billionths of the whole sum.
            length = np.sqrt(np.diff(squares[ends]) + 1e-12 * squares[-1])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(length), batch["terms"], found], ["doc_id", "length", "terms", "impacts"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(weigh, f"doc_id {kind}, length double, terms array<int>, impacts array<int>")


class _Bucket:
    """Documents with vectors of about the same length."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.lengths = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
        self.terms, self.sizes = _flat(batch["terms"])
        self.impacts, _ = _flat(batch["impacts"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = self.lengths.max()
        order = np.argsort(self.terms, kind="stable")
        self.by_term = self.terms[order]
        self.rows, self.row_impacts = np.repeat(np.arange(len(self.ids)), self.sizes)[order], self.impacts[order]

    def best(self, query: Query, least: int, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that score ``least`` or more, and some others; ``exact`` holds a zero per term."""
        if query.rest[0] * self.longest * _SLACK < least:
            return exact[:0], self.ids[:0]
        # A document with none of the first terms stays below the threshold.
        first = int(np.argmax(query.rest * self.longest * _SLACK < least)) or len(query.terms)
        heavy = query.terms[:first]
        low, high = np.searchsorted(self.by_term, heavy), np.searchsorted(self.by_term, heavy, "right")
        at = stretches(low, high - low)
        part = np.bincount(self.rows[at], np.repeat(query.weights[:first], high - low) * self.row_impacts[at], len(self.ids))
        rows = np.flatnonzero((part > 0) & ((part + query.rest[first] * self.lengths) * _SLACK >= least))
        if not len(rows):
            return exact[:0], self.ids[:0]
        exact[query.terms] = query.weights
        sizes = self.sizes[rows]
        at = stretches(self.starts[rows], sizes)
        scores = np.add.reduceat(exact[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)
        exact[query.terms] = 0
        return scores, self.ids[rows]


def _search(vectors: DataFrame, queries: list[Query], n_terms: int, least: list[int], best: int) -> DataFrame:
    """``number`` of the query, ``doc_id`` and ``score`` of the best documents that each task finds."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        least, exact = list(least), np.zeros(n_terms, np.int64)
        found: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(queries)
        for whole in batches:
            for at in range(0, whole.num_rows, BUCKET):
                bucket = _Bucket(whole.slice(at, BUCKET))
                for i, query in enumerate(queries):
                    scores, ids = bucket.best(query, least[i], exact)
                    if len(scores):
                        if found[i]:
                            scores, ids = np.concatenate([found[i][0], scores]), np.concatenate([found[i][1], ids])
                        order = np.lexsort((ids, -scores))[:best]
                        found[i] = scores[order], ids[order]
                        if len(order) == best:
                            least[i] = max(least[i], int(scores[order[-1]]))
        for i, one in enumerate(found):
            if one:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(one[0]), i)), pa.array(one[1]), pa.array(one[0])], ["number", "doc_id", "score"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    rows = vectors.mapInArrow(search, f"number bigint, doc_id {kind}, score bigint")
    ranks = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best)


def _queries(texts: list[list[bytes]], vocabulary: dict[bytes, int], weights: np.ndarray) -> Iterator[Query]:
    for terms in texts:
        counted = Counter(vocabulary[term] for term in terms)
        numbers, times = np.array(list(counted), np.int64), np.array(list(counted.values()), np.int64)
        squares = weights[numbers] * times.astype(float) ** 2
        order = np.argsort(-squares, kind="stable")[: np.count_nonzero(squares)]
        rest = np.sqrt(np.append(np.cumsum(squares[order][::-1])[::-1], 0.0))
        yield Query(numbers[order], (weights[numbers] * times)[order], rest)


def _ranked_block(documents: DataFrame, items: list[tuple[object, str]], item_type: str, best: int, text: str) -> DataFrame:
    """Results for one block of items, whose terms and weights fit every task."""
    spark = documents.sparkSession
    texts = [terms_of(t or "") for _, t in items]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for terms in texts for term in terms))}
    path = scratch_path(spark, "term-vectors")
    _term_vectors(documents, vocabulary, text).write.parquet(path)
    vectors = spark.read.parquet(path)
    totals = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    n_documents, n_terms = totals[0], max(totals[1] or 0, 1)
    having = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    queries = list(_queries(texts, vocabulary, weights))

    path = scratch_path(spark, "impact-vectors")
    named = vectors.where("doc_id is not null and size(terms) > 0")
    impacts = _impact_vectors(named, weights, n_documents, n_terms)
    impacts.repartitionByRange(F.col("length").desc()).sortWithinPartitions(F.col("length").desc()).write.parquet(path)
    ordered = spark.read.parquet(path)
    cut = ordered.agg(F.percentile_approx("length", 1 - FIRST_SEARCHED)).first()[0] or 0.0
    path = scratch_path(spark, "best-of-longest")
    _search(ordered.where(F.col("length") >= cut), queries, len(vocabulary), [1] * len(queries), best).write.parquet(path)
    longest = spark.read.parquet(path)
    least = [1] * len(queries)
    for row in longest.where(F.col("rank") == best).collect():
        least[row["number"]] = row["score"]
    others = _search(ordered.where(F.col("length") < cut), queries, len(vocabulary), least, best)
    numbers = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"number bigint, item_id {item_type}")
    ranks = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id")
    merged = longest.union(others).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best)
    return merged.join(F.broadcast(numbers), "number").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST, text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for the text of every item.

    Only scores above 0 count, and equal ones stand by ascending ``doc_id``.
    Items without a term have no row, and equal rows of ``items`` count as one.
    Each row of ``documents`` is a document. Those with a null text have no
    term; those without a ``doc_id`` count in the statistics but cannot be found.
    """
    distinct = items.select("item_id", "text").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        own = distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(_ranked_block(documents, [tuple(r) for r in own.collect()], item_type, best, text))
    return functools.reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(documents, items)
