"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

Comparing all fingerprints would take a pair for every two documents. Instead
a covering code lays out anchors so that none is too far from any fingerprint:

- Of two fingerprints at most ``max_distance`` bits apart, one half (32 bits)
  differs in at most half as many bits.
- The anchors of a half are the words of the Hamming code of length 31, with
  either value of the remaining bit. Every 32-bit value is within one bit of
  an anchor. Two values ``t`` bits apart have a value midway, at most
  ``ceil(t / 2)`` bits from both, so some anchor is within ``1 + ceil(t / 2)``
  bits of both.

Each distinct fingerprint is copied to every anchor within that radius, and
fingerprints are compared only where they meet. An anchor passes on no more
links than it takes to connect its fingerprints, however many copies there
are; connected components of the links are the groups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators.graph import connected_components
from smallarea.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# The most bits for which the copies at the anchors stay reasonable.
LARGEST_DISTANCE = 7
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half of the shingles' hashes have it.

    A text with fewer words is one shingle; one without any word gives 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = [len(w) for w in found]
    ends = (np.cumsum(lengths) + np.arange(len(found))).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[min(words, len(found)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(documents: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``documents`` with ``fingerprint`` (the 64 bits as bigint) in place of the text; null counts as an empty text."""
    rest = documents.drop("fingerprint").drop(text)

    def calculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words) for t in batch[text]], np.uint64)
            others = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*others.columns, pa.array(found.view(np.int64))], [*others.schema.names, "fingerprint"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
    return documents.drop("fingerprint").mapInArrow(calculate, ", ".join([*fields, "fingerprint bigint"]))


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Syndrome in the Hamming code of the low 31 bits: the XOR of the numbers, from 1, of the bits set."""
    out = np.zeros(len(values), np.int64)
    for bit in range(31):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


@functools.cache
def _steps_to_anchors(radius: int) -> list[np.ndarray]:
    """For each syndrome, the bit patterns of ``radius`` bits at most that lead to an anchor."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(32), n)])
    syndromes = _syndrome(patterns)
    return [patterns[syndromes == s] for s in range(32)]


def _at_anchors(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    steps = _steps_to_anchors(radius)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for half in (0, 1):
            values = prints >> (32 * half) & 0xFFFFFFFF
            syndromes = _syndrome(values)
            for s in np.unique(syndromes).tolist():
                own = syndromes == s
                anchors = (values[own][:, None] ^ steps[s] | half << 32).ravel()
                copies = np.repeat(prints[own], len(steps[s]))
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(copies)], ["anchor", "fingerprint"])


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # NumPy counts the bits of a signed number's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _connecting_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links of ``max_distance`` bits at most that connect whatever such links connect; one per fingerprint at most."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _bits_apart(rest, one) <= max_distance
            if near.any():
                links += [(int(one), other) for other in rest[near].tolist()]
                reached += rest[near].tolist()
                rest = rest[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each anchor; rows come sorted by anchor."""

    def compared(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]])
        sizes = np.diff(edges)
        first = edges[:-1][sizes == 2]
        first = first[_bits_apart(prints[first], prints[first + 1]) <= max_distance]
        links = list(zip(prints[first].tolist(), prints[first + 1].tolist()))
        for a, b in zip(edges[:-1][sizes > 2].tolist(), edges[1:][sizes > 2].tolist()):
            links += _connecting_links(prints[a:b], max_distance)
        pairs = np.array(sorted({(min(p), max(p)) for p in links}), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        anchors, prints = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy()
        if not len(anchors):
            continue
        # The last anchor of a batch may go on in the next.
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut or (waiting and waiting[-1][0][-1] != anchors[0]):
            waiting.append((anchors[:cut], prints[:cut]))
            yield compared(*map(np.concatenate, zip(*waiting)))
            waiting = []
        waiting.append((anchors[cut:], prints[cut:]))
    if waiting:
        yield compared(*map(np.concatenate, zip(*waiting)))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those ``max_distance`` bits apart at most."""
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {LARGEST_DISTANCE}")
    radius = 1 + -(-(max_distance // 2) // 2)
    distinct = fingerprints.select("fingerprint").distinct()
    copies = distinct.mapInArrow(lambda b: _at_anchors(b, radius), "anchor bigint, fingerprint bigint")
    met = copies.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(lambda b: _links(b, max_distance), "a bigint, b bigint").distinct()


def _named_groups(prints: DataFrame, max_distance: int, first: Column) -> DataFrame:
    """Per distinct fingerprint the ``group`` that links lead to, and ``first``, an aggregate of its rows."""
    groups = connected_components(link_fingerprints(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(first.alias("first"))
    return firsts.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, text: str = "text"
) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Every row of ``documents`` gives one row, with ``doc_id`` alone of its
    columns. Documents without a word have fingerprint 0 and are linked like
    any other. A null ``doc_id`` is larger than all others.
    """
    checkpoint_dir(documents.sparkSession)
    prints = fingerprint_documents(documents.select("doc_id", text), words, text).checkpoint()
    named = _named_groups(prints, max_distance, F.min("doc_id"))
    ids = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(named.select("fingerprint", "group").join(ids, "group"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each_group(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, text: str = "text"
) -> DataFrame:
    """The document with the smallest ``doc_id`` of every near-duplicate group, columns as before.

    A null ``doc_id`` is larger than all others. Ids need not be unique: each
    group keeps one row, whatever ids other groups have.
    """
    checkpoint_dir(documents.sparkSession)
    # Rows with the same id and text are in one group, so the two together tell which group a row may stand for.
    # A row goes along as one column, so that its names cannot clash with those used here.
    key = F.to_json(F.struct("doc_id", F.sha2(text, 256).alias("text")))
    keyed = documents.select(key.alias("_key"), F.struct("*").alias("row"))
    prints = fingerprint_documents(documents.select("doc_id", key.alias("_key"), F.col(text).alias("text")), words).checkpoint()
    named = _named_groups(prints, max_distance, F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_key")))
    firsts = named.groupBy("group").agg(F.min("first").alias("first")).select("first._key")
    rest = [c for c in documents.columns if c not in ("doc_id", text)]
    order = F.xxhash64(F.to_json(F.struct(*[F.col("row").getField(c) for c in rest]))) if rest else F.lit(0)
    kept = keyed.join(firsts, "_key", "left_semi").groupBy("_key").agg(F.min_by("row", order).alias("row"))
    return kept.select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
