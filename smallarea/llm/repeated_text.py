"""Removing long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is a repeat if it also starts anywhere else, in
the same document or another. Every byte that a repeat covers goes.

Suffix order finds repeats, but one suffix array of a whole corpus cannot be
built in parts. The work is therefore divided by anchors: the anchor of a
string is its inner stretch of ``ANCHOR`` bytes with the smallest hash, the
leftmost if several tie. Equal strings have equal anchors at the same distance
from their start, so only strings around equal anchors need comparing, and
consecutive strings of a text mostly share one anchor.

1. Every document lists its stretches of consecutive strings with one anchor.
   An anchor that occurs once ends there: nothing around it repeats.
2. Stretches with the same anchor and the same bytes are repeats as a whole.
3. Of the other anchors, each distinct stretch goes once, with its bytes, to
   the task that has the anchor. The task lines the stretches up at the anchor
   and builds their Burrows-Wheeler transform column by column from the right:
   each round inserts one symbol of every stretch, sorts the stretches by it
   (equal symbols keep their order), and updates the common prefix of
   neighbours. As all stretches are in line, a round needs only the transform's
   latest column. Symbols are read from a file that holds a column after the
   other. Neighbours with a common prefix of ``length`` or more are repeats.

An anchor with more than ``LARGE_GROUP`` distinct stretches is divided further:
each of its strings is then looked up by its own hash.
"""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.session import checkpoint_dir, scratch_path

LENGTH = 200
ANCHOR = 32
# Bytes of text that are hashed at once, and bits of a position among them.
SLICE, POSITION_BITS = 1 << 18, 24
LARGE_GROUP = 200_000
# Stretches that one transform takes before it is closed at the end of an anchor.
ROWS_AT_ONCE = 30_000
_OUTSIDE = 256
_MULTIPLIER = 0x9E3779B97F4A7C15


@functools.cache
def _symbol_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier modulo 2^64, and of its inverse."""
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64), dtype=np.uint64)])
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))
    )


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings with one anchor: first and last start, anchor position and hash, content hash, text number.

    ``ends`` are the ends of the texts in ``data``; no string crosses one.
    """
    anchor = min(ANCHOR, length)
    n = len(data)
    power, inverse = (p[:n] for p in _powers(1 << max(SLICE.bit_length() + 1, int(n).bit_length())))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_symbol_values()[data] * power, dtype=np.uint64)])
    hashes = _mixed((sums[anchor:] - sums[:-anchor]) * inverse[: n - anchor + 1])
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, length - anchor + 1
    while width * 2 <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[: width - span], best[span - width :])
    at = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[: len(at)] == text[length - 1 :]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (text[1 : len(at)] != text[: len(at) - 1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    first, last = first[inside[first]], last[inside[first]]
    content = (sums[last + length] - sums[first]) * inverse[first]
    shape = ((last - first) * length + at[first] - first).astype(np.uint64)
    content = _mixed(content + _mixed(shape * np.uint64(_MULTIPLIER)))
    return first, last, at[first], hashes[at[first]].view(np.int64), content.view(np.int64), text[first]


# ``place`` packs the first start of a stretch, and how far its last start and its anchor are from there.
_STRETCH = "doc_key bigint, anchor bigint, content bigint, place bigint"
_OFFSET_BITS = 12


def _document_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def found(keys: list[int], offsets: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) for p in parts])
        first, last, at, anchor, content, text = _stretches(np.frombuffer(b"".join(parts), np.uint8), ends, length)
        move = (np.array(offsets) - np.concatenate([[0], ends[:-1]]))[text]
        place = ((first + move) << _OFFSET_BITS | last - first) << _OFFSET_BITS | at - first
        columns = [np.array(keys, np.int64)[text], anchor, content, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_key", "anchor", "content", "place"])

    keys, offsets, parts, size = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_key"].to_pylist(), batch["bytes"]):
            whole = text.as_buffer() if text.is_valid else b""
            for start in range(0, len(whole) - length + 1, SLICE):
                part = bytes(memoryview(whole)[start : start + SLICE + length - 1])
                keys.append(key), offsets.append(start), parts.append(part)
                size += len(part)
                if size >= SLICE:
                    yield found(keys, offsets, parts)
                    keys, offsets, parts, size = [], [], [], 0
    if parts:
        yield found(keys, offsets, parts)


class _Columns:
    """Rows of symbols, written to a file as they come and read back column by column."""

    def __init__(self, width: int):
        self.width, self.blocks, self.rows = width, [], 0
        self.file = tempfile.TemporaryFile()

    def add(self, rows: np.ndarray) -> None:
        self.blocks.append((self.file.tell(), len(rows)))
        self.file.write(np.ascontiguousarray(rows.T).tobytes())
        self.rows += len(rows)

    def column(self, c: int) -> np.ndarray:
        out = []
        for start, n in self.blocks:
            self.file.seek(start + 2 * c * n)
            out.append(np.frombuffer(self.file.read(2 * n), np.uint16))
        return np.concatenate(out)


def _repeated_starts(symbols: _Columns, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per column, from the right, the rows whose string of ``length`` symbols from there another row has too."""
    order = np.arange(symbols.rows)
    common = np.zeros(symbols.rows + 1, np.int32)
    for c in range(symbols.width - 1, -1, -1):
        column = symbols.column(c)[order]
        new = np.argsort(column, kind="stable")
        column = column[new]
        least = np.minimum.reduceat(common, new + 1)[:-1]
        equal = (column[1:] == column[:-1]) & (column[1:] != _OUTSIDE)
        order = order[new]
        common = np.concatenate([[0], np.where(equal, least + 1, 0), [0]]).astype(np.int32)
        if c + length <= symbols.width:
            long = common >= length
            yield c, order[long[:-1] | long[1:]]


_FOUND = "anchor bigint, content bigint, low int, high int"


def _transformed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings among stretches of equal anchors, as ranges of starts relative to the anchor.

    Rows come sorted by anchor and content. Of rows with both alike, which
    equal documents bring, the first is used.
    """
    left = length - min(ANCHOR, length)
    width = left + length

    def found(symbols: _Columns, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        low, high, copies = (table[c].to_numpy() for c in ("low", "high", "copies"))
        hit_rows, hit_starts = [np.flatnonzero(copies > 1)], [low[copies > 1]]
        hit_ends = [high[copies > 1]]
        for c, at in _repeated_starts(symbols, length):
            at = at[(low[at] <= c - left) & (c - left <= high[at]) & (copies[at] == 1)]
            hit_rows.append(at), hit_starts.append(np.full(len(at), c - left)), hit_ends.append(np.full(len(at), c - left))
        row, start, end = map(np.concatenate, (hit_rows, hit_starts, hit_ends))
        by = np.lexsort((start, row))
        row, start, end = row[by], start[by], end[by]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != end[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        keys = [table[c].to_numpy()[row[first]] for c in ("anchor", "content")]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, keys), pa.array(start[first].astype(np.int32)), pa.array(end[last].astype(np.int32))],
            ["anchor", "content", "low", "high"],
        )

    symbols, rows, newest, last = _Columns(width), [], None, (None, None)
    for received in batches:
        if not received.num_rows:
            continue
        pair = [received[c].to_numpy() for c in ("anchor", "content")]
        new = np.append(last != (pair[0][0], pair[1][0]), (pair[0][1:] != pair[0][:-1]) | (pair[1][1:] != pair[1][:-1]))
        last = pair[0][-1], pair[1][-1]
        whole = received.filter(pa.array(new))
        anchors = whole["anchor"].to_numpy()
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        start = 0
        while start < whole.num_rows:
            # Close the transform at the first change of anchor after enough rows.
            if symbols.rows >= ROWS_AT_ONCE and anchors[start] != newest:
                yield found(symbols, rows)
                symbols, rows = _Columns(width), []
            after = cuts[cuts >= start + max(1, ROWS_AT_ONCE - symbols.rows)]
            stop = int(after[0]) if len(after) else whole.num_rows
            batch = whole.slice(start, stop - start)
            matrix = np.full((batch.num_rows, width), _OUTSIDE, np.uint16)
            for i, (text, skip) in enumerate(zip(batch["around"].to_pylist(), batch["skip"].to_pylist())):
                matrix[i, skip : skip + len(text)] = np.frombuffer(text, np.uint8)
            symbols.add(matrix)
            rows.append(batch.select(["anchor", "content", "low", "high", "copies"]))
            newest, start = anchors[stop - 1], stop
    if rows:
        yield found(symbols, rows)


def _strings_by_hash(around: DataFrame, length: int) -> DataFrame:
    """The same result as the transform's, for anchors with very many stretches: one key for every string."""
    left = length - min(ANCHOR, length)
    start = F.explode(F.sequence("low", "high")).alias("low")
    strings = around.select("anchor", "content", "copies", "around", "skip", start).select(
        "anchor", "content", "low", "copies",
        F.sha2(F.substring("around", F.col("low") + left - F.col("skip") + 1, F.lit(length)), 256).alias("string"),
    )
    repeated = strings.groupBy("anchor", "low", "string").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    single = strings.where("copies = 1").join(repeated, ["anchor", "low", "string"])
    # A stretch with copies repeats as a whole, and is looked up by as many rows: one range for it is enough.
    return around.where("copies > 1").select("anchor", "content", "low", "high").union(
        single.select("anchor", "content", "low", F.col("low").alias("high"))
    )


def _repeats(texts: DataFrame, length: int, large_group: int) -> DataFrame:
    """Per ``doc_key`` the ranges of starts of repeated strings, as ``found``. ``texts`` has ``doc_key`` and ``bytes``."""
    long = texts.where(F.octet_length("bytes") >= length).select("doc_key", "bytes")
    stretches = long.mapInArrow(lambda b: _document_stretches(b, length), _STRETCH)
    anchors = stretches.groupBy("anchor").agg(
        (F.count(F.lit(1)) > large_group).alias("large"),
        (F.min("content") == F.max("content")).alias("alike"),
        F.count(F.lit(1)).alias("n"),
    )
    mask = (1 << _OFFSET_BITS) - 1
    first = F.shiftright("place", 2 * _OFFSET_BITS).cast("int")
    last = first + F.shiftright("place", _OFFSET_BITS).bitwiseAND(mask).cast("int")
    at = first + F.col("place").bitwiseAND(mask).cast("int")
    # With stored anchors the join has nothing to do but join, and Spark can split an anchor of very many copies.
    checkpoint_dir(texts.sparkSession)
    several = anchors.where("n > 1").drop("n").checkpoint()
    # Most anchors are unique. What is left is read several times below, so it is stored.
    stored = scratch_path(texts.sparkSession, "stretches")
    stretches.join(several, "anchor").write.parquet(stored)
    shared = texts.sparkSession.read.parquet(stored)
    alike = shared.where("alike").select("doc_key", first.alias("first"), last.alias("last"))
    differing = shared.where("not alike")

    left = length - min(ANCHOR, length)
    distinct = differing.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("large").alias("large"), F.min(F.struct("doc_key", "place")).alias("one")
    ).select("anchor", "content", "copies", "large", "one.*").select(
        "anchor", "content", "copies", "large", "doc_key", at.alias("at"), (first - at).alias("low"), (last - at).alias("high")
    )
    # A stretch brings only the bytes of its own strings: where a long text was hashed in slices, the next stretch can have
    # the same anchor at the same place, and must not take the strings of this one for copies.
    around = distinct.join(texts, "doc_key").select(
        "anchor", "content", "copies", "large", "low", "high",
        (F.col("low") + left).alias("skip"),
        F.substring("bytes", F.col("at") + F.col("low") + 1, F.col("high") - F.col("low") + length).alias("around"),
        *[c for c in texts.columns if c not in ("doc_key", "bytes")],
    )
    usual = around.where("not large").repartition("anchor").sortWithinPartitions("anchor", "content")
    found = usual.mapInArrow(lambda b: _transformed(b, length), _FOUND).union(_strings_by_hash(around.where("large").dropDuplicates(["anchor", "content"]), length))
    compared = differing.join(found, ["anchor", "content"]).select("doc_key", (at + F.col("low")).alias("first"), (at + F.col("high")).alias("last"))
    return alike.union(compared).groupBy("doc_key").agg(F.collect_set(F.struct("first", "last")).alias("found"))


def _removed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            kept, spans = [], []
            for text, found in zip(batch["bytes"], batch["found"].to_pylist()):
                text = text.as_py() or b""
                runs: list[list[int]] = []
                for f in sorted((f["first"], f["last"]) for f in found or ()):
                    if runs and f[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], f[1] + length)
                    else:
                        runs.append([f[0], f[1] + length])
                edges = [0, *(e for run in runs for e in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in runs])
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["bytes", "found"]).columns, pa.array(kept, pa.binary()), pa.array(spans, span)],
                [*(n for n in batch.schema.names if n not in ("bytes", "found")), "kept", "removed"],
            )


def remove_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, large_group: int = LARGE_GROUP) -> DataFrame:
    """``documents`` with ``kept`` (binary, the bytes left) and ``removed`` (array of start and end) for the text column.

    Texts are taken as UTF-8 bytes, null as empty; strings are judged on the
    texts as given, not on what is left of them. Texts shorter than ``length``
    stay whole. Equal rows are copies of each other, so all their bytes go.
    Each input row gives one row; other columns pass through, apart from any
    that have the names of the new ones.
    """
    rest = [c for c in documents.columns if c not in (text, "kept", "removed")]
    named = {c: f"_c{i}" for i, c in enumerate(rest)}
    keyed = documents.select(
        F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in rest])) if rest else F.lit(0), text).alias("doc_key"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes"),
        *[F.col(f"`{c}`").alias(n) for c, n in named.items()],
    )
    # The other columns go along wherever texts are looked up, so that Spark shuffles the texts once for both joins.
    repeats = _repeats(keyed, length, large_group)
    fields = [f"{named[f.name]} {f.dataType.simpleString()}" for f in documents.schema.fields if f.name in named]
    span = "array<struct<start: int, end: int>>"
    whole = keyed.join(repeats, "doc_key", "left").select("bytes", "found", *named.values())
    done = whole.mapInArrow(lambda b: _removed(b, length), ", ".join([*fields, "kept binary", f"removed {span}"]))
    return done.select(*[F.col(n).alias(c) for c, n in named.items()], "kept", "removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    left = remove_repeats(documents)
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return left.select(
        "doc_id",
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
