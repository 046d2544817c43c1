"""Encoding documents with a byte-level BPE vocabulary, and decoding them.

Words repeat far more often than they are new, so each distinct word is
encoded once for the whole corpus:

1. Documents are cut into blocks of a few MB. A block keeps, for every
   position of its texts, the number of the pre-token there, and sends its
   distinct pre-tokens to buckets by hash.
2. Every bucket encodes each distinct pre-token it receives once and sends the
   ids back to the blocks that asked.
3. Every block puts the ids at their positions.

What is shuffled is a block's word list and positions, packed as bytes, not
one row per word occurrence. Blocks have a bounded size whatever the corpus,
every task has one bucket, and a very common word reaches it once per block.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.llm.batches import pieces, stretches
from smallarea.llm.pretokens import split

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 8 << 20
# Distinct words whose ids a bucket keeps at hand; beyond this many it starts afresh.
REMEMBERED_WORDS = 1_000_000
# Keys that lead to a bucket, about. Rows are grouped by key, so a group is that part of a bucket.
KEYS_PER_BUCKET = 64

_SHIPPED = "place bigint, block bigint, bucket int, content binary, positions binary"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: base64 and a number on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, equal byte places together."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _rows_as_bytes(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _keys_of_buckets(spark: SparkSession, buckets: int) -> list[list[int]]:
    """Keys below 0 for every bucket, chosen so that hash partitioning gives each bucket a partition of its own."""
    keys: list[list[int]] = [[] for _ in range(buckets)]
    numbers = spark.range(-KEYS_PER_BUCKET * buckets, 0)
    for partition, key in numbers.select(F.pmod(F.hash("id"), F.lit(buckets)), "id").collect():
        keys[partition].append(key)
    return keys


def _blocks(batches: Iterator[pa.RecordBatch], text: str, keys: list[list[int]]) -> Iterator[pa.RecordBatch]:
    """One row with the positions of each block, and one with its words for each bucket."""
    schema = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("bucket", pa.int32()), ("content", pa.binary()), ("positions", pa.binary())])
    block, buckets = TaskContext.get().partitionId() << 32, len(keys)
    numbers, rows, positions, counts, chars = _Numbers(), [], [], [], 0

    def shipped() -> pa.RecordBatch:
        words = list(numbers)
        bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        at = place[np.concatenate(positions)] if words else np.zeros(0, np.uint32)
        per_text = np.concatenate(counts)
        out = [(block, block, -1, _rows_as_bytes(rows), _pack(np.concatenate([[len(per_text)], per_text, at])))]
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i in np.flatnonzero(np.diff(edges)).tolist():
            own = [words[k] for k in order[edges[i] : edges[i + 1]].tolist()]
            lengths = np.fromiter(map(len, own), np.int64, len(own))
            key = keys[i][zlib.crc32(b"%d" % block) % len(keys[i])]
            out.append((key, block, i, zstandard.compress(b"".join(own), 1), _pack(lengths)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    for batch, texts in pieces(batches, text):
        tokens, per_text = split(texts)
        positions.append(np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens)))
        counts.append(per_text)
        rows.append(batch.drop_columns([text]) if batch.num_columns > 1 else batch.select([]))
        chars += sum(map(len, texts))
        if chars >= BLOCK_CHARS:
            yield shipped()
            block += 1
            numbers, rows, positions, counts, chars = _Numbers(), [], [], [], 0
    if rows:
        yield shipped()


def _encoded_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The ids of each block's words in one bucket, every distinct word encoded once."""
    import tiktoken

    encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    known: dict[bytes, list[int]] = {}
    for batch in batches:
        for row in batch.filter(pc.greater_equal(batch["bucket"], 0)).to_pylist():
            text = zstandard.decompress(row["content"])
            edges = [0, *np.cumsum(_unpack(row["positions"])).tolist()]
            words = [text[a:b] for a, b in zip(edges, edges[1:])]
            for word in words:
                if word not in known:
                    known[word] = encoding.encode_ordinary(word.decode())
            ids = [known[word] for word in words]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for word in ids for i in word), np.int64, int(lengths.sum()))
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "bucket": row["bucket"], "ids": _pack(flat), "lengths": _pack(lengths)}],
                schema=pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("ids", pa.binary()), ("lengths", pa.binary())]),
            )
            if len(known) > REMEMBERED_WORDS:
                known.clear()


def _assembled(block: pa.Table, words: pa.Table, schema: pa.Schema) -> pa.Table:
    """The rows of one block with their token ids."""
    block = block.filter(pc.less(block["bucket"], 0))
    if not block.num_rows:
        return schema.empty_table()
    row = block.to_pylist()[0]
    rows = pa.ipc.open_stream(row["content"]).read_all()
    numbers = _unpack(row["positions"]).astype(np.int64)
    per_text, at = numbers[1 : 1 + numbers[0]], numbers[1 + numbers[0] :]
    found = words.sort_by("bucket").to_pylist()
    ids = np.concatenate([np.zeros(0, np.uint32), *(_unpack(w["ids"]) for w in found)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(_unpack(w["lengths"]) for w in found)]).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = ids[stretches(starts[at], lengths[at])].astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.concatenate([[0], np.cumsum(per_text)])]
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
    return pa.Table.from_arrays([*rows.columns, tokens], schema=schema)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` (array of int) in place of the text column.

    Every whole text is encoded as the vocabulary's library would, without
    special tokens; null counts as an empty text and gives an empty array.
    Each input row, repeated ones included, gives one row. A column already
    named ``token_ids`` is replaced.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _keys_of_buckets(spark, buckets)
    shared = spark.sparkContext.broadcast(ranks)
    rows = documents.drop("token_ids")
    rest = rows.drop(text)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
    # Both uses below read this one shuffle.
    shipped = rows.mapInArrow(lambda b: _blocks(b, text, keys), _SHIPPED).repartition(buckets, "place")
    words = shipped.mapInArrow(lambda b: _encoded_words(b, shared.value), "block bigint, bucket int, ids binary, lengths binary")
    schema = rest.limit(0).toArrow().schema.append(pa.field("token_ids", pa.list_(pa.int32())))
    both = shipped.groupBy("place").cogroup(words.groupBy("block"))
    return both.applyInArrow(lambda block, found: _assembled(block, found, schema), ", ".join([*fields, "token_ids array<int>"]))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes that its ``token_ids`` stand for.

    Null ids decode to no bytes. An id outside the vocabulary is an error.
    """
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    lengths = np.fromiter(map(len, table), np.int64, len(table))
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(table), np.uint8), lengths))
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, lengths = shared.value
        starts = np.cumsum(lengths) - lengths
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = batch["token_ids"]
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                flat = ids.flatten().to_numpy()
                data = content[stretches(starts[flat], lengths[flat])].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[flat])])[np.concatenate([[0], np.cumsum(counts)])]
                edges = ends.tolist()
                texts = pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(decode, f"{fields}, decoded binary")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, ranks), ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
