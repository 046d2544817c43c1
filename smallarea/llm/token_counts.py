"""Counting the tokens of documents without encoding every word.

Most of a text's pre-tokens are vocabulary entries. Whether such an entry
comes out as one token is settled once, by encoding each entry alone; BPE
merges a pre-token without looking at its neighbours, so the answer holds in
every text. Counting then means looking pre-tokens up in that set, and only
those outside it are merged. Merged words are remembered by the worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.llm.batches import pieces
from smallarea.llm.pretokens import split

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Merged words that a worker remembers; beyond this many it starts afresh.
REMEMBERED_WORDS = 400_000


def single_token_words(vocabulary: str) -> list[bytes]:
    """The entries of a byte-level BPE vocabulary that encode alone as one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    entries = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    entries = [text for text in entries if text and "�" not in text]
    encoded = tokenizer.encode_batch(entries, add_special_tokens=False)
    return [text.encode() for text, e in zip(entries, encoded) if len(e.ids) == 1 and split([text])[1][0] == 1]


class _Counts(dict):
    """Tokens per pre-token: known single tokens first, merged words as they turn up."""

    def __init__(self, vocabulary: str, single: list[bytes]):
        from tokenizers import Tokenizer

        self.tokenizer, self.single = Tokenizer.from_str(vocabulary), dict.fromkeys(single, 1)
        super().__init__(self.single)

    def __missing__(self, word: bytes) -> int:
        count = len(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = count
        return count

    def trim(self) -> None:
        if len(self) > len(self.single) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.single)


def count_tokens(documents: DataFrame, vocabulary_path: str | Path, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, the length of each whole text as the vocabulary's library encodes it.

    Null counts as an empty text, which has no token. Special strings inside a
    text count as one token each, as in the library. Every input row gives one
    row; other columns pass through, except that one named ``n_tokens`` is replaced.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    special = [entry["content"] for entry in json.loads(vocabulary).get("added_tokens", [])]
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, single_token_words(vocabulary), special))
    kept = documents.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, single, special = shared.value
        counts = _Counts(vocabulary, single)
        for batch, texts in pieces(batches, text):
            parts = [[t] for t in texts]
            for mark in special:
                parts = [[q for p in ps for q in p.split(mark)] for ps in parts]
            tokens, per_part = split([p for ps in parts for p in ps])
            lengths = np.fromiter(map(counts.__getitem__, tokens), np.int64, len(tokens))
            before = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_part)])]
            n_parts = np.fromiter(map(len, parts), np.int64, len(parts))
            total = np.diff(before[np.concatenate([[0], np.cumsum(n_parts)])]) + n_parts - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total, pa.int64())], [*batch.schema.names, "n_tokens"])
            counts.trim()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(count, f"{fields}, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(documents, Path(folder, VOCABULARY_FILE))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
