"""Encoding documents with a SentencePiece BPE model, and decoding them.

A text is cut wherever no piece of the vocabulary has the two characters side
by side, as no merge can cross such a place. The words between the cuts repeat
a lot, so a worker merges each distinct word once. All new words of a batch are
merged together, in flat arrays of symbols:

1. Every two neighbours within a word get the rank of the piece they form.
2. Each word merges its pairs of the lowest rank, from left to right.
3. The arrays are compacted, and words without a pair left drop out.

The library merges one pair at a time. The result is the same, unless a merge
at once allows a better one that reaches the next pair; for such merges a word
takes one pair in each round. Long words take them one by one from a heap, so
time grows little faster than their length.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.llm.batches import pieces, stretches
from smallarea.llm.pretokens import code_points

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Longer words are merged pair by pair.
LONG_WORD = 200
# Distinct words that a worker remembers; beyond this many it starts afresh.
REMEMBERED_WORDS = 500_000

_NEIGHBOUR_BITS = 22
# Symbols up to here are pieces; a character without a piece is this number plus its code point.
_CHARACTER = 1 << 30
_NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceVocabulary:
    """What merging and decoding need to know of a model; its size depends on the vocabulary alone.

    ``pairs`` has a sorted key for every two symbols that form a piece, with
    that piece's number, its rank and whether its merges must be done singly.
    """

    model: bytes
    symbols: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    single: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]
    starts_with_mark: np.ndarray


def _neighbour_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - _NEIGHBOUR_BITS)).astype(np.int64)


def read_vocabulary(path: str | Path) -> PieceVocabulary:
    """The vocabulary of a BPE model file with byte fallback and no symbols defined by its user."""
    import sentencepiece

    model = Path(path).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    numbers = range(library.get_piece_size())
    names = [library.id_to_piece(i) for i in numbers]
    byte_ids = np.array([i for i in numbers if library.is_byte(i)])
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    plain = [i for i in numbers if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
    number = {names[i]: i for i in plain}
    order = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
    rank = {names[i]: order[library.get_score(i)] for i in plain}

    def symbol(text: str) -> int | None:
        return number.get(text, _CHARACTER + ord(text) if len(text) == 1 else None)

    def halves(text: str) -> list[tuple[str, str]]:
        cuts = ((text[:k], text[k:]) for k in range(1, len(text)))
        return [(a, b) for a, b in cuts if symbol(a) is not None and symbol(b) is not None]

    # A merge is done singly if the new piece can at once join a neighbour that neither half would have joined before.
    single = set()
    for text, own in rank.items():
        for a, b in halves(text):
            single |= {(x, y) for x, y in halves(a) if own <= rank[a] <= rank.get(y + b, _NEVER)}
            single |= {(x, y) for x, y in halves(b) if own <= rank[b] <= rank.get(a + x, _NEVER)}
    rows = sorted((symbol(a) << 32 | symbol(b), number[text], own, (a, b) in single) for text, own in rank.items() for a, b in halves(text))
    pairs, merged, ranks, alone = zip(*rows)

    symbols = np.arange(0x110000, dtype=np.int32) + _CHARACTER
    for text, i in number.items():
        if len(text) == 1:
            symbols[ord(text)] = i
    adjacent = np.array([(ord(a), ord(b)) for text in number for a, b in zip(text, text[1:])])
    neighbours = np.zeros(1 << _NEIGHBOUR_BITS, bool)
    neighbours[_neighbour_slots(adjacent[:, 0], adjacent[:, 1])] = True
    surfaces = [b"" if library.is_control(i) else name.replace(SPACE_MARK, " ").encode() for i, name in enumerate(names)]
    surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
    for value, i in enumerate(byte_ids.tolist()):
        surfaces[i] = bytes([value])
    return PieceVocabulary(
        model, symbols, neighbours, np.array(pairs), np.array(merged, np.int32), np.array(ranks, np.int32), np.array(alone),
        byte_ids.astype(np.int32), surfaces, np.array([i in rank and i.startswith(SPACE_MARK) for i in names]),
    )


def _look_up(left: np.ndarray, right: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``pairs`` and rank of the pieces that neighbours form; the rank of those that form none is the highest."""
    keys = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return at, np.where(vocabulary.pairs[at] == keys, vocabulary.ranks[at], _NEVER)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that remain of each word when no pair forms a piece, and how many each has; words are not empty."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    done = []
    while len(symbols):
        at, rank = _look_up(symbols[:-1], symbols[1:], vocabulary)
        rank[word[1:] != word[:-1]] = _NEVER
        rank = np.append(rank, _NEVER)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(first, append=len(word))
        best = np.minimum.reduceat(rank, first)
        finished = best == _NEVER
        chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank != _NEVER))
        # Of overlapping pairs every other one goes, counted from the left.
        run_start = np.diff(chosen, prepend=-2) != 1
        in_run = np.arange(len(chosen)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        leftmost = np.diff(word[chosen], prepend=-1) != 0
        alone = np.zeros(int(word[-1]) + 1, bool)
        alone[word[chosen[vocabulary.single[at[chosen]]]]] = True
        chosen = chosen[np.where(alone[word[chosen]], leftmost, in_run % 2 == 0)]
        symbols[chosen] = vocabulary.merged[at[chosen]]
        left = np.repeat(~finished, sizes)
        if finished.any():
            done.append((word[~left], symbols[~left]))
        left[chosen + 1] = False
        word, symbols = word[left], symbols[left]
    words, found = (np.concatenate(part) for part in zip(*done)) if done else (np.zeros(0, np.int64), symbols)
    return found[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


def merge_long_word(symbols: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """What ``merge_words`` leaves of one word, with one merge after another."""
    at, rank = _look_up(symbols[:-1], symbols[1:], vocabulary)
    formed = {}
    waiting = []
    now = symbols.tolist()
    for i, (r, k) in enumerate(zip(rank.tolist(), at.tolist())):
        if r != _NEVER:
            waiting.append((r, i, now[i], now[i + 1], k))
    heapq.heapify(waiting)
    after, before = list(range(1, len(now) + 1)), list(range(-1, len(now) - 1))
    while waiting:
        _, i, a, b, k = heapq.heappop(waiting)
        j = after[i]
        if now[i] != a or j == len(now) or now[j] != b:
            continue
        now[i], now[j] = int(vocabulary.merged[k]), None
        after[i] = after[j]
        if after[j] < len(now):
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x < 0 or y == len(now):
                continue
            pair = now[x], now[y]
            if pair not in formed:
                place, r = _look_up(np.array(pair[:1]), np.array(pair[1:]), vocabulary)
                formed[pair] = int(place[0]), int(r[0])
            k, r = formed[pair]
            if r != _NEVER:
                heapq.heappush(waiting, (r, x, *pair, k))
    return np.array([s for s in now if s is not None], symbols.dtype)


class _Words(dict):
    """Numbers words in the order in which they first appear, and keeps their ids."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary, self.new = vocabulary, []
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        self.new.append(word)
        return self[word]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, one after another, and how many each has."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.ids, self.lengths = self.ids[:0], self.lengths[:0]
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            ids, lengths = self._merged(self.new)
            self.new = []
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[numbers]
        return self.ids[stretches(starts[numbers], lengths)], lengths

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary
        symbols = vocabulary.symbols[code_points("".join(words))]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        is_long = lengths > LONG_WORD
        short, counts = merge_words(symbols[np.repeat(~is_long, lengths)], lengths[~is_long], vocabulary)
        ends = np.cumsum(lengths)
        long = [merge_long_word(symbols[ends[i] - lengths[i] : ends[i]], vocabulary) for i in np.flatnonzero(is_long).tolist()]
        left = np.empty(len(words), np.int64)
        left[~is_long], left[is_long] = counts, list(map(len, long))
        found = np.empty(int(left.sum()), np.int32)
        from_long = np.repeat(is_long, left)
        found[~from_long], found[from_long] = short, np.concatenate([short[:0], *long])
        # Characters without a piece become the pieces of their bytes.
        unknown = found >= _CHARACTER
        points = found[unknown] - _CHARACTER
        width = np.ones(len(found), np.int64)
        width[unknown] += (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(found, width)
        data = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, width)] = vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
        return ids, np.diff(np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(left)])])


def _split(texts: list[str], neighbours: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The words of all texts, in order, and how many each text has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    joined = "".join(texts)
    points = code_points(joined)
    start = np.ones(len(points), bool)
    start[1:] = ~neighbours[_neighbour_slots(points[:-1], points[1:])]
    start[(ends - lengths)[lengths > 0]] = True
    counts = np.diff(np.concatenate([[0], np.cumsum(start)])[np.concatenate([[0], ends])])
    edges = [*np.flatnonzero(start).tolist(), len(joined)]
    return [joined[a:b] for a, b in zip(edges, edges[1:])], counts


def encode_documents(documents: DataFrame, vocabulary: PieceVocabulary, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` (array of int) in place of the text column.

    Every whole text is encoded as the model's library would, without begin or
    end ids; null counts as an empty text and gives an empty array. Each input
    row, repeated ones included, gives one row. A column already named
    ``piece_ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.drop("piece_ids") if text != "piece_ids" else documents

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        normalizer = sentencepiece.SentencePieceNormalizer(model_proto=shared.value.model)
        known = _Words(shared.value)
        for batch, texts in pieces(batches, text):
            words, per_text = _split(normalizer.normalize(texts), shared.value.neighbours)
            ids, lengths = known.encode(words)
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_text)])]
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            others = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*others.columns, found], [*others.schema.names, "piece_ids"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop(text).schema.fields]
    return rows.mapInArrow(encode, ", ".join([*fields, "piece_ids array<int>"]))


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with ``decoded`` (string), the text that its ``piece_ids`` stand for.

    Null ids decode to an empty text, bytes that are no UTF-8 to one
    replacement character each. Ids of control symbols, such as begin and end,
    are skipped. An id outside the vocabulary is an error.
    """
    lengths = np.fromiter(map(len, vocabulary.surfaces), np.int64, len(vocabulary.surfaces))
    content = np.frombuffer(b"".join(vocabulary.surfaces), np.uint8)
    shared = encoded.sparkSession.sparkContext.broadcast((content, lengths, vocabulary.starts_with_mark))
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("replace-each-byte", _replace_each_byte)
        content, lengths, starts_with_mark = shared.value
        starts = np.cumsum(lengths) - lengths
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = batch["piece_ids"]
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                flat = ids.flatten().to_numpy()
                data = content[stretches(starts[flat], lengths[flat])].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[flat])])
                edges = ends[np.concatenate([[0], np.cumsum(counts)])]
                # The first piece of a text brings a space that the text does not have.
                visible = np.flatnonzero(lengths[flat])
                opening = np.searchsorted(ends[:-1][visible], edges[:-1])
                skip = np.zeros(len(counts), np.int64)
                some = edges[1:] > edges[:-1]
                skip[some] = starts_with_mark[flat[visible[opening[some]]]]
                texts = [data[a:b].decode("utf-8", "replace-each-byte") for a, b in zip((edges[:-1] + skip).tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(decode, f"{fields}, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    vocabulary = read_vocabulary(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, vocabulary), vocabulary)
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
