"""Finding licence notices in documents, even if reworded or cut short.

The word n-grams of every notice are hashed, and of each few in a row the one
with the smallest hash is kept (winnowing), so that any longer passage taken
from a notice still holds one of them. An inverted index leads from a kept hash
to the notices that have it. Where a document has such a hash, the notice is
aligned with the words around it, inserting and leaving out words as needed but
never drifting further than a band allows. What share of the notice is matched
decides, and the matched words give the span. Licences of one family differ
in few words, so these must be among the matched ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smallarea.llm.batches import pieces
from smallarea.llm.license_templates import TELLING, TEMPLATES

GRAM, WINNOW = 3, 2
# Words that an alignment may be ahead or behind.
BAND = 8
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"[^\W_]+")


@dataclass
class NoticeIndex:
    """Notices as word numbers, and the inverted index of their winnowed n-grams."""

    names: list[str] = field(default_factory=list)
    notices: list[list[int]] = field(default_factory=list)
    words: dict[str, int] = field(default_factory=dict)
    places: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    telling: Mapping[str, str] = field(default_factory=dict)


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - GRAM + 1, 0)
    hashed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        hashed = (hashed ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    return hashed


def index_notices(templates: Mapping[str, Sequence[str]] = TEMPLATES, telling: Mapping[str, str] = TELLING) -> NoticeIndex:
    """Index of the notices in ``templates``, each of ``GRAM`` words or more; ``telling`` has patterns that their words must match."""
    index = NoticeIndex(telling=telling)
    for name, texts in templates.items():
        for text in texts:
            words = [index.words.setdefault(w, len(index.words) + 1) for w in _WORD.findall(text.lower())]
            if len(words) < GRAM:
                raise ValueError(f"a notice of {name} has fewer than {GRAM} words")
            hashes = _gram_hashes(np.array(words)).tolist()
            kept = {min(range(i, min(i + WINNOW, len(hashes))), key=hashes.__getitem__) for i in range(max(1, len(hashes) - WINNOW + 1))}
            for at in sorted(kept):
                index.places.setdefault(hashes[at], []).append((len(index.notices), at))
            index.names.append(name), index.notices.append(words)
    return index


def align(notice: Sequence[int], words: Sequence[int], start: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``words[start:]``, with the first and last place that match.

    A notice word at place i is looked for at places within ``band`` of ``start + i``.
    Of equally many words the shortest span counts.
    """
    # Per place in the band: words matched, and minus the span's length and its first and last place.
    none = (0, 0, -1, -1)
    row = [none] * (2 * band + 2)
    for i, word in enumerate(notice):
        new = [none] * (2 * band + 2)
        for j in range(2 * band + 1):
            at = start + i + j - band
            # row[j] is one place back in both; row[j + 1] leaves out the notice's word; new[j - 1] leaves out the document's.
            best = max(row[j + 1], new[j - 1] if j else none)
            if 0 <= at < len(words) and words[at] == word:
                n, _, first, _ = row[j]
                first = at if n == 0 else first
                best = max(best, (n + 1, first - at, first, at))
            new[j] = best
        row = new
    n, _, first, last = max(row)
    return n, first, last


def notices_in(text: str, said: list[str], numbers: np.ndarray, hits: np.ndarray, index: NoticeIndex, least: float) -> list[dict]:
    """The notices in one text, given with its words, of overlapping ones that with most matched words; spans in characters."""
    words = numbers.tolist()
    hashes = _gram_hashes(numbers)
    starts = sorted({(notice, at - place) for at in hits.tolist() for notice, place in index.places[int(hashes[at])]})
    found, before = [], (-1, 0)
    for notice, start in starts:
        # Starts within a band's reach of each other lead to the same alignment.
        if notice == before[0] and start - before[1] <= BAND // 2:
            continue
        before = (notice, start)
        n, first, last = align(index.notices[notice], words, start)
        coverage = n / len(index.notices[notice])
        name = index.names[notice]
        if coverage >= least and re.search(index.telling.get(name, ""), " ".join(said[first : last + 1])):
            found.append((n, coverage, first, last, name))
    chosen: list[tuple] = []
    for one in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
        if all(one[3] < c[2] or c[3] < one[2] for c in chosen):
            chosen.append(one)
    if not chosen:
        return []
    spans = [m.span() for m in _WORD.finditer(text.lower())]
    return [
        {"license": name, "coverage": coverage, "start": spans[first][0], "end": spans[last][1]}
        for _, coverage, first, last, name in sorted(chosen, key=lambda c: c[2])
    ]


def scan_licenses(documents: DataFrame, index: NoticeIndex | None = None, least: float = LEAST_COVERAGE, text: str = "text") -> DataFrame:
    """One row for every licence notice found, with the document's other columns.

    ``license`` names the notice, ``coverage`` is the share of its words found
    in order, ``start`` and ``end`` are its span in characters of the
    lower-cased text. Case and punctuation make no difference. Documents
    without a notice, null texts among them, give no row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index or index_notices())
    rest = documents.drop("license", "coverage", "start", "end", text)
    rows = documents.select(*rest.columns, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        known = np.array(sorted(index.places), np.uint64)
        for batch, texts in pieces(batches, text):
            found = [_WORD.findall(t.lower()) for t in texts]
            ends = np.cumsum([len(f) for f in found])
            number = index.words.get
            numbers = np.fromiter((number(w, 0) for f in found for w in f), np.int64, int(ends[-1]))
            hits = np.flatnonzero(np.isin(_gram_hashes(numbers), known))
            owner = np.searchsorted(ends, hits, side="right")
            inside = hits + GRAM <= ends[owner]
            hits, owner = hits[inside], owner[inside]
            at, rows = [], []
            for i in np.unique(owner).tolist():
                first = int(ends[i]) - len(found[i])
                notices = notices_in(texts[i], found[i], numbers[first : int(ends[i])], hits[owner == i] - first, index, least)
                at += [i] * len(notices)
                rows += notices
            kept = {name: batch[name].take(pa.array(at, pa.int64())) for name in batch.schema.names if name != text}
            own = {name: pa.array([r[name] for r in rows], kind) for name, kind in _COLUMNS.items()}
            yield pa.RecordBatch.from_pydict(kept | own)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
    return rows.mapInArrow(scan, ", ".join([*fields, "license string, coverage double, start int, end int"]))


_COLUMNS = {"license": pa.string(), "coverage": pa.float64(), "start": pa.int32(), "end": pa.int32()}


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
