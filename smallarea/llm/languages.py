"""Telling the language of documents by which languages know their letter sequences.

For each language the frequent letter n-grams of labelled examples go into a
Bloom filter. The filters of all languages lie side by side: every slot is a
bit mask with one bit per language, so one lookup of an n-gram, the AND of its
slots, returns all languages that have it at once (64 at a time). A document's language is
the one that has the largest share of its n-grams, after taking off the share
that the filter would say it has of any n-gram at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.llm.batches import pieces
from smallarea.llm.pretokens import LETTER, character_classes, code_points

UNDETERMINED = "und"
GRAM = 4
SLOTS = 1 << 18
SLOTS_PER_GRAM = 3
# About how many examples of a language the filters learn from.
EXAMPLES_PER_LANGUAGE = 2000
# Share of a language's n-grams that one must make up to enter its filter.
LEAST_SHARE = 2e-5
# A text of SHORT_TEXT characters or more is in no known language if less of it is known than this.
LEAST_KNOWN, SHORT_TEXT = 0.1, 40


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of several languages: ``slots`` holds one bit per language, in the order of ``languages``.

    Each array of slots has up to 64 languages.
    """

    languages: list[str]
    slots: list[np.ndarray]
    false_positives: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram of lower-case letters and word edges, and the number of its text.

    Other characters count as word edges, several in a row as one. A text
    whose only word is shorter than an n-gram gives one padded n-gram.
    """
    lower = [f"{' ' * (GRAM - 2)}{text.lower()} " for text in texts]
    points = code_points("".join(lower))
    text = np.repeat(np.arange(len(lower)), np.fromiter(map(len, lower), np.int64, len(lower)))
    letter = character_classes()[points] == LETTER
    start = np.zeros(len(points) + GRAM, bool)
    lengths = np.fromiter(map(len, lower), np.int64, len(lower))
    for i in range(GRAM - 2):
        start[np.cumsum(lengths) - lengths + i] = True
    keep = letter | start[: len(points)]
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, points, 0)[keep].astype(np.uint64)
    text = text[keep]
    n = max(len(symbols) - GRAM + 1, 0)
    hashed = np.zeros(n, np.uint64)
    letters = np.zeros(n, bool)
    for i in range(GRAM):
        hashed = (hashed ^ symbols[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(31)
        letters |= symbols[i : i + n] > 0
    good = letters & (text[:n] == text[GRAM - 1 : GRAM - 1 + n])
    return hashed[good], text[:n][good]


def _slots(hashed: np.ndarray) -> list[np.ndarray]:
    return [(hashed >> np.uint64(20 * i) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(SLOTS_PER_GRAM)]


def learn_languages(examples: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters of every language among the examples, from about ``EXAMPLES_PER_LANGUAGE`` texts of each.

    Which texts are taken depends on their content alone. Rows without a text
    or language are left out; without any row the filters know no language.
    """
    rows = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], [], np.zeros(0))
    languages = sorted(sizes, key=lambda k: (-sizes[k], k))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, EXAMPLES_PER_LANGUAGE / sizes[k])])
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = rows.where(drawn < share[F.col("lang")]).select("text", number[F.col("lang")].alias("number"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            grams, text = _grams(texts)
            language = batch["number"].to_numpy()[text]
            for k in np.unique(language).tolist():
                found, n = np.unique(grams[language == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], ["number", "gram", "n"])

    counted = chosen.mapInArrow(count, "number int, gram bigint, n bigint").groupBy("number", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("number").agg(F.sum("n").alias("total"))
    frequent = counted.join(F.broadcast(totals), "number").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    # At most 1 / LEAST_SHARE n-grams of each language.
    learned = frequent.select("number", "gram").toPandas()
    grams, numbers = learned["gram"].to_numpy(np.int64).view(np.uint64), learned["number"].to_numpy()
    parts, filled = [], []
    for first in range(0, len(languages), 64):
        held = min(len(languages) - first, 64)
        own = (numbers >= first) & (numbers < first + 64)
        slots = np.zeros(SLOTS, np.uint64)
        for at in _slots(grams[own]):
            np.bitwise_or.at(slots, at, np.uint64(1) << (numbers[own] - first).astype(np.uint64))
        filled += [np.mean(slots >> np.uint64(i) & np.uint64(1)) for i in range(held)]
        parts.append(slots.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if held <= np.iinfo(t).bits)))
    return LanguageFilters(languages, parts, np.array(filled) ** SLOTS_PER_GRAM)


def _shares(texts: list[str], filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Corrected share of each text's n-grams that each language has, and the number of its n-grams."""
    grams, text = _grams(texts)
    first, *others = _slots(grams)
    n = np.bincount(text, minlength=len(texts))
    hits = np.zeros((len(texts), len(filters.languages)))
    for k, slots in enumerate(filters.slots):
        having = slots[first]
        for at in others:
            having = having & slots[at]
        for i in range(64 * k, min(64 * k + 64, len(filters.languages))):
            hits[:, i] = np.bincount(text, having >> having.dtype.type(i - 64 * k) & having.dtype.type(1), len(texts))
    wrong = filters.false_positives
    return np.clip((hits / np.maximum(n, 1)[:, None] - wrong) / (1 - wrong), 0, 1), n


def identify_languages(documents: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the share of the text's n-grams known in that language.

    Only the whole text counts. A null text, or one without a letter, is
    ``und`` with score 0, and so is every text if the filters know no language. Of equally good languages the one with most examples
    is taken. Each input row gives one row; columns with the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    rows = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch, texts in pieces(batches, text, 1 << 18):
            shares, n = _shares(texts, shared.value)
            # A last column for texts that no language is known for.
            shares = np.hstack([shares, np.full((len(texts), 1), 0.0 if not shared.value.languages else -1.0)])
            best = shares.argmax(1)
            language = np.where(n > 0, names[best], UNDETERMINED)
            score = np.where(n > 0, shares[np.arange(len(texts)), best], 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(language, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def keep_known_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents written in a language that the labelled ones among them have; columns as before.

    Texts without a letter go, and so do those of which hardly any n-gram is
    known. Texts too short to tell are kept. If no document is labelled, no
    language can be told from another, and all documents stay.
    """
    filters = learn_languages(documents, text, lang)
    if not filters.languages:
        return documents
    # The row goes along as one column, so that its own names cannot clash with those of the prediction.
    whole = documents.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    found = identify_languages(whole, filters)
    known = (F.col("score") >= LEAST_KNOWN) | (F.length("text") < SHORT_TEXT)
    return found.where((F.col("lang_pred") != UNDETERMINED) & known).select("row.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents take no part in learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    filters = learn_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
