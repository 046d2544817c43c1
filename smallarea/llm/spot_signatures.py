"""Document fingerprints made of what follows common words.

Function words such as articles and prepositions are spread evenly over prose
and rare in menus and other clutter. Each of them is an anchor; the anchor with
the chain of content words after it, up to the next anchor and two at most, is
one signature. A document's fingerprint is its set of signatures. An edit
changes only the signatures it touches, so the Jaccard likeness of two sets
follows the share of text that two documents have in common. Case and
punctuation make no difference. Where many words in a row have no anchor, as in
lists and other languages, chains of three words are chosen by their hash.

To find similar documents, sets are partitioned by length: sets of Jaccard
likeness ``t`` differ in length by a factor of ``1 / t`` at most. Within a
partition only sets that share one of their rarest signatures are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators.ranking import ordered_positions

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the a of and to in is that for it was on with "
    "der die das und den von zu mit sich auf "
    "le la les des et du un une est que "
    "de el los las en se del por y"
).split()
SIMILARITY = 0.8


def _any_of(words: list[str]) -> str:
    """Pattern of any of the words, as a prefix tree: it fails at the first letter that none has."""
    after: dict[str, list[str]] = {}
    for word in words:
        after.setdefault(word[:1], []).append(word[1:])
    ends = bool(after.pop("", None))
    branches = [letter + _any_of(rest) for letter, rest in after.items()]
    return f"(?:{'|'.join(branches)}){'?+' if ends else ''}" if branches else ""


# Texts are matched in lower case, with one space before every word and none elsewhere.
_BETWEEN = r"[^\p{L}\p{M}\p{N}]+"
_ANCHOR = _any_of(sorted(set(ANCHORS)))
_CONTENT = f" (?!{_ANCHOR}(?: |$))[^ ]++"
_CHAIN = f" {_ANCHOR}(?:{_CONTENT}){{1,2}}"
# The first three of twelve words without an anchor, from every word on; one chain in so many is chosen.
_LOOSE, ONE_IN = f"(?=((?:{_CONTENT}){{3}})(?:{_CONTENT}){{9}})", 4
# Up to three words, from every word on.
_SHORT = "(?=( [^ ]++(?: [^ ]++){0,2}))"


def signatures(text: Column) -> Column:
    """The distinct signatures of a text, each as a 32-bit hash, in ascending order.

    A text too short for any has all its chains of three words, and one
    without a word its own hash, so that equal texts always have equal sets
    and no set is empty.
    """

    def hashes(plain: Column, pattern: str, group: int) -> Column:
        return F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(group)), lambda s: F.hash(s))

    def found(plain: Column) -> Column:
        loose = F.filter(hashes(plain, _LOOSE, 1), lambda h: F.pmod(h, F.lit(ONE_IN)) == 0)
        usual = F.array_distinct(F.concat(hashes(plain, _CHAIN, 0), loose))
        # The lambdas make Spark match each pattern once, not at each mention.
        return F.transform(F.array(usual), lambda f: F.when(F.size(f) > 0, f).otherwise(F.array_distinct(hashes(plain, _SHORT, 1))))[0]

    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), _BETWEEN, " ")))
    sets = F.transform(F.array(plain), found)
    return F.transform(sets, lambda f: F.when(F.size(f) > 0, F.array_sort(f)).otherwise(F.array(F.hash(text))))[0]


def likeness(a: str | Column, b: str | Column) -> Column:
    """Jaccard likeness of two signature sets."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def as_text(found: str) -> Column:
    """A signature set as a string of eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.lpad(F.hex(s.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Classes of documents with equal signature sets, and the pairs of similar classes.

    The first table has ``doc_id`` and ``class_id`` (the smallest ``doc_id``
    of the class) for every document, the second ``a``, ``b`` and
    ``likeness`` for every two classes of ``similarity`` or more, ``a`` being
    the smaller. Null counts as an empty text; rows without a ``doc_id`` are
    left out, as they could not be named.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sets = documents.where("doc_id is not null").select("doc_id", signatures(whole).alias("found"))
    classes = sets.groupBy("found").agg(F.min("doc_id").alias("class_id"))
    members = sets.join(classes, "found").select("doc_id", "class_id")

    # Sets this short are only similar if they are equal.
    shortest = math.floor(1 / (1 - similarity) + 1e-9)
    single = classes.where(F.size("found") >= shortest).select("class_id", "found", F.explode("found").alias("signature"))
    frequency = single.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    ranked = single.join(frequency, "signature").groupBy("class_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("ranked")
    )
    size = F.size("ranked")
    part = F.floor(F.log(size.cast("double")) / math.log(1 / similarity))
    # Similar sets share one of this many rarest signatures.
    rarest = F.slice("ranked", 1, (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    indexed = ranked.select("class_id", "ranked", part.alias("part"), F.explode(rarest).alias("rare"))
    own = indexed.select("class_id", F.transform("ranked", lambda r: r["signature"]).alias("found"), "part", F.col("rare.signature").alias("signature"))
    # A set meets those in its own partition and the next.
    reach = own.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    left = reach.select(F.col("class_id").alias("x"), F.col("found").alias("x_found"), "part", "signature")
    right = own.select(F.col("class_id").alias("y"), F.col("found").alias("y_found"), "part", "signature")
    close = F.least(F.size("x_found"), F.size("y_found")) >= similarity * F.greatest(F.size("x_found"), F.size("y_found"))
    met = left.join(right, ["part", "signature"]).where((F.col("x") != F.col("y")) & close)
    scored = met.withColumn("likeness", likeness("x_found", "y_found")).where(F.col("likeness") >= similarity)
    pairs = scored.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "likeness").distinct()
    return members, pairs


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How fingerprints react to an edit, and how much unrelated neighbours resemble each other.

    Documents are taken in descending order of ``doc_id``, the first after the
    last; the edit replaces the last third of a text by the start of the next
    document. Null counts as an empty text. Each row gives one row; equal rows
    count as one document in the order. ``next_id`` is the next document's.
    """
    # Both joins below need all these columns, so Spark shuffles the texts once, with their signatures.
    whole = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", whole.alias("text"), F.xxhash64("doc_id", "text").alias("key"), signatures(whole).alias("found"))
    order = keyed.select("doc_id", "key", F.char_length("text").alias("n_chars")).distinct()
    placed = ordered_positions(order, [], [F.col("doc_id").desc_nulls_last(), F.col("key").asc()])
    after = placed.select((F.col("position") % F.col("group_size") + 1).alias("position"), F.col("key").alias("of"), (F.col("n_chars") / 3).cast("int").alias("replaced"))
    following = after.join(placed.select("position", "key"), "position").select("of", "key", "replaced")
    heads = keyed.join(following, "key").select(
        F.col("of").alias("key"), "replaced",
        F.expr("left(text, replaced)").alias("head"),
        F.col("found").alias("next_found"),
        F.col("doc_id").alias("next_id"),
    ).dropDuplicates(["key"])
    edited = F.concat(F.expr("left(text, char_length(text) - replaced)"), "head")
    both = keyed.join(heads, "key").select("doc_id", "text", "found", edited.alias("edited"), "next_found", "next_id")
    found = both.select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "found",
        signatures(F.col("edited")).alias("edited_found"),
        "next_found",
        "next_id",
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text("found").alias("fingerprint"),
        as_text("edited_found").alias("edited_fingerprint"),
        likeness("found", "edited_found").alias("near_edited"),
        likeness("found", "next_found").alias("near_next"),
        "next_id",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, with their likeness."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
