"""Corpus operators against brute force, exact round trips and the tokenizers' own libraries, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from smallarea.llm import (
    byte_pairs,
    languages,
    licenses,
    mixing,
    neighbours,
    repeated_text,
    similar_hashes,
    spot_signatures,
    token_counts,
)

RANKS = Path(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
VOCABULARY = Path(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def left_by_brute_force(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(i, i + length)}
        yield bytes(b for i, b in enumerate(t) if i not in gone)


@pytest.mark.parametrize("large_group", [2, 200_000])
def test_repeats_are_removed_as_by_brute_force(spark, odd_documents, large_group):
    for length in (40, 200):
        texts = [(r.text or "").encode() for r in odd_documents.collect()]
        left = repeated_text.remove_repeats(odd_documents, length=length, large_group=large_group)
        assert Counter(bytes(r.kept) for r in left.collect()) == Counter(left_by_brute_force(texts, length))
    assert left.columns == ["doc_id", "source", "lang", "n_tokens", "kept", "removed"]


@pytest.mark.parametrize("large_group", [1, 200_000])
def test_unique_text_of_several_slices_stays(spark, large_group):
    # Made-up letters, and a copy of a passage across the end of the first slice.
    size = repeated_text.SLICE
    letters = np.random.default_rng(3).integers(97, 123, 2 * size + 5000, np.uint8).tobytes().decode()
    texts = [letters, "start " + letters[size - 300 : size + 250] + " end"]
    left = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), large_group=large_group)
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in left.collect()}
    assert [found[i][0] for i in (0, 1)] == list(left_by_brute_force([t.encode() for t in texts], repeated_text.LENGTH))
    assert found[0][1] == [(size - 300, size + 250)]


def test_encoding_equals_the_library_and_decodes(spark, odd_documents):
    import tiktoken

    ranks = byte_pairs.read_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(odd_documents, ranks), ranks).collect()
    expected = Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in odd_documents.collect())
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in decoded) == expected


def test_token_counts_equal_the_library(spark, odd_documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(VOCABULARY))
    counted = token_counts.count_tokens(odd_documents, VOCABULARY)
    expected = Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_documents.collect())
    assert rows_of(counted, "doc_id", "n_tokens") == expected


def test_languages_are_told_apart(spark):
    # Made-up examples in two languages.
    english = ["the quick dog runs through the old town", "they were thinking of the other thing", "this is what the weather does"]
    german = ["der schnelle Hund läuft durch die alte Stadt", "sie dachten an die andere Sache", "das macht das Wetter hier nicht"]
    examples = spark.createDataFrame([(t, k) for k, ts in (("en", english), ("de", german)) for t in ts] + [(None, "en"), ("x", None)], "text string, lang string")
    filters = languages.learn_languages(examples)
    asked = spark.createDataFrame([("the other town",), ("die andere Stadt",), ("123 !",), (None,), ("",)], "text string")
    found = {r.text: (r.lang_pred, r.score) for r in languages.identify_languages(asked, filters).collect()}
    assert found["the other town"][0] == "en" and found["die andere Stadt"][0] == "de"
    assert found["123 !"] == found[None] == found[""] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found.values())


def test_languages_of_held_out_documents(spark, sf001):
    found = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def plain_fingerprint(text, words=4):
    import xxhash

    found = text.encode().lower().split()
    shingles = [b" ".join(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd_documents):
    rows = odd_documents.collect()
    found = similar_hashes.near_duplicate_groups(odd_documents).collect()
    prints = [(r.doc_id, plain_fingerprint(r.text or "")) for r in rows]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter(prints)
    kept = similar_hashes.keep_one_of_each_group(odd_documents)
    assert kept.count() == len({r.component_id for r in found}) and kept.columns == odd_documents.columns


def test_every_group_keeps_a_row_whatever_its_ids(spark):
    # Made-up texts: unrelated ones without an id, and an id that a duplicate shares with a text of its own.
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, words[0], 1), (None, words[1], 1), (None, words[1], 1), (1, words[2], 1), (2, words[2], 1), (2, words[3], 1), (3, words[4], 1), (3, words[5], 1)]
    kept = similar_hashes.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert rows_of(kept, "doc_id", "text") == Counter(zip([None, None, 1, 2, 3, 3], words))


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_links_connect_what_brute_force_connects(spark, distance):
    rng = np.random.default_rng(distance)
    prints = rng.integers(0, 1 << 64, 40, np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (len(prints), 4), np.uint64), axis=1)
        prints = np.unique(np.concatenate([prints, prints ^ flips]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")

    def groups(pairs):
        label = {p: p for p in prints.tolist()}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance)
    links = [(r.a % 2**64, r.b % 2**64) for r in similar_hashes.link_fingerprints(df, distance).collect()]
    assert groups(links) == groups(prints[near].tolist())


def test_mix_reaches_targets(spark, odd_documents):
    rng = np.random.default_rng(5)
    rows = [(i, ["a", "b", "c", None][i % 4], int(n)) for i, n in enumerate(rng.integers(0, 60, 2000))]
    planned = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).cache()
    again = mixing.plan_copies(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long"))
    assert rows_of(planned, "doc_id", "copies") == rows_of(again, "doc_id", "copies")
    per_source = planned.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in per_source) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(r.taken - r.target) <= 60 and r.most <= 2 and r.target <= 2 * r.source_size for r in per_source)
    # Weights 5, 2, 1, 5: the sources by name, null last. The first and last are full, the others share 2 to 1.
    targets = {r.source: r.target / r.source_size for r in per_source}
    assert targets["a"] == targets[None] == 2 and targets["b"] > targets["c"]
    assert mixing.mix_documents(odd_documents).columns == odd_documents.columns


def test_neighbours_of_many_vectors(spark):
    # Made-up vectors around a few hundred centres, more than a window holds, and blocks of queries smaller than the curve.
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 16))[rng.integers(0, 300, 12_000)] + rng.normal(size=(12_000, 16)) / 4).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    queries = np.arange(0, 12_000, 50)
    scores = unit[queries] @ unit.T
    scores[np.arange(len(queries)), queries] = -2
    nearest = {(int(q), int(i)) for q, row in zip(queries, np.argsort(-scores, axis=1)[:, :5]) for i in row}
    asked = F.col("vec_id") % 50 == 0
    found = [rows_of(neighbours.nearest_neighbours(rows, asked, query_block=b), "query_id", "vec_id") for b in (3000, neighbours.QUERY_BLOCK)]
    assert found[0] == found[1] and len(found[0]) == len(nearest)
    assert len(nearest & set(found[0])) >= 0.9 * len(nearest)


def test_every_task_has_one_bucket(spark):
    keys = byte_pairs._keys_of_buckets(spark, 50)
    rows = spark.createDataFrame([(k, i) for i, own in enumerate(keys) for k in own], "place long, bucket int").repartition(50, "place")
    per_task = rows.groupBy(F.spark_partition_id()).agg(F.count_distinct("bucket").alias("buckets")).collect()
    assert len(per_task) == 50 and all(r.buckets == 1 for r in per_task)


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 8)).astype(np.float32)
    vectors[20:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    expected = Counter()
    for q in (0, 50, 100):
        scores = np.round(unit @ unit[q], 10)
        scores[q] = -2
        expected += Counter((q, rank + 1, int(i)) for rank, i in enumerate(np.lexsort((np.arange(150), -scores))[:5]))
    assert rows_of(found, "query_id", "rank", "vec_id") == expected


def test_similar_signature_sets(spark, odd_documents):
    base = [f"the thing{i} runs" for i in range(20)]
    texts = [" ".join(base), " ".join(base[:19] + ["the other end"]), " ".join(base[:8]), " ".join(base)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members, pairs = spot_signatures.similar_documents(documents)
    assert rows_of(members, "doc_id", "class_id") == Counter([(0, 0), (1, 1), (2, 2), (3, 0)])
    assert [(r.a, r.b, round(r.likeness, 3)) for r in pairs.collect()] == [(0, 1, round(19 / 21, 3))]
    compared = spot_signatures.compare_with_next(documents).collect()
    edited = texts[0][: len(texts[0]) - len(texts[0]) // 3] + texts[3][: len(texts[0]) // 3]
    assert next(r for r in compared if r.doc_id == 0).edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert spot_signatures.compare_with_next(odd_documents).count() == odd_documents.count()


def test_edits_leave_most_signatures_whatever_the_writing(spark):
    # Made-up texts: capitals, punctuation at every word, another alphabet, a list of names; each with its last quarter replaced.
    texts = [
        " ".join(f"THE THING{i} RUNS" for i in range(40)), " ".join(f"(the) thing{i}, runs;" for i in range(40)),
        " ".join(f"слово{i}" for i in range(120)), " ".join(f"Name{i}," for i in range(120)),
    ]
    rows = [(i, t, " ".join(t.split()[:90] + [f"the new{k} end" for k in range(10)])) for i, t in enumerate(texts)]
    sets = spark.createDataFrame(rows, "id long, text string, edited string").select(
        "id", spot_signatures.signatures(F.col("text")).alias("a"), spot_signatures.signatures(F.col("edited")).alias("b")
    )
    assert all(r[0] > 0.4 for r in sets.select(spot_signatures.likeness("a", "b")).collect())
    plain = spark.createDataFrame([("The cat, on THE mat.", "the cat on the mat")], "a string, b string")
    assert plain.select(spot_signatures.signatures(F.col("a")) == spot_signatures.signatures(F.col("b"))).first()[0]


def test_licence_notices(spark):
    # Made-up texts around notices.
    texts = ["Intro. LICENSED under the Apache license version 2.0, more", "released under MIT", None, "", "Released under the MIT Licence"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(documents, least=0.8).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in sorted(found)] == [(0, "Apache-2.0", 1.0), (4, "MIT", 0.8)]
    first = min(found)
    assert texts[0][first.start : first.end] == "LICENSED under the Apache license version 2.0"


def test_documents_without_labels_stay(spark, odd_documents):
    bare = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    filters = languages.learn_languages(bare)
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(bare, filters).collect()} == {("und", 0.0)}
    assert languages.keep_known_languages(bare).count() == bare.count()


def test_more_languages_than_a_mask_has_bits(spark):
    # Seventy made-up languages, each with words of its own.
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(f"{letters[i % 26]}{letters[i // 26]}{letters[(i * 7 + k) % 26]}{letters[k]}o" for k in range(20)) for i in range(70)]
    examples = spark.createDataFrame([(t, f"l{i}") for i, t in enumerate(texts)], "text string, lang string")
    found = languages.identify_languages(examples, languages.learn_languages(examples))
    assert found.where("lang = lang_pred").count() == 70


def test_predictions_equal_those_of_exact_sets(spark, sf001):
    # The filters' languages, asked with sets of n-grams in place of Bloom filters.
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) between 200 and 2000").limit(300)
    rows = documents.collect()
    filters = languages.learn_languages(documents)
    counts = {k: Counter(languages._grams([r.text for r in rows if r.lang == k])[0].tolist()) for k in filters.languages}
    known = {k: {g for g, n in c.items() if n >= languages.LEAST_SHARE * c.total()} for k, c in counts.items()}

    def best(text):
        grams = languages._grams([text])[0].tolist()
        return max(filters.languages, key=lambda k: sum(g in known[k] for g in grams))

    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(documents, filters).collect()}
    assert sum(found[r.doc_id] == best(r.text) for r in rows) >= 0.99 * len(rows)


def test_columns_with_names_used_inside_pass_through(spark, odd_documents):
    names = ["_key", "_copies", "_copy", "_place", "row", "lang_pred", "score", "found", "position"]
    clashing = odd_documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for step in (languages.keep_known_languages, similar_hashes.keep_one_of_each_group, mixing.mix_documents):
        kept = step(clashing)
        assert kept.columns == clashing.columns
        rows = kept.where("doc_id is not null").collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_equal_rows_share_their_ranges(spark):
    # A made-up text without repeats of its own, three hundred times, and once with another end.
    text = " ".join(f"word{i * 7919 % 10007}" for i in range(300))
    rows = [(1, text)] * 300 + [(2, text[:1500] + "; another end")]
    left = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in left) == {(1, b""): 300, (2, b"; another end"): 1}
    ranges = repeated_text._repeats(spark.createDataFrame([(i and 1, t.encode()) for i, t in rows[:-1]], "doc_key long, bytes binary"), 200, 200_000)
    assert max(len(r.found) for r in ranges.collect()) <= len(text)


def test_groups_equal_brute_force(spark, odd_documents):
    rows = [(r.doc_id, plain_fingerprint(r.text or "")) for r in odd_documents.collect()]
    prints = {p for _, p in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    smallest = {p: min(i for i, q in rows if i is not None and q in group[p]) for p in prints if any(i is not None and q in group[p] for i, q in rows)}
    found = similar_hashes.near_duplicate_groups(odd_documents).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, smallest.get(p)) for i, p in rows)


def test_edited_texts_equal_brute_force(spark, odd_documents):
    # Ids must be unique for a next document to be defined.
    documents = odd_documents.where("doc_id not in (3, 7)").select("doc_id", "text")
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), reverse=True)
    found = {r.doc_id: r for r in spot_signatures.compare_with_next(documents).collect()}
    prints = {i: r.fingerprint for i, r in found.items()}
    for (i, text), (after, following) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (found[i].n_chars, found[i].edited_sha256, found[i].next_id) == (len(text), hashlib.sha256(edited.encode()).hexdigest(), after)
        a, b = ({p[k : k + 8] for k in range(0, len(p), 8)} for p in (prints[i], prints[after]))
        assert found[i].near_next == pytest.approx(len(a & b) / len(a | b))


ARTICLES = [
    # Reader comments marked up as articles, and a teaser in a sidebar.
    ('<article><p>a</p><section class="comments"><article class="comment-body">no</article></section><p>b</article>', ["a", "b"]),
    ("<aside><article>teaser</article></aside><article>x</article>", ["x"]),
    # An id that says what a heading is about, and an attribute that only ends in id.
    ('<article><h2 id="related-work">Related</h2><div data-grid="ad">kept</div></article>', ["Related", "kept"]),
    ('<div class="post has-sidebar"><article>x</article></div>', ["x"]),
    # A notice without an end tag, a banner that was never closed, parts removed from within a sentence.
    ('<article><p class="notice">n<p>rest</article>', ["rest"]),
    ('<div class="banner"><p>x<article>text</article>', ["text"]),
    ('<article><p>one <button>x</button>two <span class="ad">y</span>three</p></article>', ["one two three"]),
]


def test_relatives_of_a_licence_are_told_apart(spark):
    gnu = "free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}"
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    )
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    texts = {
        "This program is " + gnu.format("General Public License", "2"): "GPL-2.0",
        "This program is " + gnu.format("General Public License", "3"): "GPL-3.0",
        "This library is " + gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        "This library is " + gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        "This program is " + gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.": "GPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        bsd.format(""): "BSD-2-Clause",
        bsd.format(third): "BSD-3-Clause",
        "Licensed under CC BY-ND 4.0.": None,
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under the BSD License.": None,
    }
    found = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in texts], "whole string, text string")).collect()
    assert {(r.whole, r.license) for r in found} == {(t, name) for t, name in texts.items() if name}
