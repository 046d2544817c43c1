"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from smallarea.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def by_brute_force(documents, items, best):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(term for _, c in counted for term in c)
    expected = Counter()
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_documents // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in plain_terms(text))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        expected += Counter((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1))
    return expected


@pytest.mark.parametrize(("bucket", "block_bytes"), [(4096, 1 << 24), (7, 300)])
def test_results_equal_brute_force(spark, odd_documents, monkeypatch, bucket, block_bytes):
    # Made-up texts of words as frequent as in prose, with copies, capitals, and items that some texts contain.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rng = np.random.default_rng(4)
    words = [f"{'Wörd' if i % 3 else 'term'}{i}" for i in range(300)]
    texts = [" ".join(words[int(w) % 300] for w in rng.zipf(1.3, n)) for n in rng.integers(0, 80, 400)]
    items = [(i, texts[i * 20 + 1][:150]) for i in range(12)] + [(50, None), (51, "--"), (52, "unseen"), (53, "Wörd1 WÖRD1 term0 term0"), (53, "Wörd1 WÖRD1 term0 term0")]
    rows = [*enumerate(texts), *((1000 + i, texts[1]) for i in range(30)), (None, texts[1]), *((r.doc_id, r.text) for r in odd_documents.collect())]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = lexical_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == by_brute_force(rows, items, 10)


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical_search.rank_documents(odd_documents.where("false"), items).count() == 0
    assert lexical_search.rank_documents(odd_documents, items.where("false")).count() == 0
