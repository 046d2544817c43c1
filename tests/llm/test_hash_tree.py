"""The tree of hashes against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from smallarea.llm import hash_tree


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def with_ways(nodes):
    """The root of a list of hashes, and for each the hashes beside its way up, as (before, after) of every level."""
    ways, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, wider = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for i in spans[at + k]:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest("".join(run)))
            wider.append([i for span in spans[at : at + 16] for i in span])
        nodes, spans = parents, wider
    return nodes[0], ways


def manifest_of(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append((r.doc_id is not None, r.doc_id, leaf([r.doc_id, r.source, r.lang, r.n_chars, r.text])))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: with_ways([x[2] for x in sorted(by_source[s], key=lambda x: (x[0], x[1] or 0, x[2]))]) for s in sources}
    root, tops = with_ways([trees[s][0] for s in sources])
    for s, top in zip(sources, tops):
        ordered = sorted(by_source[s], key=lambda x: (x[0], x[1] or 0, x[2]))
        for (_, doc_id, own), way in zip(ordered, trees[s][1]):
            yield doc_id, own, trees[s][0], root, tuple(way + top)


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents: one large source, twenty small ones, nulls, a source of one document and repeated rows.
    rows = [(i * 7 % 1000, f"Text {i} É", "large", None, i) for i in range(700)]
    rows += [(2000 + i, None if i % 5 == 0 else f"T{i}", f"s{i % 20}", "en", None) for i in range(60)]
    rows += [(5000, "", None, "de", 0), (5001, "é", None, "de", 1), (5002, "alone", "ß", "de", 5), rows[0], rows[0], (None, "X", "s1", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")


def test_tree_equals_one_built_in_python(documents):
    found = hash_tree.hash_tree(documents).collect()
    ways = Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple((w.before, w.after) for w in r.way)) for r in found)
    assert ways == Counter(manifest_of(documents.collect()))


def test_a_changed_text_does_not_lead_to_the_root(documents):
    from pyspark.sql import functions as F

    tree = hash_tree.hash_tree(documents)
    way = F.col("way")
    row = tree.select(
        F.bool_and(hash_tree.recomputed_root(F.col("leaf"), way) == F.col("root")).alias("own"),
        F.count_if(hash_tree.recomputed_root(F.col("changed"), way) == F.col("root")).alias("changed"),
    ).first()
    unchanged = sum(r.text is None or r.text == r.text.lower() for r in documents.collect())
    assert row.own and row.changed == unchanged


def test_no_documents_and_one(spark, documents):
    assert hash_tree.hash_tree(documents.where("false")).count() == 0
    (row,) = hash_tree.hash_tree(documents.where("doc_id = 5002")).collect()
    assert row.leaf == row.subroot == row.root and row.way == []
