"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from smallarea.llm import sentence_pieces

MODEL = Path(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL))


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.read_vocabulary(MODEL)


def test_encoding_equals_the_library_and_decodes(odd_documents, library, vocabulary):
    encoded = sentence_pieces.encode_documents(odd_documents, vocabulary)
    found = sentence_pieces.decode_documents(encoded, vocabulary).collect()
    expected = Counter()
    for r in odd_documents.collect():
        ids = library.encode(r.text or "")
        expected[r.doc_id, r.n_tokens, tuple(ids), library.decode(ids)] += 1
    assert Counter((r.doc_id, r.n_tokens, tuple(r.piece_ids), r.decoded) for r in found) == expected
    assert sentence_pieces.encode_documents(odd_documents.where("false"), vocabulary).count() == 0


@pytest.mark.parametrize("long_word", [3, 200, 10**6])
def test_merges_equal_the_library_for_words_of_any_length(library, vocabulary, monkeypatch, long_word):
    # Made-up texts of parts whose merges compete: runs of spaces, repeated words, characters without a piece.
    monkeypatch.setattr(sentence_pieces, "LONG_WORD", long_word)
    draw = random.Random(7)
    parts = ["and", "the", " ", "  ", "\n", "for", "ation", "x", "漢字", "é", "▁", "th", "e", "\t", "12", "\0", "ﬁ", "😀", "="]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(3000)] + [" " * n + "a" for n in range(100)] + ["and" * n for n in range(100)]
    words, per_text = sentence_pieces._split([t and "▁" + t.replace(" ", "▁") for t in texts], vocabulary.neighbours)
    ids, lengths = sentence_pieces._Words(vocabulary).encode(words)
    tokens, counts = iter(ids.tolist()), iter(lengths.tolist())
    found = [[next(tokens) for _ in range(n) for _ in range(next(counts))] for n in per_text.tolist()]
    assert found == library.encode(texts)


def test_ids_that_no_text_encodes_to_decode_like_the_library(spark, library, vocabulary):
    draw = random.Random(3)
    rows = [([1] * draw.randint(0, 1) + [draw.choice([0, draw.randrange(3, 259), draw.randrange(3, 32000)]) for _ in range(draw.randint(0, 12))] + [2],) for _ in range(1000)]
    decoded = sentence_pieces.decode_documents(spark.createDataFrame([*rows, (None,)], "piece_ids array<int>"), vocabulary).collect()
    assert [(r.piece_ids, r.decoded) for r in decoded if r.piece_ids is not None] == [(ids, library.decode(ids)) for ids, in rows]
    assert [r.decoded for r in decoded if r.piece_ids is None] == [""]
