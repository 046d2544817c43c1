"""Small made-up tables that the corpus tests share."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(400))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: nulls, no words, copies, long and repetitive ones, repeated rows and ids, and a column with a taken name."""
    texts = [
        None, None, "", " \t\n", "a", "it's  the dog's\n\n 12 x²!", "Ünïcode 漢字 text 😀 and more", LONG, LONG + " end",
        "start " + LONG[500:1500], "ab " * 300, "The cat sat on the mat with a hat", "The cat sat on the mat with a hat",
        "<|endoftext|> is special <|endoftext|>", "don't 'll 've' x", "x" * 700,
    ]
    rows = [(i, t, ["b", None, "a"][i % 3], "en", -1) for i, t in enumerate(texts)]
    rows += [rows[7], (3, "same id, other text", "a", None, -1), (None, "no id", None, None, -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens long")
