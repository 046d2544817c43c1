"""Working through Arrow batches of documents in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Characters of text that one piece holds, unless a single text is longer.
PIECE_CHARS = 1 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts, null as empty, each of about ``size`` characters at most."""
    for batch in batches:
        texts = [text or "" for text in batch.column(column).to_pylist()]
        start = chars = 0
        for at, text in enumerate(texts):
            if chars and chars + len(text) > size:
                yield batch.slice(start, at - start), texts[start:at]
                start, chars = at, 0
            chars += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each stretch, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
