"""Splitting texts into the pre-tokens of byte-level BPE vocabularies.

The split pattern of these vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A regular expression engine matches it token by token. Here the same cuts are
found for many texts at once: every character gets a class (letter, number,
white space, other), and a token starts where the class changes, apart from
the pattern's rules for spaces and contractions.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import regex

LETTER, NUMBER, SPACE = 1, 2, 3
_SPACE_CHAR, _APOSTROPHE = 0x20, 0x27
_ONE_LETTER_ENDINGS = np.array([ord(c) for c in "stmd"], np.uint32)
_TWO_LETTER_ENDINGS = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    surrogates = range(0xD800, 0xE000)
    every = "".join(" " if i in surrogates else chr(i) for i in range(sys.maxunicode + 1))
    classes = np.zeros(len(every), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            classes[found.start() : found.end()] = kind
    classes[0xD800:0xE000] = 0
    return classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _token_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mask of the characters that start a pre-token; no token crosses the start of a text."""
    first = np.zeros(len(points) + 3, bool)
    first[text_starts] = True
    first[len(points) :] = True
    kind = character_classes()[points]
    space = kind == SPACE
    start = first[: len(points)].copy()
    # A plain space belongs to the word after it.
    start[1:] |= (kind[1:] != kind[:-1]) & ((points[:-1] != _SPACE_CHAR) | space[1:])
    # Of several white-space characters before a word, the last one stands apart.
    start[:-1] |= space[:-1] & ~space[1:] & ~first[1 : len(points)]
    quotes = np.flatnonzero(start & (points == _APOSTROPHE))
    quotes = quotes[~first[quotes + 1]]
    if len(quotes):
        padded = np.append(points, np.zeros(3, np.uint32))
        one = np.isin(padded[quotes + 1], _ONE_LETTER_ENDINGS)
        two = np.zeros(len(quotes), bool)
        for a, b in _TWO_LETTER_ENDINGS:
            two |= (padded[quotes + 1] == a) & (padded[quotes + 2] == b) & ~first[quotes + 2]
        start[quotes[one | two] + 1] = False
        after = np.concatenate([quotes[one] + 2, quotes[two] + 3])
        start[after[after < len(points)]] = True
    return start


def split(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """All pre-tokens of ``texts`` as UTF-8 bytes, in order, and how many each text has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return [], np.zeros(len(texts), np.int64)
    joined = "".join(texts)
    points = code_points(joined)
    start = _token_starts(points, (ends - lengths)[lengths > 0])
    counts = np.diff(np.concatenate([[0], np.cumsum(start)])[np.concatenate([[0], ends])])
    cuts = np.flatnonzero(start)
    data = joined.encode()
    if len(data) != len(joined):
        width = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int64)
        cuts = (np.cumsum(width) - width)[cuts]
    edges = [*cuts.tolist(), len(data)]
    return [data[a:b] for a, b in zip(edges, edges[1:])], counts
