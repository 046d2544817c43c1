"""Age labels and the five planning age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five planning age bands: name, first age, last age (inclusive); the top band has no upper end.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-17", 0, 17),
    ("18-44", 18, 44),
    ("45-64", 45, 64),
    ("65-84", 65, 84),
    ("85+", 85, None),
)

# An age label counts as a number when it is digits, optionally a point and more digits.
NUMERIC_AGE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

UNKNOWN_BAND = "Unknown"


def band_names(bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS) -> list[str]:
    return [name for name, _, _ in bands]


def parse_age(label: str | Column) -> Column:
    """The numeric value of an age label, or null when the label is not a plain number.

    The pattern guards the cast, since a bare cast would read ``17d`` as 17
    and ``NaN`` as a number.
    """
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col.rlike(NUMERIC_AGE_PATTERN), col.try_cast("double"))


def age_band(age: str | Column, bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS) -> Column:
    """Band name of a numeric age by closed ranges; ``Unknown`` for a number in no range, null for null."""
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for name, lo, hi in bands:
        cond = col >= lo if hi is None else col.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(UNKNOWN_BAND)))


def age_label_band(label: str | Column, bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS) -> Column:
    """Band of a raw age label: numeric labels are banded, other labels keep their text."""
    col = F.col(label) if isinstance(label, str) else label
    number = parse_age(col)
    return F.when(number.isNotNull(), age_band(number, bands)).otherwise(col)
