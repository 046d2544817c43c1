"""Value recoding, lookups by literal mapping, and guarded arithmetic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(column: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values; any other value, null included, passes through."""
    col = _col(column)
    expr = col
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def map_values(column: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map listed values; any value not in the mapping becomes null."""
    col = _col(column)
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.when(col.isNotNull(), F.try_element_at(F.create_map(*pairs), col))


def region_from_prefix(area_id: str | Column, prefixes: Mapping[str, str]) -> Column:
    """Region of the first prefix in ``prefixes`` that the id starts with, else null."""
    col = _col(area_id)
    expr = None
    for prefix, region in prefixes.items():
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr if expr is not None else F.lit(None).cast("string")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or either side is null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """The ratio times 100, dividing first, as the published tables do."""
    return ratio(numerator, denominator) * F.lit(100.0)
