"""Shared relational steps: header cleanup, column checks, null-aware sums and the long/wide reshapes every job uses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Size up to which a table may be sent to every task.
BROADCAST_MAX_BYTES = 32 << 20


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip outer whitespace from column names and turn each inner space into ``_``; case is kept."""
    return df.toDF(*[name.strip().replace(" ", "_") for name in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail when any of ``columns`` is missing from ``df``, naming the missing ones."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column.

    Written as plain IS NOT NULL conditions, which Parquet scans accept as
    pushed filters (``dropna`` compiles to an expression they do not).
    """
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its rows, written out, take ``max_bytes`` at most.

    For tables that join on a few dozen keys, where a shuffle would leave most
    tasks without work. A larger table is returned as it is, for Spark to join
    as it sees fit. Nothing is cached, so later calls see changed files.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def broadcast_if_planned_small(df: DataFrame, source: DataFrame | None = None, max_bytes: int = BROADCAST_MAX_BYTES // 4) -> DataFrame:
    """Mark ``df`` for broadcast if Spark's plan puts its ``source`` at ``max_bytes`` at most; no job is run.

    ``source`` is the table whose size bounds that of ``df``, by default
    ``df`` itself. Name it where ``df`` joins small lookups, as plans multiply
    the sizes of both sides. Files count as they lie on disk, so the limit is
    lower than for measured rows.
    """
    planned = (source or df)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(planned) <= max_bytes else df


def sum_or_zero(column: str | Column) -> Column:
    """Sum ignoring nulls, 0 when every value is null (Spark's plain sum gives null).

    The literal 0 widens to the sum's own type, bigint or double.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(col), F.lit(0))


def stack_dimensions(
    df: DataFrame,
    ids: Sequence[str],
    dimensions: Sequence[tuple[str, str]],
    name_column: str = "dimension",
    value_column: str = "quintile",
) -> DataFrame:
    """Long form of several like-typed columns: one row per input row and dimension.

    ``dimensions`` pairs each output name with its source column. Nulls are
    kept, so per-group totals can still count rows whose value is missing.
    """
    renamed = df.select(*ids, *[F.col(src).alias(name) for name, src in dimensions])
    return renamed.unpivot(list(ids), [name for name, _ in dimensions], name_column, value_column)


def distinct_key_text(columns: Sequence[str]) -> Column:
    """Key values as text joined by ``|``, a null written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
