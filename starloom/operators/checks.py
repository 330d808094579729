"""Integrity checks that return their violations as DataFrames.

Parquet tables do not enforce keys, NOT NULL, lengths or foreign keys, so
each constraint is a query returning the rows that break it; a load fails
before writing when any query is non-empty.  Every check takes ``by``, the
columns that split the input into independent batches (usually the extract
time), so one distributed pass covers every extract at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import key_text
from starloom.functions.text import trimmed_length


def primary_key_violations(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Key values that are NULL or occur in more than one row of a batch.

    Returns ``by..., key_value, occurrences``; exact repeats count.  The count
    is a plain aggregate, combined map-side, so a hot key costs one row per
    partition before the shuffle.
    """
    counted = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(*by, key_text(key).alias("key_value"), "occurrences")


def not_null_violations(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """NULL counts of required columns per batch, only for columns with any.

    One aggregate computes every column's count in a single scan; the result
    is then unpivoted to ``by..., column_name, null_rows``.
    """
    counts = df.groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    long = counts.select(*by, F.inline(pairs))
    return long.where(F.col("null_rows") > 0)


def rows_with_null(columns: Sequence[str]) -> Column:
    """True for a row where any of ``columns`` is NULL."""
    result = F.lit(False)
    for c in columns:
        result = result | F.col(c).isNull()
    return result


# Missing parent values are broadcast to the child rows only below this many rows;
# a larger set is joined with a shuffle instead.
BROADCAST_MISSING_ROWS = 200_000


def missing_parent_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values of ``column`` with no parent in their batch, with the
    number of child rows holding each (``__rows``).

    The child is reduced to its distinct values with counts before the
    shuffle, so a value held by a third of all rows costs one row per map
    task, and the anti join only sees distinct values on both sides.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("__rows"))
    parents = parent.select(*by, F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return values.join(parents, on=[*by, column], how="left_anti")


def attach_missing(child: DataFrame, column: str, missing: DataFrame, marker: str, by: Sequence[str] = ()):
    """``child`` with a boolean ``marker`` column joined from ``missing`` values.

    ``missing`` is counted first.  None (the usual case) needs no join; a
    set below :data:`BROADCAST_MISSING_ROWS` is broadcast, so the child rows
    are never shuffled; a larger set is joined with a shuffle.  Returns the
    frame and whether any value is missing.
    """
    missing = missing.select(*by, column, F.lit(True).alias(marker)).persist()
    n = missing.count()
    if n == 0:
        missing.unpersist()
        return child.withColumn(marker, F.lit(None).cast("boolean")), False
    side = F.broadcast(missing) if n <= BROADCAST_MISSING_ROWS else missing
    return child.join(side, on=[*by, column], how="left"), True


def foreign_key_violations(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    child_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent in the same batch.

    Returns ``by..., child_key, missing_value`` as text, one row per child
    row.  The missing values are found on distinct values first
    (:func:`missing_parent_values`) and then joined back to the child rows
    (:func:`attach_missing`), so a hot key is never shuffled row by row.
    """
    missing = missing_parent_values(child, column, parent, parent_column, by)
    flagged, any_missing = attach_missing(child, column, missing, "__orphan", by)
    orphans = flagged.where(F.col("__orphan").isNotNull()) if any_missing else flagged.limit(0)
    return orphans.select(*by, key_text(child_key).alias("child_key"), key_text(column).alias("missing_value"))


def value_bound_violations(
    df: DataFrame,
    key: str,
    limits: Sequence[tuple[str, int]],
    rule: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Text values longer than their limit, trailing blanks not counted.

    Returns ``by..., key_value, column_name, rule, max_length, length``, one
    row per row and column over its limit, in a single scan: each row builds
    the array of its checked columns and keeps the ones that are too long.
    """
    if not limits:
        raise ValueError("value_bound_violations needs at least one limit")
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.lit(n).cast("int").alias("max_length"),
                trimmed_length(c).cast("int").alias("length"),
            )
            for c, n in limits
        ]
    )
    over = F.filter(checks, lambda x: x["length"] > x["max_length"])
    exploded = df.select(*by, key_text(key).alias("key_value"), F.explode(over).alias("v"))
    return exploded.select(*by, "key_value", "v.column_name", "v.rule", "v.max_length", "v.length")


def rows_over_limits(limits: Sequence[tuple[str, int]]) -> Column:
    """True for a row where any limited column is too long."""
    result = F.lit(False)
    for c, n in limits:
        result = result | F.coalesce(trimmed_length(c) > n, F.lit(False))
    return result


def unique_violations(df: DataFrame, columns: Sequence[str], report_column: str, rule: str) -> DataFrame:
    """Groups of ``columns`` shared by more than one row; rows with a NULL part are exempt.

    Returns ``rule, <report_column>, occurrences``.
    """
    complete = df.dropna(subset=list(columns))
    counted = complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).select(
        F.lit(rule).alias("rule"), F.col(report_column), F.col("occurrences")
    )
