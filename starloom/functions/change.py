"""Change detection between a stored row and an incoming row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_changed(old: Column, new: Column, null_safe: bool = False) -> Column:
    """True when two values differ.

    By default this follows three-valued logic: a NULL on either side is not a
    change, so a value that appears or disappears alone does not count.  With
    ``null_safe`` a NULL against a value is a change too.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_changed(pairs: Iterable[tuple[Column, Column]], null_safe: bool = False) -> Column:
    """True when any (old, new) pair differs under :func:`value_changed`."""
    result = F.lit(False)
    for old, new in pairs:
        result = result | value_changed(old, new, null_safe)
    return result


def null_transition(old: Column, new: Column) -> Column:
    """True when exactly one side is NULL: a value set or cleared."""
    return old.isNull() != new.isNull()


def conditional_touch(changed: Column, old_ts: Column, run_ts: Column) -> Column:
    """The new ``updated_at``: the run time when something changed, else the old stamp."""
    return F.when(changed, run_ts).otherwise(old_ts)
