"""Timestamp literals without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime | str | Column) -> Column:
    """A ``timestamp_ntz`` literal for a run time.

    Built from text so that the session time zone never shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
