"""Text helpers shared by the length rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(column: str | Column) -> Column:
    """Length in characters with trailing blanks not counted, as a fixed-width
    text column would compare it."""
    c = F.col(column) if isinstance(column, str) else column
    return F.length(F.rtrim(c))
