"""Top-k per group without gathering a large group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1 to ``k``.

    ``order`` must be a total order (break ties explicitly).  Rows are first
    spread over ``buckets`` sub-groups by a hash of ``spread_by`` and only each
    sub-group's first ``k`` survive; the final ranking then sees at most
    ``k * buckets`` rows per group.  A group holding a third of all rows is
    thus ranked by many tasks instead of one, and the result is exact because
    every row of the global top ``k`` is in its sub-group's top ``k``.
    """
    sub = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    pre = (
        df.withColumn("__bucket", sub)
        .withColumn("__r", F.row_number().over(local))
        .where(F.col("__r") <= k)
        .drop("__r", "__bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
