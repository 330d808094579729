"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int, wanted: Column | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``label`` (0 or 1) and ``weight`` of about ``size`` documents at most.

    Either label gets half of the sample, or all its documents where there are
    fewer; ``weight`` undoes this choice.  ``wanted`` limits the labelled rows.
    Documents with repeated labels count as 1 if any of them is.  The choice
    depends on ``doc_id`` alone, so it is the same in every run.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if wanted is not None:
        rows = rows.where(wanted)
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    share = {own: min(1.0, size / 2 / max(1, counts.get(own, 0))) for own in (0, 1)}
    fraction = F.when(F.col("label") == 1, share[1]).otherwise(share[0])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < fraction * 1_000_000)
    chosen = chosen.withColumn("weight", 1 / fraction)
    # At most about ``size`` rows of three numbers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
