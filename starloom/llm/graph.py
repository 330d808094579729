"""Comparing the members of hash buckets in bounded blocks, and connected components of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

#: Members of a bucket that are compared in one block.
BLOCK_ROWS = 1000


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The frame, stored in the folder that all executors share (``starloom.session.checkpoint_dir``)."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def bucket_blocks(postings: DataFrame, keys: list[str], member: str, details: DataFrame | None = None) -> DataFrame:
    """Members to compare: rows of ``low``, ``high`` and ``members`` (arrays of structs).

    ``postings`` has the bucket's ``keys`` and the unique ``member``; the
    columns of ``details``, one row per member, join the structs.  A bucket of
    more than ``BLOCK_ROWS`` members is dealt into blocks, each compared with
    itself and every other, so that no task ever holds a whole large bucket.
    ``low`` and ``high`` number the two blocks of a row, and each struct's
    ``block`` tells its own.  Buckets of one member are left out.
    """
    sizes = postings.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    rows = postings.join(sizes, keys)
    if details is not None:
        rows = rows.join(details, member)
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    fields = [c for c in rows.columns if c not in {*keys, "size", "blocks", "other"}]
    return rows.groupBy(*keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct(*fields)).alias("members")
    )


def local_components(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest node that each one reaches, for a symmetric matrix of links."""
    linked = linked | np.eye(len(nodes), dtype=bool)
    labels = nodes
    while True:
        lower = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable, for links of the columns ``a`` and ``b``.

    Each round ties all neighbours of a node to the smallest among them, first
    the larger ones and then the smaller ones, until every node hangs directly
    on the smallest of its component.  The minimum is aggregated before it
    meets the neighbours again, so a node with very many links needs no task
    of its own.  Nodes without links don't appear.
    """

    def tie(edges: DataFrame, chosen: Column) -> DataFrame:
        lowest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        return edges.join(lowest, "u").where(chosen)

    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tie(both, F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        small = tie(large, F.lit(True))
        small = small.select("v", "low").union(small.select("u", "low")).toDF("u", "v")
        edges = cut_lineage(small.where("u != v").distinct())
