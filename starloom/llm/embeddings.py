"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, so a cosine of ``COSINE`` is a distance of
``sqrt(2 - 2 * COSINE)``.  Each of ``TABLES`` tables projects a vector on
``PROJECTIONS`` random Gaussian directions, cuts each projection into steps of
``STEP``, and takes the row of steps as its bucket.  Vectors of one label that
share a bucket in any table are compared exactly, in double precision, and link
from ``COSINE`` up.  At a cosine of exactly 0.98 about 3 pairs in 100,000 share no bucket,
and fewer the closer they are.

Identical vectors of one label are merged first and counted.  A bucket hands on
sums and the links that hold its groups together, never its pairs; a pair that
shares several buckets counts in the first table only.

Vectors link with nothing when they or their label are null, when they are
empty or zero, or when a component is null or not finite.  Vectors of different
lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.graph import bucket_blocks, connected_components, cut_lineage, local_components
from starloom.llm.tokens import RollingHash

COSINE = 0.98
TABLES = 28
PROJECTIONS = 14
STEP = 2.0


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values /= np.abs(values).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _buckets(unit: np.ndarray) -> np.ndarray:
    """The bucket of every vector in each table; the same everywhere for one vector length."""
    rng = np.random.default_rng(unit.shape[1])
    directions = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit @ directions + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP)
    values = steps.astype(np.int64).view(np.uint64).ravel()
    starts = np.arange(0, len(values), PROJECTIONS)
    return RollingHash(31).slices(values, starts, starts + PROJECTIONS).view(np.int64).reshape(-1, TABLES)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            buckets = _buckets(_matrix(own.column(1), size))
            offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * TABLES)
            lists = pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([own.column(0), lists], names=["node", "buckets"])


def _compare(members: pa.StructArray, table: int, apart: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, the smallest node each reaches here, and its links that no earlier table has."""
    nodes, copies, blocks = (members.field(name).to_numpy() for name in ("node", "copies", "block"))
    unit = _matrix(members.field("embedding"), len(members.field("embedding")[0]))
    buckets = members.field("buckets").flatten().to_numpy().reshape(-1, TABLES)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if apart:
        linked &= blocks[:, None] != blocks[None, :]
    new = linked.copy()
    for earlier in range(table):
        new &= buckets[:, None, earlier] != buckets[None, :, earlier]
    return nodes, local_components(nodes, linked), new @ copies


def compare_buckets(distinct: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links ``a``, ``b`` that connect close vectors, and ``links``, a share of the vectors that ``a`` links with.

    ``distinct`` has ``node``, ``label``, ``embedding`` and its number of ``copies``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, dtype=np.int64),) * 3]
            for i in range(len(batch)):
                low, high, table = (batch.column(k)[i].as_py() for k in range(3))
                nodes, labels, links = _compare(batch.column(3)[i].values, table, low != high, cosine)
                some = (links > 0) | (labels != nodes)
                found.append((nodes[some], labels[some], links[some]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], names=["a", "b", "links"]
            )

    hashed = distinct.select("node", "embedding").mapInArrow(_hash_vectors, "node long, buckets array<long>")
    hashed = cut_lineage(distinct.join(hashed, "node").withColumn("size", F.size("embedding")))
    postings = hashed.select("node", "label", "size", F.posexplode("buckets").alias("table", "bucket"))
    postings = postings.withColumnRenamed("size", "length")
    details = hashed.select("node", "copies", "embedding", "buckets")
    blocks = bucket_blocks(postings, ["label", "length", "table", "bucket"], "node", details)
    return blocks.select("low", "high", "table", "members").mapInArrow(run, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row; see the module for what links."""
    usable = (
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(F.expr(usable), F.lit(False)).alias("usable"))
    same = ["label", "one", "two"]  # 96 bits stand for a vector
    rows = rows.withColumns({"one": F.xxhash64("embedding"), "two": F.hash("embedding")})
    distinct = cut_lineage(
        rows.where("usable")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    compared = cut_lineage(compare_buckets(distinct.drop("one", "two"), cosine))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = (
        distinct.drop("embedding")
        .join(links, "node", "left")
        .join(connected_components(compared.select("a", "b")), "node", "left")
        .select(
            *same,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
            F.lit(True).alias("usable"),
        )
    )
    return rows.join(groups, [*same, "usable"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors in ``embeddings.parquet``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
