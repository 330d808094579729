"""Hard negatives: for anchor vectors, rows of other labels that are close, but not too close.

An anchor's positives are the closest rows of its own label.  For each of them,
its negatives are the closest rows of other labels whose score lies between
``LOWEST`` and ``HIGHEST`` percent of the positive's score.  A score is the
inner product of the vectors in steps of 1/``SCALE``, a whole number; of equal
scores the smaller ``vec_id`` comes first.

Rows are dealt into blocks by their id, and every anchor visits each block.
Anchors come in clusters of similar direction.  A cluster sorts the block once
by an upper bound of the score with any of its members: the angle between row
and centre, less the cluster's radius.  Each member walks this list until the
bound of the next row shows that nothing beyond it can still count.  The best
rows of all blocks together are the result, so it is exact whatever the
clusters; they only decide how early a walk ends.

Rows take no part when their id, label or vector is null, when the vector is
empty, or when a component is null or not finite.  Of rows with the same
``vec_id`` the one with the smallest label and vector counts.  Only vectors of
the same length are compared.  Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.graph import cut_lineage

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90

#: Components of a block that is searched at once; a block is never larger than this, but for uneven hashes.
BLOCK_VALUES = 1 << 23

#: Anchors that a task handles at once, and list entries that they walk in one step.
MEMBERS, STEP = 512, 2048

#: Anchors drawn for finding the centres of clusters, how many centres, and how often they move.
SAMPLE, CENTRES, MOVES = 4096, 64, 5


def _scaled(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length in whole steps."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero ones stay zero) and lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1)[:, None], lengths


def _angles(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centre, -1, 1))


def find_centres(anchors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, centres of the anchors' directions, found on a sample of ``SAMPLE`` anchors."""
    found = {}
    drawn = anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()
    for size in {len(row.embedding) for row in drawn}:
        own = np.floor(SCALE * np.array([row.embedding for row in drawn if len(row.embedding) == size], dtype=np.float64))
        units, _ = _directions(own)
        centres = units[: max(1, min(CENTRES, len(units) // 8))]
        for _ in range(MOVES):
            nearest = (units @ centres.T).argmax(axis=1)
            sums = np.stack([units[nearest == i].sum(axis=0) for i in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
        found[size] = centres
    return found


def join_clusters(anchors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add each anchor's nearest ``cluster`` and its ``angle`` to the centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                units, _ = _directions(_scaled(own.column(1)))
                own_centres = centres.get(int(size), np.zeros((1, size)))  # a length that the sample lacks is one cluster
                nearest = (units @ own_centres.T).argmax(axis=1)
                angles = np.arccos(np.clip((units * own_centres[nearest]).sum(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(nearest), pa.array(angles)], names=["vec_id", "cluster", "angle"])

    return anchors.join(anchors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, cluster long, angle double"), "vec_id")


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, smaller ids first among equal ones."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))


class Search:
    """The best rows so far for one anchor, within a range of scores, out of those that ``fits`` admits."""

    def __init__(self, low: float, high: float, count: int):
        self.low, self.high, self.count = low, high, count
        self.scores, self.ids = np.zeros(0), np.zeros(0, dtype=np.int64)

    @property
    def needed(self) -> float:
        """The least score that can still change the result; infinite for an empty range."""
        if self.low > self.high:
            return np.inf
        return self.scores[-1] if len(self.scores) == self.count else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = np.flatnonzero((scores >= self.needed) & (scores <= self.high))
        if len(some):
            scores, ids = np.concatenate([self.scores, scores[some]]), np.concatenate([self.ids, ids[some]])
            top = best(scores, ids, self.count)
            self.scores, self.ids = scores[top], ids[top]


def walk(members: list[dict], vectors: np.ndarray, block: dict, order: np.ndarray, bounds: np.ndarray, same: bool) -> None:
    """Let every member's searches walk the list ``order`` of the block until its ``bounds`` certify them."""
    lengths = np.linalg.norm(vectors, axis=1)
    going = np.arange(len(members))
    for start in range(0, len(order), STEP):
        needed = np.array([min(search.needed for search in members[i]["searches"]) for i in going])
        going = going[lengths[going] * bounds[start] * (1 + 1e-6) + 0.5 >= needed]  # room for rounding
        if not len(going):
            return
        part = order[start : start + STEP]
        scores = vectors[going] @ block["vectors"][part].T
        for i, row in zip(going, scores, strict=True):
            fits = (block["labels"][part] == members[i]["label"]) == same
            fits &= block["ids"][part] != members[i]["vec_id"]
            for search in members[i]["searches"]:
                search.add(row[fits], block["ids"][part][fits])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Consecutive rows with equal values in the first three columns."""
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
            if end > start:
                yield tuple(keys[:, start].tolist()), batch.slice(start, end - start)


def _read_block(parts: list[pa.RecordBatch]) -> dict:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    vectors = _scaled(rows.column("embedding"))
    return {"ids": rows.column("vec_id").to_numpy(), "labels": rows.column("label").to_numpy(), "vectors": vectors}


def _searcher(radii: dict[tuple[int, int], float], centres: dict[int, np.ndarray], same: bool) -> Callable:
    """The task: blocks come with their rows first (cluster -1) and then all anchors, cluster by cluster."""

    def searches(targets: list[dict]) -> list[Search]:
        if same:
            return [Search(-np.inf, np.inf, POSITIVES)]
        return [Search(-(-LOWEST * t["score"] // 100), HIGHEST * t["score"] // 100, NEGATIVES) for t in targets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, block, listed = None, [], None, None
        for (size, number, cluster), rows in _slices(batches):
            if (size, number) != at:
                at, parts, block, listed = (size, number), [], None, None
            if cluster < 0:
                parts.append(rows)
                continue
            if not parts:
                continue
            if block is None:
                block = _read_block(parts)
                block["units"], block["lengths"] = _directions(block["vectors"])
            if listed != cluster:
                listed = cluster
                centre = centres.get(size, np.zeros((1, size)))[cluster]
                bounds = block["lengths"] * np.cos(np.maximum(_angles(block["units"], centre) - radii[size, cluster], 0))
                order = np.argsort(-bounds)
                bounds = bounds[order]
            for start in range(0, len(rows), MEMBERS):
                own = rows.slice(start, MEMBERS)
                members = own.select(["vec_id", "label", "targets"]).to_pylist()
                for member in members:
                    member["searches"] = searches(member["targets"])
                walk(members, _scaled(own.column("embedding")), block, order, bounds, same)
                found = [
                    (m["vec_id"], target["id"], target["score"], int(other), int(score))
                    for m in members
                    for target, search in zip([{"id": None, "score": None}] if same else m["targets"], m["searches"], strict=True)
                    for other, score in zip(search.ids, search.scores, strict=True)
                ]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "positive_id", "positive_score", "other_id", "other_score"])

    return run


def _closest(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Over all blocks, the first ``count`` rows for each value of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("other_score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells which rows are anchors.
    """
    usable = "vec_id is not null and label is not null and size(embedding) > 0"
    usable += " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first)
    rows = cut_lineage(rows.select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("size")))
    anchors = rows.where(is_anchor)
    centres = find_centres(anchors)
    anchors = cut_lineage(join_clusters(anchors, centres))
    radii = {(r[0], r[1]): r[2] for r in anchors.groupBy("size", "cluster").agg(F.max("angle")).collect()}

    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(least, -(-(rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_VALUES))
    targets = "array<struct<id:bigint,score:bigint>>"
    columns = [F.col("size").cast("long").alias("size"), "block", F.col("cluster").cast("long").alias("cluster"), "vec_id", "label", "embedding"]
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "cluster": F.lit(-1)})
    dealt = dealt.select(*columns, F.lit(None).cast(targets).alias("targets"))

    def search(queries: DataFrame, same: bool) -> DataFrame:
        visits = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        both = dealt.unionByName(visits.select(*columns, F.col("targets").cast(targets).alias("targets")))
        both = both.repartition(blocks, "size", "block").sortWithinPartitions("size", "block", "cluster")
        names = ("anchor_id", "positive_id", "positive_score", "other_id", "other_score")
        return both.mapInArrow(_searcher(radii, centres, same), ", ".join(f"{name} long" for name in names))

    positives = _closest(search(anchors.withColumn("targets", F.lit(None)), same=True), ["anchor_id"], POSITIVES)
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), F.col("other_score").alias("score"))).alias("targets")
    )
    negatives = _closest(search(anchors.join(positives, "vec_id"), same=False), ["anchor_id", "positive_id"], NEGATIVES)
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("other_id").alias("negative_id"),
        "positive_score",
        F.col("other_score").alias("negative_score"),
    )
