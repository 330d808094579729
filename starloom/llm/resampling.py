"""Importance resampling: draw the documents that look most like a target collection.

Every word falls in one of ``BUCKETS`` buckets.  A bucket's gain tells how much
more often the target texts use it than the documents do, as the logarithm of
the ratio of their shares with one added to each count.  A document weighs the
mean gain of its words.  Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement, each in proportion to its
importance.  Gains, weights and scores are whole thousandths.

The highest scores are found without sorting all documents: random pivots cut
the documents that are still open into ranges, exact counts tell which range
holds the last winner, and the search goes on there.  Only winners are sorted.

Null texts have no words and weigh 0.  Documents with fewer than ``MIN_WORDS``
words are weighed but never drawn.  The noise depends on the document's id
alone; equal ids stay separate rows, and rows without an id share one noise and
come last among equal scores.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import ALPHANUMERIC, Words, split_words, text_chunks
from starloom.session import checkpoint_dir

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Random documents that cut the open range in each round of the selection.
PIVOTS = 15

#: Words of more bytes are hashed one by one.
SHORT = 24

#: What one byte does to a CRC-32 whose other bits are zero.
CRC_STEP = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], dtype=np.uint32)


def word_buckets(words: Words) -> np.ndarray:
    """The bucket of every word: the CRC-32 of its bytes, modulo ``BUCKETS``."""
    sizes = words.ends - words.starts
    crc = np.full(len(sizes), 0xFFFFFFFF, dtype=np.uint32)
    for place in range(min(SHORT, int(sizes.max(initial=0)))):
        on = np.flatnonzero(sizes > place)
        old = crc[on]
        crc[on] = CRC_STEP[(old ^ words.data[words.starts[on] + place]) & 0xFF] ^ (old >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes > SHORT):
        crc[i] = zlib.crc32(words.data[words.starts[i] : words.ends[i]].tobytes())
    return (crc % np.uint32(BUCKETS)).astype(np.int64)


def _bucketed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words of some consecutive texts, and where each text's words begin and end."""
    for _, offsets, data in text_chunks(texts):
        words = split_words(offsets, data, ALPHANUMERIC, lower=True)
        yield word_buckets(words), words.first


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of the column ``text`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for buckets, _ in _bucketed(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much larger a bucket's share is in the target, rounded down."""
    sizes = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [((t + 1) * sizes[0]) / ((s + 1) * sizes[1]) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight`` (their mean gain, rounded down) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for buckets, first in _bucketed(batch.column(1)):
                sums = np.concatenate([[0], np.cumsum(gains[buckets])])
                counts.append(np.diff(first))
                weights.append((sums[first[1:]] - sums[first[:-1]]) // np.maximum(counts[-1], 1))
            columns = [batch.column(0), pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from the hash of seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _before(score: int, place: int) -> Column:
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("place") < place))


def _same(score: int, place: int) -> Column:
    return (F.col("score") == score) & (F.col("place") == place)


def select_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """``score`` and ``place`` of the ``k``-th row, highest scores first and then lowest places.

    Each round takes the rows with the smallest hashes among those still open
    as pivots, and counts exactly how many rows come before each and how many
    equal it.
    """
    still, turn = rows, 0
    while True:
        turn += 1
        drawn = still.orderBy(F.xxhash64("place", "score", F.lit(turn))).select("score", "place").limit(PIVOTS)
        pivots = sorted({(r.score, r.place) for r in drawn.collect()}, key=lambda p: (-p[0], p[1]))
        counts = still.agg(*(F.count_if(test(*p)) for p in pivots for test in (_before, _same))).first()
        until = [before + same for before, same in zip(counts[::2], counts[1::2], strict=True)]
        i = sum(k > n for n in until)
        if i < len(pivots):
            if k > counts[2 * i]:
                return pivots[i]
            still = still.where(_before(*pivots[i]))
        if i:
            still = still.where(~_before(*pivots[i - 1]) & ~_same(*pivots[i - 1]))
            k -= until[i - 1]


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` is null if it isn't drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/resampling-{uuid.uuid4().hex}"
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + noise(seed))
    scored.withColumn("place", F.coalesce("doc_id", F.lit(2**63 - 1))).write.parquet(path)
    scored = spark.read.parquet(path)
    open_to = F.col("n_features") >= min_words
    k = percent * scored.where(open_to).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = select_key(scored.where(open_to), k)
    wins = open_to & (_before(*last) | _same(*last))
    winners = scored.where(wins)
    # There are at most some 100,000 different scores, as gains and noise are bounded logarithms.
    higher = winners.groupBy("score").agg(F.count("*").alias("n"))
    higher = higher.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"))
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("place"))
    ranked = winners.join(higher, "score").withColumn("rank", rank)
    ranked = ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))  # copies of the last one may be too many
    return ranked.unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw from ``documents.parquet`` what resembles ``benchmark.parquet``."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
