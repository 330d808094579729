"""Removal of passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document; a window whose words
also start anywhere else, in the same document or another, is repeated, and
every word it covers is removed.  Three passes find these windows:

1. Each partition fills a count-min sketch, the sketches are merged, and only
   one bit a cell is kept: whether it counted more than one.  To keep the
   sketch small it counts anchors instead of windows.  The anchor of a window
   is its word group of ``GRAM`` words with the smallest hash; equal windows
   have equal anchors at equal places, so an anchor is at least as frequent as
   each of its windows, and the sketch never underestimates a window.
2. Windows estimated repeated are grouped exactly, by a 96-bit hash.  Partial
   counts are taken before the shuffle, so a frequent passage costs one row a
   task.  What remains of this pass are the windows that occur once after all.
3. Documents are cut with the sketch's estimate minus those windows.

A sketch too small for the corpus sends more windows to the second pass; it
never loses one.

Words are runs of characters other than blanks and tab to carriage return.
Null and empty texts have no words; texts shorter than a window stay whole.
Repeated rows repeat each other's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import NON_BLANK, RollingHash, Words, sliding_min, split_words, text_chunks

WINDOW = 35
GRAM = 17

#: The sketch has two rows of this many cells, in blocks of ``BLOCK``.  It suits
#: some 30 million anchors, about a tenth of the words; the merged bits take 16 MB.
ROW_CELLS = 1 << 26
BLOCK = 1 << 20

#: Anchors a task gathers before it hands on a partial sketch.
ANCHORS_AT_ONCE = 4_000_000

#: Bits for the position in the keys whose minimum marks an anchor.
POSITION = np.uint64((1 << 28) - 1)

WORD, RUN, RUN_CHECK = RollingHash(21), RollingHash(22), RollingHash(23)


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, its anchor's position, and the hashes of all words."""
    starts = words.runs(WINDOW)
    hashes = words.hashes(WORD)
    if not len(starts):
        return starts, starts, hashes
    grams = np.arange(len(hashes) - GRAM + 1)
    keys = RUN.slices(hashes, grams, grams + GRAM) & ~POSITION | grams.astype(np.uint64)
    return starts, (sliding_min(keys, WINDOW - GRAM + 1)[starts] & POSITION).astype(np.int64), hashes


def _cells(hashes: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each anchor in either row of the sketch."""
    prints = RUN_CHECK.slices(hashes, anchors, anchors + GRAM)
    cells = np.uint64(ROW_CELLS - 1)
    return (prints & cells).astype(np.int64), (prints >> np.uint64(32) & cells).astype(np.int64) + ROW_CELLS


def _partial_sketch(cells: list[np.ndarray]) -> pa.RecordBatch:
    """Blocks of bits for cells counted at least once and at least twice."""
    found, counts = np.unique(np.concatenate(cells), return_counts=True)
    blocks, firsts = np.unique(found // BLOCK, return_index=True)
    bits = {"once": [], "twice": []}
    for own, number in zip(np.split(found % BLOCK, firsts[1:]), np.split(counts, firsts[1:]), strict=True):
        for name, chosen in (("once", own), ("twice", own[number > 1])):
            block = np.zeros(BLOCK, dtype=bool)
            block[chosen] = True
            bits[name].append(pa.compress(np.packbits(block, bitorder="little"), codec="zstd", asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks.astype(np.int32)), *(pa.array(v, pa.binary()) for v in bits.values())], names=["block", *bits]
    )


def _sketch_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells, size = [], 0
    for batch in batches:
        for _, offsets, data in text_chunks(batch.column(0)):
            _, anchors, hashes = _anchored(split_words(offsets, data, NON_BLANK))
            if len(anchors):
                anchors = anchors[np.append(True, np.diff(anchors) > 0)]
                cells += _cells(hashes, anchors)
                size += len(anchors)
            if size > ANCHORS_AT_ONCE:
                yield _partial_sketch(cells)
                cells, size = [], 0
    if cells:
        yield _partial_sketch(cells)


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (
                np.frombuffer(pa.decompress(row[name], BLOCK // 8, codec="zstd"), np.uint8) for name in ("once", "twice")
            )
            if row["block"] in merged:
                before, again = merged[row["block"]]
                once, twice = before | once, again | twice | before & once
            merged[row["block"]] = once, twice
    bits = [twice.tobytes() for _, twice in merged.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int32()), pa.array(bits, pa.binary())], names=["block", "twice"])


def repeated_cells(documents: DataFrame) -> np.ndarray:
    """Bits of all sketch cells that counted more than one anchor."""
    partial = documents.select("text").mapInArrow(_sketch_partitions, "block int, once binary, twice binary")
    merged = partial.repartition("block").mapInArrow(_merge_sketches, "block int, twice binary")
    bits = np.zeros((2 * ROW_CELLS // BLOCK, BLOCK // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():  # at most 128 blocks of 128 KB
        bits[row.block] = np.frombuffer(row.twice, np.uint8)
    return bits.ravel()


def _estimated(bits: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window estimated repeated, and the hashes of all words."""
    starts, anchors, hashes = _anchored(words)
    if not len(starts):
        return starts, hashes
    new = np.append(True, np.diff(anchors) > 0)
    first, second = _cells(hashes, anchors[new])
    often = (bits[first >> 3] >> (first & 7)) & (bits[second >> 3] >> (second & 7)) & 1 > 0
    return starts[often[np.cumsum(new) - 1]], hashes


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Kept words of each text, joined by one blank."""
    source = np.append(words.data, np.uint8(32))
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
    last = np.cumsum(sizes)
    places = np.repeat(starts - (last - sizes), sizes) + np.arange(sizes.sum())
    places[last - 1] = len(words.data)  # the blank after each word
    ends = np.searchsorted(np.flatnonzero(kept), words.first)
    offsets = np.append(0, last)[ends]
    wanted = np.ones(len(places), dtype=bool)
    filled = np.diff(offsets) > 0
    wanted[offsets[1:][filled] - 1] = False
    offsets = offsets - np.append(0, np.cumsum(filled))
    data = source[places[wanted]]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, words joined by one blank."""
    bits = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                words = split_words(offsets, data, NON_BLANK)
                starts, hashes = _estimated(bits.value, words)
                text = np.searchsorted(words.first, starts, side="right") - 1
                columns = [
                    pa.array(RUN.slices(hashes, starts, starts + WINDOW).view(np.int64)),
                    pa.array(RUN_CHECK.slices(hashes, starts, starts + WINDOW).astype(np.uint32).view(np.int32)),
                    batch.column(0).take(pa.array(text + row)),
                    pa.array((starts - words.first[text]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "row_key", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                words = split_words(offsets, data, NON_BLANK)
                own = batch.slice(row, len(offsets) - 1)
                starts, _ = _estimated(bits.value, words)
                single = own.column(2)
                sizes = np.diff(single.offsets.to_numpy()) if len(single) else np.zeros(0, int)
                places = single.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], sizes)
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                starts = np.setdiff1d(starts, places, assume_unique=True)
                change[starts] += 1
                change[starts + WINDOW] -= 1
                removed = np.cumsum(change[:-1]) > 0
                gone = np.diff(np.append(0, np.cumsum(removed))[words.first])
                columns = [own.column(0), pa.array(words.counts), pa.array(gone), _join_words(words, ~removed)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    single = (
        keyed.select("row_key", "text")
        .mapInArrow(candidates, "a long, b int, row_key long, at int")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
        .where("n = 1")
        .groupBy("row_key")
        .agg(F.collect_list("at").alias("single"))
    )
    rows = keyed.join(single.hint("shuffle_hash"), "row_key", "left")
    return rows.select("doc_id", "text", F.coalesce("single", F.array().cast("array<int>"))).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document in ``documents.parquet``, with a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
