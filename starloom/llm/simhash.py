"""Near-duplicate documents by SimHash and an inverted index of fingerprint bytes.

A fingerprint has 64 bits; bit i is set when over half of the document's
shingles have bit i set in their XXH64 hash (seed 42).  A shingle is
``SHINGLE`` consecutive words joined by blanks, repeats included; a shorter
text is one shingle, and a text without words has the fingerprint 0.

Fingerprints that differ in at most ``DISTANCE`` bits link.  Such a pair shares
at least five of its eight bytes, position by position, hence three of the
first four or of the last four.  The index lists fingerprints under each such
triple of positions and bytes.  Within a list, shared positional bytes are
tallied for each pair, pairs below the guaranteed minimum are dropped, and the
rest is verified by the number of differing bits.

Equal fingerprints are merged first, and a list hands on only the links that
hold its groups together, so large groups of copies cost rows in proportion to
their size.  Words are lower-cased (A-Z) runs of characters other than blanks
and tab to carriage return.  Null and empty texts have no words.  Documents
without a ``doc_id`` share the group of their exact fingerprint only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.graph import bucket_blocks, connected_components, cut_lineage, local_components
from starloom.llm.tokens import NON_BLANK, split_words, text_chunks

SHINGLE = 3
DISTANCE = 3


def simhash(text: bytes, starts: list[int], ends: list[int], shingle: int) -> int:
    """Fingerprint of the words at the given places of ``text``, which lie one blank apart."""
    if not starts:
        return 0
    digest = xxhash.xxh64_intdigest
    last = ends[shingle - 1 :] or ends[-1:]
    hashes = np.array([digest(text[a:b], 42) for a, b in zip(starts, last, strict=False)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                words = split_words(offsets, data, NON_BLANK, lower=True)
                sizes = words.ends - words.starts + 1
                ends = np.cumsum(sizes)
                source = np.append(words.data, np.uint8(32))
                places = np.repeat(words.starts - (ends - sizes), sizes) + np.arange(sizes.sum())
                places[ends - 1] = len(words.data)
                joined = source[places].tobytes()
                starts, ends = (ends - sizes).tolist(), (ends - 1).tolist()
                own = [simhash(joined, starts[a:b], ends[a:b], shingle) for a, b in zip(words.first, words.first[1:], strict=False)]
                ids = batch.column(0).slice(row, len(own))
                yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.int64())], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _byte_lists(fingerprint: str) -> F.Column:
    """Keys of the index: a triple of byte positions in either half, and the bytes there."""
    triples = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
    masks = [sum(0xFF << 8 * position for position in triple) for triple in triples]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    return F.array(
        *(
            F.struct(F.lit(i).cast("byte").alias("triple"), F.col(fingerprint).bitwiseAND(F.lit(mask).cast("long")).alias("bytes"))
            for i, mask in enumerate(signed)
        )
    )


def close_pairs(one: np.ndarray, two: np.ndarray, distance: int) -> np.ndarray:
    """Matrix of the pairs that differ in at most ``distance`` bits, by count filter and check."""
    different = one[:, None] ^ two[None, :]
    shared = (different.view(np.uint8).reshape(*different.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
    close = shared >= 8 - distance
    close[close] = np.bitwise_count(different[close]) <= distance
    return close


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits (3 at most).

    ``prints`` has one ``node`` for each distinct ``fingerprint``.
    """
    if distance > 3:
        raise ValueError("the index finds pairs that differ in 3 bits at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), dtype=np.int64)]
            lists = batch.column(2)
            fields = lists.flatten()
            nodes, bits, blocks = (fields.field(name).to_numpy() for name in ("node", "fingerprint", "block"))
            ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
            for low, high, a, b in zip(*(c.to_numpy() for c in batch.columns[:2]), np.append(0, ends), ends, strict=False):
                own = nodes[a:b]
                close = close_pairs(bits[a:b].view(np.uint64), bits[a:b].view(np.uint64), distance)
                if low != high:
                    close &= blocks[a:b, None] != blocks[None, a:b]
                labels = local_components(own, close)
                found.append(np.stack([own, labels], axis=1)[labels != own])
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    postings = prints.select("node", "fingerprint", F.explode(_byte_lists("fingerprint")).alias("list"))
    blocks = bucket_blocks(postings.select("node", "fingerprint", "list.*"), ["triple", "bytes"], "node")
    return blocks.select("low", "high", "members").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links reach."""
    prints = cut_lineage(fingerprints(documents, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(link_fingerprints(distinct.where("node is not null"), distance))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``documents.parquet``."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, less every near-duplicate of one with a smaller ``doc_id``.

    Of several rows with one ``doc_id`` all stay; rows without one stay.
    """
    copies = near_duplicates(documents).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return documents.join(copies.hint("shuffle_hash"), documents["doc_id"] == copies["copy_id"], "left_anti")
