"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of its characteristic n-grams (``GRAM`` bytes
of lower-cased text, anything but letters read as a blank).  The filters share
their cells: cell c holds a mask of the languages whose filter has bit c set, so
the masks of an n-gram's ``HASHES`` cells, combined by AND, name all languages
that contain it.  A text belongs to the language that contains most of its
n-grams, after the hits expected from false positives are subtracted.

An n-gram is characteristic of a language when at least ``LEAST_DOCUMENTS`` of
its documents hold it, at no less than ``LEAST_SHARE`` of the rate at which any
other language's do; so passages quoted in another language do no harm.  Ties
go to the first language by name.  Null texts and texts without letters are
``und`` with score 0, as are all texts when nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import LOWER, mix, text_chunks

GRAM = 4
CELLS = 1 << 20
HASHES = 3
LEAST_DOCUMENTS = 2
LEAST_SHARE = 0.4

#: Documents of one language from which its filter is learned, at most about.
SAMPLE_DOCUMENTS = 8000

#: Languages of one mask; further ones take further rows of masks.
MASK_BITS = 63

LETTERS = LOWER.copy()
LETTERS[:97] = LETTERS[123:128] = 32
LETTERS[65:91] = LOWER[65:91]
BLANKS = np.uint32(0x20202020)


def text_grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams as 32-bit numbers, and each text's first one and the one after its last."""
    texts = np.arange(len(offsets))
    padded = np.insert(LETTERS[data], offsets, np.uint8(32)).astype(np.uint32)
    padded = np.append(padded, np.zeros(GRAM, np.uint32))
    grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    starts = (offsets + texts)[:-1]
    return grams, starts, starts + np.maximum(np.diff(offsets) - 1, 0)


def _cells(grams: np.ndarray) -> np.ndarray:
    """The cells of every n-gram, one row for each hash function."""
    spread = mix(grams.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return np.stack([(spread >> np.uint64(21 * i)) & np.uint64(CELLS - 1) for i in range(HASHES)]).astype(np.int64)


@dataclass
class LanguageFilters:
    """Language names and their masks by cell, one row for every ``MASK_BITS`` languages."""

    languages: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Chance that an unknown n-gram passes each filter."""
        rows = [self.masks[i // MASK_BITS] >> (i % MASK_BITS) & 1 for i in range(len(self.languages))]
        return np.array([row.mean() for row in rows]) ** HASHES

    def hits(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language contains."""
        grams, starts, ends = text_grams(offsets, data)
        cells, solid = _cells(grams), grams != BLANKS
        counts = []
        for row in self.masks:
            found = np.bitwise_and.reduce(row[cells], axis=0) * solid
            for bit in range(min(MASK_BITS, len(self.languages) - len(counts))):
                sums = np.append(0, np.cumsum(found >> bit & 1))
                counts.append(sums[ends] - sums[starts])
        sums = np.append(0, np.cumsum(solid))
        return sums[ends] - sums[starts], np.stack(counts, axis=1)


def learn_filters(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters from the ``text`` of documents with a ``lang``, about ``sample`` of each language."""
    documents = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in documents.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    masks = np.zeros((-(-len(languages) // MASK_BITS), CELLS), dtype=np.int64)
    if not languages:
        return LanguageFilters(languages, masks)
    wanted = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < wanted[F.col("lang")] * 1_000_000
    number = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                grams, starts, ends = text_grams(offsets, data)
                text = np.repeat(np.arange(len(starts)), ends - starts)
                own = grams[np.arange(len(text)) + np.repeat(starts - np.append(0, np.cumsum(ends - starts))[:-1], ends - starts)]
                once = np.unique(text.astype(np.uint64) << np.uint64(32) | own)
                lang = batch.column(0).slice(row, len(starts)).to_numpy().astype(np.uint64)[(once >> np.uint64(32)).astype(np.int64)]
                keys, n = np.unique(lang << np.uint64(32) | once & np.uint64(2**32 - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    rows = documents.where(chosen).select(number[F.col("lang")].alias("lang"), "text")
    seen = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    sampled = F.create_map(*(F.lit(x) for i in range(len(languages)) for x in (i, max(1, seen.get(i, 0)))))
    counts = rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = counts.select(F.shiftright("key", 32).cast("int").alias("lang"), F.col("key").bitwiseAND(2**32 - 1).alias("gram"), "n")
    rates = counts.withColumn("rate", F.col("n") / sampled[F.col("lang")])
    best = rates.groupBy("gram").agg(F.max("rate").alias("best"))
    kept = rates.join(best, "gram").where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("rate") >= LEAST_SHARE * F.col("best")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, grams = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.uint32)
            part = np.tile(lang // MASK_BITS, HASHES).astype(np.int64) * CELLS + _cells(grams).ravel()
            bit = np.int64(1) << np.tile(lang % MASK_BITS, HASHES).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(bit)], names=["cell", "mask"])

    cells = kept.select("lang", "gram").mapInArrow(place, "cell long, mask long")
    cells = cells.groupBy("cell").agg(F.expr("bit_or(mask)").alias("mask")).toArrow()  # CELLS rows a mask at most
    masks.ravel()[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return LanguageFilters(languages, masks)


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score``, the language's part of all languages' hits."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        chance = model.false_positives()
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                own = batch.slice(row, len(offsets) - 1)
                if model.languages:
                    total, hits = model.hits(offsets, data)
                    hits = np.maximum((hits - total[:, None] * chance) / np.maximum(1 - chance, 1e-9), 0)
                else:
                    hits = np.zeros((len(own), 1))
                best = hits.argmax(axis=1)
                score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
                latin = np.append(0, np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122)))[offsets]
                for i in np.flatnonzero(np.diff(latin) == 0):
                    if not any(map(str.isalpha, own.column(1)[i].as_py() or "")):
                        best[i], score[i] = len(names) - 1, 0.0
                columns = [own.column(0), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in ``documents.parquet``, learned from two thirds of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(documents, learn_filters(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
