"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its lower-cased words and their beginnings of
``PREFIXES`` bytes, each present or not, hashed to ``TERM_BITS`` bits.  All
terms that several of the sampled texts hold take part, however little they
tell on their own.  The score is
the logistic function of a weight for each term plus the inner product of the
factors of each pair of terms, so that an insult next to the mention of a group
can weigh more than the two alone, which additive weights cannot express.

Null and empty texts have no terms; they and all texts get the share of label 1
as their score when nothing else is known, and 0 when there are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.labelled import labelled_sample
from starloom.llm.tokens import ALPHANUMERIC, RollingHash, split_words, text_chunks

TERM_BITS = 22
PREFIXES = (5, 6, 7, 8)
FACTORS = 6
ROUNDS = 25

#: This many terms that tell the labels apart best learn at full pace, and all others more slowly the less
#: they tell, but never below the least pace.  So rare terms that fit by chance don't drown them.
LEADING = 200
LEAST_PACE = 0.05

#: Sampled texts that a term must be in; rarer ones say nothing about other texts.
LEAST_TEXTS = 3

#: Labelled documents to learn from, at most about.
SAMPLE_DOCUMENTS = 20_000

WORD = RollingHash(41)


def text_terms(offsets: np.ndarray, data: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms: index of the text, and the term or its number in ``known`` if that has one."""
    words = split_words(offsets, data, ALPHANUMERIC, lower=True)
    values = WORD.bytes[words.data]
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    found = []
    for size in (0, *PREFIXES):
        own = words.ends - words.starts > size
        starts = words.starts[own]
        terms = WORD.slices(values, starts, starts + size if size else words.ends[own])
        terms = ((terms >> np.uint64(8 + size)) & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)
        texts = text[own]
        if known is not None:
            terms = known[terms]
            texts, terms = texts[terms >= 0], terms[terms >= 0]
        found.append(texts << TERM_BITS | terms)
    pairs = np.unique(np.concatenate(found))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass
class FactorizationMachine:
    """``terms`` by number, and the bias, weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``size`` texts, and the sum of the factors of each."""
        own = self.factors[terms]
        sums = np.stack([np.bincount(rows, column, size) for column in own.T], axis=1)
        squares = np.bincount(rows, (own**2).sum(axis=1), size)
        return self.bias + np.bincount(rows, self.weights[terms], size) + ((sums**2).sum(axis=1) - squares) / 2, sums


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(terms: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, pace: np.ndarray, rounds: int = ROUNDS) -> FactorizationMachine:
    """Fit by Adam on weighted log loss; ``texts`` hold numbers of ``terms``.

    ``pace`` is the share of a full step that each term takes.  A step only touches the terms of its own texts, so its cost doesn't depend
    on how many terms there are.
    """
    rng = np.random.default_rng(0)
    share = np.clip((labels * weights).sum() / max(weights.sum(), 1e-9), 1e-6, 1 - 1e-6)
    values = np.column_stack([np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS))]).astype(np.float32)
    bias = float(np.log(share / (1 - share)))
    scale = weights / weights.mean()
    mean, square = np.zeros_like(values), np.zeros_like(values)
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 256)):
            rows = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
            used, own = np.unique(np.concatenate([texts[i] for i in batch]), return_inverse=True)
            now = values[used].astype(np.float64)
            margins, sums = FactorizationMachine(used, bias, now[:, 0], now[:, 1:]).margins(rows, own, len(batch))
            slope = (logistic(margins) - labels[batch]) * scale[batch] / len(batch)
            # The factors' slopes, summed by term: those of the texts' sums, less the term's own part.
            total = np.bincount(own, slope[rows], len(used))
            parts = [np.bincount(own, (slope[:, None] * sums)[rows, k], len(used)) - total * now[:, k + 1] for k in range(FACTORS)]
            gradient = np.column_stack([total, *parts]) + 1e-5 * now * ([1] + [10] * FACTORS)
            step += 1
            mean[used] = 0.9 * mean[used] + 0.1 * gradient
            square[used] = 0.99 * square[used] + 0.01 * gradient**2
            values[used] = now - 0.01 * pace[used, None] * mean[used] / (1 - 0.9**step) / (np.sqrt(square[used] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms, bias, values[:, 0], values[:, 1:])


def learn_toxicity(sample: DataFrame) -> FactorizationMachine | None:
    """A model from the ``text``, ``label`` and ``weight`` of a bounded sample; None without rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(0)):
                texts, terms = text_terms(offsets, data)
                labels = batch.column(1).slice(row, len(offsets) - 1).to_numpy()[texts]
                found, place, n = np.unique(terms, return_inverse=True, return_counts=True)
                toxic = np.bincount(place, labels, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(toxic)], names=["term", "n", "toxic"])

    sizes = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not sizes.n:
        return None
    counts = sample.select("text", "label").mapInArrow(count, "term long, n long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= LEAST_TEXTS)
    counts = counts.toArrow().sort_by("term")
    best, n, toxic = (counts[name].to_numpy() for name in ("term", "n", "toxic"))
    expected = n * (sizes.toxic / sizes.n)
    deviation = np.abs(toxic - expected) / np.sqrt(expected + 1)
    leading = np.sort(deviation)[-LEADING:][:1]  # terms that tell less than the leading ones learn more slowly
    pace = np.maximum(LEAST_PACE, np.minimum(1, deviation / np.maximum(leading, 1e-9)) ** 4) if len(leading) else deviation
    known = np.full(1 << TERM_BITS, -1, dtype=np.int64)
    known[best] = np.arange(len(best))
    shared = sample.sparkSession.sparkContext.broadcast(known.astype(np.int32))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(0)):
                texts, terms = text_terms(offsets, data, shared.value.astype(np.int64))
                ends = np.searchsorted(texts, np.arange(len(offsets))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms.astype(np.int32)))
                own = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([lists, own.column(1), own.column(2)], names=["terms", "label", "weight"])

    rows = sample.select("text", "label", "weight").mapInArrow(select, "terms array<int>, label int, weight double").toArrow()
    texts = [np.asarray(own.values) for own in rows["terms"]]
    return train(best, texts, rows["label"].to_numpy().astype(float), rows["weight"].to_numpy(), pace)


def score_toxicity(documents: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = np.full(1 << TERM_BITS, -1, dtype=np.int64)
        if model is not None:
            known[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                if model is None:
                    scores = np.zeros(len(ids))
                else:
                    scores = logistic(model.margins(*text_terms(offsets, data, known), len(ids))[0])
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``documents.parquet``, learned from four fifths of the labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_DOCUMENTS, ~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
