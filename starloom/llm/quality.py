"""Document quality by hierarchical empirical Bayes.

A classifier reads each text for itself: a logistic model of a few measures of
its characters and words gives the odds that the text is good.  Texts of one
place tend to be alike, so the odds are then combined with what is known of the
place, on two levels: the site (``source`` up to the first ``/``) and the
section within it (the whole ``source`` and the language).  The expected share
of good documents of a site is the mean of its documents' probabilities, shrunk
toward the share of all documents; that of a section is shrunk toward its
site's.  How strongly a level shrinks is estimated from how much the places of
that level differ beyond chance, so places with few documents say little.

Null and empty texts have all measures at zero and are scored like any other.
Documents without ``source`` or ``lang`` form places of their own.  Without
labels every document scores 1 and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.graph import cut_lineage
from starloom.llm.labelled import labelled_sample
from starloom.llm.tokens import NON_BLANK, RollingHash, split_words, text_chunks

#: Labelled documents to learn from, at most about.
SAMPLE_DOCUMENTS = 20_000

#: Documents with a lower probability of being good are rejected.
LEAST_SCORE = 0.5

WORD = RollingHash(51)
DIGIT, UPPER, LOWER_CASE, OTHER = range(4)
CLASSES = np.full(256, OTHER, dtype=np.int64)
CLASSES[48:58], CLASSES[65:91], CLASSES[97:123], CLASSES[128:] = DIGIT, UPPER, LOWER_CASE, LOWER_CASE
CLASSES[[32, 9, 10, 11, 12, 13]] = 4

MEASURES = (
    "upper-case letters",
    "digits",
    "symbols",
    "words equal to the one before",
    "words that occurred before",
    "words without letters or digits",
    "words that end in two symbols",
    "logarithm of the length",
)


def measure(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ``MEASURES`` of every text: shares of its characters or words."""
    texts = len(offsets) - 1
    words = split_words(offsets, data, NON_BLANK)
    count = np.maximum(words.counts, 1)
    kinds = CLASSES[data]

    def per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[ends])

    size = np.maximum(per_text(kinds < 4, offsets), 1)
    shares = [per_text(kinds == kind, offsets) / size for kind in (UPPER, DIGIT, OTHER)]
    hashes = words.hashes(WORD)
    text = np.repeat(np.arange(texts), words.counts)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    distinct = np.unique(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    repeated = count - np.bincount(text[distinct], minlength=texts)
    letters = np.append(0, np.cumsum(kinds < OTHER))
    bare = letters[words.ends] == letters[words.starts]
    odd_end = (kinds[words.ends - 1] == OTHER) & (kinds[np.maximum(words.ends - 2, 0)] == OTHER) & ~bare
    shares += [per_text(marks, words.first) / count for marks in (same, bare, odd_end)]
    shares.insert(4, np.where(words.counts > 0, repeated, 0) / count)
    return np.column_stack([*shares, np.log1p(words.counts) / 10])


def _expand(measures: np.ndarray) -> np.ndarray:
    """Measures and their roots, which tell small shares apart, and a constant."""
    return np.column_stack([np.ones(len(measures)), measures, np.sqrt(measures)])


def learn_quality(sample: DataFrame) -> np.ndarray | None:
    """Coefficients of the document classifier, from a bounded sample with ``label`` and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(0)):
                lists = pa.array(list(measure(offsets, data)), pa.list_(pa.float64()))
                own = batch.slice(row, len(lists))
                yield pa.RecordBatch.from_arrays([lists, own.column(1), own.column(2)], names=["x", "label", "weight"])

    rows = sample.select("text", "label", "weight").mapInArrow(run, "x array<double>, label int, weight double").toArrow()
    if not len(rows):
        return None
    x = _expand(np.array(rows["x"].to_pylist()))
    y, weight = rows["label"].to_numpy().astype(float), rows["weight"].to_numpy()
    weight = weight / weight.mean()
    beta = np.zeros(x.shape[1])
    for _ in range(40):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return beta


def classify(documents: DataFrame, beta: np.ndarray) -> DataFrame:
    """``doc_id``, ``site``, ``section`` and ``own``, the probability from the text alone."""
    site = F.coalesce(F.substring_index("source", "/", 1), F.lit(""))
    section = F.concat_ws("\n", F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(3)):
                odds = np.clip(_expand(measure(offsets, data)) @ beta, -30, 30)
                own = batch.slice(row, len(odds))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:3], pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "site", "section", "own"]
                )

    rows = documents.select("doc_id", site.alias("site"), section.alias("section"), "text")
    return rows.mapInArrow(run, "doc_id long, site string, section string, own double")


def _strength(places: DataFrame, expected: str) -> float:
    """Documents that the prior of a level is worth: chance variance over the variance between its places.

    ``places`` has the number ``n`` and the summed probability ``good`` of each
    place, and ``expected``, the share that the level above gives it.
    """
    between = F.pow(F.col("good") / F.col("n") - F.col(expected), 2)
    chance = F.col(expected) * (1 - F.col(expected))
    row = places.agg(
        F.sum(F.col("n") * between).alias("between"), F.sum(chance).alias("chance"), F.sum("n").alias("n"),
        F.sum(F.col("n") * chance).alias("spread"),
    ).first()
    if not row.n or not row.spread:
        return 1.0
    excess = max(row.between - row.chance, 1e-4 * row.spread)
    return float(min(max(row.spread / excess, 1.0), 1e4))


def document_scores(documents: DataFrame, beta: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``own`` (the text alone), ``prior`` (its section's share) and ``score`` (both combined)."""
    if beta is None:
        return documents.select("doc_id", *(F.lit(1.0).alias(name) for name in ("own", "prior", "score")))
    rows = cut_lineage(classify(documents, beta))  # numbers only, read twice
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("own").alias("good"))
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    total = min(max(total, 1e-6), 1 - 1e-6)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("all", F.lit(total))

    def shrunk(expected: str, strength: float) -> Column:
        return (F.col("good") + strength * F.col(expected)) / (F.col("n") + strength)

    sites = sites.select("site", shrunk("all", _strength(sites, "all")).alias("of_site"))
    sections = sections.join(sites, "site")
    priors = sections.select("site", "section", shrunk("of_site", _strength(sections, "of_site")).alias("prior"))

    def odds(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.log(p / (1 - p))

    combined = odds(F.col("own")) - odds(F.lit(total)) + odds(F.col("prior"))
    return rows.join(priors, ["site", "section"]).select("doc_id", "own", "prior", (1 / (1 + F.exp(-combined))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``documents.parquet``, learned from ``labels.parquet``."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    beta = learn_quality(labelled_sample(documents, labels, "quality", SAMPLE_DOCUMENTS))
    return document_scores(documents, beta).withColumn("kept", F.col("score") >= LEAST_SCORE)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose score reaches ``LEAST_SCORE``.  Rows without ``doc_id`` stay."""
    beta = learn_quality(labelled_sample(documents, labels, "quality", SAMPLE_DOCUMENTS))
    bad = document_scores(documents, beta).where(F.col("score") < LEAST_SCORE).select(F.col("doc_id").alias("bad_id")).distinct()
    return documents.join(bad.hint("shuffle_hash"), documents["doc_id"] == bad["bad_id"], "left_anti")
