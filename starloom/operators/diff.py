"""Comparison of consecutive extracts, for many tables in one pass.

Every table is first brought to one long shape: ``table_name, extract_ts,
key_value`` (the key as text) and ``vals``, the tracked columns as an array of
text.  Each type has one canonical text form (plain digits, two-place
decimals, ISO dates), so two values are equal exactly when their texts are.
Rows are dealt by table and key, once, and reduced to one per (table, extract,
key), which also marks keys repeated inside an extract.  Each version of a key
then meets the one before it, and a version that the next extract lacks gives a
deleted key there.  A key has one version an extract, so no key is hot, and
all tables share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import key_text

TS = "extract_ts"

# Extract times (of all tables, a few MB) up to which every task gets the whole list.
BROADCAST_EXTRACTS = 100_000

# Shuffled parts for each part of the input; the text form of a row takes several times its stored size.
PARTS = 4


def as_text(column: str) -> Column:
    """A value in its canonical text form."""
    return F.col(column).cast("string")


def long_rows(df: DataFrame, table: str, key: str, tracked: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One table in the long shape, keeping ``extra`` columns (such as audit stamps) as they are."""
    return df.where(F.col(key).isNotNull()).select(
        F.lit(table).alias("table_name"),
        TS,
        key_text(key).alias("key_value"),
        F.array(*[as_text(c) for c in tracked]).alias("vals"),
        *[F.col(c) for c in extra],
    )


def extract_sequence(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each extract time with the previous and next one, per ``by`` group.

    One row per group and extract, so ordering a group in one task is cheap.
    """
    times = df.select(*by, TS).where(F.col(TS).isNotNull()).distinct()
    w = Window.partitionBy(*(by or [F.lit(0)])).orderBy(TS)
    return times.select(*by, TS, F.lag(TS).over(w).alias("prev_ts"), F.lead(TS).over(w).alias("next_ts"))


def versions(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per table, extract and key: ``n`` rows hold it, ``v`` is one of them.

    Rows are dealt into a number of parts that grows with the input, so that a
    task never holds more than some ``1 / PARTS`` of what a task reads from storage.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS * rows.rdd.getNumPartitions())
    dealt = rows.repartition(parts, "table_name", "key_value")
    return dealt.groupBy("table_name", "key_value", TS).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("vals", *[F.col(c) for c in extra])).alias("v"),
    )


def paired_versions(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every key of every extract after a table's first, next to its previous version.

    Returns ``table_name, extract_ts, key_value, cur_n, cur, prev_n, prev``; a
    side is NULL when the key is missing from that extract.
    """
    times = extract_sequence(rows, ["table_name"])
    steps = times.collect()  # one row per table and extract
    times = rows.sparkSession.createDataFrame(steps, times.schema)
    times = F.broadcast(times) if len(steps) <= BROADCAST_EXTRACTS else times
    key = Window.partitionBy("table_name", "key_value").orderBy(TS)
    version = F.struct(F.col(TS).alias("ts"), "n", "v")
    ver = versions(rows, extra).select(
        "*", F.lag(version).over(key).alias("before"), F.lead(TS).over(key).alias("after")
    ).join(times, on=["table_name", TS])
    before = F.when(F.col("before.ts") == F.col("prev_ts"), F.col("before"))
    here = F.struct(F.col(TS), F.struct("n", "v").alias("cur"), F.struct(before["n"].alias("n"), before["v"].alias("v")).alias("prev"))
    gone = F.struct(F.col("next_ts").alias(TS), F.lit(None).alias("cur"), F.struct("n", "v").alias("prev"))
    pairs = F.array(
        F.when(F.col("prev_ts").isNotNull(), here),
        F.when(F.col("next_ts").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_ts")), gone),
    )
    found = ver.select("table_name", "key_value", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return found.select(
        "table_name", F.col(f"p.{TS}").alias(TS), "key_value",
        F.col("p.cur.n").alias("cur_n"), F.col("p.cur.v").alias("cur"),
        F.col("p.prev.n").alias("prev_n"), F.col("p.prev.v").alias("prev"),
    )


def _any_pair(a: Column, b: Column, test) -> Column:
    return F.exists(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: test(p["a"], p["b"]))


def classify(pairs: DataFrame) -> DataFrame:
    """Adds ``change``: inserted, deleted, changed, null_only, unchanged, or NULL for a
    key repeated on either side (left out of the comparison)."""
    in_cur = F.col("cur_n").isNotNull()
    in_prev = F.col("prev_n").isNotNull()
    repeated = (F.coalesce(F.col("cur_n"), F.lit(1)) > 1) | (F.coalesce(F.col("prev_n"), F.lit(1)) > 1)
    prev_v, cur_v = F.col("prev.vals"), F.col("cur.vals")
    changed = _any_pair(prev_v, cur_v, lambda a, b: a.isNotNull() & b.isNotNull() & (a != b))
    differs = _any_pair(prev_v, cur_v, lambda a, b: ~a.eqNullSafe(b))
    change = (
        F.when(repeated, F.lit(None).cast("string"))
        .when(in_cur & ~in_prev, "inserted")
        .when(in_prev & ~in_cur, "deleted")
        .when(changed, "changed")
        .when(differs, "null_only")
        .otherwise("unchanged")
    )
    return pairs.withColumn("change", change)
