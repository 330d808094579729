"""Readers for the raw hourly extracts of the six source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import ts_literal
from starloom.spec import EXTRACT_TS, SOURCE_TABLES, TableSpec


def read_source(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """All extracts of one source table, read with its declared schema.

    The table is ``<source_dir>/src_<name>.parquet``.  Nothing is inferred: a
    file whose columns do not fit the declaration fails the read.
    """
    return spark.read.schema(spec.source_schema()).parquet(f"{source_dir}/{spec.source_name}.parquet")


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six source tables, keyed by table name (``category`` ... ``order_detail``)."""
    return {spec.name: read_source(spark, source_dir, spec) for spec in SOURCE_TABLES}


def one_extract(df: DataFrame, extract_ts: dt.datetime | str) -> DataFrame:
    """The rows of a single extract; the filter reaches the Parquet scan."""
    return df.where(F.col(EXTRACT_TS) == ts_literal(extract_ts))


def extract_times(sources: dict[str, DataFrame]) -> list[dt.datetime]:
    """Every extract time present in any source table, ascending.

    The list has one entry per hourly extract, so it is small and is brought
    to the driver to drive one run per extract.
    """
    times = None
    for df in sources.values():
        t = df.select(EXTRACT_TS).where(F.col(EXTRACT_TS).isNotNull()).distinct()
        times = t if times is None else times.union(t)
    return sorted(r[0] for r in times.distinct().collect())


def _bound(sources: dict[str, DataFrame], agg) -> dt.datetime:
    """One aggregate of the extract time over every table: a single pass, no shuffle of values."""
    parts = [df.agg(agg(EXTRACT_TS).alias("t")) for df in sources.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    value = out.agg(agg("t")).first()[0]
    if value is None:
        raise ValueError("the source tables hold no extract")
    return value


def latest_extract(sources: dict[str, DataFrame]) -> dt.datetime:
    """The most recent extract time of any source table."""
    return _bound(sources, F.max)


def earliest_extract(sources: dict[str, DataFrame]) -> dt.datetime:
    """The first extract time of any source table."""
    return _bound(sources, F.min)
