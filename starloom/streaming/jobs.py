"""Streaming jobs over the extract files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.staging import LOAD, staging_tables
from starloom.plans.star import TRANSFORM, final_tables
from starloom.plans.warehouse import Warehouse
from starloom.plans.warehouse_jobs import STAGE_STATS_SCHEMA, fact_with_line_keys, stage_stats
from starloom.session import checkpoint_dir, source_digest
from starloom.spec import SOURCE_TABLES, SOURCES
from starloom.streaming.refresh import source_stream, stream_refresh, stream_upsert, streamed_table


def _root(spark: SparkSession, folder: str, kind: str) -> str:
    return f"{checkpoint_dir(spark)}/{kind}-{source_digest(spark, folder)}"


def run_stream_upsert(spark: SparkSession, folder: str, table: str = "order_detail") -> DataFrame:
    """Stream one table's extracts from ``folder`` into staging until caught up; return the table."""
    spec = SOURCES[table]
    root = _root(spark, folder, f"stream-upsert-{table}")
    return streamed_table(stream_upsert(source_stream(spark, folder, spec), spec, root, f"{root}/_checkpoint"), spec)


def stream_upsert_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Staging order lines kept current from a stream of order-line extracts."""
    return run_stream_upsert(spark, folder, "order_detail")


def _run_refresh(spark: SparkSession, folder: str, transform: bool) -> Warehouse:
    root = _root(spark, folder, "stream-refresh" if transform else "stream-staging")
    streams = {spec.name: source_stream(spark, folder, spec) for spec in SOURCE_TABLES}
    return stream_refresh(streams, root, f"{root}/_checkpoint", transform)


def stream_staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract and staging table, the outcome of loading the streamed extracts."""
    wh = _run_refresh(spark, folder, transform=False)
    runs = sorted(ts for (ts, task) in wh.records() if task == LOAD and ts is not None)
    rows = stage_stats(wh, LOAD, [s.name for s in SOURCE_TABLES], runs)
    df = spark.createDataFrame(rows, STAGE_STATS_SCHEMA)
    return df.select("extract_ts", "table_name", F.col("ok").alias("loaded"), F.col("rows").alias("staging_rows"),
                     "inserted", "touched")


def stream_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after loading and building every streamed extract."""
    wh = _run_refresh(spark, folder, transform=True)
    star = final_tables(wh, wh.last_success(TRANSFORM))
    stg = staging_tables(wh, wh.last_success(LOAD))
    return fact_with_line_keys(star["fct_order"], stg["order_detail"])

