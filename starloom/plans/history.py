"""Queries over the run history: one row per stage run with its end time,
stage, status and duration.

The stored history can hold exact repeats, because a failed run used to be
appended again by the next one; every query here removes them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.spec import RUN_HISTORY_SCHEMA


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored run history (Parquet) with its declared columns."""
    return spark.read.schema(RUN_HISTORY_SCHEMA).parquet(path)


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_history(spark, f"{source_dir}/run_summary.parquet")


def dedup(history: DataFrame) -> DataFrame:
    """One copy of each distinct history row."""
    return history.distinct()


def history_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run history without the rows the loader appended twice."""
    return dedup(_history(spark, source_dir))


def run_stage_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, failures and the mean and longest successful duration per day and stage."""
    ok = F.col("status") == "Success"
    return dedup(_history(spark, source_dir)).groupBy(F.to_date("timestamp").alias("day"), "task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Failed").alias("failures"),
        F.avg(F.when(ok, F.col("execution_time"))).alias("mean_seconds"),
        F.max(F.when(ok, F.col("execution_time"))).alias("max_seconds"),
    )


def missed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between the first and last recorded run with no Extract row at all.

    The hour range is generated from the history's own bounds, one row per
    hour, and the hours that saw an Extract are removed with an anti join.
    """
    h = _history(spark, source_dir)
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    bounds = h.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    seen = h.where(F.col("task") == "Extract").select(hour.alias("hour_start")).distinct()
    return hours.join(seen, on="hour_start", how="left_anti")


def failed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly runs with a failed stage: the first stage that failed and how many stages ran."""
    h = dedup(_history(spark, source_dir)).withColumn(
        "hour_start", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    )
    failed = F.col("status") == "Failed"
    runs = h.groupBy("hour_start").agg(
        F.min_by(F.when(failed, F.col("task")), F.when(failed, F.col("timestamp"))).alias("failed_task"),
        F.count_distinct("task").alias("stages_recorded"),
        F.count_if(failed).alias("__failures"),
    )
    return runs.where(F.col("__failures") > 0).select("hour_start", "failed_task", "stages_recorded")


def union_history(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored history rows followed by new ones, matched by column name.

    Every row is kept, repeats included; a column missing from the new rows
    is NULL there.
    """
    return stored.unionByName(new_rows.select(*[c for c in new_rows.columns if c in stored.columns]),
                              allowMissingColumns=True)


def append_history(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Append stage rows to the stored history at ``path`` by column name; return the history.

    The append only adds files, so rows already stored are never rewritten,
    and a column missing from the new rows is stored as NULL.
    """
    aligned = new_rows.select(*[
        (F.col(f.name) if f.name in new_rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in RUN_HISTORY_SCHEMA.fields
    ])
    aligned.write.mode("append").parquet(path)
    return read_history(spark, path)


# -- SQL stating the same results (DuckDB, over run_summary registered as a view) --------------------------

HISTORY_DEDUP_SQL = """
SELECT DISTINCT timestamp, task, status, execution_time FROM run_summary
"""

RUN_STAGE_STATS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, task, COUNT(*) AS runs, COUNT(*) FILTER (WHERE status = 'Failed') AS failures,
       AVG(execution_time) FILTER (WHERE status = 'Success') AS mean_seconds,
       MAX(execution_time) FILTER (WHERE status = 'Success') AS max_seconds
FROM (SELECT DISTINCT * FROM run_summary) GROUP BY ALL
"""

MISSED_RUNS_SQL = """
WITH bounds AS (SELECT date_trunc('hour', MIN(timestamp)) AS lo, date_trunc('hour', MAX(timestamp)) AS hi FROM run_summary),
hours AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour_start FROM bounds)
SELECT hour_start FROM hours
WHERE hour_start NOT IN (SELECT date_trunc('hour', timestamp) FROM run_summary WHERE task = 'Extract')
"""

FAILED_RUNS_SQL = """
WITH h AS (SELECT DISTINCT *, date_trunc('hour', timestamp) AS hour_start FROM run_summary)
SELECT hour_start, arg_min(task, timestamp) FILTER (WHERE status = 'Failed') AS failed_task,
       COUNT(DISTINCT task) AS stages_recorded
FROM h GROUP BY hour_start HAVING COUNT(*) FILTER (WHERE status = 'Failed') > 0
"""
