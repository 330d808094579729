"""Loading the sound rows of an extract and setting the bad ones aside.

The strict load (:func:`starloom.plans.staging.run_load`) rejects an extract
whole for one bad row.  This one judges every row for itself and upserts the
sound ones.  Bad rows are kept whole, with their reason, in the ``quarantine``
layer.  A row whose parent is set aside, and not in staging from before, goes
with it, so every foreign key in staging has its parent there.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import key_text
from starloom.functions.time import ts_literal
from starloom.operators.checks import attach_missing, missing_parent_values, rows_over_limits, rows_with_null
from starloom.plans.parallel import run_all
from starloom.plans.staging import LOAD, stored_staging, write_staging
from starloom.plans.warehouse import SUCCESS, StageRecord, Warehouse
from starloom.session import checkpoint_dir
from starloom.sources.extracts import extract_times, one_extract, read_sources
from starloom.spec import EXTRACT_TS, SOURCE_TABLES, TableSpec

QUARANTINE = "quarantine"


def judged(rows: DataFrame, spec: TableSpec, staging: dict[str, DataFrame]) -> DataFrame:
    """The different rows of one table with ``reason``, the first rule that each breaks, or NULL.

    ``repeated_key``: the key is NULL or on several rows; ``missing_value``: a
    required column is NULL; ``too_long``: a text is over its limit;
    ``no_parent``: a foreign key names no row of the parent's table in
    ``staging``, which holds the sound parents of this extract already.

    ``rows`` are stored by their key, so only foreign key values are shuffled.
    These are made distinct before they are compared, so a parent with very
    many children costs one row in that join.
    """
    repeated = rows.groupBy(spec.key).agg(F.count("*").alias("rows_of_key")).where("rows_of_key > 1")
    out, orphan = rows.join(repeated, spec.key, "left"), F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        missing = missing_parent_values(rows, fk.column, staging[fk.parent], fk.parent_column)
        out, _ = attach_missing(out, fk.column, missing, f"missing_{i}")
        orphan = orphan | F.col(f"missing_{i}").isNotNull()
    reason = (
        F.when(F.col(spec.key).isNull() | F.col("rows_of_key").isNotNull(), "repeated_key")
        .when(rows_with_null(spec.required_columns), "missing_value")
        .when(rows_over_limits(spec.limits), "too_long")
        .when(orphan, "no_parent")
    )
    return out.select(*rows.columns, reason.alias("reason"))


def land_by_key(wh: Warehouse, run_ts: dt.datetime, attempt: str, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Write the different rows of one landing table bucketed by key, as staging is, and return them as read back.

    This one shuffle serves the search for repeated keys and the upsert too.
    """
    different = wh.dealt(rows.select(*spec.landing_schema().names), spec.key).distinct()
    stat = wh.write(different, "landing", run_ts, attempt, spec.name, bucket_by=spec.key)
    record = StageRecord(run_ts, LOAD, SUCCESS, attempt, None, [{"table_name": spec.name, **stat}])
    return wh.read("landing", record, spec.name, spec.landing_schema(), bucket_by=spec.key)


def load_sound_rows(wh: Warehouse, run_ts: dt.datetime, extract: dict[str, DataFrame]) -> StageRecord:
    """Upsert the sound rows of one extract into staging and keep the others in the quarantine layer.

    Tables are loaded after their parents.  One row of the run log commits all
    of them; a load that was cut off leaves nothing visible and is run again.
    """
    if (run_ts, LOAD) in wh.records():
        return wh.records()[(run_ts, LOAD)]
    started, attempt = time.monotonic(), wh.new_attempt()
    before = stored_staging(wh, wh.last_success(LOAD, before=run_ts))
    landed = run_all([lambda spec=spec: land_by_key(wh, run_ts, attempt, spec, extract[spec.name]) for spec in SOURCE_TABLES])
    landed = {spec.name: rows for spec, rows in zip(SOURCE_TABLES, landed)}
    folder, staged, stats, aside = wh.attempt_path("staging", run_ts, attempt), {}, {}, {}

    def load(spec: TableSpec) -> None:
        rows = judged(landed[spec.name], spec, staged)
        stats[spec.name] = write_staging(wh, run_ts, attempt, spec, before[spec.name], rows.where("reason is null"))
        bad = rows.where("reason is not null").withColumn(EXTRACT_TS, ts_literal(run_ts))
        aside[spec.name] = wh.write(bad, QUARANTINE, run_ts, attempt, spec.name, observe=[F.count(F.lit(1)).alias("rows")])["rows"]

    while len(staged) < len(SOURCE_TABLES):
        ready = [s for s in SOURCE_TABLES if s.name not in staged and all(fk.parent in staged for fk in s.foreign_keys)]
        run_all([lambda spec=spec: load(spec) for spec in ready])
        staged |= {s.name: wh.spark.read.schema(s.staging_schema()).parquet(f"{folder}/{s.name}") for s in ready}
    detail = "; ".join(f"{name}: {n} rows set aside" for name, n in aside.items() if n) or None
    wh.commit(run_ts, LOAD, SUCCESS, time.monotonic() - started, attempt, detail,
              [{"table_name": s.name, **stats[s.name]} for s in SOURCE_TABLES])
    return wh.records()[(run_ts, LOAD)]


def rows_set_aside(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """The rows of one table that any load set aside, whole, with ``reason`` and ``extract_ts``."""
    schema = spec.landing_schema().add("reason", "string").add(EXTRACT_TS, "timestamp_ntz")
    loads = [r for (_, task), r in wh.records().items() if task == LOAD and r.status == SUCCESS]
    paths = [f"{wh.attempt_path(QUARANTINE, r.run_ts, r.attempt)}/{spec.name}" for r in loads]
    return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.empty(schema)


def load_all_sound_rows(wh: Warehouse, sources: dict[str, DataFrame]) -> None:
    """Load every extract of ``sources``, oldest first; those loaded before are skipped."""
    for run_ts in extract_times(sources):
        load_sound_rows(wh, run_ts, {name: one_extract(df, run_ts) for name, df in sources.items()})


def quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all extracts into a new warehouse and report the keys set aside, with their reasons."""
    wh = Warehouse(spark, f"{checkpoint_dir(spark)}/quarantine-{uuid.uuid4().hex}")
    load_all_sound_rows(wh, read_sources(spark, source_dir))
    keys = [
        rows_set_aside(wh, spec).groupBy(EXTRACT_TS, F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"), "reason")
        .agg(F.count("*").alias("row_count"))
        for spec in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, keys)
