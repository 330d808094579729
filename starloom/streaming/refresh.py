"""Structured Streaming versions of the staging upsert and the hourly refresh.

Extracts arrive as files.  Each micro-batch is kept in an inbox; once the
stream has caught up, the extracts there are applied in time order through the
same batch functions as the hourly job, so a streamed warehouse equals a batch
one, however the extracts were cut into micro-batches.
The warehouse log makes every step idempotent: an extract already applied is
skipped when a micro-batch is replayed after a restart, and the stream's own
checkpoint makes sure no file is lost.  Nothing needs a watermark: the state
is the target table itself.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import ts_literal
from starloom.plans.refresh import load_run, transform_run
from starloom.plans.staging import LOAD, unchanged_stats, upsert_staging
from starloom.plans.star import TRANSFORM
from starloom.plans.validation import table_rule_counts
from starloom.plans.warehouse import FAILED, SUCCESS, StageRecord, Warehouse
from starloom.spec import EXTRACT_TS, SOURCE_TABLES, TableSpec

LOG = logging.getLogger(__name__)


def source_stream(spark: SparkSession, folder: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    """A stream of the extract files of one source table in ``folder``.

    Whatever is named ``src_<table>*.parquet`` is picked up as it appears: single
    files, and the part files of folders that Spark wrote.
    """
    reader = spark.readStream.schema(spec.source_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder}/{spec.source_name}*.parquet")


# -- one table ----------------------------------------------------------------------------
def upsert_task(spec: TableSpec) -> str:
    return f"Upsert {spec.name}"


def apply_extract(wh: Warehouse, spec: TableSpec, rows: DataFrame, run_ts: dt.datetime) -> StageRecord:
    """Apply one extract of one table to its staging table, or reject it whole.

    The table's own rules decide (key unique and present, required columns,
    lengths).  A rejected extract is committed as a failed step with its
    reason, so it is reported once and never retried.
    """
    task = upsert_task(spec)
    started = time.monotonic()
    attempt = wh.new_attempt()
    bad = table_rule_counts({spec.name: rows}, spec, ()).first()
    if bad is not None and bad["violations"]:
        reason = f"rejected: {bad['violations']} rows break load rules"
        LOG.warning("extract %s of %s %s", run_ts, spec.name, reason)
        wh.commit(run_ts, task, FAILED, 0.0, attempt, reason)
        return wh.records()[(run_ts, task)]
    previous = wh.last_success(task, before=run_ts)
    current = wh.read("staging", previous, spec.name, spec.staging_schema()) if previous else None
    wh.write(upsert_staging(current, rows, spec, run_ts), "staging", run_ts, attempt, spec.name)
    wh.commit(run_ts, task, SUCCESS, time.monotonic() - started, attempt)
    return wh.records()[(run_ts, task)]


def stream_upsert(stream: DataFrame, spec: TableSpec, root: str, checkpoint: str) -> Warehouse:
    """Take in all extracts of one table that the stream holds by now, then apply them to staging, oldest first.

    An extract is applied once the stream has caught up, so its rows may be
    spread over any number of micro-batches.  Rows that come after their
    extract was applied are reported by :func:`late_rows`, and an extract older
    than one already applied is rejected (:func:`rejected_extracts`).
    """
    wh = Warehouse(stream.sparkSession, root)
    task = upsert_task(spec)
    take_in(wh, stream.withColumn("table_name", F.lit(spec.name)), checkpoint, task)
    for run_ts, (_, folders) in sorted(arrivals(wh).items()):
        applied = [ts for ts, own in wh.records() if own == task]
        if run_ts in applied:
            continue
        if applied and run_ts < max(applied):
            LOG.warning("extract %s of %s arrived after a later extract; rejected", run_ts, spec.name)
            wh.commit(run_ts, task, FAILED, 0.0, wh.new_attempt(), "rejected: arrived after a later extract")
            continue
        apply_extract(wh, spec, inbox_rows(wh, folders, run_ts), run_ts)
    return wh


def streamed_table(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """The staging table kept by :func:`stream_upsert`."""
    rec = wh.last_success(upsert_task(spec))
    if rec is None:
        return wh.empty(spec.staging_schema())
    return wh.read("staging", rec, spec.name, spec.staging_schema())


def rejected_extracts(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Every extract the stream rejected, with the reason."""
    return wh.log().where((F.col("task") == upsert_task(spec)) & (F.col("status") == FAILED)).select(
        "run_ts", "detail"
    )


# -- all six tables --------------------------------------------------------------------------
INBOX = "inbox"

# Files that a task writing to the inbox holds open; beyond these it sorts its remaining rows.
OPEN_FILES = 8


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """The six source streams as one, tagged with ``table_name``.

    Columns shared by several tables have the same type everywhere, so a
    union by name gives one wide row type; each table fills its own columns.
    """
    out = None
    for spec in SOURCE_TABLES:
        s = streams[spec.name].withColumn("table_name", F.lit(spec.name))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def _inbox_task(epoch_id: int) -> str:
    return f"Inbox {epoch_id}"


def _late_task(epoch_id: int) -> str:
    return f"Late {epoch_id}"


def inbox_handler(wh: Warehouse, task: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that keeps each micro-batch in an inbox, until ``task`` takes its extracts.

    The inbox is Parquet, partitioned by extract time and table.  Each batch is
    committed once, with the list of (table, extract) pairs it brought.  Rows
    of an extract that ``task`` took before they came are kept but reported as
    late (see :func:`late_rows`).
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if (None, _inbox_task(epoch_id)) in wh.records():
            return
        attempt = wh.new_attempt()
        path = f"{wh.root}/{INBOX}/epoch={epoch_id}/attempt={attempt}"
        # A task keeps a file open for each extract and table it meets, instead of sorting all its rows first.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        batch.write.mode("errorifexists").option("compression", "zstd").partitionBy(EXTRACT_TS, "table_name").parquet(path)
        try:
            written = wh.spark.read.parquet(path).select("table_name", F.col(EXTRACT_TS).cast("timestamp_ntz")).distinct()
            pairs = sorted((table, ts.isoformat()) for table, ts in written.collect() if ts is not None)
        except AnalysisException:  # the batch had no rows
            pairs = []
        for when in sorted({when for _, when in pairs}):
            run_ts = dt.datetime.fromisoformat(when)
            if (run_ts, task) in wh.records():
                tables = ", ".join(table for table, own in pairs if own == when)
                wh.commit(run_ts, _late_task(epoch_id), FAILED, 0.0, attempt, f"arrived after the load: rows of {tables}")
        wh.commit(None, _inbox_task(epoch_id), SUCCESS, 0.0, attempt, json.dumps(pairs))

    return handle


def late_rows(wh: Warehouse) -> DataFrame:
    """Extracts of which rows came after their load, and what came; these rows are not loaded."""
    return wh.log().where(F.col("task").startswith("Late ")).select("run_ts", "detail")


def take_in(wh: Warehouse, stream: DataFrame, checkpoint: str, task: str) -> None:
    """Run the stream into the inbox until it has caught up."""
    query = stream.writeStream.foreachBatch(inbox_handler(wh, task)).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def arrivals(wh: Warehouse) -> dict[dt.datetime, tuple[set[str], set[str]]]:
    """For each extract in the inbox, the tables with rows of it and the folders that hold them."""
    out: dict[dt.datetime, tuple[set[str], set[str]]] = {}
    for (ts, task), rec in wh.records().items():
        if ts is None and task.startswith("Inbox "):
            for table, when in json.loads(rec.detail or "[]"):
                tables, folders = out.setdefault(dt.datetime.fromisoformat(when), (set(), set()))
                tables.add(table)
                folders.add(f"{wh.root}/{INBOX}/epoch={task.split()[1]}/attempt={rec.attempt}")
    return out


def inbox_rows(wh: Warehouse, folders: set[str], run_ts: dt.datetime) -> DataFrame:
    """The rows of one extract, from all micro-batches that brought some."""
    rows = wh.spark.read.option("basePath", f"{wh.root}/{INBOX}").parquet(*sorted(folders))
    return rows.where(F.col(EXTRACT_TS) == ts_literal(run_ts))


def load_inbox(wh: Warehouse, transform: bool) -> None:
    """Load what the inbox holds, oldest extract first, each followed by the star build with ``transform``.

    An extract waits until all six tables have rows of it, or until a later one
    is complete: then nothing more is expected of it, and a table without rows
    is empty.  An extract older than one already loaded is recorded as failed.
    """
    arrived = arrivals(wh)
    complete = [run_ts for run_ts, (tables, _) in arrived.items() if len(tables) == len(SOURCE_TABLES)]
    for run_ts in sorted(t for t in arrived if complete and t <= max(complete)):
        if (run_ts, LOAD) not in wh.records():
            names = [spec.name for spec in SOURCE_TABLES]
            last = max((ts for ts, task in wh.records() if task == LOAD), default=run_ts)
            if run_ts < last:
                stats = unchanged_stats(wh.last_success(LOAD, before=run_ts), names)
                wh.commit(run_ts, LOAD, FAILED, 0.0, wh.new_attempt(), "arrived after a later extract", stats)
                continue
            rows = inbox_rows(wh, arrived[run_ts][1], run_ts)
            extract = {
                spec.name: rows.where(F.col("table_name") == spec.name).select(*spec.landing_schema().names)
                for spec in SOURCE_TABLES
            }
            load_run(wh, run_ts, lambda extract=extract: extract)
        if transform and wh.records()[(run_ts, LOAD)].status == SUCCESS and (run_ts, TRANSFORM) not in wh.records():
            transform_run(wh, run_ts)


def stream_refresh(streams: dict[str, DataFrame], root: str, checkpoint: str, transform: bool) -> Warehouse:
    """Take in all that the six streams hold by now, then load it (and with ``transform``, build the star).

    Loading waits for the streams to catch up, so an extract may be spread over
    any number of micro-batches.
    """
    spark = next(iter(streams.values())).sparkSession
    wh = Warehouse(spark, root)
    if transform:
        wh.bootstrap()
    take_in(wh, tagged_union(streams), checkpoint, LOAD)
    load_inbox(wh, transform)
    return wh
