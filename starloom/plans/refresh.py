"""The hourly refresh: extract, load and transform, one run per extract.

:func:`elt_refresh` is restartable.  Each stage commits through the run log
(see :mod:`starloom.plans.warehouse`), so a second call skips every stage
that already committed, success or failure, and redoes only a stage that was
cut off, whose partial output was never visible.  Run times come from the
extracts, and surrogate keys from natural keys, so a resumed refresh ends
with exactly the tables of an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.staging import LOAD, run_load, unchanged_stats
from starloom.plans.star import TRANSFORM, run_transform
from starloom.plans.warehouse import FAILED, SUCCESS, StageRecord, Warehouse, now
from starloom.sources.extracts import extract_times, read_sources
from starloom.sources.jdbc import read_database
from starloom.sources.snapshot import SnapshotError, read_snapshot, snapshot_extract
from starloom.spec import SOURCE_TABLES, STAR_TABLES

LOG = logging.getLogger(__name__)

EXTRACT = "Extract"


def run_extract(wh: Warehouse, run_ts: dt.datetime, sources: dict[str, DataFrame]):
    """Snapshot one extract to CSV and commit it; a failing table fails the stage."""
    started = time.monotonic()
    attempt = wh.new_attempt()
    out_dir = wh.attempt_path("extract", run_ts, attempt)
    wh.made.add(out_dir)
    try:
        written = snapshot_extract(sources, run_ts, out_dir)
    except SnapshotError as exc:
        partial = [{"table_name": t, "rows": n, "inserted": None, "touched": None} for t, n in exc.written]
        wh.commit(run_ts, EXTRACT, FAILED, 0.0, attempt, f"failed table: {exc.table}", partial)
        return wh.records()[(run_ts, EXTRACT)]
    stats = [{"table_name": t, "rows": n, "inserted": None, "touched": None} for t, n in written]
    wh.commit(run_ts, EXTRACT, SUCCESS, time.monotonic() - started, attempt, None, stats)
    return wh.records()[(run_ts, EXTRACT)]


def recorded(wh: Warehouse, run_ts: dt.datetime, task: str, tables: list[str], stage: Callable[[], StageRecord]) -> StageRecord:
    """Run a stage; an error in it is committed as a failed stage, which leaves all tables as they were."""
    try:
        return stage()
    except Exception as exc:
        LOG.exception("%s of run %s failed", task, run_ts)
        detail = f"{type(exc).__name__}: {exc}"[:1000]
        stats = unchanged_stats(wh.last_success(task, before=run_ts), tables)
        wh.commit(run_ts, task, FAILED, 0.0, wh.new_attempt(), detail, stats)
        return wh.records()[(run_ts, task)]


def load_run(wh: Warehouse, run_ts: dt.datetime, extract: Callable[[], dict[str, DataFrame]]) -> StageRecord:
    """The Load stage of one run, failed if its extract can't be read or loaded."""
    return recorded(wh, run_ts, LOAD, [s.name for s in SOURCE_TABLES], lambda: run_load(wh, run_ts, extract()))


def transform_run(wh: Warehouse, run_ts: dt.datetime) -> StageRecord:
    """The Transform stage of one run, failed if the star can't be built."""
    return recorded(wh, run_ts, TRANSFORM, [s.name for s in STAR_TABLES], lambda: run_transform(wh, run_ts))


def refresh_run(wh: Warehouse, run_ts: dt.datetime, sources: dict[str, DataFrame]) -> None:
    """One run: extract, load and transform, skipping stages that committed before and ending at the first failure."""
    done = wh.records()
    rec = done.get((run_ts, EXTRACT)) or run_extract(wh, run_ts, sources)
    if rec.status != SUCCESS:
        return
    rec_load = done.get((run_ts, LOAD))
    if rec_load is None:
        path = wh.attempt_path("extract", run_ts, rec.attempt)
        rec_load = load_run(wh, run_ts, lambda: read_snapshot(wh.spark, path))
    if rec_load.status == SUCCESS and done.get((run_ts, TRANSFORM)) is None:
        transform_run(wh, run_ts)


def refresh_sources(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    run_times: list[dt.datetime] | None = None,
) -> Warehouse:
    """Run (or resume) the refresh for each extract time, oldest first.

    A failed stage ends its run; later runs still happen.
    """
    wh = Warehouse(spark, root)
    wh.bootstrap()
    times = run_times if run_times is not None else extract_times(sources)
    for run_ts in times:
        refresh_run(wh, run_ts, sources)
    return wh


def elt_refresh(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    """Refresh the warehouse at ``root`` from the extracts in ``source_dir``."""
    return refresh_sources(spark, read_sources(spark, source_dir), root)


def refresh_database(
    spark: SparkSession,
    url: str,
    root: str,
    run_ts: dt.datetime | None = None,
    tables: dict[str, str] | None = None,
    num_partitions: int = 8,
    options: dict | None = None,
) -> Warehouse:
    """Refresh the warehouse at ``root`` from a database as it stands now.

    The Extract stage reads each table once; the later stages read its
    snapshot.  A database that can't be read fails the Extract stage.  Calling
    again with the ``run_ts`` of a run that was cut off resumes that run.
    """
    run_ts = run_ts or now()
    wh = Warehouse(spark, root)
    sources: dict[str, DataFrame] = {}
    if (run_ts, EXTRACT) not in wh.records():
        try:
            sources = read_database(spark, url, run_ts, tables, num_partitions, options)
        except Exception as exc:
            LOG.exception("%s of run %s failed", EXTRACT, run_ts)
            wh.commit(run_ts, EXTRACT, FAILED, 0.0, wh.new_attempt(), f"{type(exc).__name__}: {exc}"[:1000])
            return wh
    return refresh_sources(spark, sources, root, [run_ts])
