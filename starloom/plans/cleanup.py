"""Removing what superseded, failed and stopped runs left in a warehouse.

Current tables are those that the run log names last: landing and staging of
the last load, the star of the last build, the calendar, and the changes of
every build.  The CSV extract of a run is needed until its load has ended.
Everything else is superseded, whether a log row once committed it or a failed
or stopped stage left it behind.

Only folders that this process wrote are removed, never ones that were found
in storage.  So clean up with the :class:`Warehouse` object that ran the
refresh; :func:`superseded` also tells what older processes left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.refresh import EXTRACT, refresh_sources
from starloom.plans.staging import LANDING, LOAD, REQUESTS, landing_tables, staging_tables
from starloom.plans.star import CHANGES, TRANSFORM, final_tables
from starloom.plans.warehouse import BOOTSTRAP, ERASURE, SUCCESS, Warehouse
from starloom.session import checkpoint_dir
from starloom.sources.extracts import read_sources
from starloom.spec import SOURCE_TABLES, STAR_TABLES

LAYERS = {LOAD: ("landing", "staging"), LANDING: ("landing",), TRANSFORM: ("final", CHANGES), BOOTSTRAP: ("final",), EXTRACT: ("extract",),
          ERASURE: (REQUESTS, "landing", "staging", "final")}


def needed_folders(wh: Warehouse) -> set[str]:
    """Attempt folders that current tables, histories or unfinished runs read."""
    records = wh.records()
    needed = set()
    for task in (LOAD, LANDING, TRANSFORM):
        last = wh.last_success(task)
        if last is not None:
            needed |= {wh.attempt_path(layer, last.run_ts, last.attempt) for layer in LAYERS[task]}
            layers = ("final",) if task == TRANSFORM else LAYERS[task]
            specs = STAR_TABLES if task == TRANSFORM else SOURCE_TABLES
            needed |= {wh.table_path(layer, last, spec.name).rpartition("/")[0] for layer in layers for spec in specs}
    for (run_ts, task), record in records.items():
        if record.status != SUCCESS:
            continue
        if task == BOOTSTRAP:
            needed.add(wh.attempt_path("final", run_ts, record.attempt))
        elif task == ERASURE:
            needed.add(wh.attempt_path(REQUESTS, run_ts, record.attempt))
        elif task == TRANSFORM:
            needed.add(wh.attempt_path(CHANGES, run_ts, record.attempt))
        elif task == EXTRACT and (run_ts, LOAD) not in records:
            needed.add(wh.attempt_path("extract", run_ts, record.attempt))
    return needed


def superseded(wh: Warehouse) -> list[str]:
    """Stored attempt folders that nothing needs, as far as the log and this process know them."""
    known = {wh.attempt_path(layer, run_ts, r.attempt) for (run_ts, task), r in wh.records().items() for layer in LAYERS.get(task, ())}
    return sorted(folder for folder in (known | wh.made) - needed_folders(wh) if wh.exists(folder))


def clean_up(wh: Warehouse) -> list[str]:
    """Remove the superseded folders that ``wh`` wrote itself and return them."""
    gone = sorted(wh.made - needed_folders(wh))
    for folder in gone:
        wh.remove(folder)
    return gone


def current_tables(wh: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """The tables of all layers by layer and name; those that no run has filled are empty."""
    layers = {
        "landing": landing_tables(wh, wh.last_success(LOAD)),
        "staging": staging_tables(wh, wh.last_success(LOAD)),
        "final": {**final_tables(wh, wh.last_success(TRANSFORM)), "dim_date": wh.dim_date()},
    }
    return {(layer, name): df for layer, tables in layers.items() for name, df in tables.items()}


def warehouse_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse, clean it up, and count the rows of each current table by reading it."""
    wh = refresh_sources(spark, read_sources(spark, source_dir), f"{checkpoint_dir(spark)}/tidy-{uuid.uuid4().hex}")
    clean_up(wh)
    counts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for (layer, name), df in current_tables(wh).items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
