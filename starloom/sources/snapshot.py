"""Snapshots of one extract: one CSV dataset per source table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.csv import read_csv, write_csv
from starloom.sources.extracts import one_extract
from starloom.spec import EXTRACT_TS, SOURCE_TABLES, SOURCES


class SnapshotError(RuntimeError):
    """Writing the snapshot of one table failed; ``table`` names it."""

    def __init__(self, table: str, cause: BaseException, written: list[tuple[str, int]]):
        super().__init__(f"snapshot of table {table!r} failed: {cause}")
        self.table = table
        self.cause = cause
        self.written = written


def snapshot_extract(
    sources: dict[str, DataFrame],
    extract_ts: dt.datetime,
    out_dir: str,
) -> list[tuple[str, int]]:
    """Write every row of one extract, all columns but ``extract_ts``, as CSV.

    Each table goes to ``<out_dir>/<table>``, replacing earlier output there.
    Nothing is validated or removed: repeated rows are written repeatedly.
    Tables are written in order (category ... order_detail), and the first
    that fails ends the snapshot with a :class:`SnapshotError` that names it
    and lists the tables before it.  Returns ``[(table, rows written)]``.
    """
    written: list[tuple[str, int]] = []
    for spec in SOURCE_TABLES:
        try:
            rows = one_extract(sources[spec.name], extract_ts).drop(EXTRACT_TS)
            written.append((spec.name, _write_one(rows, f"{out_dir}/{spec.name}")))
        except Exception as exc:
            raise SnapshotError(spec.name, exc, written) from exc
    return written


def _write_one(df: DataFrame, path: str) -> int:
    """Write one table and return its row count, both in a single pass."""
    obs = Observation(f"snapshot-{path}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The six tables of a snapshot, typed as their landing declarations."""
    return {name: read_csv(spark, f"{out_dir}/{name}", spec.landing_schema()) for name, spec in SOURCES.items()}
