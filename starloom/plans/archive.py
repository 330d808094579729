"""An archive of all hourly extracts that stores a row again only when an extract changes it.

Extracts are complete, and most of their rows equal those of the hour before.
The archive keeps, for each table and extract, only the rows that the extract
holds more or less often than the one before, each with its new number of
copies (0 when it is gone).  Any extract can be put together again from these
differences, and the periods in which a row was held follow from them.

Each extract is added by one commit to the run log of :class:`Warehouse`, all
its tables or none, and stored differences are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import ts_literal
from starloom.plans.parallel import run_all
from starloom.plans.warehouse import SUCCESS, Warehouse
from starloom.session import checkpoint_dir
from starloom.sources.extracts import extract_times, one_extract, read_sources
from starloom.spec import EXTRACT_TS, SOURCES, TableSpec

ARCHIVE = "Archive"

# Beside a row's own columns: how often the extract holds it, and the time of the table's extract before.
COPIES, BEFORE = "copies", "previous_ts"


def archived_times(archive: Warehouse, table: str) -> list[dt.datetime]:
    """Times of the archived extracts that hold a table, ascending."""
    return sorted(ts for (ts, task), r in archive.records().items() if task == ARCHIVE and r.stat(table))


def differences(archive: Warehouse, spec: TableSpec) -> DataFrame:
    """The stored rows of a table: its columns, ``copies``, ``extract_ts`` and ``previous_ts``."""
    schema = T.StructType([*spec.landing_schema().fields, T.StructField(COPIES, T.LongType()),
                           T.StructField(EXTRACT_TS, T.TimestampNTZType()), T.StructField(BEFORE, T.TimestampNTZType())])
    records = archive.records()
    parts = [records[ts, ARCHIVE] for ts in archived_times(archive, spec.name)]
    paths = [archive.table_path("archive", record, spec.name) for record in parts]
    return archive.spark.read.schema(schema).parquet(*paths) if paths else archive.empty(schema)


def add_extract(archive: Warehouse, extract_ts: dt.datetime, tables: dict[str, DataFrame]) -> None:
    """Add the extract taken at ``extract_ts``; a second call for the same time changes nothing.

    ``tables`` holds the complete rows of each table extracted then.  A table
    that is not in it was not extracted, and its next extract follows its last
    one; an empty table is one whose rows are all gone.  Extracts come in the
    order of their times.
    """
    if (extract_ts, ARCHIVE) in archive.records():
        return
    started, attempt = time.monotonic(), archive.new_attempt()
    before = {name: archived_times(archive, name)[-1:] for name in tables}
    if any(times and times[0] > extract_ts for times in before.values()):
        raise ValueError(f"an extract later than {extract_ts} is archived already")

    def store(name: str) -> dict:
        columns = SOURCES[name].landing_schema().names
        held = differences(archive, SOURCES[name]).select(*columns, COPIES, EXTRACT_TS, F.lit(0).alias("now"))
        new = tables[name].select(*columns, F.lit(None).cast("bigint").alias(COPIES), F.lit(None).cast("timestamp_ntz").alias(EXTRACT_TS),
                                  F.lit(1).alias("now"))
        rows = held.unionByName(new).groupBy(*columns).agg(
            F.coalesce(F.max_by(COPIES, EXTRACT_TS), F.lit(0)).alias("held"), F.sum("now").alias(COPIES))
        previous = ts_literal(before[name][0]) if before[name] else F.lit(None).cast("timestamp_ntz")
        changed = rows.where(F.col("held") != F.col(COPIES)).select(
            *columns, COPIES, ts_literal(extract_ts).alias(EXTRACT_TS), previous.alias(BEFORE))
        count = archive.write(changed, "archive", extract_ts, attempt, name, observe=[F.count(F.lit(1)).alias("rows")])
        return {"table_name": name, **count}

    stats = run_all([lambda name=name: store(name) for name in tables])
    archive.commit(extract_ts, ARCHIVE, SUCCESS, time.monotonic() - started, attempt, None, stats)


def restore_extract(archive: Warehouse, extract_ts: dt.datetime, table: str) -> DataFrame:
    """Exactly the rows that a table had in one archived extract, repeated rows included."""
    if extract_ts not in archived_times(archive, table):
        raise ValueError(f"no extract of {table} at {extract_ts} is archived")
    columns = SOURCES[table].landing_schema().names
    known = differences(archive, SOURCES[table]).where(F.col(EXTRACT_TS) <= ts_literal(extract_ts))
    held = known.groupBy(*columns).agg(F.max_by(COPIES, EXTRACT_TS).alias(COPIES)).where(F.col(COPIES) > 0)
    return held.withColumn("copy", F.explode(F.sequence(F.lit(1), COPIES))).select(*columns)


def held_periods(archive: Warehouse, table: str) -> DataFrame:
    """Every distinct row with the runs of successive extracts that hold it equally often.

    A row's next difference ends its period at the extract before that one.
    """
    columns = SOURCES[table].landing_schema().names
    times = archived_times(archive, table)
    last = ts_literal(times[-1]) if times else F.lit(None).cast("timestamp_ntz")
    until = F.lead(BEFORE).over(Window.partitionBy(*columns).orderBy(EXTRACT_TS))
    rows = differences(archive, SOURCES[table]).withColumn("until", F.coalesce(until, last))
    return rows.where(F.col(COPIES) > 0).select(
        *columns, COPIES, F.col(EXTRACT_TS).alias("first_extract_ts"), F.col("until").alias("last_extract_ts"))


def archive_extracts(archive: Warehouse, sources: dict[str, DataFrame]) -> None:
    """Add every extract of ``sources`` (each table with ``extract_ts``), oldest first."""
    times = {name: set(extract_times({name: df})) for name, df in sources.items()}
    for extract_ts in sorted(set().union(*times.values())):
        add_extract(archive, extract_ts, {name: one_extract(df, extract_ts) for name, df in sources.items() if extract_ts in times[name]})


def extract_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all extracts, the later ones of the order lines included, and return the periods of each order line."""
    sources = read_sources(spark, source_dir)
    later = spark.read.schema(SOURCES["order_detail"].source_schema()).parquet(f"{source_dir}/later_order_detail.parquet")
    sources["order_detail"] = sources["order_detail"].unionByName(later)
    archive = Warehouse(spark, f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}")
    archive_extracts(archive, sources)
    return held_periods(archive, "order_detail")


EXTRACT_ARCHIVE_SQL = """
WITH held AS (
  SELECT *, COUNT(*) AS copies FROM (SELECT * FROM src_order_detail UNION ALL SELECT * FROM later_order_detail) GROUP BY ALL
),
numbered AS (SELECT *, DENSE_RANK() OVER (ORDER BY extract_ts) AS n FROM held),
runs AS (
  SELECT *, n - ROW_NUMBER() OVER (
    PARTITION BY order_detail_id, order_id, product_id, quantity, price, created_at, updated_at, copies ORDER BY n) AS run
  FROM numbered
)
SELECT order_detail_id, order_id, product_id, quantity, price, created_at, updated_at, copies,
       MIN(extract_ts) AS first_extract_ts, MAX(extract_ts) AS last_extract_ts
FROM runs
GROUP BY order_detail_id, order_id, product_id, quantity, price, created_at, updated_at, copies, run
"""
