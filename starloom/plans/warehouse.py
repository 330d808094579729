"""Storage layout of a warehouse and its run log.

Every stage writes its tables into a directory of its own,
``<root>/<layer>/run=<run time>/attempt=<id>/<table>``, and then appends one
row to the run log ``<root>/_log``.  That append is the commit: readers take
each layer from the latest committed attempt, so a stage stopped half-way
leaves nothing visible and the previous layer stays readable.  Nothing is
ever overwritten; :mod:`starloom.plans.cleanup` removes what no table needs.  The log also serves as the run history (one
row per stage run: end time, task, status, seconds) and holds the per-table
statistics of each stage, including the bucket count of bucketed tables;
readers register such a table in the session catalog over its folder to
read it with its bucketing.

A warehouse expects one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.calendar import dim_date
from starloom.spec import STAGES

# Per table of a stage: rows, keys inserted, keys whose ``updated_at`` moved, key buckets, rows inserted
# or altered in any way, and the folder of the table where the stage left an earlier one in place.
STAT_TYPE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("touched", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("changed", T.LongType()),
        T.StructField("home", T.StringType()),
    ]
)

# Session setting for the number of key buckets of stored staging and star tables;
# by default the session's shuffle partitions.
BUCKETS_CONF = "spark.starloom.buckets"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("task", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("stats", T.ArrayType(STAT_TYPE)),
    ]
)

BOOTSTRAP = "Bootstrap"

# Stored tables say of each row which run inserted it or last altered any of its values.
CHANGED_AT = "changed_at"

# Tasks that may run again for the same extract, each time replacing their result.
REPEATED_TASKS = {"Landing"}

# Replaces stored tables by copies without the personal data of some customers.
ERASURE = "Erasure"

SUCCESS = "Success"
FAILED = "Failed"


def stamp(ts: dt.datetime) -> str:
    """Sortable directory name for a run time."""
    return ts.strftime("%Y%m%dT%H%M%S%f")


def now() -> dt.datetime:
    """Wall-clock time in UTC without a zone, as the run history stores it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class StageRecord:
    run_ts: dt.datetime | None
    task: str
    status: str
    attempt: str
    detail: str | None
    stats: list

    def stat(self, table: str) -> dict | None:
        for s in self.stats or []:
            if s["table_name"] == table:
                return s.asDict() if isinstance(s, Row) else dict(s)
        return None


class Warehouse:
    """A warehouse rooted at ``root``, on any file system Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._records: dict | None = None
        self.made: set[str] = set()  # attempt folders written through this object
        self.registered: dict[str, list[str]] = {}  # their tables in the session catalog

    # -- paths -------------------------------------------------------------
    def attempt_path(self, layer: str, run_ts: dt.datetime | None, attempt: str) -> str:
        run = stamp(run_ts) if run_ts is not None else "bootstrap"
        return f"{self.root}/{layer}/run={run}/attempt={attempt}"

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    # -- the log -------------------------------------------------------------
    def log(self) -> DataFrame:
        """Every committed stage row, or an empty frame before the first commit."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(
                f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def records(self) -> dict[tuple[dt.datetime | None, str], StageRecord]:
        """The first committed record per (run time, task); the last one of ``REPEATED_TASKS``.

        The log has a few rows per hourly run, so it is read to the driver,
        once per commit of this object.
        """
        if self._records is not None:
            return self._records
        rows = self.log().orderBy("timestamp").collect()
        out: dict[tuple[dt.datetime | None, str], StageRecord] = {}
        for r in rows:
            k = (r["run_ts"], r["task"])
            if k not in out or r["task"] in REPEATED_TASKS:
                out[k] = StageRecord(r["run_ts"], r["task"], r["status"], r["attempt"], r["detail"], r["stats"] or [])
        self._records = out
        return out

    def commit(
        self,
        run_ts: dt.datetime | None,
        task: str,
        status: str,
        execution_time: float,
        attempt: str,
        detail: str | None = None,
        stats: list[dict] | None = None,
    ) -> None:
        """Append one stage row to the log; this makes the stage's output visible."""
        self.commit_together([StageRecord(run_ts, task, status, attempt, detail, stats or [])], execution_time)

    def commit_together(self, records: list[StageRecord], execution_time: float) -> None:
        """Append the rows of one or more stages to the log, all or none.

        Each call writes one file in a folder of its own under ``_log``, so two
        writers never share a temporary folder and half-written rows are never read.
        """
        rows = [
            {
                "timestamp": now(),
                "task": r.task,
                "status": r.status,
                "execution_time": float(execution_time) if r.status == SUCCESS else 0.0,
                "run_ts": r.run_ts,
                "attempt": r.attempt,
                "detail": r.detail,
                "stats": [{name: s.get(name) for name in STAT_TYPE.names} for s in r.stats],
            }
            for r in records
        ]
        # From Arrow the rows need no Python worker.
        table = pa.Table.from_pylist(rows)
        self.spark.createDataFrame(table, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_log/{uuid.uuid4().hex}")
        for row in rows if self._records is not None else []:
            key = (row["run_ts"], row["task"])
            if key not in self._records or row["task"] in REPEATED_TASKS:
                self._records[key] = StageRecord(*(row[name] for name in ("run_ts", "task", "status", "attempt", "detail", "stats")))

    def history(self) -> DataFrame:
        """The run history: one row per stage run with its run time.

        Should two writers ever commit the same stage, only the first
        commit counts, as it does for every reader of the log.
        """
        first = Window.partitionBy("run_ts", "task").orderBy("timestamp")
        return (
            self.log()
            .where(F.col("task").isin(*STAGES))
            .withColumn("__n", F.row_number().over(first))
            .where(F.col("__n") == 1)
            .select("run_ts", "timestamp", "task", "status", "execution_time")
        )

    def last_success(self, task: str, before: dt.datetime | None = None) -> StageRecord | None:
        """The latest successful record of ``task``, optionally before a run time."""
        best = None
        for (run_ts, t), rec in self.records().items():
            if t != task or rec.status != SUCCESS or run_ts is None:
                continue
            if before is not None and run_ts >= before:
                continue
            if best is None or run_ts > best.run_ts:
                best = rec
        return best

    # -- tables ----------------------------------------------------------------
    @property
    def buckets(self) -> int:
        """Key buckets for stored staging and star tables."""
        return int(self.spark.conf.get(BUCKETS_CONF, None) or self.spark.conf.get("spark.sql.shuffle.partitions"))

    @staticmethod
    def _table_name(path: str) -> str:
        return "starloom_" + hashlib.sha1(path.encode()).hexdigest()[:20]

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` dealt by ``key`` as :meth:`write` stores them, before columns are added that no shuffle needs to carry."""
        return rows.repartition(self.buckets, key)

    def write(self, df: DataFrame, layer: str, run_ts: dt.datetime | None, attempt: str, table: str,
              observe: list | None = None, bucket_by: str | None = None, first: bool = False,
              buckets: int | None = None) -> dict:
        """Write one table of an attempt; returns the ``observe`` aggregates, computed
        while writing so that no second pass over the rows is needed.

        With ``bucket_by`` the table is stored hash-bucketed on that key
        (``buckets`` or else :attr:`buckets` buckets, reported back as ``buckets``), so the next
        upsert on the key reads it already partitioned and shuffles only the
        incoming rows.  The ``first`` version of a table is dealt by key before
        it is written, so that each bucket is one file; later ones already are,
        and so are rows from :meth:`dealt`.
        """
        folder = self.attempt_path(layer, run_ts, attempt)
        self.made.add(folder)
        path = f"{folder}/{table}"
        n = buckets or self.buckets
        df = df.repartition(n, bucket_by) if first and bucket_by else df
        obs = Observation(f"{layer}-{table}-{attempt}") if observe else None
        data = df.observe(obs, *observe) if observe else df
        writer = data.write.mode("errorifexists").option("compression", "zstd")  # halves the random surrogate keys
        if bucket_by:
            self.registered.setdefault(folder, []).append(self._table_name(path))
            writer.format("parquet").bucketBy(n, bucket_by).option("path", path).saveAsTable(self._table_name(path))
        else:
            writer.parquet(path)
        result = dict(obs.get) if obs is not None else {}
        if bucket_by:
            result["buckets"] = n
        return result

    def read(self, layer: str, record: StageRecord, table: str, schema: T.StructType,
             bucket_by: str | None = None, changes: bool = False) -> DataFrame:
        """One committed table; a bucketed one is read with its bucketing when ``bucket_by`` names its key.

        With ``changes``, the column ``CHANGED_AT`` is read too.
        """
        path = self.table_path(layer, record, table)
        stored = T.StructType([*schema.fields, T.StructField(CHANGED_AT, T.TimestampNTZType())])
        stat = record.stat(table)
        n = stat.get("buckets") if stat else None
        if not (bucket_by and n):
            return self.spark.read.schema(stored if changes else schema).parquet(path)
        name = self._table_name(path)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"CLUSTERED BY (`{bucket_by}`) INTO {int(n)} BUCKETS LOCATION '{path}'"
        )
        return self.spark.table(name).select(*(stored if changes else schema).names)

    def table_path(self, layer: str, record: StageRecord, table: str) -> str:
        """Folder of a committed table, which may lie in the attempt of an earlier stage or of an erasure."""
        home = (record.stat(table) or {}).get("home")
        path = f"{self.root}/{home}" if home else f"{self.attempt_path(layer, record.run_ts, record.attempt)}/{table}"
        moved = {s["table_name"]: s["home"] for (_, task), r in self.records().items() if task == ERASURE for s in r.stats}
        while path.removeprefix(f"{self.root}/") in moved:
            path = f"{self.root}/{moved[path.removeprefix(f'{self.root}/')]}"
        return path

    def remove(self, folder: str) -> None:
        """Delete an attempt folder that was written through this object, and the catalog entries of its tables."""
        self.made.remove(folder)  # an error for any other folder
        for name in self.registered.pop(folder, []):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        files, path = self._files(folder)
        files.delete(path, True)

    def remove_table(self, path: str) -> bool:
        """Delete one table of an attempt folder that was written through this object; False for any other."""
        folder, name = path.rpartition("/")[0], self._table_name(path)
        if folder not in self.made:
            return False
        if name in self.registered.get(folder, []):
            self.registered[folder].remove(name)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        files, table = self._files(path)
        files.delete(table, True)
        return True

    def exists(self, folder: str) -> bool:
        files, path = self._files(folder)
        return files.exists(path)

    def _files(self, folder: str) -> tuple:
        """Hadoop's file system of a folder, and its path there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # -- the calendar ------------------------------------------------------------
    def bootstrap(self) -> None:
        """Create the calendar once; later calls find it in the log and return."""
        if (None, BOOTSTRAP) in self.records():
            return
        attempt = self.new_attempt()
        self.write(dim_date(self.spark, sort=True), "final", None, attempt, "dim_date")
        self.commit(None, BOOTSTRAP, SUCCESS, 0.0, attempt)

    def dim_date(self) -> DataFrame:
        rec = self.records().get((None, BOOTSTRAP))
        if rec is None:
            raise RuntimeError(f"warehouse {self.root} is not bootstrapped")
        path = f"{self.attempt_path('final', None, rec.attempt)}/dim_date"
        return self.spark.read.parquet(path)
