"""Jobs over the warehouse: the refresh itself and the tables and reports it leaves.

Every function takes a Spark session and the folder holding the extracts.
The warehouse for that folder lives under the session's checkpoint folder;
each job first runs the refresh, which resumes where the last one stopped and
returns at once when every extract is already processed, and then reads the
committed tables.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import ts_literal
from starloom.operators.checks import rows_over_limits
from starloom.plans.refresh import EXTRACT, elt_refresh
from starloom.plans.staging import LOAD, staging_tables, stg_table, upsert_staging
from starloom.plans.star import (
    TRANSFORM,
    dim_customer_rows,
    dim_product_rows,
    fact_rows,
    final_tables,
    star_schema,
)
from starloom.plans.validation import rule_evidence
from starloom.plans.warehouse import FAILED, SUCCESS, Warehouse
from starloom.session import checkpoint_dir, warehouse_root
from starloom.sources.extracts import earliest_extract, extract_times, one_extract, read_source, read_sources
from starloom.spec import DIM_CUSTOMER_LIMITS, FCT_ORDER, SOURCE_TABLES, SOURCES
from starloom.functions.calendar import dim_date

FACT_OUTPUT = ["order_detail_id", "order_id", "product_id", "customer_id", "date_id", "quantity", "status",
               "created_at", "updated_at"]


def refreshed(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` after every extract has been processed."""
    return elt_refresh(spark, source_dir, warehouse_root(spark, source_dir))


def fact_with_line_keys(fact: DataFrame, stg_order_detail: DataFrame) -> DataFrame:
    """Fact rows with the natural key of their order line added in front."""
    keys = stg_order_detail.select(F.col("id").alias("order_id"), "order_detail_id")
    return fact.join(keys, on="order_id", how="inner").select(*FACT_OUTPUT)


def current_star(wh: Warehouse) -> dict[str, DataFrame]:
    return final_tables(wh, wh.last_success(TRANSFORM))


def current_staging(wh: Warehouse) -> dict[str, DataFrame]:
    return staging_tables(wh, wh.last_success(LOAD))


# -- the flagship: first load, entirely in one plan ----------------------------------
def first_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact built from the earliest extract into an empty warehouse.

    Validation, staging, both dimensions and the fact are one plan with no
    writes.  An extract that breaks a load rule, or a customer text too long
    for the dimension, gives an empty fact.
    """
    sources = read_sources(spark, source_dir)
    run_ts = earliest_extract(sources)
    extract = {name: one_extract(df, run_ts) for name, df in sources.items()}
    schema = star_schema(FCT_ORDER)
    empty_fact = spark.createDataFrame([], T.StructType([T.StructField("order_detail_id", T.LongType())] + schema.fields))
    if rule_evidence(extract).limit(1).count():
        return empty_fact.select(*FACT_OUTPUT)
    stg = {spec.name: upsert_staging(None, extract[spec.name], spec, run_ts) for spec in SOURCE_TABLES}
    if stg["customer"].where(rows_over_limits(DIM_CUSTOMER_LIMITS)).limit(1).count():
        return empty_fact.select(*FACT_OUTPUT)
    run = ts_literal(run_ts)
    dc = dim_customer_rows(stg["customer"])
    dp = dim_product_rows(stg["product"], stg["subcategory"], stg["category"])
    rows = fact_rows(stg["order_detail"], stg["orders"], dc, dp, dim_date(spark), keep_line_key=True)
    return rows.select(*rows.columns, run.alias("created_at"), run.alias("updated_at"))


# -- state after the refresh -----------------------------------------------------------
def fct_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after every run, with each line's natural key."""
    wh = refreshed(spark, source_dir)
    return fact_with_line_keys(current_star(wh)["fct_order"], current_staging(wh)["order_detail"])


def elt_refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the refresh wherever it stopped and return the completed fact.

    The refresh skips every committed stage and redoes only one that was cut
    off, so the result equals an uninterrupted refresh.
    """
    return fct_order(spark, source_dir)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after every run."""
    return current_star(refreshed(spark, source_dir))["dim_customer"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after every run."""
    return current_star(refreshed(spark, source_dir))["dim_product"]


STAGE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("extract_ts", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("touched", T.LongType()),
    ]
)


def stage_stats(wh: Warehouse, task: str, tables: list[str], runs: list[dt.datetime]) -> list[tuple]:
    """Per run and table: whether the stage succeeded and its counts.

    A run whose stage failed or never ran keeps the previous counts with
    nothing inserted or touched.  Built from the run log, which holds a few
    rows per run.
    """
    records = wh.records()
    out = []
    last: dict[str, int] = {t: 0 for t in tables}
    for run_ts in runs:
        rec = records.get((run_ts, task))
        ok = rec is not None and rec.status == SUCCESS
        for t in tables:
            s = rec.stat(t) if ok else None
            if s is not None:
                last[t] = s["rows"]
                out.append((run_ts, t, True, s["rows"], s["inserted"], s["touched"]))
            else:
                out.append((run_ts, t, False, last[t], 0, 0))
    return out


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract and staging table: loaded, rows after the load, keys inserted and touched."""
    wh = refreshed(spark, source_dir)
    runs = extract_times(read_sources(spark, source_dir))
    rows = stage_stats(wh, LOAD, [s.name for s in SOURCE_TABLES], runs)
    df = spark.createDataFrame(rows, STAGE_STATS_SCHEMA)
    return df.select("extract_ts", "table_name", F.col("ok").alias("loaded"), F.col("rows").alias("staging_rows"),
                     "inserted", "touched")


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract and star table: built, rows after the run, keys inserted and touched."""
    wh = refreshed(spark, source_dir)
    runs = extract_times(read_sources(spark, source_dir))
    rows = stage_stats(wh, TRANSFORM, ["dim_customer", "dim_product", "fct_order"], runs)
    df = spark.createDataFrame(rows, STAGE_STATS_SCHEMA)
    return df.select("extract_ts", "table_name", F.col("ok").alias("built"), F.col("rows").alias("final_rows"),
                     "inserted", "touched")


def elt_refresh_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage rows the refresh added to the run history, with their run times."""
    return refreshed(spark, source_dir).history()


# -- staging tables, one source table at a time ---------------------------------------
def _stg(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one staging table under a folder of its own and return it as read back."""
    spec = SOURCES[name]
    path = f"{checkpoint_dir(spark)}/stg-{uuid.uuid4().hex}/{name}"
    stg_table(read_source(spark, source_dir, spec), spec).write.mode("errorifexists").parquet(path)
    return spark.read.schema(spec.staging_schema()).parquet(path)


def stg_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories upserted extract by extract, each extract accepted or rejected whole."""
    return _stg(spark, source_dir, "category")


def stg_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcategories upserted extract by extract; each keeps its first category."""
    return _stg(spark, source_dir, "subcategory")


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers upserted extract by extract; a value set or cleared alone keeps updated_at."""
    return _stg(spark, source_dir, "customer")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders upserted extract by extract, tracking customer, date and status."""
    return _stg(spark, source_dir, "orders")


def stg_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products upserted extract by extract, tracking name, subcategory, price and stock."""
    return _stg(spark, source_dir, "product")


def stg_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines upserted extract by extract; lines deleted at the source stay."""
    return _stg(spark, source_dir, "order_detail")



def run_history_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored run history with the rows the refresh added appended by column name.

    A copy of the stored history is kept under the checkpoint folder and the
    refresh's stage rows are appended to it, leaving the stored rows as they
    are; the result is read back from there.
    """
    from starloom.plans.history import append_history, read_history

    path = f"{checkpoint_dir(spark)}/run-history-{uuid.uuid4().hex}"
    read_history(spark, f"{source_dir}/run_summary.parquet").write.mode("errorifexists").parquet(path)
    return append_history(spark, path, refreshed(spark, source_dir).history().drop("run_ts"))


# -- SQL stating the same results (DuckDB, over the source tables registered as views) ---------------------

def _first_fact_load_sql() -> str:
    from starloom.plans.audits import VIOLATION_REPORT_SQL

    return """
WITH
vr AS (""" + VIOLATION_REPORT_SQL + """),
first_ts AS (SELECT MIN(extract_ts) AS ts FROM vr),
ok AS (
  SELECT bool_and(loadable) AND NOT EXISTS (
      SELECT 1 FROM src_customer WHERE extract_ts = (SELECT ts FROM first_ts)
      AND (length(rtrim(first_name)) > 100 OR length(rtrim(last_name)) > 100
           OR length(rtrim(email)) > 100 OR length(rtrim(address)) > 100)) AS ok
  FROM vr WHERE extract_ts = (SELECT ts FROM first_ts)
),
cu AS (SELECT customer_id, CAST(CAST(md5('customer:' || CAST(customer_id AS VARCHAR)) AS UUID) AS VARCHAR) AS customer_key
       FROM src_customer WHERE extract_ts = (SELECT ts FROM first_ts)),
pr AS (
  SELECT p.product_id, CAST(CAST(md5('product:' || p.product_id) AS UUID) AS VARCHAR) AS product_key
  FROM (SELECT * FROM src_product WHERE extract_ts = (SELECT ts FROM first_ts)) p
  JOIN (SELECT * FROM src_subcategory WHERE extract_ts = (SELECT ts FROM first_ts)) s ON s.subcategory_id = p.subcategory_id
  JOIN (SELECT * FROM src_category WHERE extract_ts = (SELECT ts FROM first_ts)) c ON c.category_id = s.category_id
),
od AS (SELECT * FROM src_orders WHERE extract_ts = (SELECT ts FROM first_ts)
       AND order_date BETWEEN DATE '1998-01-01' AND DATE '2077-12-31'),
li AS (SELECT * FROM src_order_detail WHERE extract_ts = (SELECT ts FROM first_ts))
SELECT li.order_detail_id,
       CAST(CAST(md5('order_detail:' || CAST(li.order_detail_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_id,
       pr.product_key AS product_id, cu.customer_key AS customer_id,
       CAST(year(od.order_date) * 10000 + month(od.order_date) * 100 + day(od.order_date) AS INTEGER) AS date_id,
       li.quantity, od.status, (SELECT ts FROM first_ts) AS created_at, (SELECT ts FROM first_ts) AS updated_at
FROM li JOIN od ON od.order_id = li.order_id
JOIN cu ON cu.customer_id = od.customer_id
JOIN pr ON pr.product_id = li.product_id
WHERE (SELECT ok FROM ok)
"""


FIRST_FACT_LOAD_SQL = _first_fact_load_sql()


def snapshot_extract(spark: SparkSession, source_dir: str, extract_ts: dt.datetime | None = None) -> DataFrame:
    """Snapshot one extract (by default the latest) to CSV, one dataset per table.

    The datasets lie in a folder of this job, where they replace those of
    earlier calls, and each call adds an Extract row to the run log there.
    """
    from starloom.sources import snapshot
    from starloom.sources.extracts import latest_extract

    sources = read_sources(spark, source_dir)
    wh = Warehouse(spark, f"{warehouse_root(spark, source_dir)}-snapshot")
    latest = extract_ts or latest_extract(sources)
    started = time.monotonic()
    try:
        rows = snapshot.snapshot_extract(sources, latest, f"{wh.root}/extract")
    except snapshot.SnapshotError as exc:
        wh.commit(latest, EXTRACT, FAILED, 0.0, wh.new_attempt(), f"failed table: {exc.table}")
        raise
    stats = [{"table_name": name, "rows": n} for name, n in rows]
    wh.commit(latest, EXTRACT, SUCCESS, time.monotonic() - started, wh.new_attempt(), None, stats)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def landing_full_refresh(spark: SparkSession, source_dir: str, extract_ts: dt.datetime | None = None) -> DataFrame:
    """Replace landing with one extract (by default the latest) and return landing's order lines.

    An extract that breaks a load rule fails the refresh: nothing is written
    and no rows are returned.
    """
    from starloom.plans.staging import refresh_landing
    from starloom.sources.extracts import latest_extract

    sources = read_sources(spark, source_dir)
    latest = extract_ts or latest_extract(sources)
    extract = {name: one_extract(df, latest).drop("extract_ts") for name, df in sources.items()}
    wh = Warehouse(spark, warehouse_root(spark, source_dir))
    rec = refresh_landing(wh, latest, extract)
    schema = SOURCES["order_detail"].landing_schema()
    if rec is None:
        return spark.createDataFrame([], schema)
    return wh.read("landing", rec, "order_detail", schema)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the fact's uniqueness rules: order_id, and the full business tuple."""
    from starloom.operators.checks import unique_violations

    fact = current_star(refreshed(spark, source_dir))["fct_order"]
    tuple_cols = ["order_id", "product_id", "customer_id", "date_id", "quantity", "status", "created_at"]
    by_id = unique_violations(fact, ["order_id"], "order_id", "order_id")
    by_tuple = unique_violations(fact, tuple_cols, "order_id", "business_tuple")
    return by_id.unionByName(by_tuple)


def staging_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract and staging table, what loading every extract in order would do,
    computed in one pass without writing anything.

    Extracts that break a load rule are found for all extracts at once; each
    staging table is then rebuilt from the accepted extracts by a single
    replay partitioned by key, and the per-extract inserts and touches come
    from the same pass.  The result equals the load statistics of the hourly
    refresh, so it previews a backfill or audits a warehouse.
    """
    from pyspark.sql import Window

    from starloom.plans.staging import replay_staging

    sources = read_sources(spark, source_dir)
    times = None
    for df in sources.values():
        t = df.select("extract_ts").where(F.col("extract_ts").isNotNull()).distinct()
        times = t if times is None else times.union(t)
    times = times.distinct()
    rejected = rule_evidence(sources, ("extract_ts",)).select("extract_ts").distinct()
    accepted = times.join(rejected, on="extract_ts", how="left_anti")
    # One row an extract: read once, instead of validating again for every table.
    times, accepted = (
        spark.createDataFrame([tuple(r) for r in df.collect()], "extract_ts timestamp_ntz") for df in (times, accepted)
    )
    parts = []
    for spec in SOURCE_TABLES:
        rows = sources[spec.name].join(accepted, on="extract_ts", how="left_semi")
        _, per_extract = replay_staging(rows, spec)
        frame = times.join(accepted.withColumn("loaded", F.lit(True)), on="extract_ts", how="left")
        stats = frame.join(per_extract, on="extract_ts", how="left").select(
            "extract_ts",
            F.lit(spec.name).alias("table_name"),
            F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce(F.col("touched"), F.lit(0)).cast("bigint").alias("touched"),
        )
        parts.append(stats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    running = Window.partitionBy("table_name").orderBy("extract_ts").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("staging_rows", F.sum("inserted").over(running).cast("bigint")).select(
        "extract_ts", "table_name", "loaded", "staging_rows", "inserted", "touched"
    )
