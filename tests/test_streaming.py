"""Streamed extracts give the same staging and star as the batch jobs,
whatever the batching, and across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from conftest import data_dir
from starloom.plans import warehouse_jobs as wj
from starloom.plans.warehouse import Warehouse
from starloom.spec import SOURCE_TABLES, SOURCES
from starloom.streaming.refresh import inbox_handler, late_rows, source_stream, stream_refresh, stream_upsert, streamed_table


def _extract_times(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "src_order_detail.parquet")
    return [r[0] for r in con.execute(f"SELECT DISTINCT extract_ts FROM '{path}' ORDER BY 1").fetchall()]


def _drop_extract(folder, out_dir, table, ts, n):
    """Write one extract of one table as its own file, as an arriving extract would."""
    con = duckdb.connect()
    src = os.path.join(folder, f"src_{table}.parquet")
    tbl = con.execute(f"SELECT * FROM '{src}' WHERE extract_ts = ?", [ts]).to_arrow_table()
    pq.write_table(tbl, os.path.join(out_dir, f"src_{table}-{n:04d}.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_upsert_matches_batch_across_restarts(spark, scratch_dir):
    folder = data_dir("sf0.01")
    spec = SOURCES["order_detail"]
    inbox = os.path.join(scratch_dir, "in")
    os.makedirs(inbox)
    root = os.path.join(scratch_dir, "wh")
    times = _extract_times(folder)
    _drop_extract(folder, inbox, "order_detail", times[0], 0)
    stream_upsert(source_stream(spark, inbox, spec), spec, root, f"{root}/_ck")
    for i, ts in enumerate(times[1:], start=1):
        _drop_extract(folder, inbox, "order_detail", ts, i)
    # restarted from the checkpoint, one file per micro-batch
    stream_upsert(source_stream(spark, inbox, spec, max_files=1), spec, root, f"{root}/_ck")
    wh = Warehouse(spark, root)
    assert _rows(streamed_table(wh, spec)) == _rows(wj.stg_order_detail(spark, folder))
    rejected = [r["run_ts"] for r in wh.log().where("status = 'Failed'").collect()]
    assert rejected == [times[1]]


def test_an_extract_in_several_part_files_is_upserted_whole(spark, scratch_dir):
    folder = data_dir("sf0.001")
    spec = SOURCES["order_detail"]
    spark.read.parquet(f"{folder}/src_order_detail.parquet").repartition(3).write.parquet(f"{scratch_dir}/in/src_order_detail.parquet")
    stream = source_stream(spark, f"{scratch_dir}/in", spec, max_files=1)
    wh = stream_upsert(stream, spec, f"{scratch_dir}/wh", f"{scratch_dir}/ck")
    assert len([task for _, task in wh.records() if task.startswith("Inbox ")]) == 3
    assert _rows(streamed_table(wh, spec)) == _rows(wj.stg_order_detail(spark, folder))
    assert late_rows(wh).count() == 0
    first = _extract_times(folder)[0]
    _drop_extract(folder, f"{scratch_dir}/in/src_order_detail.parquet", "order_detail", first, 9)
    wh = stream_upsert(stream, spec, f"{scratch_dir}/wh", f"{scratch_dir}/ck")
    assert [r.run_ts for r in late_rows(wh).collect()] == [first]
    assert _rows(streamed_table(wh, spec)) == _rows(wj.stg_order_detail(spark, folder))


def test_rows_after_the_load_are_reported(spark, scratch_dir):
    folder = data_dir("sf0.001")
    os.makedirs(f"{scratch_dir}/in")
    first = _extract_times(folder)[0]
    for n in (0, 1):
        for spec in SOURCE_TABLES[: 6 if n == 0 else 1]:
            _drop_extract(folder, f"{scratch_dir}/in", spec.name, first, n)
        streams = {spec.name: source_stream(spark, f"{scratch_dir}/in", spec) for spec in SOURCE_TABLES}
        wh = stream_refresh(streams, f"{scratch_dir}/wh", f"{scratch_dir}/ck", transform=False)
    assert [tuple(r) for r in late_rows(wh).collect()] == [(first, "arrived after the load: rows of category")]


def test_inbox_is_written_without_sorting_whole_tasks(spark, scratch_dir):
    from starloom.plans.warehouse import Warehouse
    from starloom.streaming.refresh import inbox_handler, inbox_rows

    session = spark.newSession()
    rows = session.range(100).selectExpr("id", "IF(id % 2 = 0, 'a', 'b') AS table_name",
                                         "timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 3)) AS extract_ts")
    wh = Warehouse(session, f"{scratch_dir}/inbox")
    inbox_handler(wh, "Load")(rows, 0)
    assert int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
    record = wh.records()[(None, "Inbox 0")]
    day = dt.datetime(2024, 1, 2)
    assert inbox_rows(wh, {f"{wh.root}/inbox/epoch=0/attempt={record.attempt}"}, day).count() == 33
