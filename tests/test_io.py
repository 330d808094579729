"""Appends by column name, partitioned JDBC scans, snapshots and landing refreshes."""

from __future__ import annotations

import decimal
import uuid

import pytest

from conftest import data_dir
from starloom.plans import warehouse_jobs as wj
from starloom.plans.refresh import refresh_database
from starloom.sources.extracts import  read_source, read_sources
from starloom.sources.jobs import table_append
from starloom.spec import SOURCES

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_append_equals_source(spark):
    folder = data_dir("sf0.01")
    assert _same(table_append(spark, folder), read_source(spark, folder, SOURCES["order_detail"]))


def test_a_database_without_the_tables_fails_the_extract(spark, scratch_dir):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    wh = refresh_database(spark, url, scratch_dir, options=DERBY)
    assert [(task, r.status) for (_, task), r in wh.records().items()] == [("Extract", "Failed")]


def test_snapshot_and_landing(spark):
    folder = data_dir("sf0.01")
    counts = {r["table_name"]: r["row_count"] for r in wj.snapshot_extract(spark, folder).collect()}
    assert list(counts) == ["category", "subcategory", "customer", "orders", "product", "order_detail"]
    landing = wj.landing_full_refresh(spark, folder)
    assert landing.count() == counts["order_detail"]


def test_landing_refresh_refuses_an_extract_that_breaks_a_rule(spark):
    import datetime as dt

    folder = data_dir("sf0.01")
    lines = read_source(spark, folder, SOURCES["order_detail"])
    times = sorted(r[0] for r in lines.select("extract_ts").distinct().collect())
    # the middle extract repeats line keys, so it may not land
    assert wj.landing_full_refresh(spark, folder, extract_ts=times[1]).count() == 0
    first = wj.landing_full_refresh(spark, folder, extract_ts=times[0])
    assert first.count() == lines.where(lines.extract_ts == times[0]).count()
    assert isinstance(times[0], dt.datetime)


def test_run_history_union_keeps_every_stored_row(spark):
    from collections import Counter

    from starloom.plans.history import read_history

    folder = data_dir("sf0.01")
    stored = Counter(tuple(r) for r in read_history(spark, f"{folder}/run_summary.parquet").collect())
    added = Counter(tuple(r)[1:] for r in wj.elt_refresh_history(spark, folder).collect())
    got = Counter(tuple(r) for r in wj.run_history_union(spark, folder).collect())
    assert got == stored + added


def test_snapshot_stops_at_the_first_failing_table(spark, scratch_dir):
    import os

    from starloom.sources.extracts import earliest_extract, read_sources
    from starloom.sources.snapshot import SnapshotError, snapshot_extract

    sources = read_sources(spark, data_dir("sf0.001"))
    first = earliest_extract(sources)
    sources["customer"] = sources["customer"].selectExpr("*", "raise_error('made up for this test') AS broken")
    with pytest.raises(SnapshotError) as failure:
        snapshot_extract(sources, first, f"{scratch_dir}/csv")
    assert failure.value.table == "customer"
    assert not os.path.exists(f"{scratch_dir}/csv/orders")


def test_staging_queries_store_their_table(spark):
    import os

    table = wj.stg_category(spark, data_dir("sf0.001"))
    assert table.count() > 0
    assert all(os.path.exists(f.removeprefix("file://")) for f in table.inputFiles())


def test_unique_check_finds_repeated_rows(spark):
    from starloom.operators.checks import unique_violations

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 2)], "order_id string, n int")
    assert unique_violations(rows, ["order_id"], "order_id", "order_id").count() >= 1
    assert unique_violations(rows.where("order_id = 'b'"), ["order_id"], "order_id", "order_id").count() == 0
