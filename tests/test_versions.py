"""Builds from changes, their histories, and cleaning up, against a replay of the same extracts in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from starloom.functions.time import ts_literal
from starloom.plans import cleanup, versions
from starloom.plans import warehouse_jobs as wj
from starloom.plans.refresh import elt_refresh, refresh_sources
from starloom.plans.star import TRANSFORM
from starloom.plans.warehouse import Warehouse
from starloom.session import warehouse_root
from starloom.sources.extracts import earliest_extract, extract_times, read_sources
from starloom.spec import SOURCE_TABLES


@pytest.fixture(scope="module")
def late_products(spark, tmp_path_factory):
    """Four extracts made from one: some products get their subcategory later, then nothing changes, then some orders do."""
    sources = read_sources(spark, data_dir("sf0.001"))
    first = earliest_extract(sources)
    folder = str(tmp_path_factory.mktemp("late"))
    for spec in SOURCE_TABLES:
        one = sources[spec.name].where(F.col("extract_ts") == ts_literal(first))
        parts = []
        for hour in range(4):
            part = one.withColumn("extract_ts", ts_literal(first + dt.timedelta(hours=hour)))
            if spec.name == "product" and hour == 0:
                part = part.withColumn("subcategory_id", F.when(F.hash("product_id") % 3 != 0, F.col("subcategory_id")))
            if spec.name == "orders" and hour == 3:
                part = part.withColumn("status", F.when(F.hash("order_id") % 5 == 0, F.lit("returned ")).otherwise(F.col("status")))
                part = part.withColumn("customer_id", F.when(F.hash("order_id") % 7 != 0, F.col("customer_id")))
            parts.append(part)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        pq.write_table(rows.toArrow(), os.path.join(folder, f"src_{spec.name}.parquet"))
    return folder


def builds_of(folder):
    builds = []
    model.refresh(folder, builds)
    return builds


@pytest.fixture(scope="module", params=["stored", "late products"])
def case(request):
    folder = data_dir("sf0.01") if request.param == "stored" else request.getfixturevalue("late_products")
    return folder, builds_of(folder)


def test_fact_from_changes_equals_a_full_build(spark, case):
    folder, builds = case
    fact = wj.fct_order(spark, folder)
    assert Counter(map(tuple, fact.collect())) == Counter(tuple(r[c] for c in fact.columns) for r in builds[-1][1]["fct_order"].values())


def test_change_feed(spark, case):
    folder, builds = case
    feed = versions.fact_change_feed(spark, folder)
    expected, before = Counter(), {}
    for ts, star in builds:
        for key, row in star["fct_order"].items():
            watched = [row[c] for c in ("product_id", "customer_id", "date_id", "quantity", "status")]
            if before.get(key) != watched:
                change = "changed" if key in before else "inserted"
                expected[(ts, change, *(row[c] for c in feed.columns[2:]))] += 1
                before[key] = watched
    assert Counter(map(tuple, feed.collect())) == expected


def stretches(builds, table, key, columns):
    """Start and end of each unbroken run of equal values, over the star after each build."""
    out = {}
    for ts, star in builds:
        for row in star[table].values():
            own, values = out.setdefault(row[key], []), tuple(row[c] for c in columns)
            if not own or own[-1][0] != values:
                if own:
                    own[-1][2] = ts
                own.append([values, ts, None])
    return Counter((k, *values, start, end) for k, own in out.items() for values, start, end in own)


def test_status_history(spark, case):
    folder, builds = case
    got = versions.fact_status_history(spark, folder)
    assert got.columns == ["order_detail_id", "status", "held_from", "held_until"]
    assert Counter(map(tuple, got.collect())) == stretches(builds, "fct_order", "order_detail_id", ["status"])


def test_product_history(spark, case):
    folder, builds = case
    got = versions.dim_product_history(spark, folder)
    assert Counter(map(tuple, got.drop("product_id").collect())) == stretches(builds, "dim_product", "product_nk", got.columns[2:-2])
    current = got.where("valid_to is null").drop("valid_from", "valid_to")
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, wj.dim_product(spark, folder).select(current.columns).collect()))


def test_a_reload_without_changes_joins_no_lines(spark, late_products):
    wh = elt_refresh(spark, late_products, warehouse_root(spark, late_products))
    stats = [r.stat("fct_order") for (_, task), r in sorted(wh.records().items(), key=str) if task == TRANSFORM]
    assert [s["changed"] > 0 for s in stats] == [True, True, False, True]
    assert stats[2]["home"] and not stats[3]["home"]
    assert stats[2]["rows"] == stats[1]["rows"] > stats[0]["rows"]


def files_below(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_cleaning_up_between_runs_changes_nothing(spark, late_products, scratch_dir):
    sources = read_sources(spark, late_products)
    wh = None
    for run_ts in extract_times(sources)[:3]:
        found = wh.made if wh else set()
        wh = refresh_sources(spark, sources, f"{scratch_dir}/wh", [run_ts])
        wh.made |= found  # one process, several runs
        before = {name: Counter(map(tuple, df.collect())) for name, df in cleanup.current_tables(wh).items()}
        assert cleanup.clean_up(wh)
        assert cleanup.clean_up(wh) == [] == cleanup.superseded(wh)
        assert {name: Counter(map(tuple, df.collect())) for name, df in cleanup.current_tables(wh).items()} == before
        assert not files_below(f"{scratch_dir}/wh/extract")
    stored = {at.split("/wh/")[1].split("/attempt=")[0] for at in files_below(f"{scratch_dir}/wh") if "/attempt=" in at}
    assert len([at for at in stored if at.startswith("staging")]) == len([at for at in stored if at.startswith("landing")]) == 1
    wh = refresh_sources(spark, sources, f"{scratch_dir}/wh")
    other = wj.refreshed(spark, late_products)
    for name, df in cleanup.current_tables(wh).items():
        assert Counter(map(tuple, df.collect())) == Counter(map(tuple, cleanup.current_tables(other)[name].collect())), name
    assert wh.history().count() == 12


def test_cleaning_up_leaves_other_folders_alone(spark, late_products):
    root = wj.refreshed(spark, late_products).root
    later = Warehouse(spark, root)
    before = files_below(root)
    assert cleanup.superseded(later)
    assert cleanup.clean_up(later) == []
    assert files_below(root) == before
    with pytest.raises(KeyError):
        later.remove(cleanup.superseded(later)[0])


def test_cleanup_report(spark, late_products):
    got = {(r.layer, r.table_name): r.row_count for r in cleanup.warehouse_cleanup(spark, late_products).collect()}
    assert got == {name: df.count() for name, df in cleanup.current_tables(wj.refreshed(spark, late_products)).items()}
    assert len(got) == 16 and got["final", "dim_date"] == 29_220
