"""The hourly refresh against a plain-Python replay of the same extracts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import model
from conftest import data_dir
from starloom.plans import warehouse_jobs as wj

FOLDERS = {"sf0.01": lambda: data_dir("sf0.01"), "odd": lambda: os.path.join(os.environ["TEST_DATA_DIR"], "odd")}


@pytest.fixture(scope="module", params=sorted(FOLDERS))
def refreshed(request, spark):
    folder = FOLDERS[request.param]()
    return folder, model.refresh(folder)


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_tables_match_model(spark, refreshed):
    folder, (stg, _, _, _) = refreshed
    tables = wj.current_staging(wj.refreshed(spark, folder))
    for name, (key, cols, *_rest) in model.TABLES.items():
        out = ["id", *cols, "created_at", "updated_at"]
        expected = Counter(tuple(r.get(c) for c in out) for r in stg[name].values())
        assert _rows(tables[name], out) == expected, name


def test_dimensions_match_model(spark, refreshed):
    folder, (_, star, _, _) = refreshed
    for name, fn in (("dim_customer", wj.dim_customer), ("dim_product", wj.dim_product)):
        df = fn(spark, folder)
        expected = Counter(tuple(r[c] for c in df.columns) for r in star[name].values())
        assert _rows(df, df.columns) == expected, name


def test_fact_matches_model(spark, refreshed):
    folder, (_, star, _, _) = refreshed
    df = wj.fct_order(spark, folder)
    expected = Counter(tuple(r[c] for c in df.columns) for r in star["fct_order"].values())
    got = _rows(df, df.columns)
    assert got == expected
    if "odd" not in folder:
        assert len(got) > 0


def test_stage_statistics_match_model(spark, refreshed):
    folder, (_, _, load_stats, build_stats) = refreshed
    assert _rows(wj.load_staging(spark, folder), ["extract_ts", "table_name", "loaded", "staging_rows", "inserted",
                                                  "touched"]) == Counter(load_stats)
    assert _rows(wj.build_star(spark, folder), ["extract_ts", "table_name", "built", "final_rows", "inserted",
                                                "touched"]) == Counter(build_stats)


def test_history_has_one_row_per_stage_run(spark, refreshed):
    folder, (_, _, load_stats, _) = refreshed
    hist = wj.elt_refresh_history(spark, folder).collect()
    keys = Counter((r["run_ts"], r["task"]) for r in hist)
    assert all(n == 1 for n in keys.values())
    runs = {s[0] for s in load_stats}
    assert {r["run_ts"] for r in hist if r["task"] == "Extract"} == runs
    for r in hist:
        assert r["status"] in ("Success", "Failed")
        if r["status"] == "Failed":
            assert r["execution_time"] == 0.0


def test_fact_laws(spark, refreshed):
    folder, _ = refreshed
    fact = wj.fct_order(spark, folder)
    assert wj.check_unique(spark, folder).count() == 0
    stg = wj.current_staging(wj.refreshed(spark, folder))["order_detail"]
    joined = fact.join(stg.selectExpr("order_detail_id", "id AS line_id"), "order_detail_id")
    assert joined.where("order_id <> line_id").count() == 0


def test_one_pass_backfill_equals_the_hourly_loads(spark, refreshed):
    folder, (_, _, load_stats, _) = refreshed
    cols = ["extract_ts", "table_name", "loaded", "staging_rows", "inserted", "touched"]
    assert _rows(wj.staging_backfill(spark, folder), cols) == Counter(load_stats)
