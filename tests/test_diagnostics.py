"""Warehouse diagnostics against brute-force answers from the plain-Python replay."""

from __future__ import annotations

from collections import Counter

import pytest

import model
from conftest import data_dir
from starloom.plans import diagnostics


@pytest.fixture(scope="module")
def replay():
    folder = data_dir("sf0.01")
    return folder, model.refresh(folder), model.read_extracts(folder)


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_coverage_gaps(spark, replay):
    folder, (stg, star, _, _), _ = replay
    in_fact = set(star["fct_order"])
    cust = {r["customer_nk"] for r in star["dim_customer"].values()}
    prod = {r["product_nk"] for r in star["dim_product"].values()}
    expected = Counter()
    for line in stg["order_detail"].values():
        if line["id"] in in_fact:
            continue
        o = stg["orders"].get(line["order_id"]) if line["order_id"] is not None else None
        if o is None:
            reason = "no_order"
        elif o["customer_id"] not in cust:
            reason = "no_customer"
        elif line["product_id"] not in prod:
            reason = "no_product"
        elif not (model.CAL_START <= o["order_date"] <= model.CAL_END):
            reason = "date_outside_calendar"
        else:
            reason = None
        expected[(line["order_detail_id"], line["order_id"], line["product_id"], reason)] += 1
    got = _rows(diagnostics.fact_coverage_gaps(spark, folder), ["order_detail_id", "order_id", "product_id", "reason"])
    assert got == expected
    assert None not in {k[3] for k in got}


def test_source_deletes_kept(spark, replay):
    folder, (stg, _, _, _), data = replay
    latest = max(r["extract_ts"] for t in model.ORDER for r in data[t])
    expected = Counter()
    for t in model.ORDER:
        key = model.TABLES[t][0]
        now = {r[key] for r in data[t] if r["extract_ts"] == latest}
        for k in stg[t]:
            if k not in now:
                last = max(r["extract_ts"] for r in data[t] if r[key] == k)
                expected[(t, str(k), last)] += 1
    got = _rows(diagnostics.source_deletes_kept(spark, folder), ["table_name", "key_value", "last_seen_extract_ts"])
    assert got == expected and len(got) > 0


def test_stale_dim_product(spark, replay):
    folder, (stg, star, _, _), _ = replay
    expected = Counter()
    for d in star["dim_product"].values():
        p = stg["product"][d["product_nk"]]
        if p["subcategory_id"] is None:
            reason = "no_subcategory"
        elif p["subcategory_id"] not in stg["subcategory"]:
            reason = "unknown_subcategory"
        elif stg["subcategory"][p["subcategory_id"]]["category_id"] not in stg["category"]:
            reason = "no_category"
        else:
            continue
        expected[(d["product_nk"], reason, d["price"], p["price"], d["updated_at"])] += 1
    got = _rows(diagnostics.stale_dim_product(spark, folder),
                ["product_nk", "reason", "dim_price", "staging_price", "dim_updated_at"])
    assert got == expected


def test_subcategory_moves(spark, replay):
    folder, (stg, _, _, _), data = replay
    latest = max(r["extract_ts"] for r in data["subcategory"])
    now = {r["subcategory_id"]: r["category_id"] for r in data["subcategory"] if r["extract_ts"] == latest}
    expected = Counter((k, s["category_id"], now[k]) for k, s in stg["subcategory"].items()
                       if k in now and s["category_id"] != now[k])
    got = _rows(diagnostics.subcategory_moves(spark, folder),
                ["subcategory_id", "kept_category_id", "source_category_id"])
    assert got == expected


def test_null_transitions(spark, replay):
    folder, (_, _, load_stats, _), data = replay
    loaded = sorted({s[0] for s in load_stats if s[2]})
    expected = Counter()
    for t in model.ORDER:
        key, _, _, _, _, _, track, _ = model.TABLES[t]
        state = {}
        for ts in loaded:
            for r in (r for r in data[t] if r["extract_ts"] == ts):
                old = state.get(r[key])
                if old is not None:
                    changed = any(old[c] is not None and r[c] is not None and old[c] != r[c] for c in track)
                    if not changed:
                        for c in track:
                            if (old[c] is None) != (r[c] is None):
                                expected[(t, str(r[key]), ts, c)] += 1
                state[r[key]] = r
    got = _rows(diagnostics.null_transitions(spark, folder), ["table_name", "key_value", "extract_ts", "column_name"])
    assert got == expected and len(got) > 0


def test_layer_reconciliation(spark, replay):
    folder, (stg, star, load_stats, _), data = replay
    last = max(s[0] for s in load_stats if s[2])
    star_of = {"customer": ("dim_customer", "customer_id"), "product": ("dim_product", "product_id"),
               "order_detail": ("fct_order", "order_id")}
    expected = set()
    for t in model.ORDER:
        key = model.TABLES[t][0]
        landing = [r for r in data[t] if r["extract_ts"] == last]
        now = {r[key] for r in landing}
        gone = sum(1 for k in stg[t] if k not in now)
        if t in star_of:
            table, _ = star_of[t]
            keys = set(star[table])
            missing = sum(1 for r in stg[t].values() if r["id"] not in keys)
            expected.add((t, len(landing), len(stg[t]), gone, table, len(star[table]), missing))
        else:
            expected.add((t, len(landing), len(stg[t]), gone, None, None, None))
    got = {tuple(r) for r in diagnostics.layer_reconciliation(spark, folder).collect()}
    assert got == expected



def test_dim_product_category_moves(spark, replay):
    folder, (_, star, _, _), data = replay
    latest = max(r["extract_ts"] for t in model.ORDER for r in data[t])
    now = {t: [r for r in data[t] if r["extract_ts"] == latest] for t in ("product", "subcategory", "category")}
    subs = {r["subcategory_id"]: r for r in now["subcategory"]}
    cats = {r["category_id"]: r for r in now["category"]}
    flat = {}
    for p in now["product"]:
        s = subs.get(p["subcategory_id"]) if p["subcategory_id"] is not None else None
        c = cats.get(s["category_id"]) if s is not None and s["category_id"] is not None else None
        if c is not None:
            flat[p["product_id"]] = (c["name"], s["name"])
    expected = Counter()
    for d in star["dim_product"].values():
        if d["product_nk"] in flat:
            cat, sub = flat[d["product_nk"]]
            if (d["category_name"], d["subcategory_name"]) != (cat, sub):
                expected[(d["product_nk"], d["category_name"], cat, d["subcategory_name"], sub)] += 1
    got = _rows(diagnostics.dim_product_category_moves(spark, folder),
                ["product_nk", "dim_category_name", "source_category_name", "dim_subcategory_name",
                 "source_subcategory_name"])
    assert got == expected and len(got) > 0


def test_source_deletes_join_each_table_once(spark):
    plan = diagnostics.source_deletes_kept(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Join " in line]) == 6
