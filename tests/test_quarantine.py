"""Loading sound rows and setting bad ones aside, against a replay of the same extracts in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from starloom.plans import quarantine as qu
from starloom.plans.warehouse import Warehouse
from starloom.sources.extracts import read_sources
from starloom.spec import SOURCE_TABLES, SOURCES

FOLDERS = [data_dir("sf0.001"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]


def first_reason(row, spec, rows_of_key, keys):
    """The first rule that a row breaks; ``keys`` are those in staging after the parents' load."""
    if row[spec.key] is None or rows_of_key[row[spec.key]] > 1:
        return "repeated_key"
    if any(row[c] is None for c in spec.required_columns):
        return "missing_value"
    if any(row[c] is not None and len(row[c].rstrip(" ")) > n for c, n in spec.limits):
        return "too_long"
    if any(row[fk.column] is not None and row[fk.column] not in keys[fk.parent] for fk in spec.foreign_keys):
        return "no_parent"
    return None


def replay(sources):
    """Rows set aside, counted by extract, table, key and reason, and the latest values of every staging key."""
    extracts = {name: defaultdict(set) for name in sources}
    for name, df in sources.items():
        for row in df.collect():
            extracts[name][row.extract_ts].add(row)
    aside, staging = Counter(), {spec.name: {} for spec in SOURCE_TABLES}
    for ts in sorted(set().union(*extracts.values())):
        for spec in SOURCE_TABLES:
            rows = extracts[spec.name][ts]
            rows_of_key = Counter(row[spec.key] for row in rows)
            for row in rows:
                reason = first_reason(row, spec, rows_of_key, staging)
                if reason:
                    aside[ts, spec.name, None if row[spec.key] is None else str(row[spec.key]), reason] += 1
                else:
                    first = staging[spec.name].get(row[spec.key])
                    kept = {c: first[c] for c in spec.insert_only} if first else {}
                    staging[spec.name][row[spec.key]] = row.asDict() | kept
    return aside, staging


def test_report_equals_the_replay(spark):
    aside, _ = replay(read_sources(spark, FOLDERS[1]))
    assert aside and {tuple(r[:4]): r[4] for r in qu.quarantine_load(spark, FOLDERS[1]).collect()} == aside


def test_rows_are_judged_where_they_are_stored(spark, scratch_dir):
    """Only the shuffle before landing carries whole rows; judging the rows needs none."""
    spec, wh, ts = SOURCES["order_detail"], Warehouse(spark, scratch_dir), dt.datetime(2024, 1, 1)
    line = {"order_detail_id": 1, "order_id": "o1", "product_id": "p1", "quantity": 1, "price": Decimal(2)}
    rows = [line, line, line | {"order_detail_id": 2}, line | {"order_detail_id": 2, "quantity": 3}, line | {"order_detail_id": 3, "product_id": "none"},
            line | {"order_detail_id": 4, "quantity": None}, line | {"order_detail_id": 5, "order_id": None}]
    landed = qu.land_by_key(wh, ts, wh.new_attempt(), spec, spark.createDataFrame(
        [tuple(r.get(c) for c in spec.landing_schema().names) for r in rows], spec.landing_schema()))
    parents = {"orders": spark.createDataFrame([("o1",)], "order_id string"), "product": spark.createDataFrame([("p1",)], "product_id string")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = qu.judged(landed, spec, parents)
        expected = {1: {None}, 2: {"repeated_key"}, 3: {"no_parent"}, 4: {"missing_value"}, 5: {None}}
        reasons = {key: {r.reason for r in judged.where(f"order_detail_id = {key}").collect()} for key in expected}
        assert reasons == expected and judged.count() == 6
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(order_detail_id" not in plan and "Exchange hashpartitioning(order_id" not in plan.split("InMemoryRelation")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
