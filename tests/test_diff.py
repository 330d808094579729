"""Comparison of consecutive extracts on small made-up rows with known changes."""

from __future__ import annotations

import datetime as dt

from starloom.operators.diff import classify, long_rows, paired_versions

T1, T2, T3 = (dt.datetime(2024, 1, 1, hour) for hour in (1, 2, 3))
ROWS = [
    (T1, "kept", "a"), (T2, "kept", "a"), (T3, "kept", "b"),
    (T1, "gone", "a"), (T3, "gone", "a"),
    (T2, "new", None), (T3, "new", "a"),
    (T1, "twice", "a"), (T2, "twice", "a"), (T2, "twice", "a"),
    (T1, None, "a"),
]
CHANGES = {
    (T2, "kept"): "unchanged", (T3, "kept"): "changed",
    (T2, "gone"): "deleted", (T3, "gone"): "inserted",
    (T2, "new"): "inserted", (T3, "new"): "null_only",
    (T2, "twice"): None, (T3, "twice"): None,
}


def pairs(spark, rows):
    table = spark.createDataFrame(rows, "extract_ts timestamp_ntz, k string, v string")
    other = long_rows(table.limit(0), "empty", "k", ["v"])
    return classify(paired_versions(long_rows(table, "t", "k", ["v"]).union(other)))


def test_each_kind_of_change(spark):
    got = pairs(spark, ROWS).collect()
    assert len(got) == len(CHANGES)
    assert {(r.extract_ts, r.key_value): r.change for r in got} == CHANGES
    assert pairs(spark, ROWS[:0]).collect() == []


def test_extracts_are_compared_with_one_shuffle(spark):
    plan = pairs(spark, ROWS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_larger_input_is_compared_in_more_parts(spark):
    from starloom.operators.diff import versions

    rows = spark.range(0, 400, 1, 20).selectExpr("IF(id % 2 = 0, 't', 'u') AS table_name", "timestamp_ntz'2024-01-01' AS extract_ts",
                                                 "string(id) AS key_value", "array(string(id)) AS vals")
    found = versions(rows)
    assert found.rdd.getNumPartitions() >= 40 and found.count() == 400
