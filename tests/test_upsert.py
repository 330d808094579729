"""The upsert rules on small tables built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.operators.upsert import replay_upserts, upsert

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)
T2 = dt.datetime(2024, 1, 3)
COLS = ["k", "a", "b"]
TARGET_SCHEMA = "id string, k long, a string, b string, created_at timestamp_ntz, updated_at timestamp_ntz"
SOURCE_SCHEMA = "k long, a string, b string"


def _upsert(spark, target_rows, source_rows, run_ts=T1, track=("a", "b"), insert_only=(), null_safe=False,
            update=None):
    target = spark.createDataFrame(target_rows, TARGET_SCHEMA)
    source = spark.createDataFrame(source_rows, SOURCE_SCHEMA)
    update = update if update is not None else [c for c in ("a", "b") if c not in insert_only]
    out = upsert(target, source, "k", COLS, update, list(track), run_ts, insert_only=insert_only, id_col="id",
                 new_id=surrogate_key("t", F.col("k")), null_safe=null_safe)
    return {r["k"]: r.asDict() for r in out.collect()}


def test_four_cases(spark):
    target = [("id1", 1, "x", "y", T0, T0), ("id2", 2, "x", "y", T0, T0), ("id3", 3, "x", "y", T0, T0)]
    source = [(2, "x2", "y"), (3, "x", "y"), (4, "n", None)]
    out = _upsert(spark, target, source)
    assert out[1] == {"id": "id1", "k": 1, "a": "x", "b": "y", "created_at": T0, "updated_at": T0}
    assert out[2] == {"id": "id2", "k": 2, "a": "x2", "b": "y", "created_at": T0, "updated_at": T1}
    assert out[3] == {"id": "id3", "k": 3, "a": "x", "b": "y", "created_at": T0, "updated_at": T0}
    assert out[4]["created_at"] == T1 and out[4]["updated_at"] == T1 and out[4]["b"] is None
    assert len(out[4]["id"]) == 36


def test_null_transition_is_written_without_touch(spark):
    target = [("id1", 1, "x", None, T0, T0), ("id2", 2, "x", "0812", T0, T0)]
    out = _upsert(spark, target, [(1, "x", "0812"), (2, "x", None)])
    assert out[1]["b"] == "0812" and out[1]["updated_at"] == T0
    assert out[2]["b"] is None and out[2]["updated_at"] == T0
    safe = _upsert(spark, target, [(1, "x", "0812"), (2, "x", None)], null_safe=True)
    assert safe[1]["updated_at"] == T1 and safe[2]["updated_at"] == T1


def test_null_with_another_change_touches(spark):
    out = _upsert(spark, [("id1", 1, "x", "0812", T0, T0)], [(1, "z", None)])
    assert out[1] == {"id": "id1", "k": 1, "a": "z", "b": None, "created_at": T0, "updated_at": T1}


def test_insert_only_column_keeps_first_value(spark):
    out = _upsert(spark, [("id1", 1, "x", "cat1", T0, T0)], [(1, "x", "cat2"), (2, "y", "cat3")],
                  track=("a",), insert_only=("b",))
    assert out[1]["b"] == "cat1" and out[1]["updated_at"] == T0
    assert out[2]["b"] == "cat3"


def test_updated_but_untracked_column(spark):
    out = _upsert(spark, [("id1", 1, "x", "y", T0, T0)], [(1, "x", "y2")], track=("a",))
    assert out[1]["b"] == "y2" and out[1]["updated_at"] == T0


def test_case_and_blanks_are_changes(spark):
    out = _upsert(spark, [("id1", 1, "Paid", "y", T0, T0), ("id2", 2, "paid", "y", T0, T0)],
                  [(1, "paid", "y"), (2, "paid ", "y")])
    assert out[1]["updated_at"] == T1 and out[2]["updated_at"] == T1


def test_empty_source_and_empty_target(spark):
    target = [("id1", 1, "x", "y", T0, T0)]
    assert _upsert(spark, target, []) == {1: {"id": "id1", "k": 1, "a": "x", "b": "y", "created_at": T0,
                                              "updated_at": T0}}
    out = _upsert(spark, [], [(5, "a", "b"), (6, None, None)])
    assert set(out) == {5, 6} and all(r["created_at"] == T1 == r["updated_at"] for r in out.values())


def test_replaying_a_batch_changes_nothing(spark):
    first = _upsert(spark, [], [(1, "a", "b"), (2, "c", None)], run_ts=T1)
    target = [(r["id"], r["k"], r["a"], r["b"], r["created_at"], r["updated_at"]) for r in first.values()]
    again = _upsert(spark, target, [(2, "c", None), (1, "a", "b")], run_ts=T2)
    assert again == first


def _sequential(batches):
    """Dictionary model of applying batches one after another."""
    state = {}
    for ts, rows in batches:
        for k, a, b in rows:
            if k not in state:
                state[k] = {"k": k, "a": a, "b": b, "created_at": ts, "updated_at": ts}
            else:
                old = state[k]
                changed = any(old[c] is not None and v is not None and old[c] != v for c, v in (("a", a), ("b", b)))
                old["a"], old["b"] = a, b
                if changed:
                    old["updated_at"] = ts
    return state


values = st.sampled_from([None, "", "x", "y", "x "])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 6), st.tuples(values, values), max_size=6), min_size=1, max_size=4))
def test_replay_equals_sequential_upserts(spark, batches):
    stamped = [(dt.datetime(2024, 1, 1 + i), [(k, a, b) for k, (a, b) in rows.items()])
               for i, rows in enumerate(batches)]
    expected = _sequential(stamped)
    flat = [(k, a, b, ts) for ts, rows in stamped for k, a, b in rows]
    random.Random(0).shuffle(flat)
    df = spark.createDataFrame(flat, "k long, a string, b string, extract_ts timestamp_ntz")
    table, _ = replay_upserts(df, "k", COLS, ["a", "b"], ["a", "b"])
    got = {r["k"]: r.asDict() for r in table.collect()}
    assert got == expected


def test_new_surrogates_are_computed_after_the_join(spark):
    target, source = spark.createDataFrame([], TARGET_SCHEMA), spark.createDataFrame([(1, "a", "b")], SOURCE_SCHEMA)
    out = upsert(target, source, "k", COLS, ["a", "b"], ["a", "b"], T1, id_col="id", new_id=surrogate_key("t", F.col("k")))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan.split("Join FullOuter")[0] and "md5" not in plan.split("Join FullOuter")[1]
