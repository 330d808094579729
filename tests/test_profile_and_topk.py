"""Column profiles against a brute-force profile, and top-k against a full sort,
including a group that holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from starloom.operators.topk import top_k_per_group
from starloom.plans.audits import column_profile


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    return str(v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_matches_brute_force(spark, folder):
    path = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    data = model.read_extracts(path)
    expected = set()
    for t in model.ORDER:
        rows = data[t]
        cols = list(rows[0].keys()) if rows else []
        for ts in sorted({r["extract_ts"] for r in rows}):
            batch = [r for r in rows if r["extract_ts"] == ts]
            for c in cols:
                vals = [r[c] for r in batch if r[c] is not None]
                is_text = any(isinstance(v, str) for v in vals)
                expected.add((
                    f"src_{t}", ts, c, len(batch), len(batch) - len(vals), len(set(vals)),
                    _text(min(vals)) if vals else None, _text(max(vals)) if vals else None,
                    max(len(v) for v in vals) if is_text else None,
                ))
    got = {tuple(r) for r in column_profile(spark, path).collect()}
    assert got == expected


def test_top_k_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{i % 17}"
        rows.append((group, f"item-{i:05d}", rng.randint(0, 40)))
    df = spark.createDataFrame(rows, "grp string, item string, qty long")
    got = top_k_per_group(df, ["grp"], [F.col("qty").desc(), F.col("item").asc()], 10, "item", buckets=8)
    by_group = {}
    for g, item, q in rows:
        by_group.setdefault(g, []).append((-q, item))
    expected = Counter()
    for g, items in by_group.items():
        for rank, (nq, item) in enumerate(sorted(items)[:10], start=1):
            expected[(g, rank, item, -nq)] += 1
    assert Counter((r["grp"], r["rank"], r["item"], r["qty"]) for r in got.collect()) == expected
