"""A refresh stopped at any point and started again ends as an uninterrupted one."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import data_dir
from starloom.plans import warehouse_jobs as wj
from starloom.plans.refresh import elt_refresh
from starloom.plans.warehouse import Warehouse


class Stop(BaseException):
    """Stands for the job being killed, which no error handling sees."""


def _tables(spark, root):
    wh = Warehouse(spark, root)
    star = wj.current_star(wh)
    stg = wj.current_staging(wh)
    out = {name: Counter(tuple(r) for r in df.collect()) for name, df in {**star, **stg}.items()}
    hist = Counter((r["run_ts"], r["task"], r["status"]) for r in wh.history().collect())
    return out, hist


@pytest.fixture(scope="module")
def uninterrupted(spark):
    folder = data_dir("sf0.001")
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "restart-uninterrupted")
    elt_refresh(spark, folder, root)
    return folder, _tables(spark, root)


@pytest.mark.parametrize("stop_after_writes", [1, 4, 9, 15, 23])
def test_stop_inside_a_stage_and_resume(spark, uninterrupted, monkeypatch, stop_after_writes):
    folder, expected = uninterrupted
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"restart-{stop_after_writes}")
    original = Warehouse.write
    calls = {"n": 0}

    def flaky_write(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == stop_after_writes:
            raise Stop()
        return original(self, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", flaky_write)
    with pytest.raises(Stop):
        elt_refresh(spark, folder, root)
    monkeypatch.setattr(Warehouse, "write", original)
    elt_refresh(spark, folder, root)
    elt_refresh(spark, folder, root)
    assert _tables(spark, root) == expected


def test_stop_between_stages_and_resume(spark, uninterrupted, monkeypatch):
    folder, expected = uninterrupted
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "restart-between")
    original = Warehouse.commit
    calls = {"n": 0}

    def flaky_commit(self, *args, **kwargs):
        result = original(self, *args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 3:
            raise Stop()
        return result

    monkeypatch.setattr(Warehouse, "commit", flaky_commit)
    with pytest.raises(Stop):
        elt_refresh(spark, folder, root)
    monkeypatch.setattr(Warehouse, "commit", original)
    elt_refresh(spark, folder, root)
    assert _tables(spark, root) == expected


@pytest.mark.parametrize("stage", ["run_load", "run_transform"])
def test_an_error_in_a_stage_is_recorded_and_later_runs_happen(spark, uninterrupted, monkeypatch, stage):
    from starloom.plans import refresh

    folder, _ = uninterrupted
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"error-{stage}")
    original, failed = getattr(refresh, stage), []

    def broken_once(wh, run_ts, *rest):
        if not failed:
            failed.append(run_ts)
            raise ValueError("made up for this test")
        return original(wh, run_ts, *rest)

    monkeypatch.setattr(refresh, stage, broken_once)
    wh = elt_refresh(spark, folder, root)
    task = {"run_load": "Load", "run_transform": "Transform"}[stage]
    record = wh.records()[(failed[0], task)]
    assert (record.status, record.detail) == ("Failed", "ValueError: made up for this test")
    assert wh.last_success(task).run_ts > failed[0]


def test_first_load_writes_one_file_for_each_bucket(spark, uninterrupted):
    folder, _ = uninterrupted
    wh = Warehouse(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "restart-uninterrupted"))
    first = min(ts for (ts, task), r in wh.records().items() if task == "Load" and r.status == "Success")
    record = wh.records()[(first, "Load")]
    path = f"{wh.attempt_path('staging', first, record.attempt)}/order_detail"
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) <= wh.buckets
