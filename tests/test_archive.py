"""The archive of extracts: every extract comes back whole, and unchanged rows are stored once."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from compare import assert_same_rows
from conftest import data_dir
from starloom.plans import archive as ar
from starloom.plans.warehouse import Warehouse
from starloom.sources.extracts import extract_times, one_extract, read_sources
from starloom.spec import SOURCES

HOUR = [dt.datetime(2024, 1, 1, h) for h in range(6)]
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), ODD], ids=["sf0.01", "odd"])
def test_periods_match_sql(spark, folder):
    assert assert_same_rows(ar.extract_archive(spark, folder), ar.EXTRACT_ARCHIVE_SQL, folder)


def test_every_extract_comes_back(spark, scratch_dir):
    sources = read_sources(spark, ODD)
    archive = Warehouse(spark, scratch_dir)
    ar.archive_extracts(archive, sources)
    for name, df in sources.items():
        columns = SOURCES[name].landing_schema().names
        for ts in extract_times({name: df}):
            expected = Counter(one_extract(df, ts).select(*columns).collect())
            assert Counter(ar.restore_extract(archive, ts, name).collect()) == expected, (name, ts)


def categories(spark, names):
    rows = [(1, name, None, HOUR[0], HOUR[0]) for name in names]
    return {"category": spark.createDataFrame(rows, SOURCES["category"].landing_schema())}


def test_gaps_copies_and_repeated_calls(spark, scratch_dir):
    archive = Warehouse(spark, scratch_dir)
    for hour, names in enumerate(["a", "aab", "aab", "", "a"]):
        ar.add_extract(archive, HOUR[hour], categories(spark, names))
    ar.add_extract(archive, HOUR[1], categories(spark, "zzz"))  # archived before: nothing changes
    periods = ar.held_periods(archive, "category").collect()
    assert sorted((r.name, r.copies, HOUR.index(r.first_extract_ts), HOUR.index(r.last_extract_ts)) for r in periods) == [
        ("a", 1, 0, 0), ("a", 1, 4, 4), ("a", 2, 1, 2), ("b", 1, 1, 2)]
    assert archive.records()[HOUR[2], ar.ARCHIVE].stat("category")["rows"] == 0
    assert ar.restore_extract(archive, HOUR[3], "category").count() == 0
    with pytest.raises(ValueError):
        ar.restore_extract(archive, HOUR[5], "category")


def test_extracts_come_in_order(spark, scratch_dir):
    archive = Warehouse(spark, scratch_dir)
    ar.add_extract(archive, HOUR[2], categories(spark, "a"))
    with pytest.raises(ValueError):
        ar.add_extract(archive, HOUR[1], categories(spark, "a"))


def test_an_extract_cut_off_is_not_visible(spark, scratch_dir, monkeypatch):
    archive = Warehouse(spark, scratch_dir)
    ar.add_extract(archive, HOUR[0], categories(spark, "a"))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ar.add_extract(archive, HOUR[1], categories(spark, "b"))
    again = Warehouse(spark, scratch_dir)
    assert [r.name for r in ar.held_periods(again, "category").collect()] == ["a"]
    ar.add_extract(again, HOUR[1], categories(spark, "c"))
    assert sorted(r.name for r in ar.held_periods(again, "category").collect()) == ["a", "c"]
