"""Star builds whose orders and products are too many to broadcast."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir
from starloom.plans import star
from starloom.plans.refresh import refresh_sources
from starloom.plans.star import marked_lines
from starloom.plans.warehouse_jobs import current_staging, current_star, refreshed
from starloom.sources.extracts import read_sources


def shuffled_columns(df):
    """The output columns of every exchange in the plan."""
    lines = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).splitlines()
    inputs = [lines[i + 1] for i, line in enumerate(lines[:-1]) if line.startswith("(") and ") Exchange" in line]
    return [{name.split("#")[0].strip() for name in line[line.index("[") + 1 : line.rindex("]")].split(",")} for line in inputs]


def test_build_without_broadcasts_equals_the_usual_one(spark, scratch_dir, monkeypatch):
    sources = read_sources(spark, data_dir("sf0.001"))
    usual = current_star(refresh_sources(spark, sources, f"{scratch_dir}/usual"))
    monkeypatch.setattr(star, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(star, "BROADCAST_PRODUCTS", 0)
    large = current_star(refresh_sources(spark, sources, f"{scratch_dir}/large"))
    for name, table in usual.items():
        rows = Counter(map(tuple, table.collect()))
        assert rows and rows == Counter(map(tuple, large[name].collect())), name


def test_marking_lines_shuffles_only_their_keys(spark, scratch_dir):
    rows = [(1, "a", 5), (2, "b", 6), (3, "a", 7), (4, None, 8)]
    path = f"{scratch_dir}/lines"
    spark.createDataFrame(rows, "order_detail_id long, order_id string, quantity int").write.bucketBy(4, "order_detail_id").option(
        "path", path).saveAsTable("marked_lines_test")
    lines = spark.table("marked_lines_test")
    values = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "order_id string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        marked = marked_lines(lines, values, "order_id", "found")
        assert {r.order_detail_id: r.found for r in marked.collect()} == {1: True, 2: None, 3: True, 4: None} and marked.count() == 4
        shuffled = shuffled_columns(marked)
        assert shuffled and not any("quantity" in columns for columns in shuffled)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        spark.sql("DROP TABLE marked_lines_test")
