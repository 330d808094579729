"""CSV datasets keep every value through a write and a read."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from starloom.sources.csv import read_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("s", T.StringType()),
    T.StructField("p", T.DecimalType(10, 2)),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("d", T.DateType()),
])

# Made-up values chosen to trip naive CSV handling.
ODD = [
    (1, None, decimal.Decimal("1.50"), dt.datetime(2020, 1, 1, 1, 2, 3, 456789), dt.date(2020, 1, 1)),
    (2, "", None, None, None),
    (3, "NA", decimal.Decimal("0.00"), None, None),
    (4, "NULL", None, None, None),
    (5, "0812", None, None, None),
    (6, "  outer blanks  ", None, None, None),
    (7, 'comma, "quote"\nnewline\r\nand crlf', None, None, None),
    (8, "日本語 é ñ", None, None, None),
    (9, '"', None, None, None),
    (10, " ", None, None, None),
    (10, " ", None, None, None),
    (11, "\\N", None, None, None),
    (12, "\\", None, None, None),
    (13, "\\\\N and \\more", None, None, None),
]


def test_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(ODD, SCHEMA)
    write_csv(df, f"{scratch_dir}/t")
    back = read_csv(spark, f"{scratch_dir}/t", SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD, key=repr)


def test_value_that_does_not_fit_fails_the_read(spark, scratch_dir):
    bad = spark.createDataFrame([("x1", "a")], "id string, s string")
    write_csv(bad, f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch_dir}/bad", T.StructType(SCHEMA.fields[:2])).collect()


def test_timestamps_keep_microseconds_and_bad_ones_fail(spark, scratch_dir):
    times = [dt.datetime(1, 1, 1), dt.datetime(1899, 12, 31, 23, 59, 59, 1), dt.datetime(2024, 2, 29, 0, 0, 0, 100000),
             dt.datetime(9999, 12, 31, 23, 59, 59, 999999), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    write_csv(df, f"{scratch_dir}/times")
    assert [r.t for r in read_csv(spark, f"{scratch_dir}/times", df.schema).orderBy("i").collect()] == times
    for i, text in enumerate(["2024-02-30T00:00:00.000000", "2024-02-01T00:00:00.000000+02:00", "soon"]):
        write_csv(spark.createDataFrame([(1, text)], "i int, t string"), f"{scratch_dir}/bad{i}")
        with pytest.raises(Exception):
            read_csv(spark, f"{scratch_dir}/bad{i}", df.schema).collect()


def test_source_round_trip(spark):
    from conftest import data_dir
    from starloom.sources.extracts import read_source
    from starloom.sources.jobs import csv_round_trip
    from starloom.spec import SOURCES

    folder = data_dir("sf0.01")
    back = csv_round_trip(spark, folder)
    original = read_source(spark, folder, SOURCES["customer"])
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_digest_tells_tables_apart(spark):
    from starloom.sources.jobs import table_digest

    schema = "a string, b string"
    tables = [[("x", None)], [(None, "x")], [("x", "")], [("x", None)] * 2, []]
    digests = [table_digest(spark.createDataFrame(rows, schema)) for rows in tables]
    assert len(set(digests)) == len(tables)
    assert digests[0] == table_digest(spark.createDataFrame(tables[0], schema))


def test_large_partitions_become_several_compressed_files(spark, scratch_dir):
    df = spark.range(95).selectExpr("id", "concat('line\n', id) AS s").coalesce(1)
    write_csv(df, f"{scratch_dir}/parts", file_rows=10)
    back = read_csv(spark, f"{scratch_dir}/parts", df.schema)
    assert len(back.inputFiles()) == 10 and all(name.endswith(".csv.gz") for name in back.inputFiles())
    assert sorted(back.collect()) == sorted(df.collect())
