"""Source and sink jobs over the test extracts: CSV round trips and appends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir
from starloom.sources.csv import read_csv, write_csv
from starloom.sources.extracts import extract_times, one_extract, read_source
from starloom.sources.tables import append_by_name, create_table
from starloom.spec import SOURCE_TABLES, SOURCES


def table_digest(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes; NULL and empty text differ, and repeated rows count."""
    marks = [F.col(c).isNull() for c in df.columns]  # hashes skip NULL
    hashes = [F.sum(F.xxhash64(F.lit(seed), *df.columns, *marks).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *hashes).first())


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every source table as CSV and read it back with its declared schema.

    Returns the read-back customer table.  The other tables are read back too
    and compared with their source; a difference raises an error.
    """
    root = f"{checkpoint_dir(spark)}/csv-round-trip-{uuid.uuid4().hex}"
    back = {}
    for spec in SOURCE_TABLES:
        df = read_source(spark, source_dir, spec)
        write_csv(df, f"{root}/{spec.source_name}", mode="errorifexists")
        back[spec.name] = read_csv(spark, f"{root}/{spec.source_name}", spec.source_schema())
        if spec.name != "customer" and table_digest(df) != table_digest(back[spec.name]):
            raise ValueError(f"{spec.source_name} differs after the round trip")
    return back["customer"]


def table_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each extract's order lines, oldest first, to a new empty typed table.

    Incoming columns arrive in reverse order and are matched by name.
    Returns the table after all appends.
    """
    spec = SOURCES["order_detail"]
    schema = spec.source_schema()
    path = f"{checkpoint_dir(spark)}/table-append-{uuid.uuid4().hex}/{spec.name}"
    create_table(spark, path, schema)
    lines = read_source(spark, source_dir, spec)
    for ts in extract_times({"order_detail": lines}):
        batch = one_extract(lines, ts)
        append_by_name(batch.select(*reversed(batch.columns)), path, schema)
    return spark.read.schema(schema).parquet(path)

