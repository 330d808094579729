"""Lossless CSV datasets with a header line.

Spark's CSV defaults lose data: blanks are trimmed on write, NULL and the
empty string become indistinguishable, and rows split at embedded newlines.
These options keep every value:

* NULL is written as the marker ``\\N`` and the empty string as ``""``;
* leading and trailing blanks are kept on write and read;
* values are quoted and inner quotes doubled, so commas, quotes and
  newlines survive, and files are read with ``multiLine``;
* timestamps carry microseconds;
* files are compressed and hold at most ``FILE_ROWS`` rows each, because a
  file with embedded newlines is read by a single task;
* reads use the declared schema and ``FAILFAST``, so a value that does not
  fit its type fails the read instead of turning into NULL.

A text that begins with a backslash is written with one more, so the text
``\\N`` is never taken for NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
FILE_ROWS = 500_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# The fastest level of gzip takes about half the time of the usual one, for files a fifth larger.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

WRITE_OPTIONS = {**_COMMON, **_GZIP, "timestampNTZFormat": TIMESTAMP_FORMAT, "quoteAll": True, "emptyValue": '""'}
# Timestamps without a zone are read without a pattern: Spark's own parser takes the same ISO form much faster.
READ_OPTIONS = {**_COMMON, "multiLine": True, "mode": "FAILFAST", "enforceSchema": False}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every text column that begins with a backslash changed."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), change(F.col(c))).otherwise(F.col(c)) for c in names})


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a CSV dataset with a header at ``path``, in files of at most ``file_rows`` rows."""
    escaped = _texts(df, lambda c: F.concat(F.lit("\\"), c))
    escaped.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` with a declared schema."""
    written = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return _texts(written, lambda c: F.substring(c, 2, 2**31 - 1))
