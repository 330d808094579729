"""Session settings and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job of this library relies on.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_CONF` to a running session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their warehouses and intermediate tables there, so it must be
    a folder every executor can reach.  When it is unset, the session's
    ``spark.sql.warehouse.dir``, the other shared location a cluster names,
    is used instead, unless it is a local folder and the executors run elsewhere.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
        if path and path.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder for the extracts in ``source_dir``, under the checkpoint folder.

    Jobs reading the same extracts find, resume and reuse the same warehouse.
    """
    return f"{checkpoint_dir(spark)}/warehouse-{source_digest(spark, source_dir)}"


def source_digest(spark: SparkSession, source_dir: str) -> str:
    """A name for the state of the extracts in ``source_dir`` and the library version.

    It covers number, size and times of the files, which Spark lists without
    reading them, so extracts changed in place get a name of their own.
    """
    from starloom import __version__
    from starloom.spec import SOURCE_TABLES

    paths = [f"{source_dir}/{spec.source_name}.parquet" for spec in SOURCE_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count("*"), F.sum("length"), F.max(F.unix_micros("modificationTime"))).first()
    text = f"{source_dir.rstrip('/')}|{__version__}|{tuple(state)}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]
