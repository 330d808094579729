"""Erasing the personal data of customers from a whole warehouse, for good.

Erased customers keep their keys, so their sales still count.  Their names and
e-mail become ``ERASED``, phone and address NULL, in every stored table.  The
requests are kept: each later load checks its extract as it came, and stores it
only with these customers erased (:func:`starloom.plans.staging.run_load`).

Old table versions and CSV extracts hold the real values too, so a refresh
under erasure removes them after each run.  As everywhere in this library, only
what the same :class:`Warehouse` object wrote is removed; :func:`erase` returns
the folders of earlier processes that are still to be deleted.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame

from starloom.plans.cleanup import clean_up, superseded
from starloom.plans.refresh import refresh_run
from starloom.plans.staging import LOAD, REQUESTS, erased, landing_tables, staging_tables
from starloom.plans.star import TRANSFORM, final_tables
from starloom.plans.warehouse import ERASURE, SUCCESS, StageRecord, Warehouse
from starloom.spec import CUSTOMER, DIM_CUSTOMER


def erase(wh: Warehouse, requested_at: dt.datetime, customers: DataFrame) -> list[str]:
    """Erase the customers listed in ``customers`` (``customer_id``), also those that have not come yet.

    The current tables are replaced by erased copies, together with the stored
    requests in one commit, before the old ones are removed.  Later requests
    add to earlier ones, each with a time of its own.  A database that the star
    was published to is not reached from here.
    """
    if (requested_at, ERASURE) in wh.records():
        raise ValueError(f"the warehouse has erasure requests of {requested_at} already")
    started, attempt = time.monotonic(), wh.new_attempt()
    wh.write(customers.select("customer_id").where("customer_id is not null").distinct(), REQUESTS, requested_at, attempt, "customer")
    requests = wh.spark.read.parquet(f"{wh.attempt_path(REQUESTS, requested_at, attempt)}/customer")
    load, build = wh.last_success(LOAD), wh.last_success(TRANSFORM)
    stored = []
    if load is not None:
        stored.append(("landing", load, CUSTOMER, landing_tables(wh, load), CUSTOMER.key, None))
        stored.append(("staging", load, CUSTOMER, staging_tables(wh, load, changes=True), CUSTOMER.key, CUSTOMER.key))
    if build is not None:
        stored.append(("final", build, DIM_CUSTOMER, final_tables(wh, build, changes=True), "customer_nk", DIM_CUSTOMER.key))
    moved, old = [], []
    for layer, record, spec, tables, key, bucket_by in stored:
        old.append(wh.table_path(layer, record, spec.name))
        buckets = (record.stat(spec.name) or {}).get("buckets")
        wh.write(erased(tables[spec.name], requests, key), layer, requested_at, attempt, spec.name,
                 bucket_by=bucket_by if buckets else None, first=True, buckets=buckets)
        new = f"{wh.attempt_path(layer, requested_at, attempt)}/{spec.name}"
        moved.append({"table_name": old[-1].removeprefix(f"{wh.root}/"), "home": new.removeprefix(f"{wh.root}/")})
    wh.commit_together([StageRecord(requested_at, ERASURE, SUCCESS, attempt, None, moved)], time.monotonic() - started)
    left = [path for path in old if not wh.remove_table(path)]
    clean_up(wh)
    return left + superseded(wh)


def refresh_erased(wh: Warehouse, run_ts: dt.datetime, sources: dict[str, DataFrame]) -> None:
    """One run of the refresh, after which nothing stored holds the real values of erased customers."""
    refresh_run(wh, run_ts, sources)
    clean_up(wh)
