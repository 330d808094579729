"""Erased customers: nothing stored holds their data, and everything else is as after a plain refresh."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pyarrow.parquet as pq

from conftest import data_dir
from starloom.plans.erasure import erase, refresh_erased
from starloom.plans.refresh import refresh_sources
from starloom.plans.star import TRANSFORM
from starloom.plans.warehouse import Warehouse
from starloom.plans.warehouse_jobs import current_staging, current_star
from starloom.sources.extracts import extract_times, read_sources

PERSONAL = ["first_name", "last_name", "email", "phone", "address"]


def stored_text(root):
    """Everything that the files of a warehouse hold, as one text."""
    out = []
    for folder, _, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            if name.endswith(".parquet"):
                out.append(str([c.unique().to_pylist() for c in pq.read_table(path, partitioning=None).combine_chunks().columns if str(c.type) == "string"]))
            elif name.endswith((".csv", ".csv.gz")):
                out.append((gzip.open if name.endswith(".gz") else open)(path, "rt", encoding="utf-8").read())
    return "\n".join(out)


def test_erasure_reaches_every_file_and_changes_nothing_else(spark, scratch_dir):
    sources = read_sources(spark, data_dir("sf0.001"))
    times = extract_times(sources)
    customers = sources["customer"].collect()
    emails = {erased: {r.email.strip() for r in customers if r.email and (r.customer_id % 20 == 0) == erased} for erased in (True, False)}
    secrets = emails[True] - emails[False]
    assert secrets
    wh = Warehouse(spark, f"{scratch_dir}/erased")
    wh.bootstrap()
    requested = False
    for run_ts in times:
        refresh_erased(wh, run_ts, sources)
        if not requested and wh.last_success(TRANSFORM):
            assert any(secret in stored_text(wh.root) for secret in secrets)
            assert erase(wh, run_ts, sources["customer"].where("customer_id % 20 = 0")) == []
            requested = True
        if requested:
            text = stored_text(wh.root)
            assert not [secret for secret in secrets if secret in text]
            assert any(other in text for other in emails[False])
    plain = refresh_sources(spark, sources, f"{scratch_dir}/plain")
    assert Counter(current_star(wh)["fct_order"].collect()) == Counter(current_star(plain)["fct_order"].collect())
    for tables, key in ((current_star, "customer_nk"), (current_staging, "customer_id")):
        name = "dim_customer" if tables is current_star else "customer"
        got, expected = ({r[key]: r for r in tables(w)[name].collect()} for w in (wh, plain))
        assert got.keys() == expected.keys()
        for nk, row in got.items():
            personal = tuple(row[c] for c in PERSONAL)
            assert personal == (("erased",) * 3 + (None, None) if nk % 20 == 0 else tuple(expected[nk][c] for c in PERSONAL))
            assert row.created_at == expected[nk].created_at
