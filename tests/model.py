"""A plain-Python model of the hourly refresh, for checking the Spark jobs.

It replays the extracts one at a time with dictionaries, exactly as the
loader's rules read, and knows nothing about the Spark implementation.
"""

from __future__ import annotations

import copy
import datetime as dt
import hashlib
import os

import duckdb

TABLES = {
    # name: (key, columns, required, landing limits, foreign keys, update, track, insert_only)
    "category": ("category_id", ["category_id", "name", "description"], ["name"], {"name": 255}, [],
                 ["name", "description"], ["name", "description"], []),
    "subcategory": ("subcategory_id", ["subcategory_id", "name", "category_id", "description"], ["name"],
                    {"name": 255}, [("category_id", "category", "category_id")],
                    ["name", "description"], ["name", "description"], ["category_id"]),
    "customer": ("customer_id", ["customer_id", "first_name", "last_name", "email", "phone", "address"],
                 ["first_name", "last_name", "email"],
                 {"first_name": 255, "last_name": 255, "email": 255, "phone": 100}, [],
                 ["first_name", "last_name", "email", "phone", "address"],
                 ["first_name", "last_name", "email", "phone", "address"], []),
    "orders": ("order_id", ["order_id", "customer_id", "order_date", "status"], ["order_date", "status"],
               {"order_id": 50, "status": 50}, [("customer_id", "customer", "customer_id")],
               ["customer_id", "order_date", "status"], ["customer_id", "order_date", "status"], []),
    "product": ("product_id", ["product_id", "name", "subcategory_id", "price", "stock"], ["name", "price", "stock"],
                {"product_id": 100}, [("subcategory_id", "subcategory", "subcategory_id")],
                ["name", "subcategory_id", "price", "stock"], ["name", "subcategory_id", "price", "stock"], []),
    "order_detail": ("order_detail_id", ["order_detail_id", "order_id", "product_id", "quantity", "price"],
                     ["quantity", "price"], {"order_id": 50, "product_id": 100},
                     [("order_id", "orders", "order_id"), ("product_id", "product", "product_id")],
                     ["order_id", "product_id", "quantity", "price"], ["order_id", "product_id", "quantity", "price"],
                     []),
}
ORDER = ["category", "subcategory", "customer", "orders", "product", "order_detail"]
CAL_START = dt.date(1998, 1, 1)
CAL_END = dt.date(2077, 12, 31)


def uuid_of(entity: str, key) -> str:
    h = hashlib.md5(f"{entity}:{key}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def read_extracts(folder: str) -> dict[str, list[dict]]:
    con = duckdb.connect()
    out = {}
    for t in ORDER:
        cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, 'src_' + t + '.parquet')}')")
        cols = [d[0] for d in cur.description]
        out[t] = [dict(zip(cols, r)) for r in cur.fetchall()]
    return out


def _len(v) -> int:
    return len(v.rstrip(" "))


def loadable(ex: dict[str, list[dict]]) -> bool:
    keys = {t: {r[TABLES[t][0]] for r in ex[t]} for t in ORDER}
    for t in ORDER:
        key, _, req, limits, fks, *_ = TABLES[t]
        seen = set()
        for r in ex[t]:
            if r[key] is None or r[key] in seen:
                return False
            seen.add(r[key])
            if any(r[c] is None for c in req):
                return False
            if any(r[c] is not None and _len(r[c]) > n for c, n in limits.items()):
                return False
            for col, parent, pcol in fks:
                if r[col] is not None and r[col] not in keys[parent]:
                    return False
    return True


def upsert(target: dict, rows: list[dict], key: str, update, track, insert_only, run_ts, new_id=None):
    inserted = touched = 0
    for r in rows:
        k = r[key]
        old = target.get(k)
        if old is None:
            row = {c: r[c] for c in r}
            if new_id:
                row["id"] = new_id(k)
            row["created_at"] = run_ts
            row["updated_at"] = run_ts
            target[k] = row
            inserted += 1
            continue
        changed = any(old[c] is not None and r[c] is not None and old[c] != r[c] for c in track)
        for c in update:
            old[c] = r[c]
        if changed:
            old["updated_at"] = run_ts
            touched += 1
    return inserted, touched


def refresh(folder: str, builds: list | None = None):
    """Replay every extract; returns staging, star tables and per-run statistics.

    With ``builds``, the star after each successful build is added to it, with its run time.
    """
    data = read_extracts(folder)
    times = sorted({r["extract_ts"] for t in ORDER for r in data[t]})
    stg = {t: {} for t in ORDER}
    dims = {"dim_customer": {}, "dim_product": {}, "fct_order": {}}
    load_stats, build_stats = [], []
    for ts in times:
        ex = {t: [r for r in data[t] if r["extract_ts"] == ts] for t in ORDER}
        if not loadable(ex):
            for t in ORDER:
                load_stats.append((ts, t, False, len(stg[t]), 0, 0))
            for t in dims:
                build_stats.append((ts, t, False, len(dims[t]), 0, 0))
            continue
        for t in ORDER:
            key, cols, _, _, _, update, track, insert_only = TABLES[t]
            rows = [{c: r[c] for c in cols} for r in ex[t]]
            ins, tch = upsert(stg[t], rows, key, update, track, insert_only, ts,
                              new_id=lambda k, t=t: uuid_of(t, k))
            load_stats.append((ts, t, True, len(stg[t]), ins, tch))
        too_long = any(
            r[c] is not None and _len(r[c]) > 100
            for r in stg["customer"].values() for c in ("first_name", "last_name", "email", "address")
        )
        if too_long:
            for t in dims:
                build_stats.append((ts, t, False, len(dims[t]), 0, 0))
            continue
        cust_cols = ["customer_nk", "first_name", "last_name", "email", "phone", "address"]
        crow = [{"customer_id": r["id"], "customer_nk": r["customer_id"], **{c: r[c] for c in cust_cols[1:]}}
                for r in stg["customer"].values()]
        ins, tch = upsert(dims["dim_customer"], crow, "customer_id", cust_cols, cust_cols, [], ts)
        build_stats.append((ts, "dim_customer", True, len(dims["dim_customer"]), ins, tch))
        prow = []
        for p in stg["product"].values():
            s = stg["subcategory"].get(p["subcategory_id"]) if p["subcategory_id"] is not None else None
            if s is None or s["category_id"] is None:
                continue
            c = stg["category"].get(s["category_id"])
            if c is None:
                continue
            prow.append({"product_id": p["id"], "product_nk": p["product_id"], "name": p["name"], "price": p["price"],
                         "stock": p["stock"], "category_name": c["name"], "category_desc": c["description"],
                         "subcategory_name": s["name"], "subcategory_desc": s["description"]})
        pcols = ["product_nk", "name", "price", "stock", "category_name", "category_desc", "subcategory_name",
                 "subcategory_desc"]
        ins, tch = upsert(dims["dim_product"], prow, "product_id", pcols, pcols, [], ts)
        build_stats.append((ts, "dim_product", True, len(dims["dim_product"]), ins, tch))
        cust_by_nk = {r["customer_nk"]: r["customer_id"] for r in dims["dim_customer"].values()}
        prod_by_nk = {r["product_nk"]: r["product_id"] for r in dims["dim_product"].values()}
        frow = []
        for line in stg["order_detail"].values():
            o = stg["orders"].get(line["order_id"]) if line["order_id"] is not None else None
            if o is None or o["customer_id"] not in cust_by_nk or line["product_id"] not in prod_by_nk:
                continue
            d = o["order_date"]
            if d is None or not (CAL_START <= d <= CAL_END):
                continue
            frow.append({"order_id": line["id"], "product_id": prod_by_nk[line["product_id"]],
                         "customer_id": cust_by_nk[o["customer_id"]],
                         "date_id": d.year * 10000 + d.month * 100 + d.day, "quantity": line["quantity"],
                         "status": o["status"], "order_detail_id": line["order_detail_id"]})
        fcols = ["product_id", "customer_id", "date_id", "quantity", "status"]
        ins, tch = upsert(dims["fct_order"], frow, "order_id", fcols, ["quantity", "status"], [], ts)
        build_stats.append((ts, "fct_order", True, len(dims["fct_order"]), ins, tch))
        if builds is not None:
            builds.append((ts, copy.deepcopy(dims)))
    return stg, dims, load_stats, build_stats
