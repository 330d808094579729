"""The star schema: customer and product dimensions and the order-line fact.

Each build upserts every staging row into the dimensions, then joins staging
order lines to their order, the order's customer, the line's product and the
calendar, and upserts the result into the fact.  All joins are inner: a NULL
or unmatched key leaves the row out of that build, and a row loaded by an
earlier build keeps its old values.

Only the first build joins every line.  Later ones join the lines that can
give another row than before (:func:`affected_lines`), and when there are none
the stored fact stays in place.  Fact and product rows that a build inserted
or altered are also kept on their own, in the ``changes`` layer.  The first fact
consists of such rows only, so it is stored once, there, and read from there.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import CALENDAR_END, CALENDAR_START
from starloom.functions.keys import own_key, with_own_key
from starloom.functions.time import ts_literal
from starloom.operators.checks import rows_over_limits
from starloom.operators.upsert import upsert
from starloom.plans.parallel import run_all
from starloom.plans.staging import LOAD, audit_metrics, staging_tables, stored_staging, unchanged_stats
from starloom.plans.warehouse import CHANGED_AT, FAILED, SUCCESS, StageRecord, Warehouse
from starloom.spec import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_CUSTOMER_LIMITS,
    DIM_PRODUCT,
    FCT_ORDER,
    ORDER_DETAIL,
    PRODUCT,
    STAR_TABLES,
    TableSpec,
)

TRANSFORM = "Transform"
CHANGES = "changes"

# Changed orders up to this number, counted when they were loaded, are broadcast to the lines.
BROADCAST_KEYS = 200_000

# Dimension products up to this number (some 50 MB of keys) are broadcast, which spares all lines a shuffle.
BROADCAST_PRODUCTS = 500_000


def star_schema(spec: TableSpec):
    from pyspark.sql import types as T

    fields = [T.StructField(c, t, True) for c, t in spec.columns]
    fields += [T.StructField(c, T.TimestampNTZType(), True) for c in ("created_at", "updated_at")]
    return T.StructType(fields)


def stored_schema(spec: TableSpec):
    """The star table with the column that says which run last altered a row."""
    return star_schema(spec).add(CHANGED_AT, "timestamp_ntz")


def changed_rows(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Every version of every row of a star table: each build's inserted and altered rows, with ``CHANGED_AT``.

    Kept for the dimension product and the fact.
    """
    builds = [r for (_, task), r in wh.records().items() if task == TRANSFORM and r.status == SUCCESS and r.stat(spec.name)["changed"]]
    paths = [f"{wh.attempt_path(CHANGES, r.run_ts, r.attempt)}/{spec.name}" for r in builds]
    return wh.spark.read.schema(stored_schema(spec)).parquet(*paths) if paths else wh.empty(stored_schema(spec))


def dim_customer_rows(stg_customer: DataFrame) -> DataFrame:
    """Staging customers renamed to the dimension: the staging id becomes the key."""
    return stg_customer.select(
        F.col("id").alias("customer_id"),
        F.col("customer_id").alias("customer_nk"),
        "first_name",
        "last_name",
        "email",
        "phone",
        "address",
    )


def product_hierarchy_rows(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                           by: tuple[str, ...] = ()) -> DataFrame:
    """Products flattened with their subcategory and category, inner joins on
    ``by`` plus the ids.

    Subcategory and category tables are tiny next to products; adaptive
    execution broadcasts them when their measured size allows.
    """
    s = subcategory.select(
        *by,
        "subcategory_id",
        F.col("name").alias("subcategory_name"),
        F.col("description").alias("subcategory_desc"),
        "category_id",
    )
    c = category.select(
        *by,
        "category_id",
        F.col("name").alias("category_name"),
        F.col("description").alias("category_desc"),
    )
    sc = s.join(c, on=[*by, "category_id"], how="inner")
    return product.join(sc, on=[*by, "subcategory_id"], how="inner")


def dim_product_rows(stg_product: DataFrame, stg_subcategory: DataFrame, stg_category: DataFrame) -> DataFrame:
    """Staging products with their subcategory and category names, keyed by the staging id."""
    p = stg_product.select("id", "product_id", "name", "price", "stock", "subcategory_id")
    flat = product_hierarchy_rows(p, stg_subcategory, stg_category)
    return flat.select(
        F.col("id").alias("product_id"),
        F.col("product_id").alias("product_nk"),
        "name",
        "price",
        "stock",
        "category_name",
        "category_desc",
        "subcategory_name",
        "subcategory_desc",
    )


def keyed_orders(lines: DataFrame, stg_orders: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines with their order's status, customer and calendar ``date_id``; ``customer_key`` holds a surrogate of the customer's own.

    Dates outside the calendar are filtered first, so the rows that would
    fall out of the calendar join never reach the shuffles.  The calendar has
    a fixed size (29,220 rows) and is broadcast.  Orders meet their customer
    before their lines, which are several times as many.
    """
    o = stg_orders.where(
        F.col("order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)) & F.col("customer_id").isNotNull()
    ).select("order_id", "customer_id", "order_date", "status")
    dd = F.broadcast(dim_date.select(F.col("date_actual").alias("order_date"), "date_id"))
    dc = dim_customer.select(own_key("customer_id", CUSTOMER.entity, "customer_nk").alias("customer_key"), F.col("customer_nk").alias("customer_id"))
    orders = o.join(dd, on="order_date", how="inner").join(dc, on="customer_id", how="inner")
    return lines.join(orders, on="order_id", how="inner")


def fact_rows(
    stg_order_detail: DataFrame,
    stg_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    keep_line_key: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Every staging line that joins its order, customer, product and date, as fact columns.

    ``order_id`` of the fact is the line's staging id, which may be NULL where
    it follows from the natural key; ``keep_line_key``
    adds the line's natural key in front, and ``parts`` deals the rows by
    ``order_id`` into as many partitions.  One product sits on about a
    tenth of all lines; adaptive skew handling splits that key's partition
    when the product dimension is too big to broadcast.  Surrogate keys that
    follow from natural ones are left out until the last shuffle is done,
    because they would be most of a row.
    """
    lines = stg_order_detail.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        own_key("id", ORDER_DETAIL.entity, "order_detail_id").alias("line_id"), "order_id", "product_id", "quantity", "order_detail_id"
    )
    dp = dim_product.select(own_key("product_id", PRODUCT.entity, "product_nk").alias("product_key"), F.col("product_nk").alias("product_id"))
    joined = keyed_orders(lines, stg_orders, dim_customer, dim_date).join(dp, on="product_id", how="inner")
    line = with_own_key("line_id", ORDER_DETAIL.entity, "order_detail_id")
    joined = joined.repartition(parts, line) if parts else joined
    return joined.select(
        *(["order_detail_id"] if keep_line_key else []),
        line.alias("order_id"),
        with_own_key("product_key", PRODUCT.entity, "product_id").alias("product_id"),
        with_own_key("customer_key", CUSTOMER.entity, "customer_id").alias("customer_id"),
        "date_id",
        "quantity",
        "status",
    )


def upsert_star(target: DataFrame | None, rows: DataFrame, spec: TableSpec, run_ts: dt.datetime,
                changed_col: str | None = None) -> DataFrame:
    return upsert(
        target,
        rows,
        key=spec.key,
        columns=spec.column_names,
        update=spec.update,
        track=spec.track,
        run_ts=run_ts,
        changed_col=changed_col,
    )


def final_tables(wh: Warehouse, record: StageRecord | None, empty_as_none: bool = False, changes: bool = False) -> dict:
    """The three star tables committed by ``record``; before the first build,
    empty tables, or ``None`` per table with ``empty_as_none``."""
    out = {}
    for spec in STAR_TABLES:
        if record is not None:
            out[spec.name] = wh.read("final", record, spec.name, star_schema(spec), bucket_by=spec.key, changes=changes)
        else:
            out[spec.name] = None if empty_as_none else wh.empty(star_schema(spec))
    return out


def marked_lines(lines: DataFrame, values: DataFrame, column: str, marker: str) -> DataFrame:
    """Staging lines with ``marker``, true where ``values`` holds their ``column`` and NULL elsewhere.

    Only the keys of the lines are shuffled to meet the values; the whole rows stay where they are stored.
    """
    found = lines.select(column, "order_detail_id").join(values, column, "left_semi").select("order_detail_id").distinct()
    return lines.join(found.withColumn(marker, F.lit(True)), "order_detail_id", "left")


def affected_lines(wh: Warehouse, stg: dict[str, DataFrame], new_products: DataFrame | None, since: dt.datetime,
                   run_ts: dt.datetime) -> DataFrame | None:
    """Staging lines whose fact row may differ from the build at ``since``; None when there are none.

    These are lines that changed, lines of orders that changed, and lines of
    products that only now entered the dimension (``new_products``), because
    they had no subcategory before.  Everything else that the joins look up
    was in place with the line or its order: a load only accepts rows whose
    parents are in the same extract, and dimension keys never change.  The run
    log holds how many rows each load changed, so an order list known to be
    short is sent to the lines instead of shuffling them.
    """
    loads = [r for (ts, task), r in wh.records().items() if task == LOAD and r.status == SUCCESS and since < ts <= run_ts]
    changed = {name: sum(r.stat(name)["changed"] for r in loads) for name in ("order_detail", "orders")}
    lines, wanted = stg["order_detail"], F.col(CHANGED_AT) > ts_literal(since)
    if changed["orders"]:
        orders = stg["orders"].where(wanted).select("order_id")
        if changed["orders"] <= BROADCAST_KEYS:
            lines = lines.join(F.broadcast(orders.withColumn("order_changed", F.lit(True))), "order_id", "left")
        else:
            lines = marked_lines(lines, orders, "order_id", "order_changed")
        wanted = wanted | F.col("order_changed").isNotNull()
    if new_products is not None:
        lines = marked_lines(lines, new_products, "product_id", "product_new")
        wanted = wanted | F.col("product_new").isNotNull()
    return lines.where(wanted) if any(changed.values()) or new_products is not None else None


def customer_text_violations(stg_customer: DataFrame) -> int:
    """Staging customers whose name, email or address would not fit the dimension."""
    return stg_customer.where(rows_over_limits(DIM_CUSTOMER_LIMITS)).count()


def run_transform(wh: Warehouse, run_ts: dt.datetime) -> StageRecord:
    """Build the star from the staging committed by this run's load.

    Fails before writing when a customer text exceeds the dimension's 100
    characters; text is never cut.  Otherwise the two dimensions are upserted
    and written, and the fact is upserted against the dimensions as written.
    The log row commits all three tables together.
    """
    started = time.monotonic()
    load = wh.records().get((run_ts, LOAD))
    if load is None or load.status != SUCCESS:
        raise RuntimeError(f"no successful load for run {run_ts}")
    previous = wh.last_success(TRANSFORM, before=run_ts)
    names = [s.name for s in STAR_TABLES]
    attempt = wh.new_attempt()
    stg = staging_tables(wh, load, changes=True)
    too_long = customer_text_violations(stg["customer"])
    if too_long:
        wh.commit(run_ts, TRANSFORM, FAILED, 0.0, attempt, f"dim_customer.value_bounds={too_long}",
                  unchanged_stats(previous, names))
        return wh.records()[(run_ts, TRANSFORM)]

    current = final_tables(wh, previous, empty_as_none=True, changes=True)
    path = wh.attempt_path("final", run_ts, attempt)
    dc = upsert_star(current["dim_customer"], dim_customer_rows(stg["customer"]), DIM_CUSTOMER, run_ts, CHANGED_AT)
    dp = upsert_star(current["dim_product"],
                     dim_product_rows(stg["product"], stg["subcategory"], stg["category"]), DIM_PRODUCT, run_ts, CHANGED_AT)
    dims = run_all([
        lambda: wh.write(dc, "final", run_ts, attempt, "dim_customer", observe=audit_metrics(run_ts),
                         bucket_by="customer_id", first=current["dim_customer"] is None),
        lambda: wh.write(dp, "final", run_ts, attempt, "dim_product", observe=audit_metrics(run_ts),
                         bucket_by="product_id", first=current["dim_product"] is None),
    ])
    written_dc = wh.spark.read.schema(star_schema(DIM_CUSTOMER)).parquet(f"{path}/dim_customer")
    written_dp = wh.spark.read.schema(star_schema(DIM_PRODUCT)).parquet(f"{path}/dim_product")
    stg["order_detail"] = lines = stored_staging(wh, load)["order_detail"]
    if previous is not None and previous.stat("fct_order").get("changed") is not None:
        late = None
        if dims[1]["inserted"]:
            new = written_dp.where(F.col("created_at") == ts_literal(run_ts)).select(F.col("product_nk").alias("product_id"))
            late = new.join(stg["product"].where(F.col("created_at") <= ts_literal(previous.run_ts)), "product_id", "left_semi")
            late = None if late.isEmpty() else late
        lines = affected_lines(wh, stg, late, previous.run_ts, run_ts)
    if lines is None:
        home = wh.table_path("final", previous, "fct_order").removeprefix(f"{wh.root}/")
        facts = {**previous.stat("fct_order"), "inserted": 0, "touched": 0, "changed": 0, "home": home}
    else:
        products = F.broadcast(written_dp) if dims[1]["rows"] <= BROADCAST_PRODUCTS else written_dp
        first = current["fct_order"] is None
        rows = fact_rows(lines, stg["orders"], written_dc, products, wh.dim_date(), parts=wh.buckets if first else None)
        fact = upsert_star(current["fct_order"], rows, FCT_ORDER, run_ts, CHANGED_AT)
        facts = wh.write(fact, CHANGES if first else "final", run_ts, attempt, "fct_order", observe=audit_metrics(run_ts),
                         bucket_by="order_id")
        if first:
            facts["home"] = f"{wh.attempt_path(CHANGES, run_ts, attempt)}/fct_order".removeprefix(f"{wh.root}/")
    stats = [{**m, "table_name": name} for name, m in zip(names, [*dims, facts])]
    altered = [spec for spec, m in zip((DIM_PRODUCT, FCT_ORDER), (dims[1], facts)) if m["changed"] and
               not (spec is FCT_ORDER and current["fct_order"] is None)]
    run_all([lambda spec=spec: wh.write(
        wh.spark.read.schema(stored_schema(spec)).parquet(f"{path}/{spec.name}").where(F.col(CHANGED_AT) == ts_literal(run_ts)),
        CHANGES, run_ts, attempt, spec.name) for spec in altered])
    wh.commit(run_ts, TRANSFORM, SUCCESS, time.monotonic() - started, attempt, None, stats)
    return wh.records()[(run_ts, TRANSFORM)]
