"""Diagnostics of the warehouse after the refresh: what the loader kept,
dropped or froze, and whether the layers reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import CALENDAR_END, CALENDAR_START
from starloom.functions.change import null_transition, value_changed
from starloom.functions.keys import key_text
from starloom.functions.time import ts_literal
from starloom.plans.staging import LOAD, landing_tables
from starloom.plans.warehouse import SUCCESS
from starloom.plans.warehouse_jobs import current_star, current_staging, refreshed
from starloom.sources.extracts import latest_extract, one_extract, read_source, read_sources
from starloom.spec import EXTRACT_TS, SOURCE_TABLES, SOURCES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging order lines with no fact row, with the first reason that applies."""
    wh = refreshed(spark, source_dir)
    stg = current_staging(wh)
    star = current_star(wh)
    missing = stg["order_detail"].join(
        star["fct_order"].select(F.col("order_id").alias("id")), on="id", how="left_anti"
    ).select("order_detail_id", "order_id", "product_id")
    orders = stg["orders"].select("order_id", F.col("customer_id").alias("o_customer"), "order_date",
                                  F.lit(True).alias("has_order"))
    customers = star["dim_customer"].select(F.col("customer_nk").alias("o_customer"), F.lit(True).alias("has_customer"))
    products = star["dim_product"].select(F.col("product_nk").alias("product_id"), F.lit(True).alias("has_product"))
    j = (missing.join(orders, on="order_id", how="left")
         .join(customers, on="o_customer", how="left")
         .join(products, on="product_id", how="left"))
    reason = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("has_customer").isNull(), "no_customer")
        .when(F.col("has_product").isNull(), "no_product")
        .when(~F.col("order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), "date_outside_calendar")
    )
    return j.select("order_detail_id", "order_id", "product_id", reason.alias("reason"))


def source_deletes_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging keys that the latest extract no longer holds, with the last extract that did."""
    wh = refreshed(spark, source_dir)
    stg = current_staging(wh)
    sources = read_sources(spark, source_dir)
    latest = latest_extract(sources)
    seen_before = F.col("last_seen_extract_ts").isNull() | (F.col("last_seen_extract_ts") < ts_literal(latest))
    parts = []
    for spec in SOURCE_TABLES:
        last_seen = sources[spec.name].where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
            F.max(EXTRACT_TS).alias("last_seen_extract_ts")
        )
        kept = stg[spec.name].select(spec.key).join(last_seen, on=spec.key, how="left").where(seen_before)
        parts.append(kept.select(
            F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"), "last_seen_extract_ts"
        ))
    return _union(parts)


def stale_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension products frozen because their product no longer reaches a category in staging."""
    wh = refreshed(spark, source_dir)
    stg = current_staging(wh)
    dp = current_star(wh)["dim_product"].select(
        "product_nk", F.col("price").alias("dim_price"), F.col("updated_at").alias("dim_updated_at")
    )
    p = stg["product"].select(F.col("product_id").alias("product_nk"), F.col("price").alias("staging_price"),
                              "subcategory_id")
    s = stg["subcategory"].select("subcategory_id", "category_id", F.lit(True).alias("has_sub"))
    c = stg["category"].select("category_id", F.lit(True).alias("has_cat"))
    j = dp.join(p, on="product_nk", how="inner").join(s, on="subcategory_id", how="left").join(
        c, on="category_id", how="left"
    )
    reason = (
        F.when(F.col("subcategory_id").isNull(), "no_subcategory")
        .when(F.col("has_sub").isNull(), "unknown_subcategory")
        .when(F.col("has_cat").isNull(), "no_category")
    )
    return j.select("product_nk", reason.alias("reason"), "dim_price", "staging_price", "dim_updated_at").where(
        F.col("reason").isNotNull()
    )


def subcategory_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcategories whose category in the latest extract differs from the one staging keeps."""
    wh = refreshed(spark, source_dir)
    kept = current_staging(wh)["subcategory"].select("subcategory_id", F.col("category_id").alias("kept_category_id"))
    src = read_source(spark, source_dir, SOURCES["subcategory"])
    latest = latest_extract({"subcategory": src})
    now = one_extract(src, latest).select("subcategory_id", F.col("category_id").alias("source_category_id"))
    j = kept.join(now, on="subcategory_id", how="inner")
    return j.where(value_changed(F.col("kept_category_id"), F.col("source_category_id"), null_safe=True)).select(
        "subcategory_id", "kept_category_id", "source_category_id"
    )


def null_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging updates where a tracked value was set or cleared while ``updated_at`` stayed.

    Over the accepted loads, each key's row is compared with its previous
    accepted version, in one pass partitioned by key.
    """
    from pyspark.sql import Window

    from starloom.functions.change import any_changed

    wh = refreshed(spark, source_dir)
    loaded = sorted(run_ts for (run_ts, task), rec in wh.records().items()
                    if task == LOAD and rec.status == SUCCESS and run_ts is not None)
    sources = read_sources(spark, source_dir)
    parts = []
    for spec in SOURCE_TABLES:
        rows = sources[spec.name].where(F.col(EXTRACT_TS).isin(*map(ts_literal, loaded))) if loaded else sources[spec.name].limit(0)
        w = Window.partitionBy(spec.key).orderBy(EXTRACT_TS)
        prev = {c: F.lag(c).over(w) for c in spec.track}
        ev = rows.select(spec.key, EXTRACT_TS, *[F.col(c) for c in spec.track],
                         *[prev[c].alias(f"__prev_{c}") for c in spec.track],
                         (F.row_number().over(w) > 1).alias("__existing"))
        touched = any_changed([(F.col(f"__prev_{c}"), F.col(c)) for c in spec.track])
        cols = F.array(*[F.when(null_transition(F.col(f"__prev_{c}"), F.col(c)), F.lit(c)) for c in spec.track])
        hit = ev.where(F.col("__existing") & ~touched).select(
            F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"), EXTRACT_TS,
            F.explode(F.filter(cols, lambda x: x.isNotNull())).alias("column_name"),
        )
        parts.append(hit)
    return _union(parts)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of landing, staging and the star per source table after the refresh."""
    wh = refreshed(spark, source_dir)
    last_load = wh.last_success(LOAD)
    landing = landing_tables(wh, last_load)
    stg = current_staging(wh)
    star = current_star(wh)
    star_of = {"customer": ("dim_customer", "customer_id"), "product": ("dim_product", "product_id"),
               "order_detail": ("fct_order", "order_id")}
    parts = []
    for spec in SOURCE_TABLES:
        land = landing[spec.name]
        s = stg[spec.name]
        gone = s.select(spec.key).join(land.select(spec.key), on=spec.key, how="left_anti")
        counts = [
            land.agg(F.count(F.lit(1)).alias("v")).select(F.lit("landing_rows").alias("m"), "v"),
            s.agg(F.count(F.lit(1)).alias("v")).select(F.lit("staging_rows").alias("m"), "v"),
            gone.agg(F.count(F.lit(1)).alias("v")).select(F.lit("gone_from_source").alias("m"), "v"),
        ]
        if spec.name in star_of:
            table, key = star_of[spec.name]
            st = star[table]
            miss = s.select(F.col("id").alias(key)).join(st.select(key), on=key, how="left_anti")
            counts.append(st.agg(F.count(F.lit(1)).alias("v")).select(F.lit("star_rows").alias("m"), "v"))
            counts.append(miss.agg(F.count(F.lit(1)).alias("v")).select(F.lit("missing_from_star").alias("m"), "v"))
        m = _union(counts).groupBy().pivot("m", ["landing_rows", "staging_rows", "gone_from_source", "star_rows",
                                                 "missing_from_star"]).agg(F.first("v"))
        parts.append(m.select(
            F.lit(spec.name).alias("table_name"),
            F.col("landing_rows").cast("bigint"),
            F.col("staging_rows").cast("bigint"),
            F.col("gone_from_source").cast("bigint"),
            F.lit(star_of.get(spec.name, (None,))[0]).cast("string").alias("star_table"),
            F.col("star_rows").cast("bigint"),
            F.col("missing_from_star").cast("bigint"),
        ))
    return _union(parts)



def dim_product_category_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension products whose category or subcategory name differs from the
    hierarchy of the latest extract.

    A subcategory keeps the category it arrived with, and a product that
    stops reaching a category keeps its old dimension row, so the dimension
    can disagree with the source; this lists where, for products the latest
    extract still places in the hierarchy.
    """
    from starloom.plans.star import product_hierarchy_rows

    wh = refreshed(spark, source_dir)
    dp = current_star(wh)["dim_product"].select(
        "product_nk", F.col("category_name").alias("dim_category_name"),
        F.col("subcategory_name").alias("dim_subcategory_name"),
    )
    sources = read_sources(spark, source_dir)
    latest = latest_extract(sources)
    now = {name: one_extract(df, latest) for name, df in sources.items()}
    flat = product_hierarchy_rows(now["product"].select("product_id", "subcategory_id"), now["subcategory"],
                                  now["category"]).select(
        F.col("product_id").alias("product_nk"),
        F.col("category_name").alias("source_category_name"),
        F.col("subcategory_name").alias("source_subcategory_name"),
    )
    moved = value_changed(F.col("dim_category_name"), F.col("source_category_name"), null_safe=True) | value_changed(
        F.col("dim_subcategory_name"), F.col("source_subcategory_name"), null_safe=True)
    return dp.join(flat, on="product_nk", how="inner").where(moved).select(
        "product_nk", "dim_category_name", "source_category_name", "dim_subcategory_name", "source_subcategory_name"
    )
