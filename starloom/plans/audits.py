"""Audits of the raw extracts: rule violations, changes between extracts,
column profiles and flattened views of each extract.

All of them read the source tables directly and treat every extract as an
independent batch, so one distributed pass covers the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import key_text, surrogate_key
from starloom.operators.diff import TS, classify, extract_sequence, long_rows, paired_versions, versions
from starloom.plans import validation as V
from starloom.plans.star import product_hierarchy_rows
from starloom.session import checkpoint_dir
from starloom.sources.extracts import latest_extract, one_extract, read_source, read_sources
from starloom.spec import AUDIT, SOURCE_TABLES, SOURCES, TableSpec

BY = (TS,)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tracked_columns(spec: TableSpec) -> list[str]:
    """Every column of an extract except the key, the source stamps and the extract time."""
    return [c for c in spec.column_names if c != spec.key]


# -- load rules ----------------------------------------------------------------------
def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that are NULL or repeat within one extract of a source table."""
    return V.primary_key_report(read_sources(spark, source_dir), BY)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of required columns per extract and table, where any."""
    return V.not_null_report(read_sources(spark, source_dir), BY)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent in the same extract."""
    return V.foreign_key_report(read_sources(spark, source_dir), BY)


def check_value_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts longer than the landing limits or the customer dimension's 100 characters."""
    return V.value_bounds_report(read_sources(spark, source_dir), BY)


def violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violating rows per extract, table and rule, and whether each extract may load.

    The failing rows themselves are kept first as a quarantine, one Parquet
    table per source table with the rule each row breaks, under
    ``<checkpoint folder>/quarantine-<id>/``; the six tables are written as
    concurrent jobs.  The report then only counts the quarantined rows, so
    the rules are evaluated once.
    """
    from starloom.plans.parallel import run_all

    tables = read_sources(spark, source_dir)
    root = f"{checkpoint_dir(spark)}/quarantine-{_run_id()}"
    bad = V.quarantine(tables, BY)
    run_all([(lambda name=name: bad[name].write.mode("errorifexists").parquet(f"{root}/{name}")) for name in bad])
    kept = {name: spark.read.parquet(f"{root}/{name}") for name in bad}
    counts = _union([
        kept[s.name].groupBy(TS, "rule").agg(F.count(F.lit(1)).alias("violating_rows")).withColumn(
            "table_name", F.lit(s.name))
        for s in SOURCE_TABLES
    ])
    return V.violation_report(tables, counts)


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex


# -- keys ----------------------------------------------------------------------------
def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every natural key ever seen, per entity, with its surrogate."""
    parts = []
    for spec in SOURCE_TABLES:
        keys = read_source(spark, source_dir, spec).select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        parts.append(keys.select(
            F.lit(spec.entity).alias("entity"),
            key_text(spec.key).alias("natural_key"),
            surrogate_key(spec.entity, F.col(spec.key)).alias("surrogate"),
        ))
    return _union(parts)


# -- changes between extracts ----------------------------------------------------------
def _long(spark: SparkSession, source_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """All six source tables in the long comparison shape, one union."""
    return _union([
        long_rows(read_source(spark, source_dir, spec), spec.source_name, spec.key, tracked_columns(spec), extra)
        for spec in SOURCE_TABLES
    ])


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify(paired_versions(_long(spark, source_dir)))


def changed_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys inserted, deleted, changed or changed only to or from NULL, per table and extract."""
    c = _classified(spark, source_dir).where(F.col("change").isin("inserted", "deleted", "changed", "null_only"))
    return c.select("table_name", TS, "key_value", "change")


def extract_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, keys, repeated keys and each kind of change per table and extract."""
    kinds_list = ("inserted", "deleted", "changed", "null_only", "unchanged")
    sizes = _union([
        read_source(spark, source_dir, spec).groupBy(TS).agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit(spec.source_name))
        for spec in SOURCE_TABLES
    ])
    rows = _long(spark, source_dir)
    keys = versions(rows).groupBy("table_name", TS).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") > 1).alias("repeated_keys")
    )
    kinds = classify(paired_versions(rows)).groupBy("table_name", TS).agg(
        *[F.count_if(F.col("change") == k).alias(k) for k in kinds_list]
    )
    seq = extract_sequence(rows, ["table_name"]).select("table_name", TS, "prev_ts")
    joined = (sizes.join(keys, on=["table_name", TS], how="left")
              .join(kinds, on=["table_name", TS], how="left")
              .join(seq, on=["table_name", TS], how="left"))
    is_first = F.col("prev_ts").isNull()
    n_keys = F.coalesce(F.col("keys"), F.lit(0))
    return joined.select(
        "table_name",
        TS,
        F.col("row_count").cast("bigint"),
        n_keys.cast("bigint").alias("keys"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.when(is_first, n_keys).otherwise(F.coalesce(F.col("inserted"), F.lit(0))).cast("bigint").alias("inserted"),
        *[F.when(is_first, 0).otherwise(F.coalesce(F.col(k), F.lit(0))).cast("bigint").alias(k)
          for k in kinds_list[1:]],
    )


def timestamp_only_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose source ``updated_at`` moved while every other column stayed equal."""
    p = paired_versions(_long(spark, source_dir, AUDIT), AUDIT).where((F.col("cur_n") == 1) & (F.col("prev_n") == 1))
    same = F.forall(F.arrays_zip(F.col("prev.vals").alias("a"), F.col("cur.vals").alias("b")),
                    lambda x: x["a"].eqNullSafe(x["b"]))
    same = same & F.col("prev.created_at").eqNullSafe(F.col("cur.created_at"))
    moved = ~F.col("prev.updated_at").eqNullSafe(F.col("cur.updated_at"))
    return p.where(same & moved).select(
        "table_name", "key_value", TS,
        F.col("prev.updated_at").alias("previous_updated_at"),
        F.col("cur.updated_at").alias("updated_at"),
    )


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that first appear in an extract although created before the previous extract."""
    rows = _union([
        read_source(spark, source_dir, spec).where(F.col(spec.key).isNotNull()).select(
            F.lit(spec.source_name).alias("table_name"), key_text(spec.key).alias("key_value"), TS, "created_at")
        for spec in SOURCE_TABLES
    ])
    seq = extract_sequence(rows, ["table_name"])
    first = rows.groupBy("table_name", "key_value").agg(
        F.min_by(F.struct(F.col(TS), F.col("created_at")), F.struct(F.col(TS), F.col("created_at"))).alias("f")
    ).select("table_name", "key_value", F.col(f"f.{TS}").alias(TS), F.col("f.created_at").alias("created_at"))
    joined = first.join(seq, on=["table_name", TS], how="inner")
    late = joined.where(F.col("prev_ts").isNotNull() & (F.col("created_at") < F.col("prev_ts")))
    return late.select(
        "table_name",
        "key_value",
        F.col(TS).alias("first_extract_ts"),
        "created_at",
        (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col(TS)) / F.lit(3_600_000_000.0))
        .alias("lateness_hours"),
    )


# -- profiles ----------------------------------------------------------------------------
def _as_text(column: str, dtype) -> F.Column:
    from pyspark.sql import types as T

    c = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, extremes and longest text of every column, per extract.

    Extremes come from one wide aggregate per table in each column's own
    type, so numbers and times compare by value and text by code point.
    Distinct counts are exact: every value of every table is unpivoted to
    ``(table, extract, column, value as text)`` and all tables share one
    distinct aggregation, reduced map-side.
    """
    from pyspark.sql import types as T

    wide_parts, value_parts = [], []
    for spec in SOURCE_TABLES:
        df = read_source(spark, source_dir, spec)
        fields = df.schema.fields
        wide = df.groupBy(TS).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}") for f in fields],
            *[F.min(f.name).alias(f"lo__{f.name}") for f in fields],
            *[F.max(f.name).alias(f"hi__{f.name}") for f in fields],
            *[F.max(F.length(f.name)).alias(f"len__{f.name}") for f in fields if isinstance(f.dataType, T.StringType)],
        )
        wide_parts.append(wide.select(TS, "__rows", F.lit(spec.source_name).alias("table_name"), F.inline(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n__{f.name}").cast("bigint").alias("null_count"),
                _as_text(f"lo__{f.name}", f.dataType).alias("min_value"),
                _as_text(f"hi__{f.name}", f.dataType).alias("max_value"),
                (F.col(f"len__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("int")
                .alias("max_length"),
            )
            for f in fields
        ]))))
        value_parts.append(df.select(F.lit(spec.source_name).alias("table_name"), TS, F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"))
            for f in fields
        ]))))
    distinct = _union(value_parts).where(F.col("value").isNotNull()).groupBy("table_name", TS, "column_name").agg(
        F.count_distinct("value").alias("distinct_count")
    )
    prof = _union(wide_parts).join(distinct, on=["table_name", TS, "column_name"], how="left")
    return prof.select(
        "table_name",
        TS,
        "column_name",
        F.col("__rows").cast("bigint").alias("row_count"),
        "null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
        "max_length",
    )


def status_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order status spellings, their normalised form, and how many rows and orders use each."""
    orders = read_source(spark, source_dir, SOURCES["orders"])
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("orders")
    ).select(
        F.col("status").alias("raw_status"),
        F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("normalized_status"),
        "row_count",
        "orders",
    )


# -- flattened extracts ------------------------------------------------------------------
def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract's products with their subcategory and category names."""
    t = read_sources(spark, source_dir)
    p = t["product"].select(TS, "product_id", F.col("name").alias("product_name"), "subcategory_id")
    flat = product_hierarchy_rows(p, t["subcategory"], t["category"], by=BY)
    return flat.select(TS, "product_id", "product_name", "subcategory_id", "subcategory_name", "category_id",
                       "category_name")


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line of every extract with its order's customer, date and status."""
    lines = read_source(spark, source_dir, SOURCES["order_detail"])
    orders = read_source(spark, source_dir, SOURCES["orders"]).select(TS, "order_id", "customer_id", "order_date",
                                                                      "status")
    return lines.join(orders, on=[TS, "order_id"], how="inner").select(
        TS, "order_detail_id", "order_id", "product_id", "quantity", "price", "customer_id", "order_date", "status"
    )


def _latest_lines_and_orders(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    lines_all = read_source(spark, source_dir, SOURCES["order_detail"])
    orders_all = read_source(spark, source_dir, SOURCES["orders"])
    latest = latest_extract({"order_detail": lines_all, "orders": orders_all})
    return one_extract(lines_all, latest), one_extract(orders_all, latest)


def line_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and exact revenue per order month, from the latest extract."""
    lines, orders = _latest_lines_and_orders(spark, source_dir)
    joined = lines.select("order_id", "quantity", "price").join(
        orders.select("order_id", "order_date"), on="order_id", how="inner"
    )
    return joined.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
    )


def order_basket_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders of the latest extract have each number of lines, and their quantity."""
    lines, orders = _latest_lines_and_orders(spark, source_dir)
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    baskets = orders.select("order_id").join(per_order, on="order_id", how="left")
    return baskets.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("quantity")
    )


# -- SQL stating the same results (DuckDB, over the source tables registered as views) ---------------------
# These state independently what the audits above return; tests compare both.

CHECK_PRIMARY_KEY_SQL = """
SELECT 'src_category' AS table_name, extract_ts, CAST(category_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM src_category GROUP BY extract_ts, category_id HAVING category_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'src_subcategory', extract_ts, CAST(subcategory_id AS VARCHAR), COUNT(*)
FROM src_subcategory GROUP BY extract_ts, subcategory_id HAVING subcategory_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), COUNT(*)
FROM src_customer GROUP BY extract_ts, customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'src_orders', extract_ts, order_id, COUNT(*)
FROM src_orders GROUP BY extract_ts, order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'src_product', extract_ts, product_id, COUNT(*)
FROM src_product GROUP BY extract_ts, product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'src_order_detail', extract_ts, CAST(order_detail_id AS VARCHAR), COUNT(*)
FROM src_order_detail GROUP BY extract_ts, order_detail_id HAVING order_detail_id IS NULL OR COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT 'src_category' AS table_name, extract_ts, 'category_id' AS column_name,
         COUNT(*) FILTER (WHERE category_id IS NULL) AS null_rows FROM src_category GROUP BY extract_ts
  UNION ALL SELECT 'src_category', extract_ts, 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM src_category GROUP BY extract_ts
  UNION ALL SELECT 'src_subcategory', extract_ts, 'subcategory_id', COUNT(*) FILTER (WHERE subcategory_id IS NULL) FROM src_subcategory GROUP BY extract_ts
  UNION ALL SELECT 'src_subcategory', extract_ts, 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM src_subcategory GROUP BY extract_ts
  UNION ALL SELECT 'src_customer', extract_ts, 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM src_customer GROUP BY extract_ts
  UNION ALL SELECT 'src_customer', extract_ts, 'first_name', COUNT(*) FILTER (WHERE first_name IS NULL) FROM src_customer GROUP BY extract_ts
  UNION ALL SELECT 'src_customer', extract_ts, 'last_name', COUNT(*) FILTER (WHERE last_name IS NULL) FROM src_customer GROUP BY extract_ts
  UNION ALL SELECT 'src_customer', extract_ts, 'email', COUNT(*) FILTER (WHERE email IS NULL) FROM src_customer GROUP BY extract_ts
  UNION ALL SELECT 'src_orders', extract_ts, 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM src_orders GROUP BY extract_ts
  UNION ALL SELECT 'src_orders', extract_ts, 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM src_orders GROUP BY extract_ts
  UNION ALL SELECT 'src_orders', extract_ts, 'status', COUNT(*) FILTER (WHERE status IS NULL) FROM src_orders GROUP BY extract_ts
  UNION ALL SELECT 'src_product', extract_ts, 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM src_product GROUP BY extract_ts
  UNION ALL SELECT 'src_product', extract_ts, 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM src_product GROUP BY extract_ts
  UNION ALL SELECT 'src_product', extract_ts, 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM src_product GROUP BY extract_ts
  UNION ALL SELECT 'src_product', extract_ts, 'stock', COUNT(*) FILTER (WHERE stock IS NULL) FROM src_product GROUP BY extract_ts
  UNION ALL SELECT 'src_order_detail', extract_ts, 'order_detail_id', COUNT(*) FILTER (WHERE order_detail_id IS NULL) FROM src_order_detail GROUP BY extract_ts
  UNION ALL SELECT 'src_order_detail', extract_ts, 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM src_order_detail GROUP BY extract_ts
  UNION ALL SELECT 'src_order_detail', extract_ts, 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM src_order_detail GROUP BY extract_ts
) WHERE null_rows > 0
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'orders.customer_id' AS fk_name, c.extract_ts, c.order_id AS child_key,
       CAST(c.customer_id AS VARCHAR) AS missing_value
FROM src_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM src_customer p WHERE p.extract_ts = c.extract_ts AND p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_detail.order_id', c.extract_ts, CAST(c.order_detail_id AS VARCHAR), c.order_id
FROM src_order_detail c WHERE c.order_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM src_orders p WHERE p.extract_ts = c.extract_ts AND p.order_id = c.order_id)
UNION ALL
SELECT 'order_detail.product_id', c.extract_ts, CAST(c.order_detail_id AS VARCHAR), c.product_id
FROM src_order_detail c WHERE c.product_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM src_product p WHERE p.extract_ts = c.extract_ts AND p.product_id = c.product_id)
UNION ALL
SELECT 'product.subcategory_id', c.extract_ts, c.product_id, CAST(c.subcategory_id AS VARCHAR)
FROM src_product c WHERE c.subcategory_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM src_subcategory p WHERE p.extract_ts = c.extract_ts AND p.subcategory_id = c.subcategory_id)
UNION ALL
SELECT 'subcategory.category_id', c.extract_ts, CAST(c.subcategory_id AS VARCHAR), CAST(c.category_id AS VARCHAR)
FROM src_subcategory c WHERE c.category_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM src_category p WHERE p.extract_ts = c.extract_ts AND p.category_id = c.category_id)
"""

# Length limits in characters, trailing blanks not counted: table, key, column, limit, rule.
CHECK_VALUE_BOUNDS_SQL = """
WITH checks AS (
  SELECT 'src_category' AS table_name, extract_ts, CAST(category_id AS VARCHAR) AS key_value, 'name' AS column_name, 'landing' AS rule, 255 AS max_length, name AS v FROM src_category
  UNION ALL SELECT 'src_subcategory', extract_ts, CAST(subcategory_id AS VARCHAR), 'name', 'landing', 255, name FROM src_subcategory
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'first_name', 'landing', 255, first_name FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'last_name', 'landing', 255, last_name FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'email', 'landing', 255, email FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'phone', 'landing', 100, phone FROM src_customer
  UNION ALL SELECT 'src_orders', extract_ts, order_id, 'order_id', 'landing', 50, order_id FROM src_orders
  UNION ALL SELECT 'src_orders', extract_ts, order_id, 'status', 'landing', 50, status FROM src_orders
  UNION ALL SELECT 'src_product', extract_ts, product_id, 'product_id', 'landing', 100, product_id FROM src_product
  UNION ALL SELECT 'src_order_detail', extract_ts, CAST(order_detail_id AS VARCHAR), 'order_id', 'landing', 50, order_id FROM src_order_detail
  UNION ALL SELECT 'src_order_detail', extract_ts, CAST(order_detail_id AS VARCHAR), 'product_id', 'landing', 100, product_id FROM src_order_detail
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'first_name', 'dimension', 100, first_name FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'last_name', 'dimension', 100, last_name FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'email', 'dimension', 100, email FROM src_customer
  UNION ALL SELECT 'src_customer', extract_ts, CAST(customer_id AS VARCHAR), 'address', 'dimension', 100, address FROM src_customer
)
SELECT table_name, extract_ts, key_value, column_name, rule, CAST(max_length AS INTEGER) AS max_length,
       CAST(length(rtrim(v)) AS INTEGER) AS length
FROM checks WHERE length(rtrim(v)) > max_length
"""

VIOLATION_REPORT_SQL = """
WITH
pk AS (
  SELECT extract_ts, 'category' AS t, SUM(n) AS v FROM (SELECT extract_ts, category_id AS k, COUNT(*) AS n FROM src_category GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
  UNION ALL SELECT extract_ts, 'subcategory', SUM(n) FROM (SELECT extract_ts, subcategory_id AS k, COUNT(*) AS n FROM src_subcategory GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
  UNION ALL SELECT extract_ts, 'customer', SUM(n) FROM (SELECT extract_ts, customer_id AS k, COUNT(*) AS n FROM src_customer GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
  UNION ALL SELECT extract_ts, 'orders', SUM(n) FROM (SELECT extract_ts, order_id AS k, COUNT(*) AS n FROM src_orders GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
  UNION ALL SELECT extract_ts, 'product', SUM(n) FROM (SELECT extract_ts, product_id AS k, COUNT(*) AS n FROM src_product GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
  UNION ALL SELECT extract_ts, 'order_detail', SUM(n) FROM (SELECT extract_ts, order_detail_id AS k, COUNT(*) AS n FROM src_order_detail GROUP BY ALL) WHERE k IS NULL OR n > 1 GROUP BY ALL
),
nn AS (
  SELECT extract_ts, 'category' AS t, COUNT(*) FILTER (WHERE category_id IS NULL OR name IS NULL) AS v FROM src_category GROUP BY ALL
  UNION ALL SELECT extract_ts, 'subcategory', COUNT(*) FILTER (WHERE subcategory_id IS NULL OR name IS NULL) FROM src_subcategory GROUP BY ALL
  UNION ALL SELECT extract_ts, 'customer', COUNT(*) FILTER (WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL) FROM src_customer GROUP BY ALL
  UNION ALL SELECT extract_ts, 'orders', COUNT(*) FILTER (WHERE order_id IS NULL OR order_date IS NULL OR status IS NULL) FROM src_orders GROUP BY ALL
  UNION ALL SELECT extract_ts, 'product', COUNT(*) FILTER (WHERE product_id IS NULL OR name IS NULL OR price IS NULL OR stock IS NULL) FROM src_product GROUP BY ALL
  UNION ALL SELECT extract_ts, 'order_detail', COUNT(*) FILTER (WHERE order_detail_id IS NULL OR quantity IS NULL OR price IS NULL) FROM src_order_detail GROUP BY ALL
),
vb AS (
  SELECT extract_ts, 'category' AS t, COUNT(*) FILTER (WHERE length(rtrim(name)) > 255) AS v FROM src_category GROUP BY ALL
  UNION ALL SELECT extract_ts, 'subcategory', COUNT(*) FILTER (WHERE length(rtrim(name)) > 255) FROM src_subcategory GROUP BY ALL
  UNION ALL SELECT extract_ts, 'customer', COUNT(*) FILTER (WHERE length(rtrim(first_name)) > 255 OR length(rtrim(last_name)) > 255 OR length(rtrim(email)) > 255 OR length(rtrim(phone)) > 100) FROM src_customer GROUP BY ALL
  UNION ALL SELECT extract_ts, 'orders', COUNT(*) FILTER (WHERE length(rtrim(order_id)) > 50 OR length(rtrim(status)) > 50) FROM src_orders GROUP BY ALL
  UNION ALL SELECT extract_ts, 'product', COUNT(*) FILTER (WHERE length(rtrim(product_id)) > 100) FROM src_product GROUP BY ALL
  UNION ALL SELECT extract_ts, 'order_detail', COUNT(*) FILTER (WHERE length(rtrim(order_id)) > 50 OR length(rtrim(product_id)) > 100) FROM src_order_detail GROUP BY ALL
),
fk AS (
  SELECT extract_ts, 'orders' AS t, COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM src_customer p WHERE p.extract_ts = c.extract_ts AND p.customer_id = c.customer_id)) AS v
  FROM src_orders c GROUP BY ALL
  UNION ALL SELECT extract_ts, 'order_detail', COUNT(*) FILTER (WHERE
      (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders p WHERE p.extract_ts = c.extract_ts AND p.order_id = c.order_id))
   OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_product p WHERE p.extract_ts = c.extract_ts AND p.product_id = c.product_id)))
  FROM src_order_detail c GROUP BY ALL
  UNION ALL SELECT extract_ts, 'product', COUNT(*) FILTER (WHERE subcategory_id IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM src_subcategory p WHERE p.extract_ts = c.extract_ts AND p.subcategory_id = c.subcategory_id))
  FROM src_product c GROUP BY ALL
  UNION ALL SELECT extract_ts, 'subcategory', COUNT(*) FILTER (WHERE category_id IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM src_category p WHERE p.extract_ts = c.extract_ts AND p.category_id = c.category_id))
  FROM src_subcategory c GROUP BY ALL
),
counts AS (
  SELECT extract_ts, t, 'primary_key' AS rule, v FROM pk
  UNION ALL SELECT extract_ts, t, 'not_null', v FROM nn
  UNION ALL SELECT extract_ts, t, 'value_bounds', v FROM vb
  UNION ALL SELECT extract_ts, t, 'foreign_key', v FROM fk
),
extracts AS (
  SELECT extract_ts FROM src_category UNION SELECT extract_ts FROM src_subcategory
  UNION SELECT extract_ts FROM src_customer UNION SELECT extract_ts FROM src_orders
  UNION SELECT extract_ts FROM src_product UNION SELECT extract_ts FROM src_order_detail
),
frame AS (
  SELECT e.extract_ts, t.t, r.rule FROM extracts e,
    (VALUES ('category'), ('subcategory'), ('customer'), ('orders'), ('product'), ('order_detail')) t(t),
    (VALUES ('primary_key'), ('not_null'), ('foreign_key'), ('value_bounds')) r(rule)
),
full_counts AS (
  SELECT f.extract_ts, f.t, f.rule, CAST(COALESCE(SUM(c.v), 0) AS BIGINT) AS violating_rows
  FROM frame f LEFT JOIN counts c ON c.extract_ts = f.extract_ts AND c.t = f.t AND c.rule = f.rule
  GROUP BY ALL
)
SELECT extract_ts, 'src_' || t AS table_name, rule, violating_rows,
       SUM(violating_rows) OVER (PARTITION BY extract_ts) = 0 AS loadable
FROM full_counts
"""

SURROGATE_KEY_SQL = """
SELECT entity, natural_key, CAST(CAST(md5(entity || ':' || natural_key) AS UUID) AS VARCHAR) AS surrogate FROM (
  SELECT DISTINCT 'category' AS entity, CAST(category_id AS VARCHAR) AS natural_key FROM src_category WHERE category_id IS NOT NULL
  UNION SELECT 'subcategory', CAST(subcategory_id AS VARCHAR) FROM src_subcategory WHERE subcategory_id IS NOT NULL
  UNION SELECT 'customer', CAST(customer_id AS VARCHAR) FROM src_customer WHERE customer_id IS NOT NULL
  UNION SELECT 'orders', order_id FROM src_orders WHERE order_id IS NOT NULL
  UNION SELECT 'product', product_id FROM src_product WHERE product_id IS NOT NULL
  UNION SELECT 'order_detail', CAST(order_detail_id AS VARCHAR) FROM src_order_detail WHERE order_detail_id IS NOT NULL
)
"""

# Each key of each extract paired with its version in the previous extract of the same table:
# n = rows holding the key, changed = a tracked column differs with both values present,
# differs = a tracked column differs counting NULL as a value, same_but_stamp = equal apart
# from updated_at (created_at compared too).
_PAIRS_SQL = """
WITH
seq AS (
  SELECT t, extract_ts, lag(extract_ts) OVER (PARTITION BY t ORDER BY extract_ts) AS prev_ts FROM (
    SELECT DISTINCT 'src_category' AS t, extract_ts FROM src_category
    UNION SELECT DISTINCT 'src_subcategory', extract_ts FROM src_subcategory
    UNION SELECT DISTINCT 'src_customer', extract_ts FROM src_customer
    UNION SELECT DISTINCT 'src_orders', extract_ts FROM src_orders
    UNION SELECT DISTINCT 'src_product', extract_ts FROM src_product
    UNION SELECT DISTINCT 'src_order_detail', extract_ts FROM src_order_detail)
),
v_category AS (SELECT extract_ts, category_id AS k, COUNT(*) AS n, any_value(name) AS c1, any_value(description) AS c2,
  any_value(created_at) AS ca, any_value(updated_at) AS ua FROM src_category WHERE category_id IS NOT NULL GROUP BY ALL),
v_subcategory AS (SELECT extract_ts, subcategory_id AS k, COUNT(*) AS n, any_value(name) AS c1, any_value(category_id) AS c2,
  any_value(description) AS c3, any_value(created_at) AS ca, any_value(updated_at) AS ua
  FROM src_subcategory WHERE subcategory_id IS NOT NULL GROUP BY ALL),
v_customer AS (SELECT extract_ts, customer_id AS k, COUNT(*) AS n, any_value(first_name) AS c1, any_value(last_name) AS c2,
  any_value(email) AS c3, any_value(phone) AS c4, any_value(address) AS c5, any_value(created_at) AS ca,
  any_value(updated_at) AS ua FROM src_customer WHERE customer_id IS NOT NULL GROUP BY ALL),
v_orders AS (SELECT extract_ts, order_id AS k, COUNT(*) AS n, any_value(customer_id) AS c1, any_value(order_date) AS c2,
  any_value(status) AS c3, any_value(created_at) AS ca, any_value(updated_at) AS ua
  FROM src_orders WHERE order_id IS NOT NULL GROUP BY ALL),
v_product AS (SELECT extract_ts, product_id AS k, COUNT(*) AS n, any_value(name) AS c1, any_value(subcategory_id) AS c2,
  any_value(price) AS c3, any_value(stock) AS c4, any_value(created_at) AS ca, any_value(updated_at) AS ua
  FROM src_product WHERE product_id IS NOT NULL GROUP BY ALL),
v_order_detail AS (SELECT extract_ts, order_detail_id AS k, COUNT(*) AS n, any_value(order_id) AS c1,
  any_value(product_id) AS c2, any_value(quantity) AS c3, any_value(price) AS c4, any_value(created_at) AS ca,
  any_value(updated_at) AS ua FROM src_order_detail WHERE order_detail_id IS NOT NULL GROUP BY ALL),
p_category AS (
  SELECT 'src_category' AS t, COALESCE(c.extract_ts, p.next_ts) AS extract_ts, CAST(COALESCE(c.k, p.k) AS VARCHAR) AS k,
    c.n AS cn, p.n AS pn,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2, FALSE) AS changed,
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2) AS differs,
    (c.ca IS NOT DISTINCT FROM p.ca) AS same_created, p.ua AS prev_ua, c.ua AS cur_ua
  FROM (SELECT v.* FROM v_category v JOIN seq s ON s.t = 'src_category' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_category v JOIN seq s2 ON s2.t = 'src_category' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
p_subcategory AS (
  SELECT 'src_subcategory' AS t, COALESCE(c.extract_ts, p.next_ts), CAST(COALESCE(c.k, p.k) AS VARCHAR), c.n, p.n,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2 OR c.c3 <> p.c3, FALSE),
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2 OR c.c3 IS DISTINCT FROM p.c3),
    (c.ca IS NOT DISTINCT FROM p.ca), p.ua, c.ua
  FROM (SELECT v.* FROM v_subcategory v JOIN seq s ON s.t = 'src_subcategory' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_subcategory v JOIN seq s2 ON s2.t = 'src_subcategory' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
p_customer AS (
  SELECT 'src_customer' AS t, COALESCE(c.extract_ts, p.next_ts), CAST(COALESCE(c.k, p.k) AS VARCHAR), c.n, p.n,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2 OR c.c3 <> p.c3 OR c.c4 <> p.c4 OR c.c5 <> p.c5, FALSE),
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2 OR c.c3 IS DISTINCT FROM p.c3
     OR c.c4 IS DISTINCT FROM p.c4 OR c.c5 IS DISTINCT FROM p.c5),
    (c.ca IS NOT DISTINCT FROM p.ca), p.ua, c.ua
  FROM (SELECT v.* FROM v_customer v JOIN seq s ON s.t = 'src_customer' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_customer v JOIN seq s2 ON s2.t = 'src_customer' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
p_orders AS (
  SELECT 'src_orders' AS t, COALESCE(c.extract_ts, p.next_ts), CAST(COALESCE(c.k, p.k) AS VARCHAR), c.n, p.n,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2 OR c.c3 <> p.c3, FALSE),
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2 OR c.c3 IS DISTINCT FROM p.c3),
    (c.ca IS NOT DISTINCT FROM p.ca), p.ua, c.ua
  FROM (SELECT v.* FROM v_orders v JOIN seq s ON s.t = 'src_orders' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_orders v JOIN seq s2 ON s2.t = 'src_orders' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
p_product AS (
  SELECT 'src_product' AS t, COALESCE(c.extract_ts, p.next_ts), CAST(COALESCE(c.k, p.k) AS VARCHAR), c.n, p.n,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2 OR c.c3 <> p.c3 OR c.c4 <> p.c4, FALSE),
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2 OR c.c3 IS DISTINCT FROM p.c3 OR c.c4 IS DISTINCT FROM p.c4),
    (c.ca IS NOT DISTINCT FROM p.ca), p.ua, c.ua
  FROM (SELECT v.* FROM v_product v JOIN seq s ON s.t = 'src_product' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_product v JOIN seq s2 ON s2.t = 'src_product' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
p_order_detail AS (
  SELECT 'src_order_detail' AS t, COALESCE(c.extract_ts, p.next_ts), CAST(COALESCE(c.k, p.k) AS VARCHAR), c.n, p.n,
    COALESCE(c.c1 <> p.c1 OR c.c2 <> p.c2 OR c.c3 <> p.c3 OR c.c4 <> p.c4, FALSE),
    (c.c1 IS DISTINCT FROM p.c1 OR c.c2 IS DISTINCT FROM p.c2 OR c.c3 IS DISTINCT FROM p.c3 OR c.c4 IS DISTINCT FROM p.c4),
    (c.ca IS NOT DISTINCT FROM p.ca), p.ua, c.ua
  FROM (SELECT v.* FROM v_order_detail v JOIN seq s ON s.t = 'src_order_detail' AND s.extract_ts = v.extract_ts AND s.prev_ts IS NOT NULL) c
  FULL JOIN (SELECT v.*, s2.extract_ts AS next_ts FROM v_order_detail v JOIN seq s2 ON s2.t = 'src_order_detail' AND s2.prev_ts = v.extract_ts) p
  ON c.extract_ts = p.next_ts AND c.k = p.k),
pairs AS (
  SELECT * FROM p_category UNION ALL SELECT * FROM p_subcategory UNION ALL SELECT * FROM p_customer
  UNION ALL SELECT * FROM p_orders UNION ALL SELECT * FROM p_product UNION ALL SELECT * FROM p_order_detail
),
classified AS (
  SELECT *, CASE
      WHEN COALESCE(cn, 1) > 1 OR COALESCE(pn, 1) > 1 THEN NULL
      WHEN pn IS NULL THEN 'inserted'
      WHEN cn IS NULL THEN 'deleted'
      WHEN changed THEN 'changed'
      WHEN differs THEN 'null_only'
      ELSE 'unchanged' END AS change
  FROM pairs
)
"""

CHANGED_KEYS_SQL = _PAIRS_SQL + """
SELECT t AS table_name, extract_ts, k AS key_value, change FROM classified
WHERE change IN ('inserted', 'deleted', 'changed', 'null_only')
"""

TIMESTAMP_ONLY_CHANGES_SQL = _PAIRS_SQL + """
SELECT t AS table_name, k AS key_value, extract_ts, prev_ua AS previous_updated_at, cur_ua AS updated_at
FROM classified WHERE cn = 1 AND pn = 1 AND NOT differs AND same_created AND prev_ua IS DISTINCT FROM cur_ua
"""

EXTRACT_CHANGE_COUNTS_SQL = _PAIRS_SQL + """,
sizes AS (
  SELECT 'src_category' AS t, extract_ts, COUNT(*) AS row_count, COUNT(DISTINCT category_id) AS keys FROM src_category GROUP BY ALL
  UNION ALL SELECT 'src_subcategory', extract_ts, COUNT(*), COUNT(DISTINCT subcategory_id) FROM src_subcategory GROUP BY ALL
  UNION ALL SELECT 'src_customer', extract_ts, COUNT(*), COUNT(DISTINCT customer_id) FROM src_customer GROUP BY ALL
  UNION ALL SELECT 'src_orders', extract_ts, COUNT(*), COUNT(DISTINCT order_id) FROM src_orders GROUP BY ALL
  UNION ALL SELECT 'src_product', extract_ts, COUNT(*), COUNT(DISTINCT product_id) FROM src_product GROUP BY ALL
  UNION ALL SELECT 'src_order_detail', extract_ts, COUNT(*), COUNT(DISTINCT order_detail_id) FROM src_order_detail GROUP BY ALL
),
repeats AS (
  SELECT 'src_category' AS t, extract_ts, COUNT(*) AS repeated_keys FROM (SELECT extract_ts, category_id FROM src_category WHERE category_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
  UNION ALL SELECT 'src_subcategory', extract_ts, COUNT(*) FROM (SELECT extract_ts, subcategory_id FROM src_subcategory WHERE subcategory_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
  UNION ALL SELECT 'src_customer', extract_ts, COUNT(*) FROM (SELECT extract_ts, customer_id FROM src_customer WHERE customer_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
  UNION ALL SELECT 'src_orders', extract_ts, COUNT(*) FROM (SELECT extract_ts, order_id FROM src_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
  UNION ALL SELECT 'src_product', extract_ts, COUNT(*) FROM (SELECT extract_ts, product_id FROM src_product WHERE product_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
  UNION ALL SELECT 'src_order_detail', extract_ts, COUNT(*) FROM (SELECT extract_ts, order_detail_id FROM src_order_detail WHERE order_detail_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL
),
kinds AS (
  SELECT t, extract_ts,
    COUNT(*) FILTER (WHERE change = 'inserted') AS inserted, COUNT(*) FILTER (WHERE change = 'deleted') AS deleted,
    COUNT(*) FILTER (WHERE change = 'changed') AS changed, COUNT(*) FILTER (WHERE change = 'null_only') AS null_only,
    COUNT(*) FILTER (WHERE change = 'unchanged') AS unchanged
  FROM classified GROUP BY ALL
)
SELECT z.t AS table_name, z.extract_ts, CAST(z.row_count AS BIGINT) AS row_count, CAST(z.keys AS BIGINT) AS keys,
  CAST(COALESCE(r.repeated_keys, 0) AS BIGINT) AS repeated_keys,
  CAST(CASE WHEN s.prev_ts IS NULL THEN z.keys ELSE COALESCE(k.inserted, 0) END AS BIGINT) AS inserted,
  CAST(CASE WHEN s.prev_ts IS NULL THEN 0 ELSE COALESCE(k.deleted, 0) END AS BIGINT) AS deleted,
  CAST(CASE WHEN s.prev_ts IS NULL THEN 0 ELSE COALESCE(k.changed, 0) END AS BIGINT) AS changed,
  CAST(CASE WHEN s.prev_ts IS NULL THEN 0 ELSE COALESCE(k.null_only, 0) END AS BIGINT) AS null_only,
  CAST(CASE WHEN s.prev_ts IS NULL THEN 0 ELSE COALESCE(k.unchanged, 0) END AS BIGINT) AS unchanged
FROM sizes z JOIN seq s ON s.t = z.t AND s.extract_ts = z.extract_ts
LEFT JOIN repeats r ON r.t = z.t AND r.extract_ts = z.extract_ts
LEFT JOIN kinds k ON k.t = z.t AND k.extract_ts = z.extract_ts
"""

LATE_ARRIVALS_SQL = """
WITH rows AS (
  SELECT 'src_category' AS t, CAST(category_id AS VARCHAR) AS k, extract_ts, created_at FROM src_category WHERE category_id IS NOT NULL
  UNION ALL SELECT 'src_subcategory', CAST(subcategory_id AS VARCHAR), extract_ts, created_at FROM src_subcategory WHERE subcategory_id IS NOT NULL
  UNION ALL SELECT 'src_customer', CAST(customer_id AS VARCHAR), extract_ts, created_at FROM src_customer WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'src_orders', order_id, extract_ts, created_at FROM src_orders WHERE order_id IS NOT NULL
  UNION ALL SELECT 'src_product', product_id, extract_ts, created_at FROM src_product WHERE product_id IS NOT NULL
  UNION ALL SELECT 'src_order_detail', CAST(order_detail_id AS VARCHAR), extract_ts, created_at FROM src_order_detail WHERE order_detail_id IS NOT NULL
),
seq AS (SELECT t, extract_ts, lag(extract_ts) OVER (PARTITION BY t ORDER BY extract_ts) AS prev_ts
        FROM (SELECT DISTINCT t, extract_ts FROM rows)),
firsts AS (SELECT t, k, MIN(extract_ts) AS first_ts FROM rows GROUP BY ALL),
created AS (SELECT f.t, f.k, f.first_ts, MIN(r.created_at) AS created_at FROM firsts f
            JOIN rows r ON r.t = f.t AND r.k = f.k AND r.extract_ts = f.first_ts GROUP BY ALL)
SELECT c.t AS table_name, c.k AS key_value, c.first_ts AS first_extract_ts, c.created_at,
       (epoch_us(c.first_ts) - epoch_us(c.created_at)) / 3600000000.0 AS lateness_hours
FROM created c JOIN seq s ON s.t = c.t AND s.extract_ts = c.first_ts
WHERE s.prev_ts IS NOT NULL AND c.created_at < s.prev_ts
"""

STATUS_VARIANTS_SQL = """
SELECT status AS raw_status, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS normalized_status,
       COUNT(*) AS row_count, COUNT(DISTINCT order_id) AS orders
FROM src_orders GROUP BY status
"""

PRODUCT_HIERARCHY_SQL = """
SELECT p.extract_ts, p.product_id, p.name AS product_name, p.subcategory_id, s.name AS subcategory_name,
       c.category_id, c.name AS category_name
FROM src_product p
JOIN src_subcategory s ON s.extract_ts = p.extract_ts AND s.subcategory_id = p.subcategory_id
JOIN src_category c ON c.extract_ts = s.extract_ts AND c.category_id = s.category_id
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT l.extract_ts, l.order_detail_id, l.order_id, l.product_id, l.quantity, l.price, o.customer_id, o.order_date, o.status
FROM src_order_detail l JOIN src_orders o ON o.extract_ts = l.extract_ts AND o.order_id = l.order_id
"""

LINE_REVENUE_BY_MONTH_SQL = """
WITH latest AS (SELECT MAX(extract_ts) AS ts FROM (SELECT extract_ts FROM src_order_detail UNION ALL SELECT extract_ts FROM src_orders))
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       COUNT(DISTINCT l.order_id) AS orders, COUNT(*) AS lines,
       CAST(SUM(CAST(l.quantity AS DECIMAL(20, 0)) * l.price) AS DECIMAL(38, 2)) AS revenue
FROM src_order_detail l JOIN src_orders o ON o.order_id = l.order_id AND o.extract_ts = l.extract_ts
WHERE l.extract_ts = (SELECT ts FROM latest)
GROUP BY ALL
"""

ORDER_BASKET_SIZES_SQL = """
WITH latest AS (SELECT MAX(extract_ts) AS ts FROM (SELECT extract_ts FROM src_order_detail UNION ALL SELECT extract_ts FROM src_orders)),
per_order AS (
  SELECT o.order_id, COUNT(l.order_id) AS n, COALESCE(SUM(l.quantity), 0) AS q
  FROM (SELECT order_id FROM src_orders WHERE extract_ts = (SELECT ts FROM latest)) o
  LEFT JOIN (SELECT order_id, quantity FROM src_order_detail WHERE extract_ts = (SELECT ts FROM latest)) l
  ON l.order_id = o.order_id
  GROUP BY o.order_id
)
SELECT CAST(n AS BIGINT) AS lines_per_order, COUNT(*) AS orders, CAST(SUM(q) AS BIGINT) AS quantity FROM per_order GROUP BY n
"""
