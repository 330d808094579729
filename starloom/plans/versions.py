"""What each build changed: the change feed of the fact, and histories of order status and products.

Every build stores the product and fact rows that it inserted or altered
(:func:`starloom.plans.star.changed_rows`), together with its tables or not at
all.  The stored rows of all builds are the history; these jobs read it and
never compare whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.star import changed_rows
from starloom.plans.warehouse import CHANGED_AT, Warehouse
from starloom.plans.warehouse_jobs import FACT_OUTPUT, current_staging, refreshed
from starloom.spec import DIM_PRODUCT, FCT_ORDER


def periods(rows: DataFrame, key: str, values: list[str], start: str, end: str) -> DataFrame:
    """Unbroken stretches of equal ``values`` (NULL equal to NULL) of each ``key``.

    ``rows`` holds versions with the run that brought them in ``CHANGED_AT``.
    ``end`` is the start of the key's next stretch, NULL for the current one.
    """
    runs = Window.partitionBy(key).orderBy(CHANGED_AT)
    own = F.struct(*values)
    starts = rows.withColumn("before", F.lag(own).over(runs)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(own))
    return starts.select("*", F.col(CHANGED_AT).alias(start), F.lead(CHANGED_AT).over(runs).alias(end)).drop("before", CHANGED_AT)


def with_line_keys(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Fact rows with the natural key of their order line."""
    return rows.join(current_staging(wh)["order_detail"].select(F.col("id").alias("order_id"), "order_detail_id"), "order_id")


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row that a build inserted or changed, as that build left it."""
    wh = refreshed(spark, source_dir)
    change = F.when(F.col("created_at") == F.col(CHANGED_AT), "inserted").otherwise("changed")
    rows = with_line_keys(wh, changed_rows(wh, FCT_ORDER))
    return rows.select(F.col(CHANGED_AT).alias("run_ts"), change.alias("change"), *FACT_OUTPUT)


def fact_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which status the fact held for each order line, and from which build until which."""
    wh = refreshed(spark, source_dir)
    rows = changed_rows(wh, FCT_ORDER).select("order_id", "status", CHANGED_AT)
    held = periods(rows, "order_id", ["status"], "held_from", "held_until")
    return with_line_keys(wh, held).select("order_detail_id", "status", "held_from", "held_until")


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each dimension product, with the builds that brought and replaced it."""
    wh = refreshed(spark, source_dir)
    values = [name for name in DIM_PRODUCT.column_names if name not in {"product_id", "product_nk"}]
    rows = changed_rows(wh, DIM_PRODUCT).select("product_id", "product_nk", *values, CHANGED_AT)
    return periods(rows, "product_id", values, "valid_from", "valid_to")
