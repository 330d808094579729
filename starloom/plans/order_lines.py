"""Analyses of order lines straight from the extracts: products bought together, and price corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.extracts import latest_extract, one_extract, read_source
from starloom.spec import EXTRACT_TS, SOURCES


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their number of orders and lift.

    ``lines`` has ``order_id`` and ``product_id``; rows without either are
    ignored.  The pairs of an order are made from its own list of products, so
    lines never join lines: a product on a tenth of all lines adds one pair for
    each other product of its orders and is added up before any shuffle.
    ``lift`` compares the shared orders with those expected by chance.
    """
    bought = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = bought.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    first = orders.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.expr("slice(products, place + 2, size(products))")
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    totals = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        own = totals.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    count = orders.agg(F.count("*")).scalar().cast("double")
    lift = F.col("orders") * count / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought in the same order, from the latest order lines."""
    lines = read_source(spark, source_dir, SOURCES["order_detail"])
    return bought_together(one_extract(lines, latest_extract({"order_detail": lines})))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT order_id, product_id FROM src_order_detail
  WHERE extract_ts = (SELECT MAX(extract_ts) FROM src_order_detail) AND order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders, ANY_VALUE(ta.n) AS orders_a,
       ANY_VALUE(tb.n) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM bought)::DOUBLE / (ANY_VALUE(ta.n) * ANY_VALUE(tb.n)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN total ta ON ta.product_id = a.product_id JOIN total tb ON tb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def price_changes(lines: DataFrame) -> DataFrame:
    """Each line of an extract whose unit price differs from the nearest earlier extract that holds it.

    Repeated rows of a line within an extract count as one when they agree in
    order, product, quantity and price; otherwise that extract is skipped for
    the line.  One shuffle by line serves both steps.
    """
    values = F.struct("order_id", "product_id", "quantity", "price")
    own = lines.where("order_detail_id is not null").repartition("order_detail_id")
    own = own.groupBy("order_detail_id", EXTRACT_TS).agg(F.min(values).alias("v"), F.max(values).alias("w")).where("v <=> w")
    before = F.lag(F.struct(EXTRACT_TS, "v.quantity", "v.price")).over(Window.partitionBy("order_detail_id").orderBy(EXTRACT_TS))
    changed = own.withColumn("before", before).where(F.col("before.price") != F.col("v.price"))
    return changed.select(
        "order_detail_id",
        "v.order_id",
        "v.product_id",
        EXTRACT_TS,
        F.col(f"before.{EXTRACT_TS}").alias("previous_extract_ts"),
        F.col("before.price").alias("old_price"),
        F.col("v.price").alias("new_price"),
        (F.col("before.quantity") * F.col("before.price")).cast("decimal(21,2)").alias("old_amount"),
        (F.col("v.quantity") * F.col("v.price")).cast("decimal(21,2)").alias("new_amount"),
    )


def order_line_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price corrections over all extracts of the order lines, the later ones stored on their own included."""
    spec = SOURCES["order_detail"]
    later = spark.read.schema(spec.source_schema()).parquet(f"{source_dir}/later_order_detail.parquet")
    return price_changes(read_source(spark, source_dir, spec).unionByName(later))


ORDER_LINE_PRICE_CHANGES_SQL = """
WITH line AS (
  SELECT * FROM src_order_detail UNION ALL SELECT * FROM later_order_detail
),
one AS (
  SELECT order_detail_id, extract_ts, ANY_VALUE({'o': order_id, 'p': product_id, 'q': quantity, 'c': price}) AS v
  FROM line WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id, extract_ts
  HAVING COUNT(DISTINCT {'o': order_id, 'p': product_id, 'q': quantity, 'c': price}) = 1
),
pair AS (
  SELECT l.*, e.extract_ts AS previous_extract_ts, e.v AS w
  FROM one l ASOF JOIN one e ON e.order_detail_id = l.order_detail_id AND l.extract_ts > e.extract_ts
)
SELECT order_detail_id, v.o AS order_id, v.p AS product_id, extract_ts, previous_extract_ts, w.c AS old_price,
       v.c AS new_price, w.q * w.c AS old_amount, v.q * v.c AS new_amount
FROM pair WHERE w.c <> v.c
"""
