"""Reports over the star schema after the refresh.

Facts are joined to the calendar (broadcast, fixed size) and added up by their
own keys.  Only these sums meet the product and customer dimensions, so a
product or customer on a large part of all lines costs one row a day at most.
Windows see one row per group of the result.

Every report takes the folder of the extracts and refreshes their warehouse
first; with ``wh``, it reads that warehouse as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import packed_key
from starloom.operators.topk import top_k_per_group
from starloom.plans.warehouse import Warehouse
from starloom.plans.warehouse_jobs import current_star, refreshed


def dated_lines(wh: Warehouse) -> DataFrame:
    """Fact rows with the calendar columns that reports group by."""
    days = wh.dim_date().select(
        "date_id", "date_actual", F.col("year_actual").alias("year"), F.col("month_actual").alias("month"),
        F.col("quarter_actual").alias("quarter"), "week_of_year_iso", "first_day_of_week", "weekend_indr",
    )
    return current_star(wh)["fct_order"].join(F.broadcast(days), on="date_id", how="inner")


def line_sums(lines: DataFrame, *by: str) -> DataFrame:
    """Number of lines and their quantity per group."""
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))


def with_products(wh: Warehouse, sums: DataFrame) -> DataFrame:
    """Sums per ``product_id`` with the product's own columns.

    Every row joins: the fact only holds keys the dimension had when it was
    built, and dimension rows are never removed.
    """
    products = current_star(wh)["dim_product"]
    return sums.join(products.select("product_id", "product_nk", F.col("name").alias("product_name"), "category_name"), "product_id")


def added(column: str) -> Column:
    return F.sum(column).cast("bigint").alias(column)


def quantity_by_month_category(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Lines and quantity per calendar month and product category."""
    wh = wh or refreshed(spark, source_dir)
    sums = with_products(wh, line_sums(dated_lines(wh), "year", "month", "product_id"))
    return sums.groupBy("year", "month", "category_name").agg(added("lines"), added("quantity"))


def daily_sales_calendar(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Every day of the calendar with all its columns and the lines and quantity sold, 0 on days without sales."""
    wh = wh or refreshed(spark, source_dir)
    sold = line_sums(current_star(wh)["fct_order"], "date_id")
    return wh.dim_date().join(sold, "date_id", "left").fillna(0, ["lines", "quantity"])


def weekend_weekday_quantity(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Weekend against weekday lines and quantity per category, with each part's share."""
    wh = wh or refreshed(spark, source_dir)
    sums = with_products(wh, line_sums(dated_lines(wh), "weekend_indr", "product_id"))
    parts = sums.groupBy("category_name", "weekend_indr").agg(added("lines"), added("quantity"))
    total = F.sum("quantity").over(Window.partitionBy("category_name"))
    return parts.withColumn("share", F.col("quantity").cast("double") / total)


def top_products_by_category(spark: SparkSession, source_dir: str, k: int = 10, wh: Warehouse | None = None) -> DataFrame:
    """The ``k`` products with the largest quantity in each category; ties by product key."""
    wh = wh or refreshed(spark, source_dir)
    per_product = with_products(wh, line_sums(dated_lines(wh), "product_id"))
    ranked = top_k_per_group(
        per_product.select("category_name", "product_nk", "product_name", "quantity"),
        ["category_name"], [F.col("quantity").desc(), F.col("product_nk").asc()], k, "product_nk",
    )
    return ranked.select("category_name", "rank", "product_nk", "product_name", "quantity")


def customer_activity(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Lines, quantity, first and last order date and active days per customer."""
    wh = wh or refreshed(spark, source_dir)
    per_customer = line_sums(dated_lines(wh), "customer_id", "date_actual").groupBy("customer_id").agg(
        added("lines"),
        added("quantity"),
        F.min("date_actual").alias("first_date"),
        F.max("date_actual").alias("last_date"),
        F.count("date_actual").alias("active_days"),
    )
    customers = current_star(wh)["dim_customer"].select("customer_id", "customer_nk")
    return per_customer.join(customers, "customer_id").select("customer_nk", *per_customer.columns[1:])


def status_mix_by_month(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Lines and quantity per month and status as stored in the fact."""
    return line_sums(dated_lines(wh or refreshed(spark, source_dir)), "year", "month", "status")


def iso_week_quantity(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Lines and quantity per ISO week label, with the week's Monday."""
    return line_sums(dated_lines(wh or refreshed(spark, source_dir)), "week_of_year_iso", "first_day_of_week")


def quarterly_category_growth(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Quantity per category and quarter against the immediately preceding quarter."""
    wh = wh or refreshed(spark, source_dir)
    sums = with_products(wh, line_sums(dated_lines(wh), "year", "quarter", "product_id"))
    per_q = sums.groupBy("category_name", "year", "quarter").agg(added("quantity"))
    idx = F.col("year") * 4 + F.col("quarter") - 1
    cur = per_q.withColumn("__q", idx)
    prev = per_q.select("category_name", (idx + 1).alias("__q"), F.col("quantity").alias("previous_quantity"))
    joined = cur.join(prev, on=["category_name", "__q"], how="left").withColumn(
        "previous_quantity", F.coalesce(F.col("previous_quantity"), F.lit(0)).cast("bigint")
    )
    growth = F.when(
        F.col("previous_quantity") != 0,
        (F.col("quantity") - F.col("previous_quantity")).cast("double") / F.col("previous_quantity"),
    )
    return joined.select("category_name", "year", "quarter", "quantity", "previous_quantity",
                         growth.alias("growth"))


def first_order_cohorts(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Customers active in each month after their first fact month, per cohort month."""
    lines = dated_lines(wh or refreshed(spark, source_dir)).select(
        packed_key("customer_id").alias("customer"), F.trunc("date_actual", "month").alias("month")
    )
    active = lines.groupBy("customer").agg(F.collect_set("month").alias("months"))  # at most the calendar's 960 months
    months = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    return months.groupBy(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def approx_distinct_customers_by_month(
    spark: SparkSession, source_dir: str, rsd: float = 0.01, wh: Warehouse | None = None
) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++, relative error ``rsd``)."""
    return dated_lines(wh or refreshed(spark, source_dir)).groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("double").alias("approx_customers")
    )


def approx_quantity_quantiles(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Median and 90th percentile of line quantity per category.

    Lines are counted per product and quantity first, so the ranks are found
    among distinct quantities, of which there are few.
    """
    wh = wh or refreshed(spark, source_dir)
    counts = current_star(wh)["fct_order"].groupBy("product_id", "quantity").agg(F.count("quantity").alias("lines"))
    counts = with_products(wh, counts).groupBy("category_name", "quantity").agg(added("lines"))
    category = Window.partitionBy("category_name")
    ranks = counts.select(
        "category_name", "quantity", F.sum("lines").over(category).alias("all"),
        F.sum("lines").over(category.orderBy("quantity")).alias("up_to"),
    )
    at = {"p50": 0.5, "p90": 0.9}
    return ranks.groupBy("category_name").agg(
        *(F.min(F.when(F.col("up_to") >= share * F.col("all"), F.col("quantity"))).cast("double").alias(name)
          for name, share in at.items())
    )


# -- SQL stating the same results (DuckDB, over the star tables fct_order, dim_date, dim_product and
# dim_customer registered as views) --------------------------------------------------------

_STAR_LINES = """
WITH lines AS (
  SELECT f.*, d.date_actual, d.year_actual, d.month_actual, d.quarter_actual, d.week_of_year_iso,
         d.first_day_of_week, d.weekend_indr, p.product_nk, p.name AS product_name, p.category_name
  FROM fct_order f JOIN dim_date d ON d.date_id = f.date_id JOIN dim_product p ON p.product_id = f.product_id
)
"""

QUANTITY_BY_MONTH_CATEGORY_SQL = _STAR_LINES + """
SELECT year_actual AS year, month_actual AS month, category_name, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS quantity
FROM lines GROUP BY ALL
"""

WEEKEND_WEEKDAY_QUANTITY_SQL = _STAR_LINES + """
SELECT *, quantity / SUM(quantity) OVER (PARTITION BY category_name) AS share FROM (
  SELECT category_name, weekend_indr, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity
  FROM lines GROUP BY category_name, weekend_indr)
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = _STAR_LINES + """
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_nk, product_name, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY quantity DESC, product_nk) AS rank
  FROM (SELECT category_name, product_nk, product_name, CAST(SUM(quantity) AS BIGINT) AS quantity
        FROM lines GROUP BY category_name, product_nk, product_name)
) WHERE rank <= 10
"""

CUSTOMER_ACTIVITY_SQL = _STAR_LINES + """
SELECT c.customer_nk, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity, MIN(date_actual) AS first_date,
       MAX(date_actual) AS last_date, COUNT(DISTINCT date_actual) AS active_days
FROM lines l JOIN dim_customer c ON c.customer_id = l.customer_id GROUP BY c.customer_nk
"""

STATUS_MIX_BY_MONTH_SQL = _STAR_LINES + """
SELECT year_actual AS year, month_actual AS month, status, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM lines GROUP BY ALL
"""

ISO_WEEK_QUANTITY_SQL = _STAR_LINES + """
SELECT week_of_year_iso, first_day_of_week, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM lines GROUP BY ALL
"""

QUARTERLY_CATEGORY_GROWTH_SQL = _STAR_LINES + """,
q AS (SELECT category_name, year_actual AS year, quarter_actual AS quarter, CAST(SUM(quantity) AS BIGINT) AS quantity
      FROM lines GROUP BY ALL)
SELECT a.category_name, a.year, a.quarter, a.quantity, CAST(COALESCE(b.quantity, 0) AS BIGINT) AS previous_quantity,
       CASE WHEN COALESCE(b.quantity, 0) = 0 THEN NULL
            ELSE (a.quantity - b.quantity) / CAST(b.quantity AS DOUBLE) END AS growth
FROM q a LEFT JOIN q b ON b.category_name = a.category_name AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
"""

FIRST_ORDER_COHORTS_SQL = _STAR_LINES + """,
m AS (SELECT DISTINCT customer_id, date_trunc('month', date_actual) AS month FROM lines),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, COUNT(*) AS customers
FROM m JOIN c USING (customer_id) GROUP BY ALL
"""
