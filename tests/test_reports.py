"""Star reports against SQL over the same star tables, and the approximate
reports against their exact counterparts within the stated error."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from compare import normalized
from conftest import data_dir
from starloom.plans import reports
from starloom.plans import warehouse_jobs as wj
from starloom.plans.refresh import refresh_sources
from starloom.sources.extracts import extract_times, read_sources

SQL = {
    "quantity_by_month_category": reports.QUANTITY_BY_MONTH_CATEGORY_SQL,
    "weekend_weekday_quantity": reports.WEEKEND_WEEKDAY_QUANTITY_SQL,
    "top_products_by_category": reports.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "customer_activity": reports.CUSTOMER_ACTIVITY_SQL,
    "status_mix_by_month": reports.STATUS_MIX_BY_MONTH_SQL,
    "iso_week_quantity": reports.ISO_WEEK_QUANTITY_SQL,
    "quarterly_category_growth": reports.QUARTERLY_CATEGORY_GROWTH_SQL,
    "first_order_cohorts": reports.FIRST_ORDER_COHORTS_SQL,
}


@pytest.fixture(scope="module")
def star_db(spark):
    folder = data_dir("sf0.01")
    wh = wj.refreshed(spark, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tables = {**wj.current_star(wh), "dim_date": wh.dim_date()}
    for name, df in tables.items():
        pdf = df.toPandas()
        con.register(f"{name}_df", pdf)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_df")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_over_the_star(spark, star_db, name):
    folder, con = star_db
    df = getattr(reports, name)(spark, folder)
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert sorted(df.columns) == sorted(cols)
    got = normalized(df.columns, [tuple(r) for r in df.collect()])
    assert got == normalized(cols, rows)
    assert sum(got.values()) > 0


def test_approximate_distinct_customers_within_five_percent(spark, star_db):
    folder, con = star_db
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT d.year_actual, d.month_actual, COUNT(DISTINCT f.customer_id) FROM fct_order f "
        "JOIN dim_date d USING (date_id) GROUP BY ALL").fetchall())
    got = {(r["year"], r["month"]): r["approx_customers"]
           for r in reports.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_approximate_quantiles_within_rank_error(spark, star_db):
    folder, con = star_db
    qty = {}
    for cat, q in con.execute("SELECT p.category_name, f.quantity FROM fct_order f "
                              "JOIN dim_product p USING (product_id)").fetchall():
        qty.setdefault(cat, []).append(q)
    got = {r["category_name"]: r for r in reports.approx_quantity_quantiles(spark, folder).collect()}
    assert set(got) == set(qty)
    for cat, values in qty.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


@pytest.mark.parametrize("name", ["quantity_by_month_category", "top_products_by_category", "customer_activity"])
def test_lines_are_added_up_before_they_join_a_dimension(spark, star_db, name):
    folder, _ = star_db
    plan = getattr(reports, name)(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Join Inner"):]


def test_a_report_reads_the_warehouse_it_is_given(spark, scratch_dir):
    sources = read_sources(spark, data_dir("sf0.001"))
    wh = refresh_sources(spark, sources, scratch_dir, extract_times(sources)[:1])
    lines = reports.status_mix_by_month(spark, "unused", wh=wh).agg({"lines": "sum"}).first()[0]
    assert lines == wj.current_star(wh)["fct_order"].count() > 0


def test_daily_sales_calendar_has_every_day(spark, star_db):
    folder, con = star_db
    df = reports.daily_sales_calendar(spark, folder)
    assert df.columns == [*wj.refreshed(spark, folder).dim_date().columns, "lines", "quantity"]
    rows = {r.date_id: r for r in df.collect()}
    sold = {d: (n, q) for d, n, q in con.execute("SELECT date_id, COUNT(*), SUM(quantity) FROM fct_order GROUP BY 1").fetchall()}
    assert len(rows) == df.count() == 29_220
    assert sold and {d: (r.lines, r.quantity) for d, r in rows.items() if r.lines} == sold
    assert rows[20240330].asDict() | {"lines": 0, "quantity": 0} == {
        "date_id": 20240330, "date_actual": dt.date(2024, 3, 30), "day_suffix": "30th", "day_name": "Saturday", "day_of_year": 90,
        "week_of_month": 5, "week_of_year": 13, "week_of_year_iso": "2024-W13", "month_actual": 3, "month_name": "March",
        "month_name_abbreviated": "Mar", "quarter_actual": 1, "quarter_name": "First", "year_actual": 2024,
        "first_day_of_week": dt.date(2024, 3, 25), "last_day_of_week": dt.date(2024, 3, 31),
        "first_day_of_month": dt.date(2024, 3, 1), "last_day_of_month": dt.date(2024, 3, 31),
        "first_day_of_quarter": dt.date(2024, 1, 1), "last_day_of_quarter": dt.date(2024, 3, 31),
        "first_day_of_year": dt.date(2024, 1, 1), "last_day_of_year": dt.date(2024, 12, 31),
        "mmyyyy": "032024", "mmddyyyy": "03302024", "weekend_indr": "weekend", "lines": 0, "quantity": 0,
    }


def test_cohorts_join_lines_with_the_calendar_only(spark):
    plan = reports.first_order_cohorts(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Join " in line]) == 1
