"""Physical plans stay on the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from conftest import data_dir
from starloom.plans import audits, diagnostics, history, reports
from starloom.plans import warehouse_jobs as wj

JOBS = [
    wj.first_fact_load, wj.fct_order, wj.dim_product, wj.stg_order_detail, wj.staging_backfill,
    audits.violation_report, audits.check_foreign_key, audits.changed_keys, audits.extract_change_counts,
    audits.column_profile, audits.late_arrivals, audits.line_revenue_by_month, audits.order_basket_sizes,
    reports.top_products_by_category, reports.customer_activity, reports.quarterly_category_growth,
    reports.first_order_cohorts, reports.approx_quantity_quantiles,
    diagnostics.fact_coverage_gaps, diagnostics.null_transitions, diagnostics.layer_reconciliation,
    history.failed_runs, history.missed_runs,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_or_cartesian_product(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op


def test_extract_filter_and_columns_reach_the_scan(spark):
    df = audits.line_revenue_by_month(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extract_ts), EqualTo(extract_ts" in plan
    assert "ReadSchema: struct<order_id:string,quantity:int,price:decimal(10,2),extract_ts:timestamp_ntz>" in plan


def test_upsert_reads_the_stored_side_bucketed(spark):
    import datetime as dt

    from starloom.plans.star import fact_rows, upsert_star
    from starloom.spec import FCT_ORDER

    wh = wj.refreshed(spark, data_dir("sf0.001"))
    stg, star = wj.current_staging(wh), wj.current_star(wh)
    rows = fact_rows(stg["order_detail"], stg["orders"], star["dim_customer"], star["dim_product"], wh.dim_date())
    plan = upsert_star(star["fct_order"], rows, FCT_ORDER, dt.datetime(2100, 1, 1))._jdf.queryExecution()
    text = plan.sparkPlan().toString()
    # the stored fact is the only scan reading date_id together with the audit stamps
    stored = [line for line in text.splitlines()
              if "FileScan" in line and "date_id:int" in line and "updated_at" in line]
    assert len(stored) == 1 and "Bucketed: true" in stored[0]
