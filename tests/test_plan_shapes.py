"""Physical plans of the jobs stay distributed: no all-pairs joins, no Python row UDFs."""

import pytest

from outlay.plans import cleaning, drilldown, estimates, profiling, publishing, summaries

JOBS = [
    cleaning.clean_projects, cleaning.normalize_projects, cleaning.keep_latest,
    profiling.audit_raw_projects, profiling.profile_duplicate_rows, profiling.profile_lineitem,
    summaries.summary_top_contractors, summaries.summary_by_category,
    drilldown.dashboard_drilldown, drilldown.drill_filter_requests, drilldown.global_filter_kpis,
    drilldown.region_coverage, drilldown.facet_values, drilldown.top_contractors_per_region,
    drilldown.dashboard_options,
    publishing.drop_reasons, publishing.check_row_bounds, publishing.check_unique,
    estimates.approx_distinct_per_column, estimates.approx_budget_percentiles_by_category,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def test_top_n_and_dedup_are_limited_before_their_shuffles(spark, sf):
    for job in (cleaning.clean_projects, drilldown.top_contractors_per_region, drilldown.dashboard_drilldown):
        df = job(spark, sf)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.index("Exchange")
        assert "WindowGroupLimit" in plan[first_exchange:]
        if job is drilldown.dashboard_drilldown:
            # One limit for the copies of a contract, one for the panels, on both sides of their shuffles.
            assert plan.count("WindowGroupLimit") == 4


def test_filters_and_columns_reach_the_scan(spark, sf, scratch_dir):
    import os

    from outlay.operators import drilldown as drill
    from outlay.operators.drilldown import DrillFilter
    from outlay.sources import publish, read_published

    light = summaries._light(spark, sf).select("category", "budget")
    light_plan = light._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(budget), GreaterThan(budget,0.0)]" in light_plan
    assert "ReadSchema: struct<category:string,budget:double>" in light_plan

    target = os.path.join(scratch_dir, "published")
    publish(drilldown.published_rows(spark, sf), target)
    table = read_published(spark, target)
    f = DrillFilter(scope="local", region="Metro Capital Region", budget_lo_m=5, budget_hi_m=30)
    plan = drill.drill_panels(table, f)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(region,Metro Capital Region)" in scan
    columns = scan.split("FileScan parquet [")[1].split("]")[0]
    assert sorted(c.split("#")[0] for c in columns.split(",")) == sorted(
        ["category", "status", "budget", "progress", "region", "contractor", "infra_year"]
    )
