"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from compare import assert_same_rows
from outlay.plans import cleaning, drilldown, estimates, profiling, publishing, spending, summaries

CASES = [
    (cleaning, "flatten_columns"),
    (cleaning, "blanks_to_null"),
    (cleaning, "impute_labels"),
    (cleaning, "canonicalize_labels"),
    (cleaning, "strip_label_suffix"),
    (cleaning, "coerce_measures"),
    (cleaning, "derive_year"),
    (cleaning, "drop_unusable"),
    (cleaning, "clean_projects"),
    (cleaning, "normalize_projects"),
    (cleaning, "scan_raw_parquet", "SCAN_PARQUET_SQL"),
    (cleaning, "scan_raw_source", "SCAN_SOURCE_SQL"),
    (drilldown, "facet_values"),
    (drilldown, "budget_ceiling"),
    (drilldown, "filter_global"),
    (drilldown, "filter_local"),
    (drilldown, "drill_kpis"),
    (drilldown, "drill_top_categories"),
    (drilldown, "drill_by_year"),
    (drilldown, "drill_by_status"),
    (drilldown, "drill_top_contractors"),
    (drilldown, "region_coverage"),
    (drilldown, "dashboard_drilldown"),
    (drilldown, "dashboard_options"),
    (drilldown, "global_filter_kpis"),
    (drilldown, "spend_by_region_year"),
    (drilldown, "top_categories_per_region"),
    (drilldown, "top_contractors_per_region"),
    (drilldown, "drill_filter_requests"),
    (drilldown, "drill_local_requests"),
    (profiling, "audit_raw_projects"),
    (profiling, "profile_schema"),
    (profiling, "profile_row_count"),
    (profiling, "profile_missingness"),
    (profiling, "profile_duplicate_rows"),
    (profiling, "profile_duplicate_keys"),
    (profiling, "profile_published_table"),
    (profiling, "profile_lineitem"),
    (summaries, "summary_totals"),
    (summaries, "summary_by_category"),
    (summaries, "summary_by_region"),
    (summaries, "summary_by_year"),
    (summaries, "summary_by_status"),
    (summaries, "summary_top_contractors"),
    (summaries, "build_spending_summaries"),
    (summaries, "write_summary_job", "WRITE_SUMMARY_SQL"),
    (publishing, "check_not_null"),
    (publishing, "check_positive"),
    (publishing, "check_unique"),
    (publishing, "check_row_bounds"),
    (publishing, "check_export"),
    (publishing, "clean_validate_publish"),
    (publishing, "write_rows_job", "WRITE_ROWS_SQL"),
    (publishing, "refresh_all"),
    (publishing, "drop_reasons"),
    (estimates, "contractor_jv_groups"),
    (spending, "merge_label_variants"),
    (spending, "clustered_publish"),
    (spending, "works_group_spending"),
    (spending, "category_trend"),
    (spending, "market_concentration"),
    (spending, "completion_times"),
    (spending, "map_tiles"),
    (spending, "shared_contractors"),
]

ORDERED = {"summary_by_category", "summary_by_region", "summary_by_year", "summary_by_status",
           "summary_top_contractors", "drill_top_categories", "drill_by_year", "drill_by_status",
           "drill_top_contractors", "check_not_null"}


@pytest.mark.parametrize("case", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, sf, duck, case):
    module, name = case[0], case[1]
    sql = getattr(module, case[2] if len(case) > 2 else name.upper() + "_SQL")
    result = getattr(module, name)(spark, sf)
    assert_same_rows(result, duck, sql, ordered=name in ORDERED)


def test_estimates_within_documented_error(spark, sf, duck):
    for name, sql, cols in [
        ("approx_distinct_contractors_by_region", estimates.EXACT_DISTINCT_CONTRACTORS_BY_REGION_SQL,
         ["contractors_approx"]),
        ("approx_distinct_per_column", estimates.EXACT_DISTINCT_PER_COLUMN_SQL, ["distinct_approx"]),
    ]:
        got = getattr(estimates, name)(spark, sf).toPandas()
        want = duck.execute(sql).df()
        key = got.columns[0]
        both = got.merge(want, on=key, suffixes=("", "_exact"))
        assert len(both) == len(want) == len(got)
        for c in cols:
            err = (both[c] - both[c + "_exact"]).abs() / both[c + "_exact"].clip(lower=1)
            assert err.max() <= 0.05, name


def test_percentiles_within_rank_error(spark, sf, duck):
    got = estimates.approx_budget_percentiles_by_category(spark, sf).toPandas()
    budgets = duck.execute(f"SELECT category, CAST(budget AS DOUBLE) AS b FROM ({drilldown._CLEAN})").df()
    for row in got.itertuples():
        values = sorted(budgets[budgets.category == row.category].b)
        n = len(values)
        assert n == row.n
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            import math

            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "value must come from the group"
            tolerance = max(1, 0.01 * n)
            assert min(abs(r - exact_rank) for r in ranks) <= tolerance
