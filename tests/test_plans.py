"""Physical plans: no cross products or nested-loop joins, and no Python in the data path."""

import os

import pytest

from barsmith import entrypoints

PURE_QUERIES = ["closing_metrics", "closing_metrics_double", "trading_day_index", "previous_row_join",
                "band_join_short", "band_join_long", "grouped_band_average", "staged_duplicate_dates",
                "rejected_tickers", "stage_prices", "round_prices", "landing_csv_read",
                "landing_batch_validation", "quote_history_source", "normalize_provider_bars",
                "extract_request_plan", "lookback_window", "batch_id", "interval_filter"]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plan_has_no_pairwise_join_and_no_python(spark, data_root, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_report_range_filter_stays_above_the_windows(spark, data_root):
    """Selecting a date range must not cut the history the trailing windows read."""
    from barsmith.operators import report
    mart = entrypoints.closing_metrics(spark, os.path.join(data_root, "sf0.001"))
    plan = report.report_interval_filter(mart, "2023-01-01", "2024-06-30") \
        ._jdf.queryExecution().executedPlan().toString()
    first_filter = plan.index("Filter")
    assert "report_date" in plan[first_filter:plan.index("\n", first_filter)]
    assert first_filter < plan.index("Window")
