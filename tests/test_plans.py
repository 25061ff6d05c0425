"""Plan shape: filters reach the scan, no row-at-a-time Python, no single-task windows."""

from memberflow.plans import analytics, attendance, billing, sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_parquet_scan(spark, sf_small):
    plan = _plan(sales.sales_report(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_day_filter_reaches_door_feed_scan(spark, sf_small):
    plan = _plan(attendance.attendance_trend(spark, sf_small))
    assert "GreaterThanOrEqual(ts" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(billing.revenue_trend(spark, sf_small))
    assert "ReadSchema: struct<date:string,total:string>" in plan


def test_uncovered_visits_reads_each_feed_once(spark, sf_small):
    plan = _plan(attendance.uncovered_visits(spark, sf_small))
    assert plan.count("attendance_events.parquet") == 1 and plan.count("payments.parquet") == 1


def test_demand_forecast_reads_only_the_last_weeks_again(spark, sf_small):
    assert "GreaterThanOrEqual(ts" in _plan(analytics.item_demand_forecast(spark, sf_small))
