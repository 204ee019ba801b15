"""Physical plans: filters reach the scan, columns are pruned, lookups broadcast, and the fact
is built without shuffling its rows or leaving the JVM."""

from starforge.operators.quality import column_profile
from starforge.plans import reports, warehouse
from starforge.plans.inputs import read_raw
from starforge.plans.star import star_from


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_lookups_and_stays_in_jvm(spark, sf001):
    plan = _plan(star_from(spark, sf001).fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(gender)]" in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.visitors_by_country(star_from(spark, sf001)))
    scans = [line for line in plan.splitlines() if "arrivals.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "occup" not in schema and "visatype" not in schema


def test_reports_scan_the_arrivals_once(spark, sf001):
    star = star_from(spark, sf001)
    calendar_reports = [reports.visitors_by_region_quarter, reports.visitors_by_port,
                        reports.visitors_by_country_quarter, reports.visitors_by_region_month]
    for report in [*calendar_reports, reports.star_join_rows]:
        plan = _plan(report(star))
        assert sum("FileScan" in line and "arrivals.parquet" in line for line in plan.splitlines()) == 1
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_foreign_keys_are_checked_from_one_scan_of_the_fact(spark, sf001):
    plan = _plan(warehouse.run_check_foreign_keys(spark, sf001))
    # One scan gives the fact's keys and one the days of the time dimension, which two links share.
    assert sum("FileScan" in line and "arrivals.parquet" in line for line in plan.splitlines()) == 2


def test_column_profile_copies_no_wide_rows(spark, sf001):
    plan = _plan(column_profile(read_raw(spark, sf001, "arrivals")))
    assert "Expand" not in plan and "partial_count" in plan


def test_column_profile_sums_up_values_before_they_meet_by_column(spark, sf001):
    plan = _plan(column_profile(read_raw(spark, sf001, "arrivals")))
    assert "partial_count(value" in plan.split("Join", 1)[1]
