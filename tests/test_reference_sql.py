"""Every job with reference SQL returns exactly what the SQL computes over the same tables."""

import os

import pytest

from conftest import duck
from helpers import norm
from starforge.plans import analytics, deliveries, exports, lookups, reports, revisions, validation, visits, warehouse
from starforge.streaming import arrivals as streaming

CASES = [
    (warehouse.run_build_warehouse, warehouse.PUBLISHED_COUNTS_SQL),
    (warehouse.run_full_refresh, warehouse.PUBLISHED_COUNTS_SQL),
    (warehouse.run_refresh_period, warehouse.REFRESH_PERIOD_SQL),
    (warehouse.run_merge_arrival_updates, warehouse.MERGE_ARRIVAL_UPDATES_SQL),
    (warehouse.run_refresh_dashboard, warehouse.REFRESH_DASHBOARD_SQL),
    (warehouse.run_sink_parquet, warehouse.SINK_PARQUET_SQL),
    (warehouse.run_check_primary_key, warehouse.CHECK_PRIMARY_KEY_SQL),
    (warehouse.run_check_foreign_keys, warehouse.CHECK_FOREIGN_KEYS_SQL),
    (streaming.run_stream_arrivals_to_fact, streaming.STREAM_ARRIVALS_TO_FACT_SQL),
    (streaming.run_stream_daily_port_counts, streaming.STREAM_DAILY_PORT_COUNTS_SQL),
    (streaming.run_stream_dedup_arrivals, streaming.STREAM_DEDUP_ARRIVALS_SQL),
    (lookups.run_drop_incomplete, lookups.DROP_INCOMPLETE_SQL),
    (lookups.run_trim_strings, lookups.TRIM_STRINGS_SQL),
    (lookups.run_keep_first, lookups.KEEP_FIRST_SQL),
    (lookups.run_dedup_cities, lookups.DEDUP_CITIES_SQL),
    (lookups.run_sum_by_state, lookups.SUM_BY_STATE_SQL),
    (lookups.run_percentage, lookups.PERCENTAGE_SQL),
    (lookups.run_conform_port, lookups.CONFORM_PORT_SQL),
    (lookups.run_conform_countries, lookups.CONFORM_COUNTRIES_SQL),
    (lookups.run_dim_country, lookups.DIM_COUNTRY_SQL),
    (lookups.run_surrogate_keys, lookups.SURROGATE_KEYS_SQL),
    (lookups.run_dim_port, lookups.DIM_PORT_SQL),
    (lookups.run_dim_state, lookups.DIM_STATE_SQL),
    (lookups.run_dim_time, lookups.DIM_TIME_SQL),
    (lookups.run_lookup_date_keys, lookups.LOOKUP_DATE_KEYS_SQL),
    (lookups.run_lookup_mode_key, lookups.LOOKUP_MODE_KEY_SQL),
    (lookups.run_lookup_country_keys, lookups.LOOKUP_COUNTRY_KEYS_SQL),
    (lookups.run_lookup_port_key, lookups.LOOKUP_PORT_KEY_SQL),
    (lookups.run_lookup_state_key, lookups.LOOKUP_STATE_KEY_SQL),
    (validation.run_filter_valid, validation.FILTER_VALID_SQL),
    (validation.run_rejected_rows, validation.REJECTED_ROWS_SQL),
    (validation.run_negative_dates, validation.NEGATIVE_DATES_SQL),
    (validation.run_union_dates, validation.UNION_DATES_SQL),
    (validation.run_calendar_parts, validation.CALENDAR_PARTS_SQL),
    (validation.run_epoch_days_to_date, validation.EPOCH_DAYS_TO_DATE_SQL),
    (validation.run_cast_integers, validation.CAST_INTEGERS_SQL),
    (validation.run_cast_decimals, validation.CAST_DECIMALS_SQL),
    (validation.run_fill_unknown, validation.FILL_UNKNOWN_SQL),
    (validation.run_distinct_values, validation.DISTINCT_VALUES_SQL),
    (validation.run_dim_visa_type, validation.DIM_VISA_TYPE_SQL),
    (validation.run_row_count, validation.ROW_COUNT_SQL),
    (validation.run_find_duplicates, validation.FIND_DUPLICATES_SQL),
    (validation.run_late_records, validation.LATE_RECORDS_SQL),
    (validation.run_align_key_types, validation.ALIGN_KEY_TYPES_SQL),
    (validation.run_count_by, validation.COUNT_BY_SQL),
    (validation.run_column_profile, validation.COLUMN_PROFILE_SQL),
    (reports.run_visitors_by_country, reports.VISITORS_BY_COUNTRY_SQL),
    (reports.run_visitors_by_region, reports.VISITORS_BY_REGION_SQL),
    (reports.run_visitors_by_state, reports.VISITORS_BY_STATE_SQL),
    (reports.run_visitors_by_region_quarter, reports.VISITORS_BY_REGION_QUARTER_SQL),
    (reports.run_visitors_by_port, reports.VISITORS_BY_PORT_SQL),
    (reports.run_visitors_by_country_quarter, reports.VISITORS_BY_COUNTRY_QUARTER_SQL),
    (reports.run_visitors_by_region_month, reports.VISITORS_BY_REGION_MONTH_SQL),
    (reports.run_state_visitor_share, reports.STATE_VISITOR_SHARE_SQL),
    (reports.run_star_join, reports.STAR_JOIN_SQL),
    (reports.run_sort_by_count, reports.SORT_BY_COUNT_SQL),
    (reports.run_check_non_empty, reports.CHECK_NON_EMPTY_SQL),
    (analytics.run_unmatched_codes, analytics.UNMATCHED_CODES_SQL),
    (analytics.run_stay_length_by_visa, analytics.STAY_LENGTH_BY_VISA_SQL),
    (analytics.run_missing_departures_by_country, analytics.MISSING_DEPARTURES_BY_COUNTRY_SQL),
    (analytics.run_visitors_by_mode_month, analytics.VISITORS_BY_MODE_MONTH_SQL),
    (analytics.run_age_bands_by_country, analytics.AGE_BANDS_BY_COUNTRY_SQL),
    (analytics.run_gender_mix_by_region, analytics.GENDER_MIX_BY_REGION_SQL),
    (analytics.run_top_airlines_by_port, analytics.TOP_AIRLINES_BY_PORT_SQL),
    (analytics.run_busiest_days_by_port, analytics.BUSIEST_DAYS_BY_PORT_SQL),
    (analytics.run_repeat_visitors, analytics.REPEAT_VISITORS_SQL),
    (analytics.run_monthly_growth_by_country, analytics.MONTHLY_GROWTH_BY_COUNTRY_SQL),
    (analytics.run_daily_running_total, analytics.DAILY_RUNNING_TOTAL_SQL),
    (analytics.run_visitors_rollup_region_country, analytics.VISITORS_ROLLUP_REGION_COUNTRY_SQL),
    (analytics.run_top_n, analytics.TOP_N_SQL),
    (analytics.run_overstays_by_country, analytics.OVERSTAYS_BY_COUNTRY_SQL),
    (analytics.run_visitors_by_visa_type_quarter, analytics.VISITORS_BY_VISA_TYPE_QUARTER_SQL),
    (validation.run_rejection_summary, validation.REJECTION_SUMMARY_SQL),
    (reports.run_visitors_by_visa_category, reports.VISITORS_BY_VISA_CATEGORY_SQL),
    (deliveries.run_compare_deliveries, deliveries.COMPARE_DELIVERIES_SQL),
    (visits.run_repeat_visit_intervals, visits.REPEAT_VISIT_INTERVALS_SQL),
    (visits.run_visitors_present_by_day, visits.VISITORS_PRESENT_BY_DAY_SQL),
    (visits.run_overlapping_stays, visits.OVERLAPPING_STAYS_SQL),
    (exports.run_export_for_bulk_load, exports.EXPORT_FOR_BULK_LOAD_SQL),
    (revisions.run_report_revisions, revisions.REPORT_REVISIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    got = job(spark, folder).collect()
    expected = duck(folder).sql(sql).fetchall()
    assert norm(got) == norm(expected)
