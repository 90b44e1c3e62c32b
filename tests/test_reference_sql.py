"""Each query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from gaugeworks.operators import sql
from gaugeworks.plans import jobs
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "station_stats": jobs.station_stats,
    "global_stats": jobs.global_stats,
    "station_variables": jobs.station_variables,
    "daily_summary": jobs.daily_summary,
    "daily_trend": jobs.daily_trend,
    "quality_counts": jobs.quality_counts,
    "integration_quality_counts": jobs.integration_quality_counts,
    "value_bands": jobs.value_bands,
    "station_value_bands": jobs.station_value_bands,
    "station_daily_stats": jobs.station_daily_stats,
    "monthly_station_report": jobs.monthly_station_report,
    "late_arrivals": jobs.late_arrivals,
    "integration_staleness": jobs.integration_staleness,
    "overall_summary": jobs.overall_summary,
    "value_agreement": jobs.value_agreement,
    "value_histogram": jobs.value_histogram,
    "value_boxplot": jobs.value_boxplot,
    "value_outliers": jobs.value_outliers,
    "tag_boxplot": jobs.tag_boxplot,
    "time_series": jobs.time_series,
    "readings_with_value": jobs.filter_not_null,
    "readings_in_history_window": jobs.history_filter,
    "all_readings": jobs.table_scan,
    "readings_stamped": jobs.audit_stamp,
    "resample_avg_hourly": jobs.resample_avg,
    "resample_value_hourly": jobs.resample_value,
    "hourly_consumption": jobs.hourly_consumption,
    "daily_consumption_by_station": jobs.daily_consumption_by_station,
    "daily_consumption_canonical_units": jobs.daily_consumption_canonical_units,
    "series_gaps": jobs.series_gaps,
    "integration_daily_coverage": jobs.integration_daily_coverage,
    "dedup_readings": jobs.dedup_readings,
    "ingest_batch_audit": jobs.ingest_batch_audit,
    "fetch_outcomes": jobs.fetch_outcomes,
    "slice_refetch_list": jobs.slice_refetch_list,
    "station_name_variants": jobs.station_name_variants,
    "request_validation": jobs.request_validation,
    "resample_avg_daily": lambda spark, folder: jobs.resample_avg(spark, folder, "d"),
    "resample_avg_monthly": lambda spark, folder: jobs.resample_avg(spark, folder, "m"),
    "readings_per_station": jobs.order_by_count,
    "earliest_days": jobs.earliest_n,
    "value_summary_by_unit": jobs.value_summary_by_unit,
    "station_variables_canonical": jobs.station_variables_canonical,
    "code_spelling_variants": jobs.code_spelling_variants,
}


def _cases():
    available = set(sql.names())
    return [name for name in CASES if name in available]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", _cases())
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = str(data_root / folder_name)
    got = CASES[name](spark, folder).collect()
    want = duck_rows(folder, sql.load(name))
    assert_same_rows(got, want)
