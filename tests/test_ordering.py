"""Row order where the result promises one."""

from gaugeworks.plans import jobs


def _sorted_desc(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def test_count_orders(spark, odd):
    assert _sorted_desc([r.total_medicoes for r in jobs.station_stats(spark, odd).collect()])
    assert _sorted_desc([r.total_registros for r in jobs.station_variables(spark, odd).collect()])
    assert _sorted_desc([r.quantidade for r in jobs.value_bands(spark, odd).collect()])
    rows = jobs.order_by_count(spark, odd).collect()
    keys = [(-r.total_registros, r.estacao is not None, r.estacao or "") for r in rows]
    assert keys == sorted(keys)


def test_earliest_days_ascending(spark, odd):
    days = [r.data_medicao for r in jobs.daily_summary(spark, odd).collect()]
    assert days == sorted(days) and len(days) == 10
    trend = [r.dia for r in jobs.daily_trend(spark, odd).collect()]
    assert trend == sorted(trend) and len(trend) == 15


def test_time_series_missing_times_last(spark, odd):
    times = [r.data for r in jobs.time_series(spark, odd).collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known)
    assert times[len(known):] == [None] * (len(times) - len(known))


def test_summary_report_nested_order(spark, odd, scratch):
    report = jobs.summary_report(spark, odd, path=f"{scratch}/report").collect()[0]
    keys = [(-r.total_medicoes, r.estacao is not None, r.estacao or "") for r in report.aggregation_results]
    assert keys == sorted(keys)
    assert report.total_records == spark.read.parquet(f"{odd}/meter_readings.parquet").count()
    assert len(report.columns) == 14 and report.status == "success"


def test_histogram_bins_in_order(spark, odd):
    bins = [r.bin for r in jobs.value_histogram(spark, odd).collect()]
    assert bins == list(range(1, 51))
