"""What reports, previews and coercions hold, row by row."""

import datetime as dt

from gaugeworks.plans import jobs


def _stored(spark, folder, *bodies):
    """Made-up responses, one slice each."""
    t = dt.datetime(2025, 1, 1, 3)
    rows = [(i, 1, t, t + dt.timedelta(days=1), 1, 200, t, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "payload_id long, request_id long, slice_from timestamp, slice_to timestamp, attempt int, "
                                "http_status int, fetched_at timestamp, body string").write.parquet(f"{folder}/history_payloads.parquet")
    return folder


def test_bands_are_listed_largest_first(spark, small):
    counts = [band.quantidade for band in jobs.exploration_report(spark, small).first().value_bands]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)


def test_absent_and_null_fields_differ(spark, scratch):
    folder = _stored(spark, scratch, '[{"tag": null, "valorConv": "1.5", "codVar": "x"}, 7, {"valorConv": null, "data": "soon"}]')
    first, second = jobs.project_defaults(spark, folder).orderBy("pos").collect()
    assert (first.pos, first.tag, first.estacao, first.valorConvFormat) == (0, None, '""', "0")
    assert (second.pos, second.tag, second.valorConv) == (2, '""', None)
    assert [(r.valorConv, r.codVar) for r in jobs.coerce_numeric(spark, folder).orderBy("pos").collect()] == [(1.5, None), (None, None)]
    assert [(r.data_text, r.data) for r in jobs.coerce_timestamp(spark, folder).orderBy("pos").collect()] == [(None, None), ("soon", None)]


def test_absent_values_count_as_zero_in_the_summary(spark, scratch):
    folder = _stored(spark, scratch, '[{"valorConv": 4}, {}, {"valorConv": null}]')
    assert tuple(jobs.value_summary(spark, folder).first()) == (2, 2.0, 0.0, 4.0)


def test_previews_and_profiles(spark, small):
    stored = spark.read.parquet(f"{small}/meter_readings.parquet")
    assert jobs.preview_rows(spark, small).count() == 5
    profile = jobs.table_profile(spark, small).collect()
    assert len(profile) == len(stored.columns)
    assert jobs.adhoc_sql(spark, small).count() > 0
