"""Whole landing runs: what a run returns is what its table holds afterwards."""

import datetime as dt
import uuid

import pytest

from gaugeworks.plans import jobs
from gaugeworks.schema import LANDING_COLUMNS
from gaugeworks.sinks import catalog as C
from tests.compare import assert_same_rows

RUN_TS = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def spec():
    return C.TableSpec("landing_runs", f"t_{uuid.uuid4().hex[:8]}")


def _payloads(spark, folder, bodies):
    """Made-up responses of one request, one slice a day."""
    day = lambda i: dt.datetime(2025, 1, 1 + i, 3)
    rows = [(i, 1, day(i), day(i + 1), 1, 200, day(i + 1), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "payload_id long, request_id long, slice_from timestamp, slice_to timestamp, attempt int, "
                                "http_status int, fetched_at timestamp, body string").write.parquet(f"{folder}/history_payloads.parquet")


def test_rows_are_appended_with_quarantine_and_receipt(spark, scratch, spec):
    _payloads(spark, scratch, ['[{"tag": "a", "valorConv": 1}, {"tag": "b", "valorConv": 2}]', '[{"tag": "c"}] tail', "[]"])
    for run in (1, 2):
        rows = jobs.land_history_payloads(spark, scratch, RUN_TS, spec, f"{scratch}/run{run}")
        assert [r.tag for r in rows.orderBy("tag").collect()] == ["a", "b"]
        assert spark.table(spec.full_name).count() == 2 * run
        assert [(r.payload_id, r.reason) for r in spark.read.parquet(f"{scratch}/run{run}/quarantine").collect()] == [(1, "malformed")]
        receipt = spark.read.json(f"{scratch}/run{run}/landing_receipt").first()
        assert (receipt.status, receipt.records_processed, receipt.total_records_in_table) == ("success", 2, 2 * run)


def test_a_failed_write_fails_the_run(spark, small):
    with pytest.raises(RuntimeError, match="nothing landed"):
        jobs.packaged_daily_run(spark, small, spec_id=8)


def test_exports_land_in_the_same_table(spark, small, spec):
    rows = jobs.csv_exports_to_table(spark, small, RUN_TS, spec)
    assert rows.columns == LANDING_COLUMNS and rows.count() > 0
    assert_same_rows(spark.table(spec.full_name).collect(), rows.collect())


def test_stored_readings_are_reused_and_missing_ones_landed_once(spark, small, odd, scratch):
    for folder in (small, odd):  # two folders in one session
        stored = spark.read.parquet(f"{folder}/meter_readings.parquet")
        assert jobs.load_or_ingest(spark, folder).count() == stored.count()
    _payloads(spark, scratch, ['[{"tag": "a", "valorConv": 1}]'])
    for _ in range(2):
        assert [r.tag for r in jobs.load_or_ingest(spark, scratch).collect()] == ["a"]


def test_building_a_payload_query_runs_no_job(spark, small):
    spark.sparkContext.setJobGroup("payload-plan", "plan only")
    jobs.json_payload_scan(spark, small)
    jobs.payload_explode(spark, small)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("payload-plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) <= 2  # reading the two file footers
