"""Plan shapes: pushed filters, no Python in the hot path, restartable landing."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeworks.operators.landing import land_payloads
from gaugeworks.operators import answers, dedup, history, series
from gaugeworks.plans import ingest, jobs
from gaugeworks.schema import LANDING_SCHEMA
from gaugeworks.sinks.days import day_of
from tests.compare import assert_same_rows


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, small):
    plan = _plan(jobs.station_stats(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<valorConv:double,estacao:string>" in plan
    assert "PushedFilters: [IsNotNull(valorConv)]" in plan


def test_history_filter_pushes_predicates(spark, small):
    plan = _plan(jobs.history_filter(spark, small))
    assert "EqualTo(idIntegracao,UMG-CNTR-000007-01)" in plan
    assert "In(tag," in plan and "GreaterThanOrEqual(data" in plan and "LessThan(data" in plan


def test_payload_policies_stay_in_the_jvm(spark, small):
    for fn in (jobs.normalize_lenient, jobs.land_history_payloads, jobs.payload_quarantine):
        plan = _plan(fn(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_resume_after_stop_lands_each_slice_once(spark, odd, scratch):
    p = spark.read.parquet(f"{odd}/history_payloads.parquet")
    run_ts = dt.datetime(2025, 7, 1, 12)
    ingest.land_units(spark, p, scratch, run_ts, n_units=3, max_units=1)
    partial = ingest.landed_rows(spark, scratch).count()
    more, _q = land_payloads(p.join(ingest.pending_slices(spark, p, scratch), ingest.SLICE, "left_semi"), run_ts)
    more.write.parquet(f"{scratch}/data/unit=unfinished")
    assert ingest.landed_rows(spark, scratch).count() == partial
    done = ingest.resume_landing(spark, p, scratch, run_ts)
    want, _q = land_payloads(p, run_ts)
    assert_same_rows(done.collect(), want.collect())
    again = ingest.resume_landing(spark, p, scratch, run_ts)
    assert again.count() == done.count()


def test_upsert_is_idempotent(spark, odd):
    table = spark.read.parquet(f"{odd}/meter_readings.parquet")
    batch, _q = land_payloads(spark.read.parquet(f"{odd}/history_payloads.parquet"), dt.datetime(2025, 7, 1))
    from gaugeworks.operators.dedup import upsert_readings

    once = upsert_readings(table, batch).persist()
    twice = upsert_readings(once, batch)
    assert_same_rows(twice.collect(), once.collect())
    keys = ["idIntegracao", "tag", "codVar", "data"]
    keyed = batch.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    assert once.join(keyed.select(*keys).distinct(), keys).groupBy(*keys).count().where("count > 1").count() == 0


def _one_per_hour(spark, tag="HistTotal", hours=48):
    """Landed readings made up for the test: one series, an hour apart."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [dict(codVar="1", tag=tag, idIntegracao="A", data=start + dt.timedelta(hours=i), valorConv=float(i + 1), intervaloLeituraMin=60) for i in range(hours)]
    return spark.createDataFrame([tuple(r.get(f) for f in LANDING_SCHEMA.names) for r in rows], LANDING_SCHEMA)


def _keeps_partitions(df) -> bool:
    """Whether the rows are dealt over a number of partitions that isn't cut by their compressed size."""
    return "REPARTITION_BY_NUM" in _plan(df)


def test_gaps_deal_readings_over_all_partitions(spark):
    readings = _one_per_hour(spark).where("hour(data) != 5")
    gaps = series.series_gaps(readings.union(readings))
    assert _keeps_partitions(gaps)
    assert [(r.gap_start.day, r.missing) for r in gaps.orderBy("gap_start").collect()] == [(1, 1), (2, 1)]


def test_consumption_deals_readings_over_all_partitions(spark):
    readings = _one_per_hour(spark)
    used = series.hourly_consumption(readings.union(readings))
    assert _keeps_partitions(used)
    assert [r.consumo for r in used.collect()] == [1.0] * 47


def test_answers_deal_readings_over_all_partitions(spark):
    asked = [(1, "A", ["HistTotal"], "2025-01-01T00:00:00.000Z", "2025-01-01T06:30:00.000Z", "h", "avg", dt.datetime(2025, 2, 1))]
    requests = spark.createDataFrame(asked, "request_id long, idIntegracao string, tagList array<string>, range_from string, range_to string, groupBy string, calcBy string, requested_at timestamp")
    found = answers.answer_requests(requests, _one_per_hour(spark))
    assert _keeps_partitions(found)
    assert [r.valor for r in found.orderBy("bucket").collect()] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_consolidated_readings_are_dealt_before_grouping(spark):
    rows = _one_per_hour(spark).withColumn("coletado_em", F.col("data"))
    found = history.consolidated_history({"tabela": rows, "resposta": rows.union(rows)})
    assert _keeps_partitions(found)
    assert [r.origem for r in found.collect()] == ["tabela"] * 48


def _partitions_a_day(readings):
    held = readings.select(day_of("data").alias("dia"), F.spark_partition_id().alias("partition")).collect()
    return [len({r.partition for r in held if r.dia == day}) for day in {r.dia for r in held}]


def test_consolidated_readings_of_a_day_stay_together(spark):
    rows = _one_per_hour(spark).withColumn("coletado_em", F.col("data"))
    assert _partitions_a_day(history.consolidated_history({"tabela": rows})) == [1, 1, 1]


def test_repeats_are_dealt_before_grouping(spark):
    readings = _one_per_hour(spark)
    found = dedup.dedup_readings(readings.union(readings))
    assert _keeps_partitions(found)
    assert found.count() == 48


def test_repeats_of_a_day_stay_together_but_not_those_without_a_time(spark):
    readings = _one_per_hour(spark)
    timeless = readings.withColumn("data", F.lit(None).cast("timestamp"))
    assert _partitions_a_day(dedup.dedup_readings(readings)) == [1, 1, 1]
    found = dedup.dedup_readings(timeless.union(timeless))
    assert found.count() == 48
    assert _partitions_a_day(found)[0] > 1


def test_batch_audit_deals_rows_before_grouping(spark):
    readings = _one_per_hour(spark)
    audit = dedup.ingest_batch_audit(readings.union(readings))
    assert _keeps_partitions(audit)
    assert [(r.total_registros, r.copias_repetidas) for r in audit.collect()] == [(96, 48)]


def test_merge_deals_stored_and_new_readings_once(spark):
    readings = _one_per_hour(spark)
    merged = dedup.upsert_readings(readings, readings.limit(24).withColumn("valorConv", F.lit(0.0)))
    assert _keeps_partitions(merged)
    assert "Join" not in _plan(merged)
    assert sorted(r.valorConv for r in merged.collect()) == [0.0] * 24 + [float(i) for i in range(25, 49)]
