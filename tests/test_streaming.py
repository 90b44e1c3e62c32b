"""Streams restarted from their checkpoints give the batch results."""

import datetime as dt
import re

from gaugeworks.operators import dedup as D
from gaugeworks.operators import stats as S
from gaugeworks.operators.landing import land_payloads
from gaugeworks.streaming import jobs as SJ
from gaugeworks.streaming.common import read_stream
from tests.compare import assert_same_rows

FIRST12 = ["codVar", "tag", "idIntegracao", "unidade", "descricao", "data", "valorConv", "valorConvFormat",
           "estacao", "codEst", "codMed", "intervaloLeituraMin"]


def _split(spark, src, dst, parts):
    df = spark.read.parquet(src)
    chunks = df.randomSplit([1.0] * parts, seed=3)
    return df, chunks


def test_restart_station_stats_and_dedup(spark, odd, scratch):
    df, chunks = _split(spark, f"{odd}/meter_readings.parquet", scratch, 3)
    src = f"{scratch}/in"
    for c in chunks[:2]:
        c.write.mode("append").parquet(src)
    root_stats, root_dedup = f"{scratch}/stats", f"{scratch}/dedup"
    SJ.station_stats_stream(read_stream(spark, src), root_stats)
    SJ.dedup_stream(read_stream(spark, src), root_dedup)
    chunks[2].write.mode("append").parquet(src)
    stats = SJ.station_stats_stream(read_stream(spark, src), root_stats)
    dedup = SJ.dedup_stream(read_stream(spark, src), root_dedup)
    assert_same_rows(stats.collect(), S.station_stats(df).collect())
    assert_same_rows(dedup.select(*FIRST12).collect(), D.dedup_readings(df).select(*FIRST12).collect())


def test_stream_landing_equals_batch(spark, odd, scratch):
    p = spark.read.parquet(f"{odd}/history_payloads.parquet")
    src = f"{scratch}/payloads"
    p.write.parquet(src)
    landed = SJ.land_payloads_stream(read_stream(spark, src), f"{scratch}/landing")
    again = SJ.land_payloads_stream(read_stream(spark, src), f"{scratch}/landing")
    batch, _q = land_payloads(p, "2025-01-01")
    assert_same_rows(landed.select(*FIRST12).collect(), batch.select(*FIRST12).collect())
    assert again.count() == landed.count()


def test_reading_key_follows_sql_equality(spark):
    from gaugeworks.schema import LANDING_COLUMNS, LANDING_SCHEMA
    from gaugeworks.streaming.jobs import reading_key

    def row(**values):
        return tuple(values.get(c) for c in LANDING_COLUMNS)

    rows = [
        row(tag="HistTotal", valorConv=0.0),
        row(tag="HistTotal", valorConv=-0.0),
        row(tag="HistTotal", valorConv=0.0, data_coleta=dt.datetime(2025, 1, 2)),
        row(tag="", valorConv=0.0),
        row(valorConv=0.0),
    ]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    keys = [r[0] for r in df.select(reading_key(df)).collect()]
    assert keys[0] == keys[1] == keys[2]
    assert len({keys[0], keys[3], keys[4]}) == 3


def test_stream_late_arrivals_emits_closed_days(spark, odd, scratch):
    df = spark.read.parquet(f"{odd}/meter_readings.parquet")
    src = f"{scratch}/readings"
    df.write.parquet(src)
    root = f"{scratch}/late"
    got = SJ.late_arrivals_stream(read_stream(spark, src), root, 48.0, "6 hours")
    again = SJ.late_arrivals_stream(read_stream(spark, src), root, 48.0, "6 hours")

    # Brute force over epoch microseconds: one batch, so nothing is dropped and
    # a day is emitted once its end is at or before the watermark.
    day_us, hour_us = 86_400_000_000, 3_600_000_000
    rows = df.where("data IS NOT NULL AND data_coleta IS NOT NULL").selectExpr(
        "idIntegracao", "unix_micros(data) AS d", "unix_micros(data_coleta) AS c").collect()
    watermark = max(r.c for r in rows) - 6 * hour_us
    groups = {}
    for r in rows:
        start = r.c - r.c % day_us
        if start + day_us > watermark:
            continue
        delay = (r.c - r.d) / float(hour_us)
        n, late, top = groups.get((r.idIntegracao, start), (0, 0, None))
        groups[(r.idIntegracao, start)] = (n + 1, late + (delay > 48.0), delay if top is None else max(top, delay))
    def order(t):
        return (t[0] is None, t[0] or "", t[1])

    want = sorted(((k[0], k[1], v[0], v[1], v[2]) for k, v in groups.items()), key=order)
    have = sorted(
        ((r.idIntegracao, r.s, r.n_readings, r.n_late, r.max_delay_hours)
         for r in got.selectExpr("*", "unix_micros(dia_coleta) AS s").collect()),
        key=order,
    )
    assert [h[:4] for h in have] == [w[:4] for w in want]
    assert all(abs(h[4] - w[4]) < 1e-9 for h, w in zip(have, want))
    assert again.count() == got.count()


def test_updates_store_changed_keys_only(spark, scratch):
    src, root = f"{scratch}/in", f"{scratch}/stats"
    for rows in ([("a", 1.0), ("b", 2.0)], [("a", 3.0)]):
        spark.createDataFrame(rows, "estacao string, valorConv double").write.mode("append").parquet(src)
        stats = SJ.station_stats_stream(read_stream(spark, src), root)
    assert {r.estacao: (r.total_medicoes, r.valor_medio) for r in stats.collect()} == {"a": (2, 2.0), "b": (1, 2.0)}
    assert spark.read.parquet(f"{root}/result").count() == 3


def test_a_reading_from_the_future_closes_no_hour(spark, scratch):
    from gaugeworks.schema import LANDING_COLUMNS, LANDING_SCHEMA

    def reading(day, year=2025):
        values = {"tag": "t", "valorConv": 1.0, "data": dt.datetime(year, 1, day), "data_coleta": dt.datetime(2025, 1, day, 1)}
        return tuple(values.get(c) for c in LANDING_COLUMNS)

    src, root = f"{scratch}/in", f"{scratch}/hours"
    for rows in ([reading(1), reading(1, 2035)], [reading(2)], [reading(3)]):
        spark.createDataFrame(rows, LANDING_SCHEMA).write.mode("append").parquet(src)
        hours = SJ.hourly_avg_stream(read_stream(spark, src), root)
    assert sorted(r.hora.day for r in hours.collect()) == [1, 2]


def test_updates_are_folded(spark, scratch, monkeypatch):
    from gaugeworks.streaming import common

    monkeypatch.setattr(common, "FOLD_EVERY", 3)
    write, expected = common.replace_each_batch(f"{scratch}/updates", ["key"]), {}
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6):  # 2 and 5 are written again, as after a stop
        rows = {key: 10 * batch_id + n for n, key in enumerate(["always", None, f"only {batch_id}", f"even {batch_id % 2}"])}
        write(spark.createDataFrame(list(rows.items()), "key string, value long"), batch_id)
        expected |= rows
        found = common.newest_rows(spark, f"{scratch}/updates", ["key"])
        assert {r.key: r.value for r in found.collect()} == expected and found.count() == len(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"PartitionFilters: \[[^]]*([>=] \d+)\)", plan)) == {"> 5", "= 5"}
