"""Jobs that keep landed history complete and current, against plain Python over the odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators.dedup import merge_into_days, store_by_day, upsert_readings
from gaugeworks.operators.landing import land_payloads
from gaugeworks.operators.requests import request_validation
from gaugeworks.operators.stats import station_daily_stats
from gaugeworks.plans import daily_stats, fetching, ingest, jobs
from gaugeworks.schema import LANDING_COLUMNS, LANDING_SCHEMA
from gaugeworks.sinks.days import day_of, read_days, write_days
from gaugeworks.streaming.jobs import _land_batch
from tests.compare import assert_same_rows

LOCAL = dt.timedelta(hours=3)
RUN_TS = dt.datetime(2025, 7, 1, 12)
FIELDS = LANDING_COLUMNS[:12]


def start_of(time, grain):
    """Start of the local hour, day or month; times are UTC without a zone."""
    local = (time - LOCAL).replace(minute=0, second=0, microsecond=0)
    return {"h": local, "d": local.replace(hour=0), "m": local.replace(hour=0, day=1)}[grain] + LOCAL


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def payloads(spark, odd):
    return spark.read.parquet(f"{odd}/history_payloads.parquet")


@pytest.fixture(scope="module")
def readings(spark, odd):
    return spark.read.parquet(f"{odd}/meter_readings.parquet")


@pytest.fixture(scope="module")
def landed(payloads):
    return land_payloads(payloads, RUN_TS)[0]


def test_requests_are_answered_at_their_own_grain(spark, odd, readings):
    requests = spark.read.parquet(f"{odd}/history_requests.parquet")
    asked = {r.request_id: r for r in requests.collect()}
    series = defaultdict(list)
    for r in readings.where("data is not null and valorConv is not null").select("idIntegracao", "tag", "codVar", "data", "valorConv").collect():
        series[r.idIntegracao, r.tag].append(r)
    want = []
    for v in request_validation(requests).where("reason is null").collect():
        r, buckets = asked[v.request_id], defaultdict(list)
        for tag in v.tags:
            for x in series[r.idIntegracao, tag] if r.idIntegracao is not None else ():
                if v.from_ts <= x.data < v.to_ts:
                    buckets[tag, x.codVar, start_of(x.data, r.groupBy)].append((x.data, x.valorConv))
        for key, found in buckets.items():
            want.append((r.request_id, *key, sum(y for _, y in found) / len(found) if r.calcBy == "avg" else max(found)[1]))
    got = jobs.answer_history_requests(spark, odd)
    assert want and "CartesianProduct" not in got._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(got.collect(), want)


def test_a_range_cuts_hours(spark):
    t = dt.datetime(2025, 1, 1, 12)
    known = [("u", "t", "1", t + dt.timedelta(minutes=m), float(m)) for m in range(0, 300, 10)]
    rows = [(1, "u", ["t"], "2025-01-01T09:15:00-03:00", "2025-01-01T11:45:00-03:00", "h", "avg"),
            (2, "u", ["t"], "2025-01-01T09:15:00-03:00", "2025-01-01T09:25:00-03:00", "d", "val")]
    from gaugeworks.operators.answers import answer_requests
    got = answer_requests(spark.createDataFrame(rows, "request_id long, idIntegracao string, tagList array<string>, range_from string, range_to string, groupBy string, calcBy string"),
                          spark.createDataFrame(known, "idIntegracao string, tag string, codVar string, data timestamp, valorConv double"))
    assert sorted((r.request_id, r.bucket, r.valor) for r in got.collect()) == [
        (1, t, 35.0), (1, t + dt.timedelta(hours=1), 85.0), (1, t + dt.timedelta(hours=2), 140.0), (2, dt.datetime(2025, 1, 1, 3), 20.0)]


def test_daily_stats_take_batches_in_any_order(spark, readings, landed, scratch):
    third = F.pmod(F.xxhash64(*FIELDS), F.lit(3))
    want = station_daily_stats(readings.unionByName(landed)).collect()
    for order in ([0, 1, 2], [2, 0, 1]):
        root = f"{scratch}/{order[0]}"
        daily_stats.create(readings, root)
        for part in [*order, order[0]]:  # the last one a second time, as after a stop
            daily_stats.refresh(landed.where(third == part), root, f"part {part}")
        assert_same_rows(daily_stats.read(spark, root).collect(), want)


def test_daily_stats_write_touched_days_only(spark, readings, scratch):
    daily_stats.create(readings, scratch)
    before = files(scratch)
    one = readings.where("valorConv is not null and data is not null").limit(1)
    daily_stats.refresh(one, scratch, "one")
    daily_stats.refresh(readings.limit(0), scratch, "none")
    after = files(scratch)
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in after.keys() - before.keys() if "/data/" in f}) == 1


def test_merge_by_day_equals_a_whole_merge(spark, readings, landed, scratch):
    write_days(readings.withColumn("dia", day_of("data")), scratch, "stored")
    want = upsert_readings(readings, landed).collect()
    for _ in range(2):
        merge_into_days(landed, scratch)
        assert_same_rows(read_days(spark, scratch, LANDING_SCHEMA).drop("dia").collect(), want)
    before = files(scratch)
    day = landed.where("data is not null and tag is not null and codVar is not null and idIntegracao is not null").limit(1)
    merge_into_days(day, scratch)
    new = files(scratch).keys() - before.keys()
    assert len({os.path.dirname(f) for f in new if "/data/" in f}) == 1


def test_only_the_newest_folders_of_the_asked_days_are_read(spark, scratch):
    t = dt.datetime(2025, 1, 1, 12)
    first = spark.createDataFrame([(t, 1), (t + dt.timedelta(days=1), 2), (None, 3)], "data timestamp, n int")
    write_days(first.withColumn("dia", day_of("data")), scratch, "first")
    write_days(first.where("n <> 2").withColumns({"n": F.col("n") + 10, "dia": day_of("data")}), scratch, "second")
    table = read_days(spark, scratch, first.schema)
    assert sorted(r.n for r in table.collect()) == [2, 11, 13]
    assert len(table.inputFiles()) == 3
    asked = read_days(spark, scratch, first.schema, table.where("n in (2, 13)").select("dia"))
    assert sorted(r.n for r in asked.collect()) == [2, 13]
    assert len(asked.inputFiles()) == 2


def test_an_empty_batch_merges_into_stored_days(spark, readings, scratch):
    for stored in (readings.limit(0), readings):
        root = f"{scratch}/{stored.count()}"
        store_by_day(stored, root)
        merge_into_days(readings.limit(0), root)
        assert_same_rows(read_days(spark, root, LANDING_SCHEMA).drop("dia").collect(), stored.collect())


def test_monthly_runs_add_up_after_a_stop(spark, odd, payloads, landed, scratch):
    months = sorted({(r.fetched_at - LOCAL).replace(day=1).date() for r in payloads.select("fetched_at").collect()})
    early = payloads.where(F.col("fetched_at") < F.lit(months[2]))
    ingest.monthly_backfill(spark, early, scratch, RUN_TS, ("idIntegracao",))
    landed.limit(9).drop("idIntegracao").write.parquet(f"{scratch}/data/unit=month-{months[3]:%Y-%m}/idIntegracao=stopped")
    receipts = sorted(jobs.monthly_landing_backfill(spark, odd, root=scratch).collect())
    assert [r.mes for r in receipts] == months
    total = 0
    for r in receipts:
        total += r.records_processed
        assert r.total_records_in_table == total
    assert total == landed.count()
    assert_same_rows(ingest.landed_rows(spark, scratch, ("idIntegracao",)).collect(), landed.collect())
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert sum(r.payloads_rejected for r in receipts) == quarantine.count() == land_payloads(payloads, RUN_TS)[1].count()


def test_incomplete_readings_are_set_aside(spark, odd, readings, monkeypatch):
    from gaugeworks.plans import runs
    written = []
    write = runs.C.write_table
    monkeypatch.setattr(runs.C, "write_table", lambda *args, **kw: written.append(write(*args, **kw)) or written[0])
    aside = jobs.validated_landing(spark, odd).collect()
    required = ["idIntegracao", "data", "valorConv"]
    assert aside and all(r.faltando == [c for c in required if r[c] is None] != [] for r in aside)
    kept = spark.table(written[0])
    assert kept.dropna(subset=required).count() == kept.count()
    assert_same_rows([r[:14] for r in aside] + kept.select(LANDING_COLUMNS).collect(), readings.collect())


def test_every_record_is_accounted_for(spark, odd, payloads, landed):
    audit = {r.payload_id: r for r in jobs.landing_audit(spark, odd).collect()}
    stored = payloads.collect()
    first = {}
    for p in sorted((p for p in stored if p.http_status == 200), key=lambda p: (p.fetched_at, p.payload_id)):
        first.setdefault((p.request_id, p.slice_from), p.payload_id)
    rejected = {r.payload_id for r in land_payloads(payloads, RUN_TS)[1].collect()}
    for p in stored:
        a = audit.pop(p.payload_id)
        assert a.outcome == ("failed" if p.http_status != 200 else "repeated" if first[p.request_id, p.slice_from] != p.payload_id
                             else "rejected" if p.payload_id in rejected else "landed")
        assert a.n_landed + a.n_outside == (a.n_records if a.outcome == "landed" else 0)
    assert not audit
    assert jobs.landing_audit(spark, odd).agg(F.sum("n_landed")).first()[0] == landed.count()
    found = jobs.payload_explode(spark, odd).groupBy("payload_id").count().collect()
    assert {r.payload_id: r["count"] for r in found} == {r.payload_id: r.n_records for r in jobs.landing_audit(spark, odd).where("n_records > 0").collect()}


def test_history_takes_the_best_row_of_any_source(spark, odd, readings, payloads):
    from gaugeworks.sources.csv_snapshots import csv_to_landing
    exports = spark.read.parquet(f"{odd}/csv_exports.parquet")
    key = lambda r: (r.idIntegracao, r.tag, r.codVar, r.data)
    rows = [(key(r), r.valorConv, r.data_coleta, "tabela") for r in readings.collect()]
    fetched = land_payloads(payloads, RUN_TS)[0]
    assert {key(r) for r in fetched.dropna(subset=["idIntegracao", "tag", "codVar", "data"]).collect()} <= {key(r) for r in jobs.consolidated_history(spark, odd).collect()}
    for e in exports.collect():
        one = csv_to_landing(exports.where(F.col("export_id") == e.export_id), None)[0]
        rows += [(key(r), r.valorConv, e.exported_at, "exportacao") for r in one.collect()]
    best = {}
    for k, value, at, source in rows:
        rank = (value is not None, at is not None, at or RUN_TS, value or 0.0, source == "tabela")
        if None not in k and (k not in best or rank > best[k][0]):
            best[k] = (rank, value, at, source)
    got = {key(r): r for r in jobs.consolidated_history(spark, odd).collect()}
    for k, (_, value, at, source) in best.items():
        assert got[k].origem == "resposta" or (got[k].valorConv, got[k].coletado_em, got[k].origem) == (value, at, source)


@pytest.fixture(scope="module")
def meters(spark, odd):
    """Counter readings and flow readings of each meter."""
    counters, flows = defaultdict(dict), defaultdict(dict)
    for r in spark.read.parquet(f"{odd}/corrector_readings.parquet").where("data is not null and valorConv is not null").collect():
        meter = (r.idIntegracao, r.codMed)
        if r.tag == "HistTotal" and r.valorConv > 0 and all(meter):
            counters[meter][r.data] = max(r.valorConv, counters[meter].get(r.data, 0))
        if r.tag == "HistVazao" and (r.intervaloLeituraMin or 0) > 0 and all(meter):
            flows[meter][r.data] = max((r.valorConv, r.intervaloLeituraMin), flows[meter].get(r.data, (float("-inf"), 0)))
    return counters, flows


def test_flow_against_counter(spark, odd, meters):
    counters, flows = meters
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for meter, found in flows.items():
        for end, (flow, minutes) in found.items():
            start = end - dt.timedelta(minutes=minutes)
            later, earlier = counters[meter].get(end), counters[meter].get(start)
            if later is not None and earlier is not None and later >= earlier:
                day = want[(*meter, (start - LOCAL).date())]
                day[0] += 1
                day[1] += later - earlier
                day[2] += flow * minutes / 60
    assert want
    assert_same_rows(jobs.flow_counter_check(spark, odd).collect(), [(*k, *v, v[2] / v[1] if v[1] else None) for k, v in want.items()])


def test_load_profile_fills_gaps(spark, odd, meters):
    want, hour = {}, dt.timedelta(hours=1)
    for meter, found in meters[0].items():
        times = sorted(found)
        for a, b in zip(times, times[1:]):
            at = a.replace(minute=0, second=0, microsecond=0)
            while found[b] >= found[a] and at < b:
                volume, long = want.get((*meter, at), (0.0, False))
                share = (min(b, at + hour) - max(a, at)) / (b - a)
                want[(*meter, at)] = (volume + (found[b] - found[a]) * share, long or b - a > hour)
                at += hour
    assert any(long for _, long in want.values())
    assert_same_rows(jobs.hourly_load_profile(spark, odd).collect(), [(*k, *v) for k, v in want.items()])


class SlowService:
    """Answers request 1 at once, request 2 on the sixth try, refuses 3, sends 4 something unreadable."""

    def login(self):
        return "token"

    def fetch(self, token, request):
        tries = request["attempts"]
        return {1: (200, '[{"tag": "a"}]'), 2: (200, "[{}, {}]") if tries == 5 else (503, "busy"), 3: (403, "no"), 4: (200, "{")}[request["request_id"]]


def test_open_slices_are_fetched_until_answered(spark, scratch):
    t = dt.datetime(2025, 1, 1, 3)
    slices = spark.createDataFrame([(i, t, t + dt.timedelta(days=1), ["a"]) for i in (1, 2, 3, 4)],
                                   "request_id long, slice_from timestamp, slice_to timestamp, tags array<string>")
    quick = dict(rate_per_minute=None, n_tasks=1, backoff_seconds=0)
    states = lambda: sorted((r.request_id, r.state, r.attempts, r.n_landed) for r in fetching.slice_states(slices, scratch).collect())
    for run in ("1", "2", "3", "3", "4", "5"):  # the third was stopped and started again
        fetching.fetch_run(slices, scratch, run, SlowService, RUN_TS, **quick)
    assert states() == [(1, "landed", 1, 1), (2, "open", 5, 0), (3, "refused", 1, 0), (4, "rejected", 1, 0)]
    fetching.fetch_run(slices, scratch, "6", SlowService, RUN_TS, **quick)
    assert states()[1] == (2, "landed", 6, 2) and ingest.landed_rows(spark, scratch).count() == 3


def test_a_replayed_stream_batch_keeps_its_rows(spark, payloads, landed, scratch):
    land = _land_batch(scratch)
    for _ in range(2):
        land(payloads, 0)
        assert Counter(r[:12] for r in ingest.landed_rows(spark, scratch).collect()) == Counter(r[:12] for r in landed.collect())
    land(payloads, 1)
    assert ingest.landed_rows(spark, scratch).count() == landed.count()
