"""Parallel history fetches against an in-process transport double."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeworks.operators.landing import land_payloads
from gaugeworks.sources import rest


class Script:
    """Transport double answering each slice from a fixed list of answers."""

    logins = 0

    def __init__(self):
        self.count = {}

    def login(self):
        Script.logins += 1
        return "token"

    def fetch(self, token, request):
        key = (request["request_id"], str(request["slice_from"]))
        n = self.count.get(key, 0)
        self.count[key] = n + 1
        answers = {
            1: [(200, '[{"valorConv": 1, "data": "2025-01-01T12:00:00-03:00"}]')],
            2: [(401, "Unauthorized"), (200, "[]")],
            3: [(403, "Forbidden")],
            4: [(429, "slow"), (500, "err"), (200, '[{"valorConv": 4}]')],
            5: [(503, "down")],
        }[request["request_id"]]
        return answers[min(n, len(answers) - 1)]


def _slices(spark):
    t0 = dt.datetime(2025, 1, 1, 3, 0)
    rows = [(i, t0, t0 + dt.timedelta(days=1), "UMG-X", "h", "val", ["HistTotal"]) for i in range(1, 6)]
    return spark.createDataFrame(
        rows, "request_id long, slice_from timestamp, slice_to timestamp, idIntegracao string, groupBy string, "
              "calcBy string, tags array<string>")


class Clock:
    def __init__(self):
        self.t = 0.0
        self.sleeps = []

    def __call__(self):
        return self.t

    def sleep(self, s):
        self.sleeps.append(s)
        self.t += s


def test_retries_relogin_and_give_up(spark):
    clock = Clock()
    log = rest.fetch_slices(_slices(spark), Script, rate_per_minute=None, n_tasks=1, max_attempts=3,
                            backoff_seconds=0.0, clock=clock, sleep=clock.sleep)
    got = sorted((r.request_id, r.attempt, r.http_status) for r in log.collect())
    assert got == [(1, 1, 200), (2, 1, 401), (2, 2, 200), (3, 1, 403), (4, 1, 429), (4, 2, 500), (4, 3, 200),
                   (5, 1, 503), (5, 2, 503), (5, 3, 503)]
    landed, _q = land_payloads(log, dt.datetime(2025, 2, 1))
    assert sorted(r.valorConv for r in landed.collect()) == [1.0, 4.0]


def test_each_attempt_is_one_request_however_often_the_log_is_read(spark):
    from tests.transports import ChangingTransport

    log = rest.fetch_slices(_slices(spark), ChangingTransport, rate_per_minute=None, n_tasks=1)
    assert sorted(log.collect()) == sorted(log.collect())


def test_rate_is_shared_between_tasks():
    clock = Clock()
    fetch = rest.make_fetcher(Script, rate_per_minute=60, n_tasks=2, max_attempts=1, backoff_seconds=0,
                              clock=clock, sleep=clock.sleep)
    import pandas as pd

    t0 = pd.Timestamp("2025-01-01 03:00")
    batch = pd.DataFrame({"request_id": [1, 1, 1], "slice_from": [t0, t0 + pd.Timedelta(days=1), t0 + pd.Timedelta(days=2)],
                          "slice_to": [t0 + pd.Timedelta(days=1), t0 + pd.Timedelta(days=2), t0 + pd.Timedelta(days=3)],
                          "tags": [["HistTotal"]] * 3})
    out = list(fetch(iter([batch])))
    assert len(out[0]) == 3
    assert clock.sleeps == [2.0, 2.0]


def test_plan_slices_cover_range_half_open(spark):
    req = spark.createDataFrame(
        [(1, "UMG-X", ["HistTotal"], "2025-01-01T00:00:00.000-03:00", "2025-01-03T12:00:00.000-03:00", "h", "val"),
         (2, "UMG-X", ["HistTotal"], "2025-01-01T00:00:00.000-03:00", "2025-01-20T00:00:00.000-03:00", "d", "avg"),
         (3, "UMG-X", [], "2025-01-01T00:00:00.000-03:00", "2025-01-02T00:00:00.000-03:00", "h", "val")],
        "request_id long, idIntegracao string, tagList array<string>, range_from string, range_to string, "
        "groupBy string, calcBy string")
    s = rest.plan_slices(req).orderBy("request_id", "slice_from").collect()
    by = {}
    for r in s:
        by.setdefault(r.request_id, []).append((r.slice_from, r.slice_to))
    assert len(by[1]) == 3 and by[1][-1][1] - by[1][-1][0] == dt.timedelta(hours=12)
    assert len(by[2]) == 3
    for spans in by.values():
        for (a, b), (c, _d) in zip(spans, spans[1:]):
            assert b == c
    assert 3 not in by


def test_data_source_one_partition_per_slice(spark):
    import json

    from gaugeworks.sources.rest_datasource import HistoryDataSource

    spark.dataSource.register(HistoryDataSource)
    request = {"request_id": 7, "idIntegracao": "UMG-X", "tagList": ["HistTotal"], "groupBy": "h", "calcBy": "val",
               "from": "2025-01-01T00:00:00.000-03:00", "to": "2025-01-04T00:00:00.000-03:00"}
    df = (spark.read.format("gauge_history").option("requests", json.dumps([request]))
          .option("transport", "tests.transports:make_echo").option("backoffSeconds", "0").load())
    assert df.rdd.getNumPartitions() == 3
    log = df.withColumn("payload_id", F.xxhash64("request_id", "slice_from", "attempt"))
    assert sorted(r.http_status for r in log.collect()) == [200, 200, 200, 429, 429, 429]
    landed, _q = land_payloads(log, dt.datetime(2025, 2, 1))
    assert landed.count() == 3


def test_answers_are_passed_on_before_a_batch_is_done(monkeypatch):
    import pandas as pd

    class Long(Script):
        def fetch(self, token, request):
            return 200, "x" * 1000  # made up for the test

    monkeypatch.setattr(rest, "ANSWER_CHARS", 5000)
    t0 = pd.Timestamp("2025-01-01 03:00")
    batch = pd.DataFrame({"request_id": range(250), "slice_from": t0, "slice_to": t0 + pd.Timedelta(days=1), "tags": [["HistTotal"]] * 250})
    out = list(rest.make_fetcher(Long, None, 1, max_attempts=1, backoff_seconds=0)(iter([batch])))
    assert max(map(len, out)) == 5
    assert [i for part in out for i in part["request_id"]] == list(range(250))


def _arrow_slices(n):
    import pyarrow as pa

    t0 = dt.datetime(2025, 1, 1, 3, tzinfo=dt.timezone.utc)
    return pa.RecordBatch.from_pylist([{"request_id": 2, "slice_from": t0 + dt.timedelta(days=i), "slice_to": t0 + dt.timedelta(days=i + 1), "tags": ["HistTotal"]} for i in range(n)])


def test_a_task_turns_few_slices_into_requests_at_once():
    seen = []

    def fetcher(frames):
        for frame in frames:
            seen.append(len(frame))
            yield frame.assign(attempt=1, http_status=200, fetched_at=frame["slice_from"], body="[]")[rest.FETCH_SCHEMA.names]

    answers = list(rest.in_small_frames(fetcher)(iter([_arrow_slices(250)])))
    assert seen == [100, 100, 50]
    assert sum(a.num_rows for a in answers) == 250


def test_a_task_logs_in_once_for_all_its_slices():
    logins = Script.logins
    fetch = rest.make_fetcher(Script, None, 1, max_attempts=2, backoff_seconds=0)
    answers = [r for a in rest.in_small_frames(fetch)(iter([_arrow_slices(150), _arrow_slices(1)])) for r in a.to_pylist()]
    # The first slice's answer asks for a new login; the last one is that slice again.
    assert Script.logins - logins == 1 + 150
    assert len(answers) == 2 * 150 + 1
