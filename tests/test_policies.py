"""Cleaning policies on a dirty payload and on the stored payload tables."""

import datetime as dt
import json
from collections import Counter

import pytest

from gaugeworks.operators import normalize as N
from gaugeworks.operators import payloads as P
from gaugeworks.operators import requests as RQ
from gaugeworks.operators.landing import land_payloads
from tests import brute as B

UTC = dt.timezone.utc

# Made up for the test: one body holding every kind of dirty record.
DIRTY = json.dumps([
    {"codVar": "101", "estacao": "A", "data": "2025-01-01T22:00:00.000-03:00", "valorConv": 999999.5, "intervaloLeituraMin": 60},
    {"codVar": 102, "estacao": "A", "data": "2025-01-02T01:00:00Z", "valorConv": "1000000", "intervaloLeituraMin": 60.7},
    {},
    {"codVar": None, "estacao": None, "data": None, "valorConv": None, "intervaloLeituraMin": None},
    {"codVar": "T1", "estacao": "B", "data": "soon", "valorConv": "1,5", "intervaloLeituraMin": "15", "extra": True},
    7, "text", None, [{"codVar": "nested"}],
])


def _payloads(spark, rows):
    schema = ("payload_id long, request_id long, slice_from timestamp, slice_to timestamp, attempt int, "
              "http_status int, fetched_at timestamp, body string")
    t0 = dt.datetime(2025, 1, 1, 3, 0)
    full = [(i, 1, t0, t0 + dt.timedelta(days=2), 1, status, t0, body) for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def _utc(x):
    return None if x is None else x.replace(tzinfo=UTC)


def test_dirty_payload_lenient(spark):
    p = _payloads(spark, [(200, DIRTY)])
    rows = {r.pos: r for r in N.normalize_lenient(N.records_of_ok_payloads(p)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert (rows[0].estacao, _utc(rows[0].data), rows[0].codVar, rows[0].valorConv, rows[0].intervaloLeituraMin) == (
        "A", dt.datetime(2025, 1, 2, 1, 0, tzinfo=UTC), 101.0, 999999.5, 60.0)
    assert (rows[1].codVar, rows[1].valorConv, rows[1].intervaloLeituraMin) == (102.0, 1000000.0, 60.7)
    assert (rows[2].estacao, rows[2].data, rows[2].codVar, rows[2].valorConv, rows[2].intervaloLeituraMin) == (
        "", None, None, 0.0, 0.0)
    assert (rows[3].estacao, rows[3].codVar, rows[3].valorConv, rows[3].intervaloLeituraMin) == (None, None, None, None)
    assert (rows[4].estacao, rows[4].data, rows[4].codVar, rows[4].valorConv, rows[4].intervaloLeituraMin) == (
        "B", None, None, None, 15.0)


def test_dirty_payload_landing(spark):
    p = _payloads(spark, [(200, DIRTY)])
    rows = {r.pos: r for r in N.normalize_landing(N.records_of_ok_payloads(p)).collect()}
    assert (rows[0].codVar, rows[0].valorConv, rows[0].intervaloLeituraMin) == ("101", 999999.5, 60)
    assert (rows[1].codVar, rows[1].valorConv, rows[1].intervaloLeituraMin) == ("102", 1000000.0, 60)
    assert (rows[2].codVar, rows[2].estacao, rows[2].valorConv, rows[2].intervaloLeituraMin) == ("", "", None, None)
    assert (rows[3].codVar, rows[3].valorConv, rows[3].intervaloLeituraMin) == (None, None, None)
    assert (rows[4].codVar, rows[4].valorConv, rows[4].intervaloLeituraMin) == ("T1", None, 15)


def test_landing_fail_policy_raises(spark):
    p = _payloads(spark, [(200, DIRTY)])
    with pytest.raises(Exception):
        N.normalize_landing(N.records_of_ok_payloads(p), on_error="fail").collect()


def test_strict_rejects_whole_payload(spark):
    good = json.dumps([{"codVar": 5, "valorConv": "2.5"}, {"tag": None}])
    p = _payloads(spark, [(200, DIRTY), (200, good), (200, '{"valorConv": null}'), (401, "Unauthorized")])
    rows, rejected = N.normalize_strict(p)
    got = sorted((r.payload_id, r.pos, r.codVar, r.tag, r.valorConv, r.intervaloLeituraMin) for r in rows.collect())
    assert got == [(1, 0, "5", "", 2.5, 0.0), (1, 1, "", None, 0.0, 0.0)]
    assert sorted((r.payload_id, r.reason) for r in rejected.collect()) == [(0, "null_number"), (2, "null_number")]


def test_classify_and_quarantine_shapes(spark):
    bodies = ["[]", '{"a": 1}', '[{"a": 1}, 2]', "Unauthorized", "", '"x"', "null", '[{"a":1}', '{"a":1,"a":2}',
              '[{"valorConv": "NaN"}]', '[{"data": "31/12/2024 10:00"}]', '[{"data": ""}]']
    p = _payloads(spark, [(200, b) for b in bodies])
    kinds = {r.payload_id: (r.kind, r.n_elements, r.n_objects) for r in P.classify_payloads(p).collect()}
    assert kinds[0] == ("empty", 0, 0)
    assert kinds[1] == ("object", 1, 1)
    assert kinds[2] == ("array", 2, 1)
    assert kinds[3][0] == kinds[4][0] == kinds[7][0] == "malformed"
    assert kinds[5][0] == kinds[6][0] == "other"
    assert kinds[8] == ("object", 1, 1)
    reasons = {r.payload_id: r.reason for r in N.quarantine_payloads(p).collect()}
    assert reasons == {3: "malformed", 4: "malformed", 7: "malformed", 5: "not_records", 6: "not_records",
                       9: "bad_number", 10: "bad_time"}


def test_repeated_key_keeps_last_value(spark):
    p = _payloads(spark, [(200, '[{"valorConv": 1, "valorConv": 2}]')])
    assert N.normalize_lenient(N.records_of_ok_payloads(p)).collect()[0].valorConv == 2.0


def test_slice_edges_land_once(spark):
    t0 = dt.datetime(2025, 1, 1, 3, 0)
    edge = "2025-01-02T00:00:00.000-03:00"
    schema = ("payload_id long, request_id long, slice_from timestamp, slice_to timestamp, attempt int, "
              "http_status int, fetched_at timestamp, body string")
    body = json.dumps([{"data": "2025-01-01T00:00:00.000-03:00", "valorConv": 1}, {"data": edge, "valorConv": 2}])
    body2 = json.dumps([{"data": edge, "valorConv": 2}])
    rows = [(1, 9, t0, t0 + dt.timedelta(days=1), 1, 200, t0, body),
            (2, 9, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=2), 1, 200, t0, body2),
            (3, 9, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=2), 2, 200, t0 + dt.timedelta(hours=1), body2)]
    landed, _q = land_payloads(spark.createDataFrame(rows, schema), dt.datetime(2025, 2, 1))
    assert sorted(r.valorConv for r in landed.collect()) == [1.0, 2.0]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_stored_payloads_match_plain_python(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    p = spark.read.parquet(f"{folder}/history_payloads.parquet")
    ok = [r for r in p.collect() if r.http_status == 200]
    want_lenient = {(r.payload_id, pos): B.lenient(rec) for r in ok for pos, rec in (B.records(r.body) or [])}
    got = {(r.payload_id, r.pos): r for r in N.normalize_lenient(N.records_of_ok_payloads(p)).collect()}
    assert set(got) == set(want_lenient)
    for k, want in want_lenient.items():
        row = got[k].asDict()
        row["data"] = _utc(row["data"])
        assert {f: row[f] for f in B.FIELDS} == want, k
    want_q = {r.payload_id: B.reject_reason(r.body) for r in ok}
    got_q = {r.payload_id: r.reason for r in N.quarantine_payloads(p).collect()}
    assert got_q == {k: v for k, v in want_q.items() if v}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_payload_reason_counts_match_plain_python(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    p = spark.read.parquet(f"{folder}/history_payloads.parquet")
    ok = [r for r in p.collect() if r.http_status == 200]
    per_request = Counter(r.request_id for r in ok)
    reasons = Counter((r.request_id, B.reject_reason(r.body)) for r in ok)
    want = sorted((req, why, n, per_request[req]) for (req, why), n in reasons.items() if why)
    got = [tuple(r) for r in RQ.payload_reason_counts(p).collect()]
    assert got == want


def test_text_after_a_json_value_is_invalid(spark):
    from gaugeworks.functions.jsonfns import parse_body, prepare

    bodies = ['[{"a": 1}]', " {} ", "null", '[{"a": 1}] trailing', "[{}][{}]", "{}}", "502 Bad Gateway", "1, 2", "", None]
    df = prepare(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"))
    assert [r.i for r in df.where(parse_body("body").isNotNull()).orderBy("i").collect()] == [0, 1, 2]


def test_time_text_with_a_line_break_is_refused(spark):
    from gaugeworks.functions.timefns import TIME_TEXT_PATTERN

    rows = spark.createDataFrame([("2025-01-01T00:00:00Z",), ("2025-01-01T00:00:00Z\n",)], "t string")
    assert rows.where(rows.t.rlike(TIME_TEXT_PATTERN)).count() == 1
