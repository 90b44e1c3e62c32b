"""Jobs on meters, requests and revisions, against plain Python over the odd tables and made-up rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from gaugeworks.operators import conditions, history, metering, requests
from gaugeworks.operators.landing import parsed_records
from gaugeworks.operators.payloads import first_ok_per_slice
from gaugeworks.plans import jobs
from tests.compare import assert_same_rows

LOCAL, HOUR, DAY = dt.timedelta(hours=3), dt.timedelta(hours=1), dt.timedelta(days=1)
T0 = dt.datetime(2025, 1, 31, 22)
ROW = "idIntegracao string, codMed string, tag string, data timestamp, valorConv double, intervaloLeituraMin int, data_coleta timestamp, codVar string"


@pytest.fixture(scope="module", params=["odd", "made up"])
def rows(spark, odd, request):
    """Corrector readings as stored, and a meter with late readings, holes, falls and idle counters."""
    if request.param == "odd":
        return spark.read.parquet(f"{odd}/corrector_readings.parquet")
    made, total = [], 100.0
    for i in range(400):
        at = T0 + i * HOUR / 2
        total += (i % 7) * (i % 50 > 9)  # the first ten of every fifty add nothing
        seen = at + (DAY * (i % 6) if i % 5 == 0 else HOUR)
        if i % 37 > 3:
            made.append(("m", "1", "HistTotal", at, 5.0 if i == 200 else total, 30, seen if i % 11 else None, "1"))
        if i % 41:
            made.append(("m", "1", "histvazao" if i % 43 == 0 else "HistVazao", at, 2.0 * (i % 7), 30, seen, None))
    made += made[:50] + [("m", "2", "HistTotal", T0, 7.0, None, None, "1"), ("m", "1", "HistTotal", T0 + 9 * HOUR, 1e6, 30, T0 + 9 * DAY, "1")]
    return spark.createDataFrame(made, ROW)


def counters(rows):
    """Counter readings of each meter: (time, value, collected at)."""
    found = defaultdict(list)
    for r in rows.collect():
        if r.tag == "HistTotal" and r.data and (r.valorConv or 0) > 0 and r.idIntegracao and r.codMed:
            found[r.idIntegracao, r.codMed].append((r.data, r.valorConv, r.data_coleta))
    return found


def compared(rows):
    """Comparisons of each meter in order of time: (start, end, flow, minutes, increment)."""
    values, flows, found = defaultdict(dict), defaultdict(dict), defaultdict(list)
    for meter, points in counters(rows).items():
        for at, value, _ in points:
            values[meter][at] = max(value, values[meter].get(at, 0))
    for r in rows.collect():
        if r.tag == "HistVazao" and r.data and r.valorConv is not None and (r.intervaloLeituraMin or 0) > 0 and r.idIntegracao and r.codMed:
            own = flows[r.idIntegracao, r.codMed]
            own[r.data] = max((r.valorConv, r.intervaloLeituraMin), own.get(r.data, (float("-inf"), 0)))
    for meter, own in flows.items():
        for end, (flow, minutes) in sorted(own.items()):
            start = end - dt.timedelta(minutes=minutes)
            if values[meter].get(end, -1) >= values[meter].get(start, float("inf")):
                found[meter].append((start, end, flow, minutes, values[meter][end] - values[meter][start]))
    return found


def test_unmetered_gas(rows):
    want = []
    for meter, found in compared(rows).items():
        for still, run in groupby(found, lambda c: c[2] > 0 and c[4] == 0):
            run = list(run)
            if still:
                want.append((*meter, run[0][0], run[-1][1], len(run), sum(c[2] * c[3] / 60 for c in run)))
    assert want
    assert_same_rows(metering.unmetered_gas(rows).collect(), want)


def test_network_peak_load(rows):
    months, totals, network = defaultdict(dict), defaultdict(float), defaultdict(list)
    for r in metering.hourly_load_profile(rows).collect():
        month = (r.hora - LOCAL).date().replace(day=1)
        months[month, r.idIntegracao, r.codMed][r.hora] = r.volume
        totals[r.hora] += r.volume
    for hour, total in totals.items():
        network[(hour - LOCAL).date().replace(day=1)].append((hour, total))
    want = []
    for (month, *meter), own in months.items():
        top = max(t for _, t in network[month])
        hour, total = min(p for p in network[month] if p[1] >= top * (1 - 1e-9))
        at_peak = own.get(hour, 0.0)
        want.append((month, *meter, hour, at_peak, at_peak / total if total else None, max(own.values())))
    assert want
    assert_same_rows(metering.network_peak_load(rows).collect(), want)


def test_closed_day_corrections(rows):
    def volume(points, day):
        best = {}
        for at, value, _ in points:
            best[at] = max(value, best.get(at, 0))
        times = sorted(best)
        rises = [best[b] - best[a] for a, b in zip(times, times[1:]) if (b - LOCAL).date() == day and best[b] >= best[a]]
        return sum(rises) if rises else None

    want = []
    for meter, points in counters(rows).items():
        for day in {(at - LOCAL).date() for at, *_ in points}:
            closing = dt.datetime.combine(day, dt.time()) + LOCAL + 3 * DAY
            known = [p for p in points if p[2] and p[2] < closing]
            late = {p[0] for p in points if (p[0] - LOCAL).date() == day} - {p[0] for p in known}
            want.append((*meter, day, len(late), volume(known, day), volume(points, day)))
    assert any(w[3] for w in want) and any(w[4] != w[5] for w in want)
    assert_same_rows(metering.closed_day_corrections(rows).collect(), want)


def test_refill_requests(rows):
    names = {"histtotal": "HistTotal", "histvazao": "HistVazao"}
    times, steps, holes = defaultdict(set), defaultdict(Counter), defaultdict(list)
    for r in rows.collect():
        if r.data and r.idIntegracao and r.codMed and (r.tag or "").lower() in names:
            key = (r.idIntegracao, r.codMed, names[r.tag.lower()])
            times[key].add(r.data)
            steps[key][r.intervaloLeituraMin or 0] += (r.intervaloLeituraMin or 0) > 0
    for key, found in times.items():
        n, minutes = max((n, -m) for m, n in steps[key].items())
        step, ordered = dt.timedelta(minutes=-minutes), sorted(found)
        for a, b in zip(ordered, ordered[1:]):
            if n and b - a >= 2 * step:
                first, last = ((t.replace(minute=0, second=0, microsecond=0), t) for t in (a + step, b))
                holes[key[0]].append((first[0], last[0] + HOUR * (last[0] < last[1]), key[2]))
    want, text = [], lambda t: (t - LOCAL).strftime("%Y-%m-%dT%H:%M:%S.000-03:00")
    for meter, found in holes.items():
        merged = []
        for a, b, tag in sorted(found):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]), merged[-1][2] | {tag})
            else:
                merged.append((a, b, {tag}))
        want += [(meter, tuple(sorted(tags)), text(a), text(b), "h", "val") for a, b, tags in merged]
    assert want
    got = requests.refill_requests(rows)
    assert_same_rows(got.collect(), want)


def test_refill_requests_can_run(spark, small):
    asked = jobs.refill_requests(spark, small).selectExpr("monotonically_increasing_id() AS request_id", "*")
    assert requests.request_validation(asked).where("reason is not null").isEmpty() and not asked.isEmpty()


def test_flow_operating_conditions(spark, odd):
    made = [("u", tag, T0 + i * 5 * HOUR, float(i % 3), cod) for i in range(40)
            for tag, cod in (("HistVazao", "1"), ("HistVazao", None), ("HistPressao" if i % 9 == 4 else "HistTemp" if i % 4 == 1 else "x", str(i % 2)))]
    made = spark.createDataFrame(made + made[:9], "idIntegracao string, tag string, data timestamp, valorConv double, codVar string")
    for rows in (made, spark.read.parquet(f"{odd}/meter_readings.parquet")):
        flows, known = {}, defaultdict(list)
        for r in rows.collect():
            if r.data and r.valorConv is not None and r.idIntegracao:
                if r.tag == "HistVazao":
                    key = (r.idIntegracao, r.codVar, r.data)
                    flows[key] = max(r.valorConv, flows.get(key, r.valorConv))
                known[r.idIntegracao, r.tag].append((r.data, r.valorConv))
        want = []
        for (meter, cod, at), flow in flows.items():
            latest = [max((p for p in known[meter, tag] if p[0] <= at), default=(None, None)) for tag in ("HistPressao", "HistTemp")]
            want.append((meter, cod, at, flow, *(x for p in latest for x in reversed(p))))
        assert want
        assert_same_rows(conditions.flow_operating_conditions(rows).collect(), want)


def test_revised_readings(spark, small):
    asked = {r.request_id: (r.groupBy, r.calcBy) for r in spark.read.parquet(f"{small}/history_requests.parquet").collect()}
    records = parsed_records(first_ok_per_slice(spark.read.parquet(f"{small}/history_payloads.parquet"))).where("in_slice")
    answers = defaultdict(list)
    for r in records.collect():
        key = (r.idIntegracao, r.tag, r.codVar, r.data)
        if None not in key and r.valorConv is not None:
            answers[(*key, *asked.get(r.request_id, (None, None)))].append((r.fetched_at, r.valorConv, r.payload_id))
    want = []
    for key, found in answers.items():
        if len({v for _, v, _ in found}) > 1:
            first = min(at for at, *_ in found)
            want.append((*key, len({p for *_, p in found}), max(v for at, v, _ in found if at == first), max(found)[1], max(found)[0]))
    assert_same_rows(jobs.revised_readings(spark, small).collect(), want)


def test_revisions_of_one_grain(spark):
    t = [T0 + i * HOUR for i in range(3)]
    made = [(1, 10, t[0], 1.0), (2, 11, t[1], 2.0), (2, 11, t[1], 3.0), (3, 12, t[2], 9.0), (1, 13, t[2], 1.0), (4, 14, t[0], 5.0), (5, 15, t[1], 5.0), (1, 16, t[2], None)]
    records = spark.createDataFrame([(r, p, at, "u", "t", "1", T0, v) for r, p, at, v in made],
                                    "request_id long, payload_id long, fetched_at timestamp, idIntegracao string, tag string, codVar string, data timestamp, valorConv double")
    asked = spark.createDataFrame([(1, "h", "val"), (2, "h", "val"), (2, "h", "val"), (3, "d", "avg")], "request_id long, groupBy string, calcBy string")
    got = history.revised_readings(records, asked).collect()
    assert [tuple(r) for r in got] == [("u", "t", "1", T0, "h", "val", 3, 1.0, 1.0, t[2])]


def test_trend_has_a_row_for_missing_times(spark):
    made = spark.createDataFrame([(T0, 1.0), (T0 + HOUR, None), (T0 + 9 * HOUR, 4.0), (None, 2.0), (None, None)], "data timestamp, valorConv double")
    from gaugeworks.operators.stats import daily_trend_all_days
    start = dt.datetime(2025, 1, 31, 3)
    assert [tuple(r) for r in daily_trend_all_days(made).collect()] == [(None, 2.0, 2), (start, 1.0, 2), (start + DAY, 4.0, 1)]
