"""Distributed algorithms checked against plain-Python versions on small rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import quantiles as Q
from gaugeworks.operators import robust as RB
from gaugeworks.operators import series as R


def _values(spark):
    rnd = random.Random(11)
    rows = []
    for g, n in (("a", 300), ("b", 1), ("c", 2), (None, 57), ("", 40)):
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(-50, 50), 7, 7, 7, rnd.gauss(0, 1e6)]))))
    rows.append(("a", None))
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_exact_quantiles_match_numpy(spark):
    df, rows = _values(spark)
    close = [("close", 1e6 + i * 1e-9) for i in range(0, 5000, 7)] + [("tiny", i * 5e-324) for i in range(-3, 9)]
    rows += close
    df = df.union(spark.createDataFrame(close, df.schema))
    got = {r.g: r for r in Q.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [25, 50, 75], method="linear")
        assert got[g].n == len(vals)
        assert [got[g].q1, got[g].q2, got[g].q3] == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_boxplot_plan_pairs_no_rows_and_runs_no_job(spark):
    readings = spark.range(1000).select(F.col("id").cast("double").alias("valorConv"))
    spark.sparkContext.setJobGroup("boxplot-plan", "plan only")
    plot = Q.boxplot_stats(readings, [])
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("boxplot-plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    plan = plot._jdf.queryExecution().executedPlan().toString()
    assert not started and "NestedLoop" not in plan and "Cartesian" not in plan


def test_boxplot_on_empty_input(spark):
    empty = spark.createDataFrame([], "valorConv double")
    r = Q.boxplot_stats(empty, []).collect()
    assert len(r) == 1 and r[0].n == 0 and r[0].q1 is None and r[0].n_outliers is None


def test_consecutive_pairs_across_bucket_edges(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 1)
    pts = {}
    for key in ("x", "y", None):
        times = sorted({t0 + dt.timedelta(minutes=rnd.randint(0, 5000)) for _ in range(60)})
        pts[key] = [(key, t, float(i)) for i, t in enumerate(times)]
    rows = [r for v in pts.values() for r in v]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = sorted(
        ((r.k or ""), r.prev_t, r.t, r.prev_v, r.v)
        for r in R.consecutive_pairs(df, ["k"], "t", ["v"], bucket_micros=3_600_000_000).collect()
    )
    want = sorted(((k or ""), a[1], b[1], a[2], b[2]) for k, v in pts.items() for a, b in zip(v, v[1:]))
    assert got == want


def _clip(values, k=3.0):
    vals = list(values)
    rounds = 0
    while len(vals) >= 2:
        m = sum(vals) / len(vals)
        s = (sum((x - m) ** 2 for x in vals) / (len(vals) - 1)) ** 0.5
        kept = [x for x in vals if abs(x - m) <= k * s]
        if len(kept) == len(vals):
            break
        vals, rounds = kept, rounds + 1
    return vals, rounds


def test_sigma_clipping_matches_plain_python(spark):
    rnd = random.Random(2)
    rows = []
    for st in ("A", "B", None, ""):
        rows += [(st, rnd.gauss(100, 5)) for _ in range(200)]
        rows += [(st, 10_000.0), (st, 180.0), (st, 160.0)]
    rows += [("C", 1.0), ("D", 1.0), ("D", 1.0), ("E", None)]
    df = spark.createDataFrame(rows, "estacao string, valorConv double")
    got = {r.estacao: r for r in RB.sigma_clipped_stats(df).collect()}
    for st in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == st and v is not None]
        if not vals:
            assert st not in got
            continue
        kept, rounds = _clip(vals)
        r = got[st]
        assert (r.n_inicial, r.n_final, r.rodadas) == (len(vals), len(kept), rounds)
        assert r.media == pytest.approx(sum(kept) / len(kept))


def test_many_clipping_rounds_do_not_pile_up(spark):
    values = [float(i) for i in range(40)] + [10.0**i for i in range(4, 20)]
    rows = [("A", v) for v in values] + [("B", 1.0), ("B", 2.0)]
    got = RB.sigma_clipped_stats(spark.createDataFrame(rows, "estacao string, valorConv double"))
    kept, rounds = _clip(values)
    assert rounds > 10
    assert sorted((r.estacao, r.n_inicial, r.n_final, r.rodadas) for r in got.collect()) == [("A", 56, len(kept), rounds), ("B", 2, 2, 0)]
    assert got.rdd.getNumPartitions() <= 10  # not one or more for each round


def test_anomaly_scores_flag_spikes(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("I", "HistPressao", "1", t0 + dt.timedelta(hours=i), 400.0 + (i % 7)) for i in range(200)]
    rows += [("I", "HistPressao", "1", t0 + dt.timedelta(hours=300), 4000.0),
             ("I", "HistPressao", "1", t0 + dt.timedelta(hours=301), -50.0)]
    df = spark.createDataFrame(rows, "idIntegracao string, tag string, codVar string, data timestamp, valorConv double")
    flagged = sorted(r.valorConv for r in RB.anomaly_scores(df).where("anomalia").collect())
    assert flagged == [-50.0, 4000.0]


def test_overall_summary_without_columns(spark):
    from gaugeworks.operators import stats as S

    made_up = spark.createDataFrame([("x", 1.0), ("y", None), ("z", 3.0)], "estacao string, valorConv double")
    row = S.overall_summary(made_up.withColumn("_i", F.monotonically_increasing_id()), order_col="_i").collect()[0]
    assert (row.estacao, row.total_medicoes, row.valor_medio, row.valor_minimo, row.valor_maximo) == ("x", 3, 2.0, 1.0, 3.0)
    no_station = S.overall_summary(made_up.drop("estacao")).collect()[0]
    assert no_station.estacao == "N/A" and no_station.total_medicoes == 3
    no_value = S.overall_summary(made_up.drop("valorConv")).collect()[0]
    assert (no_value.valor_medio, no_value.valor_minimo, no_value.valor_maximo) == (0.0, 0.0, 0.0)


def _landing_row(**values):
    from gaugeworks.schema import LANDING_COLUMNS

    return tuple(values.get(c) for c in LANDING_COLUMNS)


def test_upsert_matches_plain_python_rules(spark):
    from gaugeworks.operators.dedup import MERGE_KEY, upsert_readings
    from gaugeworks.schema import LANDING_COLUMNS, LANDING_SCHEMA

    t0 = dt.datetime(2025, 1, 1, 12, 0)
    later = t0 + dt.timedelta(days=2)

    def row(i, tag, var, v, coleta=t0, desc="x"):
        return _landing_row(codVar=var, tag=tag, idIntegracao=i, data=t0, valorConv=v,
                            descricao=desc, data_coleta=coleta)

    table = [
        row("A", "HistTotal", "1", 1.0), row("A", "HistTotal", "1", 1.0),   # key A, repeated
        row("B", "HistTotal", "1", 2.0), row("B", "HistTotal", "1", 2.0),   # key B, not in the batch
        row("A", None, "1", 9.0),                                           # unkeyed table row
        row("A", "histtotal", "1", 4.0),                                    # key text differs from A
    ]
    batch = [
        row("A", "HistTotal", "1", None), row("A", "HistTotal", "1", 5.0),
        row("C", "HistTotal", "1", 3.0, later, "late"), row("C", "HistTotal", "1", 3.0, t0, "early"),
        row("C", "HistTotal", "1", 3.0, None, "none"),
        row("A", "HistTotal", None, 7.0), row("A", "HistTotal", None, 7.0),   # unkeyed batch rows
    ]

    def key(r):
        return tuple(r[LANDING_COLUMNS.index(k)] for k in MERGE_KEY)

    def rank(r):
        v, c = r[LANDING_COLUMNS.index("valorConv")], r[LANDING_COLUMNS.index("data_coleta")]
        return (v is not None, v if v is not None else 0.0, c is not None, -(c.timestamp() if c else 0.0))

    keyed = [r for r in batch if None not in key(r)]
    best = {}
    for r in keyed:
        if key(r) not in best or rank(r) > rank(best[key(r)]):
            best[key(r)] = r
    want = [r for r in table if key(r) not in best] + list(best.values())
    unkeyed = [r for r in batch if None in key(r)]
    table_unkeyed = [r for r in table if None in key(r)]
    for r in unkeyed:
        if r in table_unkeyed:
            table_unkeyed.remove(r)
        else:
            want.append(r)

    t = spark.createDataFrame(table, LANDING_SCHEMA)
    b = spark.createDataFrame(batch, LANDING_SCHEMA)
    once = upsert_readings(t, b).persist()
    assert sorted(map(repr, once.collect())) == sorted(
        repr(spark.createDataFrame([r], LANDING_SCHEMA).first()) for r in want
    )
    chosen = {r.idIntegracao: r.descricao for r in once.where("idIntegracao = 'C'").collect()}
    assert chosen == {"C": "early"}
    assert sorted(map(repr, upsert_readings(once, b).collect())) == sorted(map(repr, once.collect()))


def test_batch_audit_counts_a_batch_appended_twice(spark):
    from gaugeworks.operators.dedup import ingest_batch_audit
    from gaugeworks.schema import LANDING_SCHEMA

    day = dt.datetime(2025, 1, 1, 12, 0)
    first, second = day + dt.timedelta(hours=1), day + dt.timedelta(days=5)
    batch1 = [
        _landing_row(idIntegracao="A", tag="HistTotal", data=day, valorConv=1.0,
                     data_coleta=first, processamento_timestamp=first),
        _landing_row(idIntegracao="B", tag="HistTotal", data=day, valorConv=2.0,
                     data_coleta=first, processamento_timestamp=first),
    ]
    late = [_landing_row(idIntegracao="A", tag="HistTotal", data=day, valorConv=3.0,
                         data_coleta=second, processamento_timestamp=second)]
    unstamped = [_landing_row(idIntegracao=None, tag="HistTotal", data=None, valorConv=None)]
    rows = batch1 + batch1 + late + unstamped
    got = [tuple(r) for r in ingest_batch_audit(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()]
    assert got == [
        (None, None, 1, 1, 0, 0, 0),
        (first, first, 4, 2, 2, 2, 0),
        (second, second, 1, 1, 0, 1, 1),
    ]


def test_canonical_unit_consumption_leaves_other_units_out(spark):
    t0 = dt.datetime(2025, 1, 1, 12)
    h = lambda n: t0 + dt.timedelta(hours=n)
    rows = [
        ("A", "1", "m³", h(0), 10.0),
        ("A", "1", "M3 ", h(1), 12.0),
        ("A", "1", "m3", h(1), 11.0),
        ("A", "1", "kPa", h(2), 999.0),
        ("A", "1", "m3", h(3), 15.0),
        ("A", "1", None, h(4), 1.0),
        ("A", "1", "Nm3/h", h(5), 5.0),
        ("A", "1", "m³", h(6), 14.0),
        ("A", "1", "m³", h(7), 20.0),
        ("A", "1", "m³", h(16), 30.0),
        ("B", "1", "kPa", h(0), 1.0),
        ("B", "1", "kPa", h(1), 2.0),
    ]
    df = spark.createDataFrame(
        [("HistTotal", i, c, u, t, v, "S") for i, c, u, t, v in rows],
        "tag string, idIntegracao string, codVar string, unidade string, data timestamp, valorConv double, estacao string",
    )
    got = {(r.estacao, r.dia): (r.consumo_total, r.n_pairs) for r in R.daily_consumption_canonical_units(df).collect()}
    assert got == {("S", dt.date(2025, 1, 1)): (11.0, 3), ("S", dt.date(2025, 1, 2)): (10.0, 1)}


def test_scored_readings_are_not_sorted_for_their_model(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(None, "HistVazao", "1", t0 + dt.timedelta(hours=i), float(i % 3)) for i in range(30)]
    scores = RB.anomaly_scores(spark.createDataFrame(rows, "idIntegracao string, tag string, codVar string, data timestamp, valorConv double"))
    # Only the readings themselves meet the finished model in the last join.
    assert "ShuffledHashJoin" in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.count() == 30
