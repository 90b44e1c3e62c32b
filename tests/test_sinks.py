"""File round trips, table write modes, schema growth, partitions and specs."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeworks.schema import LANDING_SCHEMA
from gaugeworks.sinks import catalog as C
from tests.compare import assert_same_rows


def _readings(spark, odd):
    return spark.read.parquet(f"{odd}/meter_readings.parquet")


def _name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_write_modes(spark, odd):
    df = _readings(spark, odd)
    n = df.count()
    name = _name()
    q = C.write_table(spark, df, "lab_modes", name, "append")
    C.write_table(spark, df, "lab_modes", name, "append")
    assert spark.table(q).count() == 2 * n
    C.write_table(spark, df.limit(5), "lab_modes", name, "overwrite")
    assert spark.table(q).count() == 5
    with pytest.raises(RuntimeError):
        C.write_table(spark, df, "lab_modes", name, "error")
    C.write_table(spark, df, "lab_modes", name, "ignore")
    assert spark.table(q).count() == 5
    with pytest.raises(ValueError):
        C.write_table(spark, df, "", name, "append")
    with pytest.raises(ValueError):
        C.write_table(spark, df, "lab_modes", None, "append")


def test_schema_growth_and_type_conflict(spark, odd):
    df = _readings(spark, odd)
    name = _name()
    q = C.write_table(spark, df, "lab_merge", name, "append")
    grown = df.limit(4).withColumn("qualidade", F.lit("ESTIMADO"))
    with pytest.raises(ValueError):
        C.write_table(spark, grown, "lab_merge", name, "append", merge_schema=False)
    C.write_table(spark, grown, "lab_merge", name, "append", merge_schema=True)
    table = spark.table(q)
    assert table.columns[-1] == "qualidade"
    assert table.where("qualidade IS NOT NULL").count() == 4
    assert table.count() == df.count() + 4
    clash = df.limit(1).withColumn("valorConv", F.lit("text"))
    before = spark.table(q).columns
    with pytest.raises(TypeError):
        C.write_table(spark, clash.withColumn("novo", F.lit(1)), "lab_merge", name, "append", merge_schema=True)
    assert spark.table(q).columns == before


def test_partitioned_write_keeps_blank_and_null_apart(spark, odd):
    base = _readings(spark, odd).limit(50)
    made_up = base.limit(2).withColumn("idIntegracao", F.lit("")).unionByName(
        base.limit(3).withColumn("idIntegracao", F.lit(None).cast("string"))
    )
    df = base.unionByName(made_up)
    name = _name()
    q = C.write_table(spark, df, "lab_parts", name, "append", partition_by=["idIntegracao"])
    back = C.read_table(spark, q)
    assert_same_rows(back.select(*df.columns).collect(), df.collect())
    assert back.where(F.col("idIntegracao") == "").count() == 2
    assert back.where(F.col("idIntegracao").isNull()).count() == 3
    some_id = [r.idIntegracao for r in base.select("idIntegracao").collect() if r.idIntegracao][0]
    plan = spark.table(q).where(F.col("idIntegracao") == some_id)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(idIntegracao" in plan


def test_conform_schema_specs(spark, small):
    readings = spark.read.parquet(f"{small}/meter_readings.parquet")
    specs = spark.read.parquet(f"{small}/table_specs.parquet")
    full = C.conform_schema(readings, C.load_spec(specs, 1).columns)
    assert [f.dataType.simpleString() for f in full.schema.fields] == [
        f.dataType.simpleString() for f in LANDING_SCHEMA.fields]
    typed = C.conform_schema(readings, C.load_spec(specs, 5).columns)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "string", "int", "timestamp", "string"]
    assert typed.where("ativo IS NOT NULL").count() == 0
    with pytest.raises(ValueError):
        C.conform_schema(readings, C.load_spec(specs, 9).columns)
    required = C.conform_schema(readings, C.load_spec(specs, 6).columns)
    with pytest.raises(Exception):
        required.collect()


def test_receipts(spark, small):
    specs = spark.read.parquet(f"{small}/table_specs.parquet")
    batch = spark.read.parquet(f"{small}/meter_readings.parquet")
    spec = C.load_spec(specs, 2)
    spec.table_name = _name()
    r = C.land_with_receipt(spark, batch, spec, dt.datetime(2025, 7, 1)).collect()[0]
    assert r.status == "success" and r.records_processed == batch.count() == r.total_records_in_table
    assert r.columns == ["codVar", "tag", "valorConv", "data_coleta"] and r.error is None
    bad = C.load_spec(specs, 8)
    e = C.land_with_receipt(spark, batch, bad, dt.datetime(2025, 7, 1)).collect()[0]
    assert e.status == "error" and e.records_processed is None and "invalid" in e.error


def test_histogram_without_values_is_empty(spark):
    from gaugeworks.operators import stats as S

    empty = spark.createDataFrame([(None,)], "valorConv double")
    assert S.value_histogram(empty).count() == 0


def test_merge_replaces_table_atomically(spark, odd):
    from gaugeworks.operators.dedup import upsert_readings
    from gaugeworks.operators.landing import land_payloads

    table = _readings(spark, odd)
    name = C.write_table(spark, table, "lab_merge2", _name(), "error")
    batch, _q = land_payloads(spark.read.parquet(f"{odd}/history_payloads.parquet"), dt.datetime(2025, 7, 1))
    want = upsert_readings(table, batch).collect()
    C.replace_table_contents(spark, name, upsert_readings(spark.table(name), batch))
    assert_same_rows(spark.table(name).collect(), want)


def test_partitioned_table_takes_a_second_batch_and_is_replaced(spark):
    name = f"parts_{uuid.uuid4().hex[:8]}"
    batch = spark.createDataFrame([("a", 1), ("", 2)], "k string, v int")
    for _ in range(2):
        table = C.write_table(spark, batch, "parts_ns", name, "append", True, ["k"])
    assert sorted((r.k, r.v) for r in C.read_table(spark, table).collect()) == [("", 2), ("", 2), ("a", 1), ("a", 1)]
    C.replace_table_contents(spark, table, batch.limit(1))
    assert C.read_table(spark, table).count() == 1


def test_overwrite_adds_columns_and_type_conflicts_always_fail(spark):
    name = f"types_{uuid.uuid4().hex[:8]}"
    table = C.write_table(spark, spark.createDataFrame([(1.5,)], "v double"), "parts_ns", name)
    C.write_table(spark, spark.createDataFrame([(2.5, "x")], "v double, w string"), "parts_ns", name, "overwrite")
    assert [tuple(r) for r in C.read_table(spark, table).collect()] == [(2.5, "x")]
    with pytest.raises(TypeError):
        C.write_table(spark, spark.createDataFrame([("x",)], "v string"), "parts_ns", name, "append", False)
