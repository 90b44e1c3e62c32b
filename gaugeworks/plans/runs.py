"""Whole runs: the packaged daily run, the stand-alone export, the library
landing call with verification, and reuse of a stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import normalize as N
from gaugeworks.operators import reports as RP
from gaugeworks.operators import stats as S
from gaugeworks.operators.landing import land_payloads
from gaugeworks.operators.payloads import ok_payloads
from gaugeworks.sinks import catalog as C
from gaugeworks.sinks import files as FS
from gaugeworks.session import fresh_dir


def append_batch(
    spark: SparkSession, batch: DataFrame, rejected: DataFrame, spec: C.TableSpec, run_ts: dt.datetime,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a batch to its landing table and return the rows written.

    What was rejected and the landing receipt are kept in ``out_dir`` under
    ``quarantine`` and ``landing_receipt``.  The batch should be stored rows.  A
    failed write leaves its receipt and then fails the run.
    """
    out = out_dir or fresh_dir(spark, "landing-run")
    rejected.write.parquet(f"{out}/quarantine")
    receipt = C.land_with_receipt(spark, batch, spec, run_ts)
    receipt.write.json(f"{out}/landing_receipt", timestampFormat=C.RECEIPT_TIMES)
    result = receipt.first()
    if result.status != "success":
        raise RuntimeError(f"nothing landed in {spec.full_name}: {result.error}")
    return C.conform_schema(batch, spec.columns)


def land_complete(
    spark: SparkSession, batch: DataFrame, spec: C.TableSpec, out_dir: str | None = None
) -> DataFrame:
    """Write the rows that have all required values to their table, and return the others.

    These are kept in ``out_dir`` under ``incomplete``, unchanged, with the names of the
    values they lack as ``faltando``.  One bad row never stops the rest.  The batch is read
    once for either part, so it should be stored rows.
    """
    path = f"{out_dir or fresh_dir(spark, 'incomplete-rows')}/incomplete"
    judged = batch.withColumn("faltando", C.missing_required(spec.columns))
    judged.where(F.size("faltando") > 0).write.parquet(path)
    C.write_table(spark, judged.where(F.size("faltando") == 0).drop("faltando"), spec.catalog, spec.table_name,
                  spec.write_mode, spec.merge_schema, spec.partition_by)
    return spark.read.schema(judged.schema).parquet(path)


def packaged_daily_run(
    spark: SparkSession, payloads: DataFrame, spec: C.TableSpec, run_ts: dt.datetime, out_dir: str | None = None
) -> tuple[DataFrame, dict]:
    """Save raw bodies, write lenient rows as CSV, summarise by station, and
    land the raw payloads by the spec with a receipt.  Landing starts from
    the raw bodies, not from the cleaned frame.

    Returns the rows landed and the paths of the side outputs.
    """
    out = out_dir or fresh_dir(spark, "daily-run")
    ok = FS.persisted(ok_payloads(payloads))
    try:
        FS.write_raw_bodies(ok, f"{out}/raw_bodies")
        lenient = N.normalize_lenient(N.records_of_ok_payloads(ok))
        FS.write_csv(lenient, f"{out}/lenient_csv")
        RP.summary_report(lenient).write.mode("overwrite").json(f"{out}/summary_report")
        batch, quarantine = land_payloads(ok, run_ts)
    finally:
        ok.unpersist()
    landed = append_batch(spark, batch, quarantine, spec, run_ts, out)
    return landed, {"folder": out, "receipt": f"{out}/landing_receipt"}


def standalone_export_run(
    spark: SparkSession, payloads: DataFrame, base: str, run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Build strict and lenient rows from one read of the payloads, compute
    global and per-station statistics over the strict rows, and export the
    timestamped snapshot.  Returns the strict rows and the rejected payloads."""
    ok = FS.persisted(ok_payloads(payloads))
    try:
        strict, rejected = N.normalize_strict(ok)
        lenient = N.normalize_lenient(N.records_of_ok_payloads(ok))
        folder = f"{base.rstrip('/')}/{FS.snapshot_folder_name(run_ts)}"
        S.global_stats(strict).write.mode("overwrite").json(f"{folder}/global_stats.json")
        S.station_variables(strict).write.mode("overwrite").json(f"{folder}/station_variables.json")
        rejected.write.mode("overwrite").json(f"{folder}/rejected_payloads.json")
        FS.export_snapshot(spark, strict, lenient, ok, base, run_ts)
    finally:
        ok.unpersist()
    return FS.read_parquet(spark, f"{folder}/measurements.parquet"), rejected


def land_and_verify(spark: SparkSession, payloads: DataFrame, spec: C.TableSpec, run_ts: dt.datetime) -> DataFrame:
    """Land payloads by a table spec, then verify the table: row count,
    column listing, a five-row preview and per-station statistics, as one
    report row."""
    batch, _quarantine = land_payloads(payloads, run_ts)
    receipt = C.land_with_receipt(spark, batch, spec, run_ts, raise_errors=True)
    name = C.qualified_name(spec.catalog, spec.table_name)
    table = C.read_table(spark, name)
    schema = F.array(*[
        F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
        for f in table.schema.fields
    ])
    preview = table.limit(5).agg(F.collect_list(F.to_json(F.struct(*table.columns))).alias("p")).scalar()
    stations = (
        S.station_stats(table)
        .agg(F.collect_list(F.struct("estacao", "total_medicoes", "valor_medio", "valor_minimo", "valor_maximo")).alias("s"))
        .scalar()
    ) if {"estacao", "valorConv"} <= set(table.columns) else F.lit(None)
    return receipt.select(
        "status",
        "full_table_name",
        "records_processed",
        table.agg(F.count(F.lit(1))).scalar().alias("n_rows"),
        schema.alias("columns"),
        preview.alias("preview"),
        stations.alias("station_stats"),
    )


def load_or_ingest(spark: SparkSession, name: str, payloads: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Reuse table ``name`` when it exists and has rows; otherwise land the
    stored payloads, create the table with exactly those rows and return
    them.  Running it twice writes the table at most once."""
    if spark.catalog.tableExists(name) and not spark.table(name).isEmpty():
        return spark.table(name)
    parts = name.split(".")
    catalog, table = (parts[0], parts[1]) if len(parts) == 2 else ("default", parts[0])
    rows, _quarantine = land_payloads(payloads, run_ts)
    qualified = C.write_table(spark, rows, catalog, table, mode="overwrite" if spark.catalog.tableExists(name) else "error")
    return spark.table(qualified)
