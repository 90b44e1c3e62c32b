"""Jobs over a data folder holding the stored tables.

Each function takes ``(spark, folder)`` (plus optional parameters with the
project's defaults), reads the tables it needs with ``spark.read.parquet``
and returns the lazy result DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import answers as AN
from gaugeworks.operators import conditions as CO
from gaugeworks.operators import history as H
from gaugeworks.operators import metering as M
from gaugeworks.operators import payloads as P
from gaugeworks.operators import normalize as N
from gaugeworks.operators import dedup as D
from gaugeworks.operators import quantiles as Q
from gaugeworks.operators import requests as RQ
from gaugeworks.operators import series as R
from gaugeworks.operators import stations as ST
from gaugeworks.operators import stats as S
from gaugeworks.operators import patterns as PT
from gaugeworks.operators import reports as RP
from gaugeworks.operators import robust as RB
from gaugeworks.operators.landing import land_payloads, parsed_records
from gaugeworks.operators.landing import landing_audit as audit_landing
from gaugeworks.plans import daily_stats as DS
from gaugeworks.plans import ingest as IN
from gaugeworks.plans import runs as RUNS
from gaugeworks.schema import LANDING_SCHEMA
from gaugeworks.session import fresh_dir
from gaugeworks.sinks import catalog as C
from gaugeworks.sinks import days as DAYS
from gaugeworks.sinks import files as FS
from gaugeworks.sources import csv_snapshots as CS
from gaugeworks.sources import tables
from gaugeworks.streaming import common as SC
from gaugeworks.streaming import jobs as SJ

# Fixed run time used when a job is run without one, so reruns are repeatable.
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


# -- statistics over the landed table ---------------------------------------

def station_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_stats(tables.readings(spark, folder))


def order_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per station, largest count first."""
    return S.readings_per_station(tables.readings(spark, folder))


def earliest_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Reading counts of the ``n`` earliest local days."""
    return S.earliest_days(tables.readings(spark, folder), n)


def global_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.global_stats(tables.readings(spark, folder))


def station_variables(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_variables(tables.readings(spark, folder))


def approx_station_variables(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_station_variables(tables.readings(spark, folder))


def daily_summary(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return S.daily_summary(tables.readings(spark, folder), n)


def daily_trend(spark: SparkSession, folder: str, n: int | None = 15) -> DataFrame:
    return S.daily_trend(tables.readings(spark, folder), n)


def daily_trend_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_trend_all_days(tables.readings(spark, folder))


def value_summary_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return S.value_summary_by_unit(tables.readings(spark, folder))


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.quality_counts(tables.readings(spark, folder))


def integration_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.integration_quality_counts(tables.readings(spark, folder))


def value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return S.value_bands(tables.readings(spark, folder))


def station_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_value_bands(tables.readings(spark, folder))


def station_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_daily_stats(tables.readings(spark, folder))


def monthly_station_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_station_report(tables.readings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, hours: float = 48.0) -> DataFrame:
    return S.late_arrivals(tables.readings(spark, folder), hours)


def integration_staleness(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return S.integration_staleness(tables.readings(spark, folder), run_ts)


def overall_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.readings(spark, folder).select(
        "*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_stored_at")
    )
    return S.overall_summary(df, order_col="_stored_at")


def value_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return S.value_agreement(tables.readings(spark, folder))


def value_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return S.value_histogram(tables.readings(spark, folder), bins)


def time_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.time_series(tables.readings(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return S.preview_rows(tables.readings(spark, folder), n)


def filter_not_null(spark: SparkSession, folder: str, column: str = "valorConv") -> DataFrame:
    return S.filter_not_null(tables.readings(spark, folder), column)


def history_filter(
    spark: SparkSession,
    folder: str,
    integration_id: str = "UMG-CNTR-000007-01",
    tags: tuple[str, ...] = ("HistTotal", "HistVazao"),
    start: dt.datetime = dt.datetime(2024, 11, 1, 3, 0, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2025, 7, 1, 3, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return S.history_filter(tables.readings(spark, folder), integration_id, list(tags), start, end)


def table_scan(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The landed readings as stored: the catalog table ``name`` when given
    (blank partition values restored), else the folder's readings table."""
    return C.read_table(spark, name) if name else tables.readings(spark, folder)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.table_profile(tables.readings(spark, folder))


def adhoc_sql(spark: SparkSession, folder: str, view: str = "leituras", query: str | None = None) -> DataFrame:
    """Expose the readings as a temporary view and run the user's SQL on it."""
    tables.readings(spark, folder).createOrReplaceTempView(view)
    text = query or (
        f"SELECT tag, count(*) AS n, avg(valorConv) AS valor_medio FROM {view} GROUP BY tag"
    )
    return spark.sql(text)


# -- raw payloads and cleaning ----------------------------------------------

def json_payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    return P.classify_payloads(tables.payloads(spark, folder))


def payload_explode(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_records(tables.payloads(spark, folder))


def normalize_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_lenient(N.records_of_ok_payloads(tables.payloads(spark, folder)))


def project_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return N.project_defaults(N.records_of_ok_payloads(tables.payloads(spark, folder)))


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return N.coerce_timestamp(N.records_of_ok_payloads(tables.payloads(spark, folder)))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return N.coerce_numeric(N.records_of_ok_payloads(tables.payloads(spark, folder)))


def normalize_landing(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_landing(N.records_of_ok_payloads(tables.payloads(spark, folder)), "null")


def normalize_strict(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Readings of wholly valid responses; the others are listed at ``rejected_path``."""
    rows, rejected = N.normalize_strict(tables.payloads(spark, folder))
    rejected.write.parquet(rejected_path or fresh_dir(spark, "rejected-payloads"))
    return rows


def value_summary(spark: SparkSession, folder: str) -> DataFrame:
    lenient = N.normalize_lenient(N.records_of_ok_payloads(tables.payloads(spark, folder)))
    v = F.col("valorConv")
    return lenient.agg(
        F.count(v).alias("n"),
        F.avg(v).alias("valor_medio"),
        F.min(v).alias("valor_minimo"),
        F.max(v).alias("valor_maximo"),
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return N.quarantine_payloads(tables.payloads(spark, folder))


def landing_spec(folder: str) -> C.TableSpec:
    """The landing table of a data folder; each folder has its own."""
    return C.TableSpec("landing", f"history_{zlib.crc32(folder.rstrip('/').encode()):08x}")


def land_history_payloads(
    spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS, spec: C.TableSpec | None = None, out_dir: str | None = None
) -> DataFrame:
    """Append the stored responses' readings to the landing table and return
    the rows appended; rejected payloads and the receipt are kept in ``out_dir``."""
    rows, quarantine = land_payloads(tables.payloads(spark, folder), run_ts)
    return RUNS.append_batch(spark, rows, quarantine, spec or landing_spec(folder), run_ts, out_dir)


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every stored response and its records."""
    return audit_landing(tables.payloads(spark, folder))


def monthly_landing_backfill(spark: SparkSession, folder: str, spec_id: int = 7, run_ts=DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Land the stored responses in monthly runs, into one table with the specification's
    partitions; returns the receipts.  Rejected responses are kept below ``root``."""
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    return IN.monthly_backfill(spark, tables.payloads(spark, folder), root or fresh_dir(spark, "backfill"), run_ts, tuple(spec.partition_by))


def validated_landing(spark: SparkSession, folder: str, spec_id: int = 6, out_dir: str | None = None) -> DataFrame:
    """Land the readings that have all values their table requires, in a new table, and return the others."""
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    spec.table_name = f"{spec.table_name}_{uuid.uuid4().hex[:8]}"
    return RUNS.land_complete(spark, tables.readings(spark, folder), spec, out_dir)


def audit_stamp(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    readings = tables.readings(spark, folder)
    return N.landing_frame(readings, run_ts)


# -- series -------------------------------------------------------------------

def resample_avg(spark: SparkSession, folder: str, grain: str = "h") -> DataFrame:
    return R.resample_avg(tables.readings(spark, folder), grain)


def resample_value(spark: SparkSession, folder: str, grain: str = "h") -> DataFrame:
    return R.resample_value(tables.readings(spark, folder), grain)


def hourly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_consumption(tables.readings(spark, folder))


def daily_consumption_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_consumption_by_station(tables.readings(spark, folder))


def daily_consumption_canonical_units(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_consumption_canonical_units(tables.readings(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.series_gaps(tables.readings(spark, folder))


def integration_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.integration_daily_coverage(tables.readings(spark, folder))


def flow_counter_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and day, the volume counted beside the volume its flow implies."""
    return M.flow_counter_check(tables.corrector_readings(spark, folder))


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume of each meter, without holes."""
    return M.hourly_load_profile(tables.corrector_readings(spark, folder))


def unmetered_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a counter stood still while gas flowed, and the volume lost."""
    return M.unmetered_gas(tables.corrector_readings(spark, folder))


def network_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the network's busiest hour and every meter's share in it."""
    return M.network_peak_load(tables.corrector_readings(spark, folder))


def closed_day_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's daily volume as known when the day was closed, and as it is now."""
    return M.closed_day_corrections(tables.corrector_readings(spark, folder))


def flow_operating_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow reading with the latest pressure and temperature of its metering point."""
    return CO.flow_operating_conditions(tables.readings(spark, folder))


# -- distributions --------------------------------------------------------------

def value_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    return Q.boxplot_stats(tables.readings(spark, folder), [])


def value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that the box plot shows as outliers."""
    return Q.outlier_rows(tables.readings(spark, folder))


def tag_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    return Q.boxplot_stats(tables.readings(spark, folder), ["tag"])


def approx_value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_quartiles(tables.readings(spark, folder))


def approx_station_median(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_group_median(tables.readings(spark, folder), "estacao")


# -- repeats, requests and stations ---------------------------------------------

def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedup_readings(tables.readings(spark, folder))


def ingest_batch_audit(spark: SparkSession, folder: str, hours: float = 48.0) -> DataFrame:
    return D.ingest_batch_audit(tables.readings(spark, folder), hours)


def upsert_readings(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Merge the stored responses' readings into a table kept by day at ``root`` and
    return the table afterwards.  Without ``root`` a new table of the stored readings
    is merged into.  Days without a response's reading aren't written."""
    if root is None:
        root = fresh_dir(spark, "readings-by-day")
        D.store_by_day(tables.readings(spark, folder), root)
    batch, _quarantine = land_payloads(tables.payloads(spark, folder), run_ts)
    D.merge_into_days(batch, root)
    return DAYS.read_days(spark, root, LANDING_SCHEMA).drop("dia")


def refresh_daily_stats(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS, root: str | None = None, name: str = "responses") -> DataFrame:
    """Bring the daily station statistics kept at ``root`` up to date with the stored
    responses' readings.  Without ``root`` they are first built from the stored readings."""
    if root is None:
        root = fresh_dir(spark, "daily-stats")
        DS.create(tables.readings(spark, folder), root)
    batch, _quarantine = land_payloads(tables.payloads(spark, folder), run_ts)
    DS.refresh(batch, root, name)
    return DS.read(spark, root)


def answer_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every stored request from the landed readings instead of the service."""
    return AN.answer_requests(tables.requests(spark, folder), tables.readings(spark, folder))


def consolidated_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history from the landed table, the stored responses and the old exports."""
    readings = tables.readings(spark, folder).withColumn("coletado_em", F.col("data_coleta"))
    answers = parsed_records(P.first_ok_per_slice(tables.payloads(spark, folder))).where("in_slice").withColumn("coletado_em", F.col("fetched_at"))
    exports = tables.csv_exports(spark, folder)
    exported, _rejected = CS.csv_to_landing(exports, None, keep=("export_id",))
    exported = exported.join(exports.select("export_id", F.col("exported_at").alias("coletado_em")), "export_id")
    return H.consolidated_history({"tabela": readings, "resposta": answers, "exportacao": exported})


def revised_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings for which the service gave different values in different responses."""
    records = parsed_records(P.first_ok_per_slice(tables.payloads(spark, folder))).where("in_slice")
    return H.revised_readings(records, tables.requests(spark, folder))


def refill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to the service for what is missing in the landed corrector readings."""
    return RQ.refill_requests(tables.corrector_readings(spark, folder))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    return RQ.request_validation(tables.requests(spark, folder))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return RQ.fetch_outcomes(tables.requests(spark, folder), tables.payloads(spark, folder))


def slice_refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    return RQ.slice_refetch_list(tables.payloads(spark, folder))


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ST.station_name_variants(tables.readings(spark, folder))


def code_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ST.code_spelling_variants(tables.readings(spark, folder))


def station_variables_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return ST.station_variables_canonical(tables.readings(spark, folder))


def payload_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RQ.payload_reason_counts(tables.payloads(spark, folder))


# -- files, tables and reports --------------------------------------------------

def parquet_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "parquet-sink")
    FS.write_parquet(tables.readings(spark, folder), path)
    return FS.read_parquet(spark, path)


def csv_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "csv-sink")
    readings = tables.readings(spark, folder)
    FS.write_csv(readings, path)
    return FS.read_csv(spark, path, LANDING_SCHEMA)


def raw_json_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "raw-json-sink")
    FS.write_raw_bodies(P.ok_payloads(tables.payloads(spark, folder)), path)
    return FS.read_raw_bodies(spark, path)


def snapshot_export(spark: SparkSession, folder: str, base: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    base = base or fresh_dir(spark, "snapshots")
    ok = FS.persisted(P.ok_payloads(tables.payloads(spark, folder)))
    try:
        strict, _rejected = N.normalize_strict(ok)
        lenient = N.normalize_lenient(N.records_of_ok_payloads(ok))
        return FS.export_snapshot(spark, strict, lenient, ok, base, run_ts)
    finally:
        ok.unpersist()


def summary_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "summary-report")
    report = RP.summary_report(tables.readings(spark, folder))
    report.write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.exploration_report(tables.readings(spark, folder))


def conform_schema(spark: SparkSession, folder: str, spec_id: int = 1) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    return C.conform_schema(tables.readings(spark, folder), spec.columns)


def table_write_modes(
    spark: SparkSession, folder: str, spec_id: int = 1, mode: str | None = None, table: str | None = None
) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    name = table or f"{spec.table_name}_{uuid.uuid4().hex[:8]}"
    qualified = C.write_table(spark, tables.readings(spark, folder), spec.catalog, name, mode or spec.write_mode)
    return C.read_table(spark, qualified)


def table_partitioned_write(spark: SparkSession, folder: str, spec_id: int = 7) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    name = f"{spec.table_name}_{uuid.uuid4().hex[:8]}"
    batch = C.conform_schema(tables.readings(spark, folder), spec.columns)
    qualified = C.write_table(spark, batch, spec.catalog, name, "append", spec.merge_schema, spec.partition_by)
    return C.read_table(spark, qualified)


def landing_receipt(spark: SparkSession, folder: str, spec_id: int = 1, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    batch, _quarantine = land_payloads(tables.payloads(spark, folder), run_ts)
    receipt = C.land_with_receipt(spark, batch, spec, run_ts)
    path = fresh_dir(spark, "landing-receipt")
    exact = {"timestampFormat": C.RECEIPT_TIMES}
    receipt.write.json(path, **exact)
    return spark.read.schema(C.RECEIPT_SCHEMA).json(path, **exact)


def csv_scan(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Typed records of the stored exports; rejected records are counted per file at ``rejected_path``."""
    rows, rejected = CS.csv_scan(tables.csv_exports(spark, folder))
    rejected.write.parquet(rejected_path or fresh_dir(spark, "csv-rejected"))
    return rows


def csv_exports_to_table(
    spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS, spec: C.TableSpec | None = None, out_dir: str | None = None
) -> DataFrame:
    """Append the stored exports' records to the landing table and return the rows
    appended; the receipt and the rejected records per file are kept in ``out_dir``."""
    rows, rejected = CS.csv_to_landing(tables.csv_exports(spark, folder), run_ts)
    return RUNS.append_batch(spark, rows, rejected, spec or landing_spec(folder), run_ts, out_dir)


# -- whole runs -------------------------------------------------------------------

def packaged_daily_run(spark: SparkSession, folder: str, spec_id: int = 1, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    batch, _outputs = RUNS.packaged_daily_run(spark, tables.payloads(spark, folder), spec, run_ts)
    return batch


def standalone_export_run(spark: SparkSession, folder: str, base: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    strict, _rejected = RUNS.standalone_export_run(
        spark, tables.payloads(spark, folder), base or fresh_dir(spark, "export-run"), run_ts
    )
    return strict


def land_and_verify(spark: SparkSession, folder: str, spec_id: int = 1, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    spec = C.load_spec(tables.table_specs(spark, folder), spec_id)
    spec.table_name = f"{spec.table_name}_{uuid.uuid4().hex[:8]}"
    return RUNS.land_and_verify(spark, tables.payloads(spark, folder), spec, run_ts)


def load_or_ingest(spark: SparkSession, folder: str, name: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The landed readings: the catalog table ``name``, or without a name the
    folder's readings table.  When that is missing or empty, the stored responses
    are landed first, in ``name`` or in a table of the folder's own."""
    if name is None:
        stored = tables.stored_or_none(spark, folder, tables.READINGS)
        if stored is not None and not stored.isEmpty():
            return stored
        name = f"default.readings_{landing_spec(folder).table_name}"
    return RUNS.load_or_ingest(spark, name, tables.payloads(spark, folder), run_ts)


# -- streams ------------------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, name: str):
    return SC.read_stream(spark, tables.table_path(folder, name))


def stream_station_stats(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.station_stats_stream(_stream(spark, folder, tables.READINGS), fresh_dir(spark, "stream-station-stats"))


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.quality_counts_stream(_stream(spark, folder, tables.READINGS), fresh_dir(spark, "stream-quality"))


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.dedup_stream(_stream(spark, folder, tables.READINGS), fresh_dir(spark, "stream-dedup"))


def stream_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.fetch_monitor_stream(_stream(spark, folder, tables.PAYLOADS), fresh_dir(spark, "stream-fetch-monitor"))


def stream_hourly_avg_watermark(spark: SparkSession, folder: str, lateness: str = "6 hours") -> DataFrame:
    return SJ.hourly_avg_stream(_stream(spark, folder, tables.READINGS), fresh_dir(spark, "stream-hourly"), lateness)


def stream_late_arrivals(spark: SparkSession, folder: str, hours: float = 48.0,
                         lateness: str = "6 hours") -> DataFrame:
    return SJ.late_arrivals_stream(_stream(spark, folder, tables.READINGS), fresh_dir(spark, "stream-late"),
                                   hours, lateness)


def stream_land_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.land_payloads_stream(_stream(spark, folder, tables.PAYLOADS), fresh_dir(spark, "stream-landing"))


# -- robust statistics and patterns -----------------------------------------------

def sigma_clipped_station_stats(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    return RB.sigma_clipped_stats(tables.readings(spark, folder), "estacao", "valorConv", k)


def reading_anomaly_scores(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    return RB.anomaly_scores(tables.readings(spark, folder), threshold)


def daily_profile_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return PT.daily_profile_clusters(tables.readings(spark, folder), k)


def consumption_forecast(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    return PT.consumption_forecast(tables.readings(spark, folder), horizon_days)
