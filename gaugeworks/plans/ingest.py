"""Restartable landing of history responses, unit by unit.

A unit of work (a share of the slices, a month, a stream's batch, a fetch run)
first writes its rows and rejections to folders of its own and only then its
progress marker: the slices it holds and what became of them.  Readers see only
units with a marker, so a run stopped at any point leaves nothing half landed.  A
unit takes the slices that no other unit holds, so started again it writes the same
rows to the same place.  Nothing is deleted: an unfinished unit's folder is simply
never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from gaugeworks.functions.timefns import local_month
from gaugeworks.operators.landing import landing_rows, parsed_records, rejected_payloads
from gaugeworks.operators.payloads import first_ok_per_slice, ok_payloads
from gaugeworks.schema import LANDING_COLUMNS, LANDING_SCHEMA
from gaugeworks.sinks.catalog import blanks_as_marker, blanks_restored

SLICE = ["request_id", "slice_from"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_slices(spark: SparkSession, root: str) -> DataFrame | None:
    """The slices of finished units with ``n_landed`` and, for a rejected response, its ``reason``."""
    return _read_or_none(spark, f"{root}/progress")


def landed_rows(spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of all committed units, in the landing schema."""
    progress = committed_slices(spark, root)
    if progress is None or _read_or_none(spark, f"{root}/data") is None:
        return spark.createDataFrame([], LANDING_SCHEMA)
    data = spark.read.schema(StructType([*LANDING_SCHEMA.fields]).add("unit", "string")).parquet(f"{root}/data")
    units = F.broadcast(progress.select("unit").distinct())
    return blanks_restored(data.join(units, "unit", "left_semi").select(*LANDING_COLUMNS), partition_by)


def land_unit(spark: SparkSession, payloads: DataFrame, root: str, unit: str, run_ts, partition_by: tuple[str, ...] = ()) -> None:
    """Land the responses of all slices that no other unit has landed, as ``unit``."""
    done = committed_slices(spark, root)
    if done is not None:
        payloads = payloads.join(done.where(F.col("unit") != unit).select(*SLICE), SLICE, "left_anti")
    chosen = first_ok_per_slice(payloads)
    records = parsed_records(chosen)
    rows = blanks_as_marker(landing_rows(records, run_ts), partition_by)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/data/unit={unit}")
    rejected_payloads(records).write.mode("overwrite").parquet(f"{root}/quarantine/unit={unit}")
    found = records.groupBy("payload_id").agg(F.count_if("in_slice").alias("n_landed"), F.max("reason").alias("reason"))
    marker = chosen.select("payload_id", *SLICE).join(found, "payload_id", "left").fillna(0, "n_landed")
    marker.select(*SLICE, "n_landed", "reason").write.mode("overwrite").parquet(f"{root}/progress/unit={unit}")


def pending_slices(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Slices with a successful response that no committed unit holds."""
    slices = ok_payloads(payloads).select(*SLICE).distinct()
    done = committed_slices(spark, root)
    return slices if done is None else slices.join(done.select(*SLICE), SLICE, "left_anti")


def land_units(
    spark: SparkSession,
    payloads: DataFrame,
    root: str,
    run_ts,
    n_units: int = 4,
    max_units: int | None = None,
) -> int:
    """Land pending slices in ``n_units`` units; stop after ``max_units``
    units when given.  Returns the number of units committed."""
    run = uuid.uuid4().hex[:8]
    pending = pending_slices(spark, payloads, root).withColumn(
        "_u", F.pmod(F.xxhash64(*SLICE), F.lit(n_units))
    ).checkpoint()
    committed = 0
    for k in range(n_units):
        if max_units is not None and committed >= max_units:
            break
        unit_slices = pending.where(F.col("_u") == k).select(*SLICE)
        land_unit(spark, payloads.join(unit_slices, SLICE, "left_semi"), root, f"{run}-{k}", run_ts)
        committed += 1
    return committed


def resume_landing(spark: SparkSession, payloads: DataFrame, root: str, run_ts, n_units: int = 4) -> DataFrame:
    """Finish an interrupted landing under ``root`` and return all landed rows."""
    land_units(spark, payloads, root, run_ts, n_units)
    return landed_rows(spark, root)


RECEIPT = "mes date, payloads_rejected long, records_processed long, total_records_in_table long"


def monthly_backfill(spark: SparkSession, payloads: DataFrame, root: str, run_ts, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Land stored responses in one run per local month of their fetch, earliest first.

    All runs append to the same table below ``root``, partitioned by ``partition_by``.  A slice
    fetched again in a later month lands once.  Returns each run's receipt: responses
    rejected, rows appended and rows in the table afterwards.  A backfill that was
    stopped can simply be run again: months with nothing new are left as they are, and
    a response that came late joins its month.
    """
    dated = payloads.withColumn("_mes", local_month("fetched_at"))
    months = sorted(r["_mes"] for r in dated.select("_mes").distinct().collect())  # a few a year
    for month in months:
        unit, fetched = f"month-{month:%Y-%m}", dated.where(F.col("_mes") == month).drop("_mes")
        done = committed_slices(spark, root)
        if done is None or done.where(F.col("unit") == unit).isEmpty() or not pending_slices(spark, fetched, root).isEmpty():
            land_unit(spark, fetched, root, unit, run_ts, partition_by)
        so_far, own = committed_slices(spark, root).where(F.col("unit") <= unit), F.col("unit") == unit
        landed = lambda when: F.coalesce(F.sum(F.when(when, F.col("n_landed"))), F.lit(0))
        receipt = so_far.agg(F.count_if(own & F.col("reason").isNotNull()), landed(own), landed(F.lit(True))).first()
        spark.createDataFrame([(month, *receipt)], RECEIPT).write.mode("overwrite").parquet(f"{root}/receipts/run={unit}")
    if not months:
        return spark.createDataFrame([], RECEIPT)
    return spark.read.schema(RECEIPT).parquet(f"{root}/receipts").drop("run")
