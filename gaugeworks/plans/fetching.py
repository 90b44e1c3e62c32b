"""Fetch history over several runs, each asking only for the slices still open.

Every run adds its attempts to a log and lands its answers as one unit, both below the
same folder.  What is open follows from the log, so no slice is ever given up, and a run
that was stopped can be started again under its name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.plans.ingest import SLICE, committed_slices, land_unit
from gaugeworks.sources.rest import FETCH_SCHEMA, Transport, fetch_slices

REFUSED = 403
_LOG = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FETCH_SCHEMA.fields)}, payload_id long, run string"


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """All attempts so far, with the ``run`` that made them."""
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def _tried(log: DataFrame) -> DataFrame:
    return log.groupBy(*SLICE).agg(F.count("*").alias("attempts"), F.bool_or(F.col("http_status") == 200).alias("answered"),
                                   F.bool_or(F.col("http_status") == REFUSED).alias("refused"))


def open_slices(slices: DataFrame, log: DataFrame) -> DataFrame:
    """The slices without an answer or refusal, with the ``attempts`` made so far."""
    known = slices.join(_tried(log), SLICE, "left").fillna({"attempts": 0, "answered": False, "refused": False})
    return known.where("not answered and not refused").drop("answered", "refused")


def fetch_run(slices: DataFrame, root: str, run: str, transport: Callable[[], Transport], run_ts, attempts: int = 1, **options) -> None:
    """Ask for every open slice up to ``attempts`` times and land what is answered.

    ``options`` are those of ``fetch_slices``.
    """
    spark = slices.sparkSession
    before = open_slices(slices, fetch_log(spark, root).where(F.col("run") != run))
    made = fetch_slices(before, transport, max_attempts=attempts, **options)
    number = F.col("attempt") + F.coalesce("attempts", F.lit(0)).cast("int")
    made = made.join(before.select(*SLICE, "attempts"), SLICE).withColumn("attempt", number).withColumn("payload_id", F.xxhash64(*SLICE, "attempt"))
    made.drop("attempts").write.mode("overwrite").parquet(f"{root}/log/run={run}")
    land_unit(spark, fetch_log(spark, root).where(F.col("run") == run).drop("run"), root, f"fetch-{run}", run_ts)


def slice_states(slices: DataFrame, root: str) -> DataFrame:
    """What became of every slice: ``landed``, ``rejected``, ``refused`` or ``open``, the attempts made and the records landed."""
    spark = slices.sparkSession
    known = slices.select(*SLICE).join(_tried(fetch_log(spark, root)), SLICE, "left")
    landed = committed_slices(spark, root)
    if landed is None:
        landed = spark.createDataFrame([], "request_id long, slice_from timestamp, n_landed long, reason string")
    known = known.join(landed.select(*SLICE, "n_landed", "reason", F.lit(True).alias("done")), SLICE, "left")
    state = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("done"), "landed").when(F.col("refused"), "refused").otherwise("open")
    none = F.lit(0).cast("long")
    return known.select(*SLICE, state.alias("state"), F.coalesce("attempts", none).alias("attempts"), F.coalesce("n_landed", none).alias("n_landed"))
