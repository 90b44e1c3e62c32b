"""Streaming versions of the landing and monitoring jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.operators import stats as S
from gaugeworks.plans.ingest import SLICE, land_unit, landed_rows
from gaugeworks.schema import READING_FIELDS, SERIES_KEY
from gaugeworks.streaming.common import (
    latest_version,
    newest_rows,
    replace_each_batch,
    run_to_end,
    use_disk_backed_state,
)


def station_stats_stream(stream: DataFrame, root: str) -> DataFrame:
    """Keep per-station statistics current; returns the latest result."""
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    agg = S.filter_not_null(stream).groupBy("estacao").agg(
        F.count(F.lit(1)).alias("total_medicoes"),
        F.avg("valorConv").alias("valor_medio"),
        F.min("valorConv").alias("valor_minimo"),
        F.max("valorConv").alias("valor_maximo"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(replace_each_batch(f"{root}/result", ["estacao"]))
    run_to_end(writer, f"{root}/checkpoint")
    return newest_rows(spark, f"{root}/result", ["estacao"])


def quality_counts_stream(stream: DataFrame, root: str) -> DataFrame:
    """Keep the completeness counts current; returns the latest one-row result."""
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    agg = S.quality_counts(stream)
    writer = agg.writeStream.outputMode("complete").foreachBatch(replace_each_batch(f"{root}/result"))
    run_to_end(writer, f"{root}/checkpoint")
    return latest_version(spark, f"{root}/result")


def reading_key(df: DataFrame):
    """A 256-bit digest of the twelve reading fields (NULL kept apart from '').

    Streaming state then holds 32-byte keys instead of whole readings.
    Numeric zeros are written as ``0.0`` first, so ``-0.0`` and ``0.0`` are
    the same reading, as they are under SQL equality."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def field(c: str):
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)
        if isinstance(types.get(c), T.TimestampType):
            return F.unix_micros(c).alias(c)  # JSON text would keep milliseconds only
        return F.col(c)

    return F.sha2(F.to_json(F.struct(*[field(c) for c in READING_FIELDS])), 256)


def dedup_stream(stream: DataFrame, root: str) -> DataFrame:
    """Pass each distinct reading on once (the first copy to arrive) into a
    Parquet file sink, whose commit log makes the output exactly-once."""
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    keyed = stream.withColumn("_reading", reading_key(stream)).dropDuplicates(["_reading"]).drop("_reading")
    writer = keyed.writeStream.format("parquet").option("path", f"{root}/result").outputMode("append")
    run_to_end(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def fetch_monitor_stream(stream: DataFrame, root: str) -> DataFrame:
    """Track fetch outcomes live: a streaming aggregate per slice keeps the
    slice table current; the per-request view is computed from it."""
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    per_slice = stream.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("http_status") == 200).cast("int")).alias("ok"),
        F.max("fetched_at").alias("last_at"),
    )
    writer = per_slice.writeStream.outputMode("update").foreachBatch(replace_each_batch(f"{root}/slices", SLICE))
    run_to_end(writer, f"{root}/checkpoint")
    slices = newest_rows(spark, f"{root}/slices", SLICE)
    return slices.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.sum("ok").cast("long").alias("n_ok"),
        (F.count(F.lit(1)) - F.sum("ok")).cast("long").alias("n_failed"),
        F.sum("attempts").cast("long").alias("n_attempts"),
        F.max("last_at").alias("last_fetched_at"),
    )


def hourly_avg_stream(stream: DataFrame, root: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly mean per series; an hour is closed once the event-time
    watermark (latest reading time minus ``lateness``) passes its end, and
    readings arriving after that are dropped.  Readings dated after their own
    collection (clock errors) are left out, as one of them would close all hours
    before it."""
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    collected = F.coalesce("data_coleta", "processamento_timestamp", F.current_timestamp())
    agg = (
        stream.where(F.col("valorConv").isNotNull() & (F.col("data") <= collected))
        .withWatermark("data", lateness)
        .groupBy(*SERIES_KEY, F.window("data", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("valorConv").alias("valor_medio"))
        .select(*SERIES_KEY, F.col("w.start").alias("hora"), "n", "valor_medio")
    )
    writer = agg.writeStream.format("parquet").option("path", f"{root}/result").outputMode("append")
    run_to_end(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def late_arrivals_stream(stream: DataFrame, root: str, hours: float = 48.0,
                         lateness: str = "6 hours") -> DataFrame:
    """Per integration and collection day: readings, readings collected more
    than ``hours`` after their reading time, and the longest delay.

    A collection day is closed, and its rows emitted once, when the watermark
    on ``data_coleta`` (latest collection time minus ``lateness``) passes the
    day's end; rows collected for an already closed day are dropped.
    """
    spark = stream.sparkSession
    use_disk_backed_state(spark)
    delay = (F.unix_micros("data_coleta") - F.unix_micros("data")) / F.lit(3_600_000_000.0)
    agg = (
        stream.where(F.col("data").isNotNull() & F.col("data_coleta").isNotNull())
        .select("idIntegracao", "data_coleta", delay.alias("_delay"))
        .withWatermark("data_coleta", lateness)
        .groupBy("idIntegracao", F.window("data_coleta", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("_delay") > F.lit(float(hours))).alias("n_late"),
            F.max("_delay").alias("max_delay_hours"),
        )
        .select("idIntegracao", F.col("w.start").alias("dia_coleta"), "n_readings", "n_late", "max_delay_hours")
    )
    writer = agg.writeStream.format("parquet").option("path", f"{root}/result").outputMode("append")
    run_to_end(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def _land_batch(root: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        land_unit(batch.sparkSession, batch, root, f"b{batch_id:08d}", run_ts)

    return land


def land_payloads_stream(stream: DataFrame, root: str) -> DataFrame:
    """Land history responses as they arrive.

    Each micro-batch lands the first successful response of every slice not
    landed before, then records those slices as done.  A replayed batch
    rewrites its own unit, and readers only see units whose progress marker
    exists, so a restart neither loses nor repeats a slice.
    """
    writer = stream.writeStream.foreachBatch(_land_batch(root))
    run_to_end(writer, f"{root}/checkpoint")
    return landed_rows(stream.sparkSession, root)
