"""Removing repeated readings and merging batches into the landing table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.schema import AUDIT_FIELDS, LANDING_COLUMNS, LANDING_SCHEMA, READING_FIELDS
from gaugeworks.session import spread
from gaugeworks.sinks.days import day_of, dealt_by_day, read_days, write_days

MERGE_KEY = ["idIntegracao", "tag", "codVar", "data"]


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (the twelve reading fields, NULL equal to
    NULL), keeping the copy collected first: earliest ``data_coleta``, then
    earliest ``processamento_timestamp``; NULL stamps count as latest.

    The rows are dealt by a hash of their series and day before they are grouped: most
    readings are there once, and grouping them first in the tasks that read
    them would spill nearly the whole table.  Readings of a series arrive together,
    so they stay side by side in the shuffle and compress well.  Idempotent.
    """
    order = F.struct(
        F.col("data_coleta").isNull().alias("_cn"),
        F.col("data_coleta").alias("data_coleta"),
        F.col("processamento_timestamp").isNull().alias("_pn"),
        F.col("processamento_timestamp").alias("processamento_timestamp"),
    )
    # The hash and the time lead the grouping keys: grouping is unchanged (the hash is
    # a function of the fields), but sorts rarely compare texts.  Rows without a time
    # are dealt by value too, as a series may have any number of them.
    timeless = F.when(F.col("data").isNull(), F.col("valorConv"))
    return (
        spread(readings.withColumn("_h", F.xxhash64("idIntegracao", "tag", "codVar", day_of("data"), timeless)), "_h")
        .groupBy("_h", "data", *(c for c in READING_FIELDS if c != "data"))
        .agg(F.min(order).alias("_first"))
        .select(
            *READING_FIELDS,
            F.col("_first.data_coleta").alias("data_coleta"),
            F.col("_first.processamento_timestamp").alias("processamento_timestamp"),
        )
    )


def _by_day(readings: DataFrame, n_rows: int) -> DataFrame:
    """Readings with their ``dia`` and a hash ``_h`` of their series, dealt by both."""
    series = F.xxhash64("idIntegracao", "tag", "codVar")
    return dealt_by_day(readings.withColumn("dia", day_of("data")).withColumn("_h", series), n_rows, "_h")


def _merged(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``upsert_readings`` with their ``dia``, sorted by day and series.

    Stored and new rows are dealt once, together.  Each task then settles the keys it holds
    and can write its days, and rows in this order take little room in shuffles and files.
    """
    has_key = F.lit(True)
    for k in MERGE_KEY:
        has_key = has_key & F.col(k).isNotNull()
    table, batch = table.select(*LANDING_COLUMNS), batch.select(*LANDING_COLUMNS)
    # Unkeyed batch rows already in the table (a repeated merge) are not
    # appended again.  Only table rows with a NULL key part can equal them,
    # so the multiset difference reads just those rows.
    unkeyed_new = batch.where(~has_key).exceptAll(table.where(~has_key))
    rows = table.unionByName(unkeyed_new).withColumn("_new", F.lit(False)).unionByName(
        batch.where(has_key).withColumn("_new", F.lit(True)))
    # The batch row with the largest value comes first, then the earliest collection,
    # then the row's own fields so that ties always resolve the same way.
    rest = [c for c in LANDING_COLUMNS if c not in MERGE_KEY]
    key = Window.partitionBy("dia", "_h", *MERGE_KEY).orderBy(
        F.desc("_new"), F.desc("valorConv"), F.asc_nulls_last("data_coleta"), *[F.desc(c) for c in rest])
    return (
        _by_day(rows, table.count() + batch.count())
        .select(*LANDING_COLUMNS, "dia", F.first("_new").over(key).alias("_replaced"), F.row_number().over(key).alias("_n"))
        .where("not _replaced or _n = 1")
        .select(*LANDING_COLUMNS, "dia")
    )


def upsert_readings(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The landing table after merging a batch on ``(idIntegracao, tag, codVar, data)``.

    Batch rows sharing a key are reduced to the one with the largest value
    (NULL smallest).  Table rows whose key matches a batch key are replaced
    by that batch row; other table rows stay, repeats included.  Batch rows
    with a NULL key column never match and are appended.  Merging the same
    batch twice gives the same table.
    """
    return _merged(table, batch).drop("dia")


def store_by_day(readings: DataFrame, root: str) -> None:
    """Store readings by day in the new folder ``root``, each day sorted by series."""
    rows = _by_day(readings.select(*LANDING_COLUMNS), readings.count()).sortWithinPartitions("dia", "_h", "data")
    write_days(rows.drop("_h"), root, "stored", dealt=True)


def merge_into_days(batch: DataFrame, root: str) -> None:
    """Merge a batch into readings stored by day in ``root``, writing only the days it touches.

    A reading's time is part of its key, so all that a batch can replace lies in the batch's own days.
    """
    days = batch.select(day_of("data").alias("dia")).distinct()
    touched = read_days(batch.sparkSession, root, LANDING_SCHEMA, days)
    write_days(_merged(touched, batch), root, f"merge-{uuid.uuid4().hex}", dealt=True)


def ingest_batch_audit(readings: DataFrame, hours: float = 48.0) -> DataFrame:
    """Per ingestion batch (``data_coleta``, ``processamento_timestamp``, both
    constant within a batch): rows, distinct readings, repeated copies,
    integrations, and readings collected more than ``hours`` after their time.

    A batch appended twice shows as many repeated copies as distinct
    readings.  Copies are first counted per (batch, reading), dealt by a hash of
    the reading, so a batch holding a large share of the table is spread over
    many tasks; the per-batch totals then combine before they are shuffled.
    """
    delay = (F.unix_micros("data_coleta") - F.unix_micros("data")) / F.lit(3_600_000_000.0)
    dealt = spread(readings.withColumn("_h", F.xxhash64(*READING_FIELDS)), "_h")
    per_reading = dealt.groupBy(*AUDIT_FIELDS, "_h", *READING_FIELDS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(delay > F.lit(float(hours))).alias("_late"),
    )
    audit = per_reading.groupBy(*AUDIT_FIELDS).agg(
        F.sum("_copies").alias("total_registros"),
        F.count(F.lit(1)).alias("leituras_distintas"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("copias_repetidas"),
        F.count_distinct("idIntegracao").alias("integracoes"),
        F.sum("_late").alias("registros_atrasados"),
    )
    return audit.orderBy(*[F.asc_nulls_first(c) for c in AUDIT_FIELDS])
