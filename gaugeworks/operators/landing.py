"""Landing raw history responses as canonical measurement rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions import jsonfns as J
from gaugeworks.functions.timefns import parse_time_text
from gaugeworks.operators.normalize import landing_columns, landing_reject_reason
from gaugeworks.operators.payloads import OK_STATUS, first_ok_per_slice, with_parsed_body
from gaugeworks.schema import LANDING_COLUMNS
from gaugeworks.session import written_once


def parsed_records(payloads: DataFrame, extra_text_fields: tuple[str, ...] = ()) -> DataFrame:
    """The records of successful responses in landing types, parsed once into the shared folder.

    A body that is malformed, not records, or holds an unparseable value gives one row
    without a record, with its ``reason``.  ``in_slice`` is false for a record whose time
    lies outside ``[slice_from, slice_to)``.
    """
    parsed = with_parsed_body(payloads, extra_text_fields).withColumn("_reason", landing_reject_reason())
    # The choice sits inside the generator input so that the parsed body is not
    # recomputed by a pushed-down filter.
    found = F.when(F.col("_reason").isNull(), F.filter("_fs", lambda r: r.isNotNull())).otherwise(F.array(F.lit(None)))
    source = ["payload_id", "request_id", "slice_from", "slice_to", "fetched_at"]
    recs = parsed.select(*source, F.col("_reason").alias("reason"), F.explode(found).alias("_f"))
    extras = [
        F.when(J.is_json_null(F.col("_f")[k]), F.lit(None)).otherwise(J.text_of(F.col("_f")[k])).alias(k)
        for k in extra_text_fields
    ]
    records = recs.select(*source, "reason", *landing_columns(F.col("_f"), "null"), *extras)
    return written_once(records.withColumn("in_slice", F.col("reason").isNull() & _inside(F.col("data"))), "landed-payloads")


def _inside(time: Column) -> Column:
    """Whether a record's time is in its half-open slice; a record without a time is."""
    return time.isNull() | ((time >= F.col("slice_from")) & (time < F.col("slice_to")))


def landing_rows(records: DataFrame, run_ts, extra_text_fields: tuple[str, ...] = ()) -> DataFrame:
    """The records that land, with ``run_ts`` as both audit times."""
    ts = F.lit(run_ts).cast("timestamp")
    return records.where("in_slice").withColumns({"data_coleta": ts, "processamento_timestamp": ts}).select(
        *LANDING_COLUMNS, *extra_text_fields
    )


def rejected_payloads(records: DataFrame) -> DataFrame:
    return records.where("reason is not null").select("payload_id", "request_id", "slice_from", "reason")


def land_payloads(
    payloads: DataFrame, run_ts, dedupe_slices: bool = True, extra_text_fields: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Turn raw responses into landing rows.

    * one successful response per slice ``(request_id, slice_from)`` when
      ``dedupe_slices`` (earliest fetch, then smallest payload id);
    * a body that is malformed, not records, or holds an unparseable value is
      rejected whole and returned in the quarantine frame with its reason;
    * a record whose time lies outside ``[slice_from, slice_to)`` is dropped,
      so readings on a slice edge land exactly once;
    * both audit times are ``run_ts``;
    * ``extra_text_fields`` are further record keys kept as text columns
      after the landing columns (NULL when absent or null).

    Returns ``(rows, quarantine)``.  Bodies are parsed once: records and
    rejections are written together to the shared folder, and both frames read
    that copy, however often they are used.
    """
    chosen = first_ok_per_slice(payloads) if dedupe_slices else payloads.where(
        F.col("http_status") == 200
    )
    records = parsed_records(chosen, extra_text_fields)
    return landing_rows(records, run_ts, extra_text_fields), rejected_payloads(records)


def landing_audit(payloads: DataFrame) -> DataFrame:
    """What became of every stored response and its records.

    ``outcome`` is ``failed`` (no success), ``repeated`` (its slice had landed from an
    earlier response), ``rejected`` or ``landed``.  ``n_records`` counts the JSON objects
    in the body, ``n_landed`` and ``n_outside`` those inside and outside the slice of a landed
    response.  Each body is parsed once, in the task that reads it, and only counts are shuffled.
    """
    ok = F.col("http_status") == OK_STATUS
    parsed = with_parsed_body(payloads.withColumn("body", F.when(ok, F.col("body"))))
    objects = F.filter("_fs", lambda r: r.isNotNull())
    time = lambda r: parse_time_text(F.when(~J.is_json_null(r["data"]), J.text_of(r["data"])))
    none = F.lit(0).cast("long")
    count = lambda records: F.coalesce(F.nullif(F.size(records).cast("long"), F.lit(-1)), none)
    counted = parsed.select("payload_id", "request_id", "slice_from", "fetched_at", ok.alias("ok"), landing_reject_reason().alias("reason"),
                            count(objects).alias("n_records"), count(F.filter(objects, lambda r: _inside(time(r)))).alias("n_inside"))
    answers = Window.partitionBy("request_id", "slice_from").orderBy(F.desc("ok"), "fetched_at", "payload_id")
    outcome = (F.when(~F.col("ok"), "failed").when(F.col("payload_id") != F.first("payload_id").over(answers), "repeated")
               .when(F.col("reason").isNotNull(), "rejected").otherwise("landed"))
    landed = lambda n: F.when(F.col("outcome") == "landed", n).otherwise(none)
    return counted.withColumn("outcome", outcome).select(
        "payload_id", "request_id", "outcome", "n_records", landed(F.col("n_inside")).alias("n_landed"),
        landed(F.col("n_records") - F.col("n_inside")).alias("n_outside"))
