"""History requests and their fetches: validation, outcomes and refetch lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import MICROS_PER_HOUR, MICROS_PER_MINUTE, local_date, local_micros, parse_time_text
from gaugeworks.operators.normalize import quarantine_payloads
from gaugeworks.operators.payloads import ok_payloads
from gaugeworks.operators.series import consecutive_pairs, series_intervals
from gaugeworks.schema import FLOW_TAG, LOCAL_OFFSET_TEXT, TOTALIZER_TAG

GRAINS = ["h", "d", "m"]
CALCS = ["val", "avg"]


def clean_tags(tags):
    """Distinct tags without surrounding blanks, empty ones dropped, sorted."""
    stripped = F.transform(F.coalesce(tags, F.array().cast("array<string>")),
                           lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(stripped, lambda t: t.isNotNull() & (t != ""))))


def request_validation(requests: DataFrame) -> DataFrame:
    """Each stored request with its parsed range and tags, and the first
    reason it cannot run: ``bad_range_text``, ``empty_range``, ``bad_grain``,
    ``bad_calc`` or ``no_tags`` (NULL when it can run)."""
    f = parse_time_text("range_from")
    t = parse_time_text("range_to")
    df = requests.select(
        "request_id", "groupBy", "calcBy",
        f.alias("from_ts"), t.alias("to_ts"), clean_tags(F.col("tagList")).alias("tags"),
    )
    reason = (
        F.when(F.col("from_ts").isNull() | F.col("to_ts").isNull(), "bad_range_text")
        .when(F.col("from_ts") >= F.col("to_ts"), "empty_range")
        .when(~F.coalesce(F.col("groupBy").isin(GRAINS), F.lit(False)), "bad_grain")
        .when(~F.coalesce(F.col("calcBy").isin(CALCS), F.lit(False)), "bad_calc")
        .when(F.size("tags") == 0, "no_tags")
    )
    return df.select("request_id", "from_ts", "to_ts", "tags", reason.alias("reason"))


def slice_summary(payloads: DataFrame) -> DataFrame:
    """One row per slice ``(request_id, slice_from)`` with its attempt counts."""
    ok = F.col("http_status") == 200
    return payloads.groupBy("request_id", "slice_from").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("n200"),
        F.max("fetched_at").alias("last_at"),
        F.max(F.struct("fetched_at", "attempt", "payload_id", "http_status", "slice_to")).alias("_last"),
    )


def fetch_outcomes(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per request: slices, slices that succeeded and failed, attempts,
    slices fetched successfully twice or more, and the last fetch time.
    Requests without any fetch are listed with zero counts."""
    per_request = slice_summary(payloads).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.count_if(F.col("n200") > 0).alias("n_ok"),
        F.sum("attempts").alias("n_attempts"),
        F.count_if(F.col("n200") >= 2).alias("n_refetched"),
        F.max("last_at").alias("last_fetched_at"),
    )
    joined = requests.select("request_id").join(per_request, "request_id", "left")
    z = F.lit(0).cast("long")
    return joined.select(
        "request_id",
        F.coalesce("n_slices", z).alias("n_slices"),
        F.coalesce("n_ok", z).alias("n_ok"),
        (F.coalesce("n_slices", z) - F.coalesce("n_ok", z)).alias("n_failed"),
        F.coalesce(F.col("n_attempts").cast("long"), z).alias("n_attempts"),
        F.coalesce("n_refetched", z).alias("n_refetched"),
        "last_fetched_at",
    )


def slice_refetch_list(payloads: DataFrame) -> DataFrame:
    """Slices that never got a successful response, with their attempt count
    and the status of their latest attempt."""
    return slice_summary(payloads).where(F.col("n200") == 0).select(
        "request_id",
        "slice_from",
        F.col("_last.slice_to").alias("slice_to"),
        F.col("attempts").cast("long").alias("attempts"),
        F.col("_last.http_status").alias("last_status"),
    )


def payload_reason_counts(payloads: DataFrame) -> DataFrame:
    """Per request and reason, the successful responses that cannot be
    landed, next to the request's successful responses in all.

    Both sides are per-request aggregates (map-side combined), so the join
    runs over one row per request and reason, never over payload bodies.
    """
    ok = ok_payloads(payloads).groupBy("request_id").agg(F.count(F.lit(1)).alias("respostas_ok"))
    bad = (
        quarantine_payloads(payloads)
        .groupBy("request_id", "reason")
        .agg(F.count(F.lit(1)).alias("respostas"))
    )
    return bad.join(ok, "request_id").orderBy("request_id", "reason")


def _range_text(hour: Column) -> Column:
    """Request text of a clock hour, given in hours since the epoch."""
    at = F.timestamp_micros(hour * MICROS_PER_HOUR)
    local_hour = F.pmod(F.floor(local_micros(at) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("string")
    return F.concat(local_date(at).cast("string"), F.lit("T"), F.lpad(local_hour, 2, "0"), F.lit(":00:00.000" + LOCAL_OFFSET_TEXT))


def refill_requests(readings: DataFrame) -> DataFrame:
    """Requests for what is missing in the landed counter and flow readings.

    A hole is where two or more of a series' intervals lie between consecutive readings, from
    the first missing one, widened to full clock hours.  Holes of one integration that overlap
    or touch are one request for all tags concerned, so its requests never meet.  A series is
    a tag, in any case, of a meter; without an interval it has no holes.
    """
    tag = F.coalesce(*(F.when(F.lower("tag") == t.lower(), t) for t in (TOTALIZER_TAG, FLOW_TAG)))
    series = ["idIntegracao", "codMed", "tag"]
    rows = readings.withColumn("tag", tag).where("tag is not null and data is not null and idIntegracao != '' and codMed != ''")
    pairs = consecutive_pairs(rows.select(*series, "data"), series, "data", [], point_aggs=[]).join(series_intervals(rows, series), series)
    step, since, until = F.col("interval").cast("long") * MICROS_PER_MINUTE, F.unix_micros("prev_data"), F.unix_micros("data")
    hour = lambda micros: F.floor(micros / F.lit(MICROS_PER_HOUR))
    # At most one row per clock hour and integration is left for the windows.
    holes = pairs.where(until - since >= 2 * step).groupBy("idIntegracao", hour(since + step).alias("first")).agg(
        F.max(hour(until + MICROS_PER_HOUR - 1)).alias("end"), F.collect_set("tag").alias("tags"))
    own = Window.partitionBy("idIntegracao").orderBy("first")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    holes = holes.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True))).withColumn("request", F.count_if("new").over(own))
    merged = holes.groupBy("idIntegracao", "request").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tagList"), F.min("first").alias("first"), F.max("end").alias("end"))
    return merged.select("idIntegracao", "tagList", _range_text(F.col("first")).alias("range_from"), _range_text(F.col("end")).alias("range_to"),
                         F.lit("h").alias("groupBy"), F.lit("val").alias("calcBy"))
