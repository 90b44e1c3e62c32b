"""Raw history responses: classify bodies and explode them into records.

All work is row-local (a body is parsed and exploded inside the task that
reads it), so these operators add no shuffle.  Each record object is read
once into a struct of its known fields (``_f``); the cleaning policies then
use plain struct field access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions import jsonfns as J
from gaugeworks.schema import READING_FIELDS

OK_STATUS = 200


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per stored response with the shape of its body.

    ``kind`` is ``array`` (non-empty JSON array), ``empty`` (``[]``),
    ``object`` (one JSON object), ``malformed`` (not valid JSON, error texts
    included) or ``other`` (a valid scalar or null).  ``n_elements`` and
    ``n_objects`` count array elements and object elements.
    """
    J.prepare(payloads)
    v = J.parse_body("body")
    parsed = payloads.select("payload_id", "request_id", "http_status", v.alias("_v"))
    arr = J.as_array(F.col("_v"))
    obj = J.is_object(F.col("_v"))
    n_el = F.size(arr)
    n_obj = F.size(F.filter(arr, lambda e: J.is_object(e)))
    kind = (
        F.when(F.col("_v").isNull(), "malformed")
        .when(arr.isNotNull() & (n_el == 0), "empty")
        .when(arr.isNotNull(), "array")
        .when(obj, "object")
        .otherwise("other")
    )
    return parsed.select(
        "payload_id",
        "request_id",
        "http_status",
        kind.alias("kind"),
        F.when(arr.isNotNull(), n_el).when(obj, F.lit(1)).cast("int").alias("n_elements"),
        F.when(arr.isNotNull(), n_obj).when(obj, F.lit(1)).cast("int").alias("n_objects"),
    )


def with_parsed_body(payloads: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_v`` (the parsed body), ``_recs`` (its elements: the array
    itself, or a one-element array for a lone object) and ``_fs`` (each
    element's known fields as a struct, NULL for non-objects)."""
    J.prepare(payloads)
    keys = READING_FIELDS + [k for k in extra_fields if k not in READING_FIELDS]
    df = payloads.withColumn("_v", J.parse_body("body"))
    recs = F.coalesce(
        J.as_array(F.col("_v")), F.when(J.is_object(F.col("_v")), F.array(F.col("_v")))
    )
    return df.withColumn("_recs", recs).withColumn(
        "_fs", F.transform("_recs", lambda e: J.record_struct(e, keys))
    )


def explode_records(payloads: DataFrame, keep: list[str] | None = None, with_json: bool = False) -> DataFrame:
    """One row per JSON object element of each body, with its 0-based position.

    Non-object elements are skipped but still count for positions; a lone
    object gives position 0.  ``_f`` holds the record's known fields as a
    struct of VARIANT values (and ``rec`` the whole record with
    ``with_json``).  Columns in ``keep`` are carried along from the payload.
    """
    keep = list(keep or [])
    J.prepare(payloads)
    df = payloads.withColumn("_v", J.parse_body("body"))
    recs = F.coalesce(
        J.as_array(F.col("_v")), F.when(J.is_object(F.col("_v")), F.array(F.col("_v")))
    )
    # Pair each element with its struct of known fields inside the array, so
    # the body is parsed once: filters on generator output are not pushed
    # back into (and recomputed by) the parsing projection.
    pairs = F.transform(recs, lambda e: F.struct(e.alias("rec"), J.record_struct(e, READING_FIELDS).alias("f")))
    exploded = df.select(*keep, F.posexplode(pairs).alias("pos", "_p")).where(F.col("_p.f").isNotNull())
    cols = [*keep, F.col("pos").cast("int").alias("pos"), F.col("_p.f").alias("_f")]
    if with_json:
        cols.append(F.col("_p.rec").alias("rec"))
    return exploded.select(*cols)


def ok_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("http_status") == OK_STATUS)


def payload_records(payloads: DataFrame) -> DataFrame:
    """Record rows of successful responses: ``payload_id, pos, record`` (JSON text)."""
    recs = explode_records(ok_payloads(payloads), keep=["payload_id"], with_json=True)
    return recs.select("payload_id", "pos", J.record_json(F.col("rec")).alias("record"))


def first_ok_per_slice(payloads: DataFrame) -> DataFrame:
    """The successful response chosen for each slice ``(request_id, slice_from)``:
    earliest ``fetched_at``, then smallest ``payload_id``.

    The order within a slice needs the narrow key columns only.  Few slices are
    answered twice, so the bodies are not sorted: an anti join leaves out the
    later answers, whose ids Spark broadcasts while they are few.
    """
    ok = ok_payloads(payloads)
    answers = Window.partitionBy("request_id", "slice_from").orderBy("fetched_at", "payload_id")
    first = F.first("payload_id").over(answers)
    later = (
        ok.select("request_id", "slice_from", "fetched_at", "payload_id")
        .select("payload_id", first.alias("_first"))
        .where(F.col("payload_id") != F.col("_first"))
        .select("payload_id")
    )
    return ok.join(later, "payload_id", "left_anti")
