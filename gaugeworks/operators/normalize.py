"""Cleaning policies that turn JSON records into typed reading rows.

Three policies exist because the project types the same record three ways:

* **lenient** - fixed twelve fields, defaults for absent keys, codes and
  numbers parsed to DOUBLE with bad values as NULL;
* **strict** - nine text and three double columns; a payload holding a null
  or unparseable number is rejected as a whole;
* **landing** - the canonical landing types: codes kept as text, absent
  numbers NULL, the interval truncated to INT.

All policies are column expressions over the exploded records, so they run
inside the scan stage with whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import jsonfns as J
from gaugeworks.functions.numbers import truncate_to_int
from gaugeworks.functions.timefns import parse_time_text
from gaugeworks.operators.payloads import explode_records, ok_payloads, with_parsed_body
from gaugeworks.schema import (
    CODE_FIELDS,
    INTERVAL_FIELD,
    LANDING_COLUMNS,
    NUMERIC_FIELDS,
    READING_FIELDS,
    TEXT_FIELDS,
    VALUE_FIELDS,
)

RECORD_KEYS = ["payload_id", "pos"]


def _get(f: Column, name: str) -> Column:
    return f[name]


def _absent(v: Column) -> Column:
    return v.isNull()


def _text_or(v: Column, default: Column) -> Column:
    """Absent -> default, JSON null -> NULL, otherwise the value as text."""
    return F.when(_absent(v), default).when(J.is_json_null(v), F.lit(None)).otherwise(J.text_of(v))


def _number_or(v: Column, default: Column) -> Column:
    return F.when(_absent(v), default).otherwise(J.number_of(v))


def project_defaults(records: DataFrame) -> DataFrame:
    """Keep the twelve known fields, filling absent keys with defaults.

    Text fields default to ``""``, values and the interval to ``0``, codes
    and ``data`` stay NULL.  Explicit JSON nulls stay NULL.  Values keep their
    JSON form (as JSON text) so that the later coercions decide their types.
    """
    cols = []
    for name in READING_FIELDS:
        v = _get(F.col("_f"), name)
        if name in TEXT_FIELDS:
            default = F.lit('""')
        elif name in NUMERIC_FIELDS:
            default = F.lit("0")
        else:
            default = F.lit(None).cast("string")
        cols.append(
            F.when(_absent(v), default)
            .when(J.is_json_null(v), F.lit(None))
            .otherwise(F.to_json(v))
            .alias(name)
        )
    return records.select(*RECORD_KEYS, *cols)


def coerce_timestamp(records: DataFrame) -> DataFrame:
    """``data_text`` (the reading time as text) and ``data`` parsed per row."""
    v = _get(F.col("_f"), "data")
    text = F.when(J.is_json_null(v), F.lit(None)).otherwise(J.text_of(v))
    return records.select(
        *RECORD_KEYS, text.alias("data_text"), parse_time_text(text).alias("data")
    )


def coerce_numeric(records: DataFrame) -> DataFrame:
    """The two values, the interval and the three codes as DOUBLE.

    JSON numbers are taken as they are and plain decimal strings are parsed;
    anything else, a JSON null or an absent key gives NULL (never NaN).
    """
    names = VALUE_FIELDS + [INTERVAL_FIELD] + CODE_FIELDS
    cols = [J.number_of(_get(F.col("_f"), n)).alias(n) for n in names]
    return records.select(*RECORD_KEYS, *cols)


def lenient_columns(f: Column) -> list[Column]:
    out = []
    for name in READING_FIELDS:
        v = _get(f, name)
        if name in TEXT_FIELDS:
            c = _text_or(v, F.lit(""))
        elif name in NUMERIC_FIELDS:
            c = _number_or(v, F.lit(0.0))
        elif name in CODE_FIELDS:
            c = J.number_of(v)
        else:
            c = parse_time_text(F.when(~J.is_json_null(v), J.text_of(v)))
        out.append(c.alias(name))
    return out


def normalize_lenient(records: DataFrame) -> DataFrame:
    """Lenient cleaning: the twelve fields with defaults, numbers as DOUBLE."""
    return records.select(*RECORD_KEYS, *lenient_columns(F.col("_f")))


def landing_columns(f: Column, on_error: str = "null") -> list[Column]:
    """Landing-typed columns of one record struct; ``on_error`` is ``null`` or ``fail``."""
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    out = []
    for name in READING_FIELDS:
        v = _get(f, name)
        if name in TEXT_FIELDS or name in CODE_FIELDS:
            c = _text_or(v, F.lit(""))
        elif name == "data":
            text = F.when(~J.is_json_null(v), J.text_of(v))
            c = parse_time_text(text)
            if on_error == "fail":
                bad = text.isNotNull() & (text != "") & c.isNull()
                c = F.when(bad, F.raise_error(F.lit("unparseable reading time"))).otherwise(c)
        else:
            c = J.number_of(v)
            if on_error == "fail":
                c = F.when(
                    J.is_bad_number(v), F.raise_error(F.lit(f"unparseable number in {name}"))
                ).otherwise(c)
            if name == INTERVAL_FIELD:
                c = truncate_to_int(c)
        out.append(c.alias(name))
    return out


def normalize_landing(records: DataFrame, on_error: str = "null") -> DataFrame:
    """Landing cleaning: codes as text, absent numbers NULL, interval as INT."""
    return records.select(*RECORD_KEYS, *landing_columns(F.col("_f"), on_error))


def _exists_record(pred: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.exists("_fs", lambda f: f.isNotNull() & pred(f)), F.lit(False))


def _bad_number_in(f: Column) -> Column:
    return F.greatest(*[J.is_bad_number(_get(f, n)) for n in NUMERIC_FIELDS])


def _bad_time_in(f: Column) -> Column:
    v = _get(f, "data")
    text = J.text_of(v)
    present = v.isNotNull() & ~J.is_json_null(v)
    is_text_empty = J.is_string(v) & (text == "")
    return present & ~is_text_empty & (~J.is_string(v) | parse_time_text(text).isNull())


def landing_reject_reason() -> Column:
    """First reason a parsed payload cannot be landed, or NULL.

    Needs the ``_v``, ``_recs`` and ``_fs`` columns of ``with_parsed_body``.
    """
    return (
        F.when(F.col("_v").isNull(), "malformed")
        .when(F.col("_recs").isNull(), "not_records")
        .when(_exists_record(_bad_number_in), "bad_number")
        .when(_exists_record(_bad_time_in), "bad_time")
    )


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """Successful responses whose body cannot be landed, with one reason each."""
    parsed = with_parsed_body(ok_payloads(payloads))
    return (
        parsed.select("payload_id", "request_id", landing_reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _strict_reason() -> Column:
    def null_number(f: Column) -> Column:
        return F.greatest(*[J.is_json_null(_get(f, n)) for n in NUMERIC_FIELDS])

    return F.when(_exists_record(null_number), "null_number").when(
        _exists_record(_bad_number_in), "bad_number"
    )


def strict_columns(f: Column) -> list[Column]:
    out = []
    for name in READING_FIELDS:
        v = _get(f, name)
        if name in NUMERIC_FIELDS:
            c = _number_or(v, F.lit(0.0))
        else:
            c = _text_or(v, F.lit(""))
        out.append(c.alias(name))
    return out


def normalize_strict(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict cleaning of successful responses.

    Returns ``(rows, rejected)``: the records of accepted payloads as nine
    text and three DOUBLE columns, and the rejected payloads with a reason
    (``null_number`` or ``bad_number``).  The decision is taken per payload
    row before exploding, so it needs no shuffle.
    """
    parsed = with_parsed_body(ok_payloads(payloads)).where(F.col("_recs").isNotNull())
    flagged = parsed.withColumn("_reason", _strict_reason())
    rejected = flagged.where(F.col("_reason").isNotNull()).select(
        "payload_id", "request_id", F.col("_reason").alias("reason")
    )
    recs = flagged.select(
        "payload_id", F.posexplode(F.when(F.col("_reason").isNull(), F.col("_fs"))).alias("pos", "_f")
    ).where(F.col("_f").isNotNull())
    rows = recs.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), *strict_columns(F.col("_f"))
    )
    return rows, rejected


def records_of_ok_payloads(payloads: DataFrame) -> DataFrame:
    """Records of all successful responses (repeated fetches included)."""
    return explode_records(ok_payloads(payloads), keep=["payload_id"])


def landing_frame(rows: DataFrame, run_ts) -> DataFrame:
    """Add the batch audit times and order columns as the landing table."""
    ts = F.lit(run_ts).cast("timestamp")
    return rows.withColumns({"data_coleta": ts, "processamento_timestamp": ts}).select(
        *LANDING_COLUMNS
    )
