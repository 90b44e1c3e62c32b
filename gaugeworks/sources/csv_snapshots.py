"""CSV snapshot files stored as whole texts, parsed back into typed rows.

Each stored export holds one whole CSV file.  Files are split into records
inside the tasks that read them (``mapInPandas`` with the standard ``csv``
module, which handles quoted commas, doubled quotes and line breaks); typing
is then done with built-in Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.functions.numbers import decimal_code_text, parse_decimal_text, truncate_to_int
from gaugeworks.functions.timefns import parse_time_text
from gaugeworks.session import ship_package, written_once
from gaugeworks.schema import CODE_FIELDS, LANDING_COLUMNS, NUMERIC_FIELDS, READING_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("complete", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in READING_FIELDS]
)
FRAME_ROWS = 10_000


def split_records(text: str, fields: list[str]) -> Iterator[list[str | None] | None]:
    """The records of one CSV text as values of ``fields``, in order; an empty field is None.

    A broken record (another number of fields than the header, or an unclosed
    quote at the end) is None itself.  A leading byte-order mark and blank lines
    are ignored; LF and CRLF both end lines; a field may have any length."""
    csv.field_size_limit(sys.maxsize)
    lines = filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
    header = next(lines, [])
    at = [header.index(f) if f in header else None for f in fields]
    unclosed = text.count('"') % 2 == 1
    record = next(lines, None)
    while record is not None:
        following = next(lines, None)
        broken = len(record) != len(header) or (following is None and unclosed)
        yield None if broken else [None if i is None else record[i] or None for i in at]
        record = following


def _parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nothing = [None] * len(READING_FIELDS)
    rows = (
        (export_id, n, record is not None, *(record or nothing))
        for pdf in batches
        for export_id, content in zip(pdf["export_id"], pdf["content"])
        for n, record in enumerate(split_records(content or "", READING_FIELDS), start=1)
    )
    while frame := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(frame, columns=RAW_SCHEMA.names)


def raw_records(exports: DataFrame) -> DataFrame:
    """Every record with its number in the file and its fields as text; broken
    records have ``complete`` false and no fields.  Files are split once, into the
    shared folder, so rows and rejected counts come from one pass."""
    ship_package(exports.sparkSession)
    split = exports.select("export_id", "content").mapInPandas(_parse_partition, RAW_SCHEMA)
    return written_once(split, "csv-records")


def rejected_per_file(exports: DataFrame, raw: DataFrame) -> DataFrame:
    """Broken records of every file, files without any included."""
    broken = raw.where("not complete").groupBy("export_id").agg(F.count("*").alias("rejected"))
    return exports.select("export_id").join(broken, "export_id", "left").fillna(0, "rejected")


def csv_scan(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of stored CSV exports, and rejected counts per file.

    Codes, values and the interval become DOUBLE, ``data`` a timestamp from
    ``YYYY-MM-DD HH:MM:SS[.ffffff]+-HH:MM``, text stays unchanged; an empty
    field gives NULL.
    """
    raw = raw_records(exports)
    ok = raw.where("complete")
    cols = []
    for f in READING_FIELDS:
        if f in CODE_FIELDS or f in NUMERIC_FIELDS:
            cols.append(parse_decimal_text(f).alias(f))
        elif f == "data":
            cols.append(parse_time_text(f).alias(f))
        else:
            cols.append(F.col(f))
    rows = ok.select("export_id", "line_no", *cols)
    return rows, rejected_per_file(exports, raw)


def csv_to_landing(exports: DataFrame, run_ts, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Records of stored CSV exports in the landing schema: decimal-written
    codes back to text codes ('70000.0' to '70000'), the interval truncated
    to INT, and both audit times set to ``run_ts``.  ``keep`` names further columns to
    carry: ``export_id`` or ``line_no``."""
    raw = raw_records(exports)
    ok = raw.where("complete")
    ts = F.lit(run_ts).cast("timestamp")
    cols = {}
    for f in READING_FIELDS:
        if f in CODE_FIELDS:
            cols[f] = decimal_code_text(f)
        elif f == "intervaloLeituraMin":
            cols[f] = truncate_to_int(parse_decimal_text(f))
        elif f in NUMERIC_FIELDS:
            cols[f] = parse_decimal_text(f)
        elif f == "data":
            cols[f] = parse_time_text(f)
        else:
            cols[f] = F.col(f)
    cols["data_coleta"] = ts
    cols["processamento_timestamp"] = ts
    rows = ok.select(*[cols[c].alias(c) for c in LANDING_COLUMNS], *keep)
    return rows, rejected_per_file(exports, raw)
