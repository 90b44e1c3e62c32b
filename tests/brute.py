"""Plain-Python statements of the record policies, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = [
    "codVar", "tag", "idIntegracao", "unidade", "descricao", "data",
    "valorConv", "valorConvFormat", "estacao", "codEst", "codMed", "intervaloLeituraMin",
]
TEXT = ["tag", "idIntegracao", "unidade", "descricao", "estacao"]
CODES = ["codVar", "codEst", "codMed"]
NUMS = ["valorConv", "valorConvFormat", "intervaloLeituraMin"]
DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
LOCAL = dt.timezone(dt.timedelta(hours=-3))
ABSENT = object()


def parse(body):
    if body is None:
        return ABSENT
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return ABSENT


def records(body):
    v = parse(body)
    if v is ABSENT:
        return None
    if isinstance(v, list):
        return [(i, e) for i, e in enumerate(v) if isinstance(e, dict)]
    if isinstance(v, dict):
        return [(0, v)]
    return []


def number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DEC.match(x):
        return float(x.strip())
    return None


def bad_number(x):
    return x is not ABSENT and x is not None and number(x) is None


def num_text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, float):
        if x == int(x) and abs(x) < 1e15:
            return str(int(x))
        return repr(x)
    return x


def time_of(text):
    if not isinstance(text, str):
        return None
    m = TIME.match(text)
    if not m:
        return None
    date, hh, mi, ss, frac, zone = m.groups()
    try:
        y, mo, d = (int(p) for p in date.split("-"))
        micro = int((frac or ".0")[1:7].ljust(6, "0"))
        if zone is None:
            tz = LOCAL
        elif zone == "Z":
            tz = dt.timezone.utc
        else:
            sign = -1 if zone[0] == "-" else 1
            tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        return dt.datetime(y, mo, d, int(hh), int(mi), int(ss), micro, tzinfo=tz).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def lenient(rec):
    out = {}
    for f in FIELDS:
        x = rec.get(f, ABSENT)
        if f in TEXT:
            out[f] = "" if x is ABSENT else (None if x is None else num_text(x))
        elif f in NUMS:
            out[f] = 0.0 if x is ABSENT else number(x)
        elif f in CODES:
            out[f] = None if x is ABSENT else number(x)
        else:
            out[f] = None if x is ABSENT or x is None else time_of(x)
    return out


def landing(rec):
    out = {}
    for f in FIELDS:
        x = rec.get(f, ABSENT)
        if f in TEXT or f in CODES:
            out[f] = "" if x is ABSENT else (None if x is None else num_text(x))
        elif f in NUMS:
            v = None if x is ABSENT else number(x)
            if f == "intervaloLeituraMin" and v is not None:
                v = int(math.trunc(v))
            out[f] = v
        else:
            out[f] = None if x is ABSENT or x is None else time_of(x)
    return out


def reject_reason(body):
    v = parse(body)
    if v is ABSENT:
        return "malformed"
    if isinstance(v, dict):
        recs = [v]
    elif isinstance(v, list):
        recs = [e for e in v if isinstance(e, dict)]
    else:
        return "not_records"
    if any(bad_number(r.get(f, ABSENT)) for r in recs for f in NUMS):
        return "bad_number"
    for r in recs:
        d = r.get("data", ABSENT)
        if d is ABSENT or d is None or d == "":
            continue
        if time_of(d) is None:
            return "bad_time"
    return None
