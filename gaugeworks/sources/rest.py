"""Parallel reads from the authenticated history service.

Requests are split into half-open slices by Spark (``sequence`` and
``explode``), the slices are spread over tasks, and each task fetches its
slices with a transport object: it logs in once, logs in again after a 401,
retries 429 and 5xx answers with exponential backoff, gives up on 403, and
spaces its calls so that all tasks together stay within the declared rate.
The fetch log has the shape of the stored ``history_payloads`` table, so the
ordinary landing rules (one response per slice, records outside the slice
dropped) apply unchanged.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.operators.requests import request_validation
from gaugeworks.session import fresh_dir, ship_package

# Slice length per grain: a day for hourly, a week for daily, 31 days for monthly.
SLICE_DAYS = {"h": 1, "d": 7, "m": 31}

# A task passes its answers on once they hold this many characters.
ANSWER_CHARS = 4_000_000
# Slices that a task takes out of an Arrow batch at once, as their columns may be large.
SLICES_AT_ONCE = 100

FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("slice_from", T.TimestampType()),
    T.StructField("slice_to", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


FETCH_ARROW = pa.schema([
    ("request_id", pa.int64()), ("slice_from", pa.timestamp("us", "UTC")), ("slice_to", pa.timestamp("us", "UTC")), ("attempt", pa.int32()),
    ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string()),
])


def may_retry(status: int) -> bool:
    """Whether the service may answer the same request later: rate limits and its own failures."""
    return status == 429 or status >= 500


class Transport(Protocol):
    def login(self) -> str: ...

    def fetch(self, token: str, request: dict) -> tuple[int, str]: ...


class HttpTransport:
    """Transport over HTTPS with a bearer token.

    Credentials are read on the executor from environment variables, so they
    never appear in options, plans or logs.
    """

    def __init__(self, base_url: str, login_path: str = "/login", history_path: str = "/history",
                 user_env: str = "GAUGEWORKS_USER", password_env: str = "GAUGEWORKS_PASSWORD",
                 timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.login_path = login_path
        self.history_path = history_path
        self.user_env = user_env
        self.password_env = password_env
        self.timeout = timeout

    def _post(self, path: str, payload: dict, token: str | None = None) -> tuple[int, str]:
        headers = {"Content-Type": "application/json"}
        if token:
            headers["Authorization"] = f"Bearer {token}"
        req = urllib.request.Request(self.base_url + path, data=json.dumps(payload).encode(), headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    def login(self) -> str:
        status, body = self._post(self.login_path, {
            "username": os.environ.get(self.user_env, ""),
            "password": os.environ.get(self.password_env, ""),
        })
        if status != 200:
            raise RuntimeError(f"login failed with status {status}")
        return json.loads(body)["access_token"]

    def fetch(self, token: str, request: dict) -> tuple[int, str]:
        body = {k: request[k] for k in ("idIntegracao", "tagList", "from", "to", "groupBy", "calcBy") if k in request}
        return self._post(self.history_path, body, token)


def plan_slices(requests: DataFrame) -> DataFrame:
    """Runnable requests split into half-open slices ``[slice_from, slice_to)``
    aligned to the request start: a day for hourly, a week for daily and 31
    days for monthly requests."""
    valid = request_validation(requests).where(F.col("reason").isNull())
    base = requests.select("request_id", "idIntegracao", "groupBy", "calcBy").join(valid, "request_id")
    days = F.when(F.col("groupBy") == "h", 1).when(F.col("groupBy") == "d", 7).otherwise(31)
    step = F.make_interval(days=days)
    starts = F.sequence(F.col("from_ts"), F.col("to_ts") - F.expr("INTERVAL 1 MICROSECOND"), step)
    return base.select(
        "request_id", "idIntegracao", "groupBy", "calcBy", "tags", "from_ts", "to_ts",
        F.explode(starts).alias("slice_from"),
    ).withColumn(
        "slice_to", F.least(F.col("slice_from") + step, F.col("to_ts"))
    )


class _RateGate:
    def __init__(self, per_minute: float | None, clock: Callable[[], float], sleep: Callable[[float], None]):
        self.interval = 60.0 / per_minute if per_minute else 0.0
        self.clock, self.sleep = clock, sleep
        self.next_at = 0.0

    def wait(self) -> None:
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def _iso(ts) -> str:
    t = pd.Timestamp(ts)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    return t.tz_convert(dt.timezone(dt.timedelta(hours=-3))).isoformat(timespec="milliseconds")


class ServiceSession:
    """A login, and the rules for repeating a request: after a 401 log in again,
    after 429 and 5xx wait twice as long each time, otherwise the answer stands."""

    def __init__(self, transport: Transport, max_attempts: int, backoff_seconds: float,
                 wait_turn: Callable[[], None] = lambda: None, sleep: Callable[[float], None] = time.sleep):
        self.transport, self.max_attempts, self.backoff = transport, max_attempts, backoff_seconds
        self.wait_turn, self.sleep = wait_turn, sleep
        self.token = transport.login()

    def attempts(self, request: dict) -> Iterator[tuple[int, int, str]]:
        """Number, status and body of every attempt, the last one being the outcome."""
        for attempt in range(1, self.max_attempts + 1):
            self.wait_turn()
            status, body = self.transport.fetch(self.token, request)
            yield attempt, int(status), body
            if status == 401:
                self.token = self.transport.login()
            elif not may_retry(status):
                return
            elif attempt < self.max_attempts and self.backoff:
                self.sleep(self.backoff * 2 ** (attempt - 1))


def make_fetcher(transport_factory: Callable[[], Transport], rate_per_minute: float | None, n_tasks: int,
                 max_attempts: int, backoff_seconds: float,
                 clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
    share = rate_per_minute / max(n_tasks, 1) if rate_per_minute else None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session, columns = None, [f.name for f in FETCH_SCHEMA.fields]
        for pdf in batches:
            out, held = [], 0
            for row in pdf.to_dict("records"):
                if session is None:
                    gate = _RateGate(share, clock, sleep)
                    session = ServiceSession(transport_factory(), max_attempts, backoff_seconds, gate.wait, sleep)
                request = dict(row)
                tags = row.get("tags")
                request.update({
                    "tagList": [] if tags is None else [str(t) for t in tags],
                    "from": _iso(row["slice_from"]),
                    "to": _iso(row["slice_to"]),
                })
                for attempt, status, body in session.attempts(request):
                    out.append((row["request_id"], row["slice_from"], row["slice_to"], attempt, status,
                                pd.Timestamp.now(tz="UTC").tz_localize(None), body))
                    held += len(body or "")
                    if held >= ANSWER_CHARS:
                        yield pd.DataFrame(out, columns=columns)
                        out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    return fetch_partition


def in_small_frames(fetcher: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """The fetcher over Arrow batches, of which it is given a few slices at a time."""

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.slice(i, SLICES_AT_ONCE).to_pandas() for b in batches for i in range(0, b.num_rows, SLICES_AT_ONCE))
        for answers in fetcher(frames):
            yield pa.RecordBatch.from_pandas(answers, FETCH_ARROW, preserve_index=False)

    return fetch_batches


def fetch_slices(slices: DataFrame, transport_factory: Callable[[], Transport], rate_per_minute: float | None = 60,
                 n_tasks: int | None = None, max_attempts: int = 5, backoff_seconds: float = 5.0,
                 clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every slice in parallel; the result is the fetch log (one row
    per attempt) with a ``payload_id`` derived from slice and attempt.

    The log is written once to the shared folder and read from there, so however
    often it is used, each attempt is one request and its answer stays the same.
    Slices without a success after ``max_attempts`` are in the log too, for the
    refetch list."""
    ship_package(slices.sparkSession)
    n = n_tasks or slices.sparkSession.sparkContext.defaultParallelism
    spread = slices.repartition(n, "request_id", "slice_from")
    fetcher = make_fetcher(transport_factory, rate_per_minute, n, max_attempts, backoff_seconds, clock, sleep)
    path = fresh_dir(slices.sparkSession, "fetch-log")
    spread.mapInArrow(in_small_frames(fetcher), FETCH_SCHEMA).write.parquet(path)
    log = slices.sparkSession.read.schema(FETCH_SCHEMA).parquet(path)
    return log.withColumn("payload_id", F.xxhash64("request_id", "slice_from", "attempt"))
