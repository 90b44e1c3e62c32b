"""The history service as a Spark data source: one partition per slice.

For a bounded list of history requests (a run's configuration), register
the source and read it like any other:

    spark.dataSource.register(HistoryDataSource)
    df = (spark.read.format("gauge_history")
          .option("requests", json.dumps([{...request...}]))
          .option("transport", "my_package.transports:make_transport")
          .load())

Each request is split into slices by its grain (a day for hourly, a week for
daily, 31 days for monthly); each slice is one input partition, fetched on
an executor with the same login, retry and backoff rules as
``sources.rest.fetch_slices``.  The transport factory is named by import
path, so credentials stay on the executors.  For request tables that grow
with the data, use ``sources.rest.fetch_slices`` instead, which plans the
slices with Spark rather than on the driver.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gaugeworks.sources.rest import FETCH_SCHEMA, SLICE_DAYS, ServiceSession

LOCAL = dt.timezone(dt.timedelta(hours=-3))


class SlicePartition(InputPartition):
    def __init__(self, request: dict, start: str, end: str):
        super().__init__(None)
        self.request = request
        self.start = start
        self.end = end


def _parse(text: str) -> dt.datetime:
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=LOCAL)


def request_slices(request: dict) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open slices covering ``[from, to)``, aligned to ``from``."""
    start, end = _parse(request["from"]), _parse(request["to"])
    step = dt.timedelta(days=SLICE_DAYS.get(request.get("groupBy"), 1))
    out = []
    while start < end:
        out.append((start, min(start + step, end)))
        start += step
    return out


def _load_factory(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class HistoryReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options.get("requests", "[]"))
        self.transport = options.get("transport")
        self.max_attempts = int(options.get("maxAttempts", 5))
        self.backoff = float(options.get("backoffSeconds", 5.0))

    def partitions(self):
        parts = []
        for req in self.requests:
            for a, b in request_slices(req):
                parts.append(SlicePartition(req, a.isoformat(), b.isoformat()))
        return parts

    def read(self, partition: SlicePartition):
        session = ServiceSession(_load_factory(self.transport)(), self.max_attempts, self.backoff)
        req = dict(partition.request)
        start, end = dt.datetime.fromisoformat(partition.start), dt.datetime.fromisoformat(partition.end)
        req.update({"from": start.astimezone(LOCAL).isoformat(timespec="milliseconds"),
                    "to": end.astimezone(LOCAL).isoformat(timespec="milliseconds"),
                    "slice_from": start, "slice_to": end})
        for attempt, status, body in session.attempts(req):
            yield (int(req.get("request_id", 0)), start, end, attempt, status, dt.datetime.now(dt.timezone.utc), body)


class HistoryDataSource(DataSource):
    """History requests read from the service, one partition per slice."""

    @classmethod
    def name(cls):
        return "gauge_history"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return HistoryReader(self.options)


def register(spark) -> None:
    """Register the ``gauge_history`` source and make the package importable
    by the Python workers that run its readers."""
    from gaugeworks.session import ship_package

    ship_package(spark)
    spark.dataSource.register(HistoryDataSource)
