"""Answer history requests from landed readings instead of the service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import GRAINS, MICROS_PER_HOUR, bucket_start
from gaugeworks.operators.requests import request_validation
from gaugeworks.session import spread

SERIES = ["idIntegracao", "tag"]
HOURS_PER_DAY = 24


def _sums(data: Column, value: Column) -> list[Column]:
    """What a bucket's mean and last value need; these add up over parts of the bucket."""
    return [F.count("*").alias("n"), F.sum(value).alias("total"), F.max(F.struct(data.alias("at"), value.alias("value"))).alias("last")]


def answer_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """The value of each tag and variable per bucket that a request asks for.

    A request that can run (see ``request_validation``) gets its integration's
    readings of its tags in ``[from, to)``: their mean (``avg``) or the last of them
    (``val``, the largest of several) per hour, local day or local month.  A bucket
    that the range cuts holds the readings inside alone.  Repeated readings count.

    Readings are summed up per hour once, for all requests.  Requests then meet hours,
    by day, and single readings only in the hours that their range cuts.
    """
    asked = request_validation(requests).where("reason is null").join(requests.select("request_id", "idIntegracao", "groupBy", "calcBy"), "request_id")
    since, until = F.unix_micros("from_ts"), F.unix_micros("to_ts")
    hour = lambda micros: F.floor(micros / F.lit(MICROS_PER_HOUR))
    cut = F.filter(F.array(since, until), lambda t: t % MICROS_PER_HOUR != 0)
    asked = asked.select("request_id", "idIntegracao", F.explode("tags").alias("tag"), "groupBy", "calcBy", "from_ts", "to_ts",
                         hour(since + MICROS_PER_HOUR - 1).alias("first_hour"), hour(until).alias("end_hour"),
                         F.array_distinct(F.transform(cut, hour)).alias("cut_hours"))
    known = readings.where("data is not null and valorConv is not null").select(
        *SERIES, "codVar", "data", "valorConv", hour(F.unix_micros("data")).alias("hour"))
    day = lambda h: F.floor(h / F.lit(HOURS_PER_DAY))

    by_day = spread(known.withColumn("day", day(F.col("hour"))), *SERIES, "day")
    hours = by_day.groupBy(*SERIES, "day", "codVar", "hour").agg(*_sums(F.col("data"), F.col("valorConv")))
    days = F.sequence(day(F.col("first_hour")), day(F.col("end_hour") - 1))
    whole = asked.where("end_hour > first_hour").withColumn("day", F.explode(days)).join(hours, [*SERIES, "day"]).where("hour >= first_hour and hour < end_hour")
    edges = asked.withColumn("hour", F.explode("cut_hours")).join(spread(known, *SERIES, "hour"), [*SERIES, "hour"]).where("data >= from_ts and data < to_ts")
    edges = edges.groupBy("request_id", "groupBy", "calcBy", "tag", "codVar", "hour").agg(*_sums(F.col("data"), F.col("valorConv")))

    parts = whole.select(edges.columns).union(edges)
    start = F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR)
    bucket = F.coalesce(*(F.when(F.col("groupBy") == g, bucket_start(start, g)) for g in GRAINS))
    answered = parts.groupBy("request_id", "tag", "codVar", bucket.alias("bucket"), "calcBy").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last").alias("last"))
    value = F.when(F.col("calcBy") == "avg", F.col("total") / F.col("n")).otherwise(F.col("last.value"))
    return answered.select("request_id", "tag", "codVar", "bucket", value.alias("valor"))
