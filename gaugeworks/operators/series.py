"""Per-series operators: resampling, consecutive readings, gaps and coverage.

A series is one variable of one metering point.  Operators that need the
previous reading of a series never window over a whole series: one hot
integration may hold a large share of all rows.  Instead the time line of
each series is cut into day buckets; consecutive readings inside a bucket
are paired by a window over ``(series, bucket)`` and the pairs that cross
bucket edges are built from a small per-bucket summary (first and last
reading), windowed over the series.  Both windows have bounded partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import (
    MICROS_PER_DAY,
    bucket_start,
    local_date,
    minutes_between,
)
from gaugeworks.operators.stations import canonical_code
from gaugeworks.schema import SERIES_KEY, TOTALIZER_TAG
from gaugeworks.session import spread

V = "valorConv"


def resample_avg(readings: DataFrame, grain: str = "h") -> DataFrame:
    """Mean value of each series per hour, local day or local month."""
    return (
        readings.where(F.col("data").isNotNull() & F.col(V).isNotNull())
        .groupBy(*SERIES_KEY, bucket_start("data", grain).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(V).alias("valor_medio"))
    )


def resample_value(readings: DataFrame, grain: str = "h") -> DataFrame:
    """The last reading of each series per bucket: latest time, and the
    largest value among readings at that time."""
    return (
        readings.where(F.col("data").isNotNull() & F.col(V).isNotNull())
        .groupBy(F.xxhash64(*SERIES_KEY).alias("_h"), *SERIES_KEY, bucket_start("data", grain).alias("bucket"))
        .agg(F.max(F.struct("data", V)).alias("_last"))
        .select(
            *SERIES_KEY,
            "bucket",
            F.col("_last.data").alias("data_ultima"),
            F.col(f"_last.{V}").alias("valor"),
        )
    )


def consecutive_pairs(
    points: DataFrame,
    keys: list[str],
    time_col: str,
    carry: list[str],
    bucket_micros: int = MICROS_PER_DAY,
    point_aggs: list[Column] | None = None,
) -> DataFrame:
    """Pair each point with the previous point of its key in time order.

    ``points`` holds one row per ``(keys, time_col)``, or, with
    ``point_aggs``, raw rows that are first reduced to one row per
    ``(keys, time_col)`` by those aggregates (named as the ``carry``
    columns).  The result has ``keys``, ``prev_<time_col>``, ``time_col`` and
    ``prev_<c>``, ``c`` for each carried column; the first point of a key
    has no row.

    The rows are shuffled once, by key and day bucket; the point reduction,
    the in-bucket window and the per-bucket summary all reuse that
    partitioning.  A hash of the key leads every sort so that comparisons
    rarely reach the key text.
    """
    t = F.col(time_col)
    bucket = F.floor(F.unix_micros(t) / F.lit(bucket_micros)).cast("long")
    cols = [time_col, *carry]
    hashed = points.withColumn("_b", bucket).withColumn("_h", F.xxhash64(*[F.col(k) for k in keys]))
    staged = spread(hashed, *keys, "_b")
    if point_aggs:
        staged = staged.groupBy("_h", *keys, "_b", time_col).agg(*point_aggs)
    staged = staged.select("_h", *keys, "_b", *cols)

    w = Window.partitionBy("_h", *keys, "_b").orderBy(t)
    inner = staged.select(
        *keys,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        *cols,
    ).where(F.col(f"prev_{time_col}") < t)  # without aggregates, a time may repeat

    ends = staged.groupBy("_h", *keys, "_b").agg(
        F.min(F.struct(*cols)).alias("_first"), F.max(F.struct(*cols)).alias("_last")
    )
    w2 = Window.partitionBy("_h", *keys).orderBy("_b")
    edges = (
        ends.select(*keys, F.lag("_last").over(w2).alias("_prev"), "_first")
        .where(F.col("_prev").isNotNull())
        .select(
            *keys,
            *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in cols],
            *[F.col(f"_first.{c}").alias(c) for c in cols],
        )
    )
    return inner.unionByName(edges)


def _totalizer_rows(readings: DataFrame) -> DataFrame:
    return readings.where(
        (F.col("tag") == TOTALIZER_TAG) & F.col("data").isNotNull() & F.col(V).isNotNull()
    )


def _totalizer_pairs(readings: DataFrame, with_station: bool = False) -> DataFrame:
    """Consecutive totalizer readings per (integration, variable).  Readings
    at one time are reduced to the largest value (and the largest station
    name, NULL only when all are NULL)."""
    aggs = [F.max(V).alias(V)]
    carry = [V]
    if with_station:
        aggs.append(F.max("estacao").alias("estacao"))
        carry.append("estacao")
    return consecutive_pairs(
        _totalizer_rows(readings), ["idIntegracao", "codVar"], "data", carry, point_aggs=aggs
    )


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """Gas consumed between consecutive totalizer readings of each series.

    ``consumo`` is the later counter value minus the earlier one; negative
    values (counter resets or glitches) are kept and flagged in ``reset``.
    """
    pairs = _totalizer_pairs(readings)
    consumo = F.col(V) - F.col(f"prev_{V}")
    return pairs.select(
        "idIntegracao",
        "codVar",
        F.col("prev_data").alias("data_anterior"),
        "data",
        consumo.alias("consumo"),
        (consumo < 0).alias("reset"),
    )


def daily_consumption_by_station(readings: DataFrame) -> DataFrame:
    """Consumption per station and local day, counter resets left out.

    Each pair belongs to the station and local day of its later reading.
    """
    pairs = _totalizer_pairs(readings, with_station=True)
    consumo = F.col(V) - F.col(f"prev_{V}")
    return (
        pairs.where(consumo >= 0)
        .groupBy("estacao", local_date("data").alias("dia"))
        .agg(F.sum(consumo).alias("consumo_total"), F.count(F.lit(1)).alias("n_pairs"))
    )


def daily_consumption_canonical_units(readings: DataFrame, unit: str = "m3") -> DataFrame:
    """Daily consumption per station from the totalizer readings whose unit,
    in canonical form, is ``unit``.

    Meters send one unit written several ways (``m³``, ``m3``, ``M3 ``);
    taken as one unit, those readings pair within their series as one time
    line, while readings in any other unit are left out before pairing.
    The unit test is a plain column expression, so the scan still pushes
    the tag filter to Parquet and the pairing is the same single shuffle.
    """
    kept = readings.where(canonical_code(F.col("unidade")) == F.lit(unit))
    return daily_consumption_by_station(kept)


def series_intervals(readings: DataFrame, series: list[str] = SERIES_KEY) -> DataFrame:
    """Each series' reading interval: its most frequent positive
    ``intervaloLeituraMin`` (ties: the smallest)."""
    counts = (
        readings.where(F.col("data").isNotNull() & (F.col("intervaloLeituraMin") > 0))
        .groupBy(*series, "intervaloLeituraMin")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy(*series).agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("intervaloLeituraMin").alias("i"))).alias(
            "_m"
        )
    ).select(*series, F.col("_m.i").alias("interval"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[k] for k in keys], *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def series_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing reading slots per series.

    For consecutive distinct times ``t1 < t2`` of a series, ``missing`` is
    ``floor((t2 - t1) / interval) - 1`` and a row is given when it is at
    least one.
    """
    valid = readings.where(F.col("data").isNotNull() & (F.col("intervaloLeituraMin") > 0))
    pairs = consecutive_pairs(valid.select(*SERIES_KEY, "data"), SERIES_KEY, "data", [], point_aggs=[])
    joined = _null_safe_join(pairs, series_intervals(readings), SERIES_KEY)
    missing = F.floor(minutes_between("data", "prev_data") / F.col("interval")).cast("long") - 1
    return (
        joined.select(
            *SERIES_KEY,
            F.col("prev_data").alias("gap_start"),
            F.col("data").alias("gap_end"),
            missing.alias("missing"),
        ).where(F.col("missing") >= 1)
    )


def integration_daily_coverage(readings: DataFrame) -> DataFrame:
    """Share of expected readings that arrived, per integration and local day.

    A series expects ``floor(1440 / interval)`` readings on each local day on
    which it has at least one; received readings are its distinct times.
    """
    valid = readings.where(F.col("data").isNotNull() & (F.col("intervaloLeituraMin") > 0))
    per_day = valid.groupBy(*SERIES_KEY, local_date("data").alias("dia")).agg(
        F.count_distinct("data").alias("received")
    )
    joined = _null_safe_join(per_day, series_intervals(readings), SERIES_KEY)
    expected = F.floor(F.lit(1440) / F.col("interval")).cast("long")
    return (
        joined.select("idIntegracao", "dia", "received", expected.alias("expected"))
        .groupBy("idIntegracao", "dia")
        .agg(F.sum("received").alias("received"), F.sum("expected").alias("expected"))
        .select(
            "idIntegracao",
            "dia",
            F.col("received").cast("long").alias("received"),
            F.col("expected").cast("long").alias("expected"),
            (F.col("received") / F.col("expected")).alias("coverage"),
        )
    )
