"""Run reports: nested one-row summaries for saving as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators import quantiles as Q
from gaugeworks.operators import stats as S

STATION_FIELDS = ["estacao", "total_medicoes", "valor_medio", "valor_minimo", "valor_maximo"]


def summary_report(readings: DataFrame, message: str = "per-station statistics computed") -> DataFrame:
    """One row: status, total rows, column list and the per-station
    statistics as a list ordered by count (descending), then station (NULL
    first).  The total comes from a scalar subquery; only the per-station
    aggregate (one row per station) is gathered into the list."""
    per_station = S.filter_not_null(readings).groupBy("estacao").agg(
        F.count(F.lit(1)).alias("total_medicoes"),
        F.avg("valorConv").alias("valor_medio"),
        F.min("valorConv").alias("valor_minimo"),
        F.max("valorConv").alias("valor_maximo"),
    )
    keyed = F.struct((-F.col("total_medicoes")).alias("_k"), *[F.col(c) for c in STATION_FIELDS])
    nested = per_station.agg(F.sort_array(F.collect_list(keyed)).alias("_rows"))
    total = readings.agg(F.count(F.lit(1))).scalar()
    results = F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in STATION_FIELDS]))
    return nested.select(
        F.lit("success").alias("status"),
        total.alias("total_records"),
        F.array(*[F.lit(c) for c in readings.columns]).alias("columns"),
        results.alias("aggregation_results"),
        F.lit(message).alias("message"),
    )


def _rows_of(df: DataFrame, order: list[str], ascending: bool = True) -> DataFrame:
    keyed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in order])
    return df.agg(F.sort_array(F.collect_list(keyed), ascending).alias("rows"))


def exploration_report(readings: DataFrame) -> DataFrame:
    """The exploration notebook's figures as one row of nested results:
    global, per-station, daily, trend, quality and band statistics, the
    histogram, the box plot and the value agreement.  Every part is a small
    aggregate joined in as a scalar subquery."""
    parts = {
        "global_stats": S.global_stats(readings),
        "quality_counts": S.quality_counts(readings),
        "value_agreement": S.value_agreement(readings),
        "value_boxplot": Q.boxplot_stats(readings, []),
    }
    lists = {
        "station_variables": (S.station_variables(readings), ["total_registros"], False),
        "daily_summary": (S.daily_summary(readings), ["data_medicao"]),
        "daily_trend": (S.daily_trend(readings), ["dia"]),
        "value_bands": (S.value_bands(readings), ["quantidade"], False),
        "value_histogram": (S.value_histogram(readings), ["bin"]),
    }
    cols = [df.select(F.struct(*df.columns)).scalar().alias(name) for name, df in parts.items()]
    cols += [_rows_of(*rows).scalar().alias(name) for name, rows in lists.items()]
    return readings.sparkSession.range(1).select(*cols)
