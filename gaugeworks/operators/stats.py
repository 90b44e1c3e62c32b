"""Summary statistics of the converted value (``valorConv``).

Every operator is one ``groupBy().agg()`` (partial aggregation on the map
side, so a hot station or integration is combined before the shuffle) or a
global aggregate.  Groups use the key text exactly as stored: NULL and ``''``
are groups of their own.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import local_date, local_day_start, local_month
from gaugeworks.schema import BAND_EDGES, BAND_LABELS

V = "valorConv"


def _v() -> Column:
    return F.col(V)


def filter_not_null(df: DataFrame, column: str = V) -> DataFrame:
    """Rows where ``column`` is not NULL; all columns and repeats kept."""
    if column not in ("valorConv", "data"):
        raise ValueError("column must be 'valorConv' or 'data'")
    return df.where(F.col(column).isNotNull())


def order_by_count(df: DataFrame, count_col: str, key_cols: list[str]) -> DataFrame:
    """Largest count first; the keys (NULL first) break ties."""
    return df.orderBy(F.desc(count_col), *[F.asc_nulls_first(k) for k in key_cols])


def _value_aggs(prefix_count: str = "total_medicoes") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.avg(_v()).alias("valor_medio"),
        F.min(_v()).alias("valor_minimo"),
        F.max(_v()).alias("valor_maximo"),
    ]


def earliest_n(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` in ascending order
    (planned as a top-k, so no full sort is materialised)."""
    return df.orderBy(F.asc_nulls_last(order_col)).limit(n)


def readings_per_station(readings: DataFrame) -> DataFrame:
    """Rows per station, largest count first (ties by station, NULL first)."""
    agg = readings.groupBy("estacao").agg(F.count(F.lit(1)).alias("total_registros"))
    return order_by_count(agg, "total_registros", ["estacao"])


def earliest_days(readings: DataFrame, n: int = 10) -> DataFrame:
    """Rows per local day for the ``n`` earliest days with a reading time."""
    agg = filter_not_null(readings, "data").groupBy(local_date("data").alias("dia")).agg(
        F.count(F.lit(1)).alias("registros")
    )
    return earliest_n(agg, "dia", n)


def station_stats(readings: DataFrame) -> DataFrame:
    """Per station over readings with a value: count, mean, min and max."""
    agg = filter_not_null(readings).groupBy("estacao").agg(*_value_aggs())
    return order_by_count(agg, "total_medicoes", ["estacao"])


def global_stats(readings: DataFrame) -> DataFrame:
    """Total rows (NULL values included) and mean, min, max, sample deviation."""
    return readings.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.avg(_v()).alias("valor_medio"),
        F.min(_v()).alias("valor_minimo"),
        F.max(_v()).alias("valor_maximo"),
        F.stddev_samp(_v()).alias("desvio_padrao"),
    )


def station_variables(readings: DataFrame) -> DataFrame:
    """Per station over all rows: count, mean value and distinct variable codes."""
    agg = readings.groupBy("estacao").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.avg(_v()).alias("valor_medio"),
        F.count_distinct("codVar").alias("variaveis_unicas"),
    )
    return order_by_count(agg, "total_registros", ["estacao"])


def approx_station_variables(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``station_variables`` with a HyperLogLog++ distinct estimate."""
    return readings.groupBy("estacao").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.approx_count_distinct("codVar", rsd).alias("variaveis_aprox"),
    )


def daily_summary(readings: DataFrame, n: int = 10) -> DataFrame:
    """Per local day: rows and mean value, for the ``n`` earliest days."""
    agg = (
        filter_not_null(readings, "data")
        .groupBy(local_date("data").alias("data_medicao"))
        .agg(F.count(F.lit(1)).alias("registros_dia"), F.avg(_v()).alias("valor_medio_dia"))
    )
    return agg.orderBy("data_medicao").limit(n)


def daily_trend(readings: DataFrame, n: int | None = 15) -> DataFrame:
    """Per local day (as a start timestamp): mean, rows and sample deviation,
    for the ``n`` earliest days, or for all when ``n`` is None."""
    agg = (
        filter_not_null(readings, "data")
        .groupBy(local_day_start("data").alias("dia"))
        .agg(
            F.avg(_v()).alias("valor_medio_dia"),
            F.count(F.lit(1)).alias("registros"),
            F.stddev_samp(_v()).alias("variabilidade"),
        )
    )
    days = agg.orderBy("dia")
    return days if n is None else days.limit(n)


def daily_trend_all_days(readings: DataFrame) -> DataFrame:
    """Mean and rows of every local day, in order; rows without a time are one row of their own."""
    days = readings.groupBy(local_day_start("data").alias("dia"))
    return days.agg(F.avg(_v()).alias("valor_medio_dia"), F.count(F.lit(1)).alias("registros")).orderBy("dia")


def _quality_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_registros"),
        F.count(_v()).alias("registros_com_valor"),
        F.count("data").alias("registros_com_data"),
        F.count("estacao").alias("registros_com_estacao"),
        F.count_if(_v() == 0).alias("registros_zero"),
    ]


def quality_counts(readings: DataFrame) -> DataFrame:
    """Completeness counts over all rows; an empty station name counts as present."""
    return readings.agg(*_quality_aggs())


def integration_quality_counts(readings: DataFrame) -> DataFrame:
    """Completeness counts per integration id."""
    return readings.groupBy("idIntegracao").agg(*_quality_aggs())


def band_of(v: Column, edges: list[float] = BAND_EDGES, labels: list[str] = BAND_LABELS) -> Column:
    """Label of the magnitude band holding ``v``; edges are exclusive upper bounds."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = F.when(v < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return F.when(v.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def value_bands(readings: DataFrame) -> DataFrame:
    """Count and mean of the value per magnitude band, largest count first."""
    agg = (
        filter_not_null(readings)
        .groupBy(band_of(_v()).alias("faixa_valor"))
        .agg(F.count(F.lit(1)).alias("quantidade"), F.avg(_v()).alias("valor_medio_faixa"))
    )
    return order_by_count(agg, "quantidade", ["faixa_valor"])


def station_value_bands(readings: DataFrame) -> DataFrame:
    """Count and mean of the value per station and magnitude band."""
    return (
        filter_not_null(readings)
        .groupBy("estacao", band_of(_v()).alias("faixa_valor"))
        .agg(F.count(F.lit(1)).alias("quantidade"), F.avg(_v()).alias("valor_medio_faixa"))
    )


def station_daily_stats(readings: DataFrame) -> DataFrame:
    """Per station and local day over rows with value and time."""
    return (
        readings.where(_v().isNotNull() & F.col("data").isNotNull())
        .groupBy("estacao", local_date("data").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_v()).alias("valor_medio"),
            F.min(_v()).alias("valor_minimo"),
            F.max(_v()).alias("valor_maximo"),
        )
    )


def monthly_station_report(readings: DataFrame) -> DataFrame:
    """Per station and local month: rows, rows with a value, mean value."""
    return (
        filter_not_null(readings, "data")
        .groupBy("estacao", local_month("data").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count(_v()).alias("registros_com_valor"),
            F.avg(_v()).alias("valor_medio"),
        )
    )


def late_arrivals(readings: DataFrame, hours: float = 48.0) -> DataFrame:
    """Per integration: readings, readings collected more than ``hours`` late, longest delay."""
    delay = (F.unix_micros("data_coleta") - F.unix_micros("data")) / F.lit(3_600_000_000.0)
    return (
        readings.where(F.col("data").isNotNull() & F.col("data_coleta").isNotNull())
        .select("idIntegracao", delay.alias("_delay"))
        .groupBy("idIntegracao")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("_delay") > F.lit(float(hours))).alias("n_late"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def integration_staleness(readings: DataFrame, run_ts) -> DataFrame:
    """Per integration: last reading time, last collection time, and hours
    from the last reading to ``run_ts``, most silent first.

    Readings dated after ``run_ts`` (clock errors) are left out, so a meter
    with a broken clock cannot hide that it stopped reporting; integrations
    with no reading time at all have NULL times and come last.
    """
    run = F.lit(run_ts).cast("timestamp")
    valid = F.col("data").isNotNull() & (F.col("data") <= run)
    agg = readings.groupBy("idIntegracao").agg(
        F.max(F.when(valid, F.col("data"))).alias("ultima_leitura"),
        F.max("data_coleta").alias("ultima_coleta"),
        F.count(F.lit(1)).alias("total_registros"),
    )
    silent = (F.unix_micros(run) - F.unix_micros("ultima_leitura")) / F.lit(3_600_000_000.0)
    return agg.withColumn("horas_sem_leitura", silent).orderBy(
        F.desc_nulls_last("horas_sem_leitura"), F.asc_nulls_first("idIntegracao")
    )


def overall_summary(readings: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row in the per-station shape over all rows, labelled with the
    station of the first stored row (``order_col`` gives the stored order).

    Without an ``estacao`` column the label is ``'N/A'``; without a
    ``valorConv`` column the three values are 0.0.
    """
    cols = set(readings.columns)
    if "estacao" in cols and order_col is not None:
        label = F.min_by("estacao", F.col(order_col))
    elif "estacao" in cols:
        label = F.first("estacao", ignorenulls=False)
    else:
        label = F.lit("N/A")
    if V in cols:
        vals = [F.avg(_v()), F.min(_v()), F.max(_v())]
    else:
        vals = [F.lit(0.0), F.lit(0.0), F.lit(0.0)]
    return readings.agg(
        label.cast("string").alias("estacao"),
        F.count(F.lit(1)).alias("total_medicoes"),
        vals[0].cast("double").alias("valor_medio"),
        vals[1].cast("double").alias("valor_minimo"),
        vals[2].cast("double").alias("valor_maximo"),
    )


def value_agreement(readings: DataFrame) -> DataFrame:
    """Converted against formatted value: pairs, range, differing pairs, largest gap."""
    x, y = _v(), F.col("valorConvFormat")
    return readings.where(x.isNotNull() & y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.count_if(x != y).alias("n_differ"),
        F.max(F.abs(y - x)).alias("max_abs_diff"),
    )


def value_histogram(readings: DataFrame, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max, empty bins included.

    The bounds come from one global aggregate used as scalar subqueries, so
    the table is scanned twice and no row reaches the driver.
    """
    vals = filter_not_null(readings).select(_v().alias("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    b = bounds.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    lo = b.select("lo").scalar()
    hi = b.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = b.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi"
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            "lower",
            "upper",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def time_series(readings: DataFrame) -> DataFrame:
    """All ``(data, valorConv)`` pairs in time order, missing times last."""
    return readings.select("data", V).orderBy(F.asc_nulls_last("data"))


def preview_rows(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows as a preview."""
    return readings.limit(n)


def history_filter(readings: DataFrame, integration_id: str, tags: list[str], start, end) -> DataFrame:
    """Readings of one integration and tag list in the half-open range ``[start, end)``.

    The predicates are plain comparisons so they reach the Parquet scan as
    pushed filters.
    """
    if not tags:
        return readings.where(F.lit(False))
    return readings.where(
        (F.col("idIntegracao") == F.lit(integration_id))
        & F.col("tag").isin(list(tags))
        & (F.col("data") >= F.lit(start).cast("timestamp"))
        & (F.col("data") < F.lit(end).cast("timestamp"))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, row count and column count.

    The schema is metadata; the only job is one count aggregate.
    """
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString().lower()).alias("type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.explode(F.array(*fields)).alias("f"), "n_rows").select(
        F.col("f.position").cast("int").alias("position"),
        F.col("f.name").alias("name"),
        F.col("f.type").alias("type"),
        "n_rows",
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


def value_summary_by_unit(readings: DataFrame) -> DataFrame:
    """Per unit spelling as sent: rows, values, mean, min and max.

    Averages over all rows mix m³ counters with kPa and °C readings; this
    keeps each unit apart.  Spellings (``m3``, ``M3 ``, ``''``) stay their own
    groups so that a report can show which ones occur.
    """
    agg = readings.groupBy("unidade").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count(_v()).alias("total_valores"),
        F.avg(_v()).alias("valor_medio"),
        F.min(_v()).alias("valor_minimo"),
        F.max(_v()).alias("valor_maximo"),
    )
    return order_by_count(agg, "total_registros", ["unidade"])
