"""Robust statistics: sigma-clipped station statistics and anomaly scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.quantiles import _nsjoin
from gaugeworks.schema import SERIES_KEY
from gaugeworks.session import fresh_dir, written_once


def sigma_clipped_stats(
    df: DataFrame,
    group_col: str = "estacao",
    value_col: str = "valorConv",
    k: float = 3.0,
) -> DataFrame:
    """Per group, mean and sample deviation after repeatedly removing values
    more than ``k`` deviations from the mean.

    What a round keeps is a range of values, so a group's state is the count,
    mean, deviation and ends of that range.  A round is one aggregate over the
    values of the groups still changing, which is written to a file of its own;
    each group's last row is its result.  A round removes something exactly when
    an end of the range lies beyond ``k`` deviations.  Once the groups still
    changing hold less than half of the values read, only theirs are kept on.
    """
    spark = df.sparkSession
    rounds = fresh_dir(spark, "clipping-rounds")
    g, v = group_col, F.col("v")
    values = df.where(F.col(value_col).isNotNull()).select(g, F.col(value_col).cast("double").alias("v"))
    limit = F.lit(k) * F.col("s")
    # Equal values have no spread, whatever rounding makes of their mean.
    removes = (F.col("n") >= 2) & (F.col("lo") < F.col("hi")) & F.col("s").isNotNull() & (
        (F.abs(F.col("hi") - F.col("m")) > limit) | (F.abs(F.col("lo") - F.col("m")) > limit)
    )

    def stored_state(vals: DataFrame, n_first: Column, rounds_done: Column, name: int) -> DataFrame:
        """The state of each group over its non-null values, stored."""
        state = vals.groupBy(g).agg(
            n_first.alias("n_inicial"), rounds_done.alias("rodadas"), F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_samp(v).alias("s"),
            F.min(v).alias("lo"), F.max(v).alias("hi"),
        ).withColumn("removes", removes)
        state.write.parquet(f"{rounds}/{name}")
        return spark.read.schema(state.schema).parquet(f"{rounds}/{name}")

    state = stored_state(values, F.count(v), F.lit(0), 0)
    done, held = 0, None
    while True:  # every round removes a value at least
        active = state.where("removes").drop("removes")
        left = active.agg(F.sum("n")).first()[0]
        if left is None:
            break
        in_range = _nsjoin(values, active, [g]).where(v.between(F.col("lo"), F.col("hi")))
        if held is None or 2 * left < held:
            values, held = written_once(in_range.select(g, "v"), "clipping-values"), left
            in_range = _nsjoin(values, active, [g])
        done += 1
        # A group that loses all its values still has a row.
        kept = F.when(F.abs(v - F.col("m")) <= limit, v)
        state = stored_state(in_range.select(g, "n_inicial", "rodadas", kept.alias("v")), F.first("n_inicial"), F.first("rodadas") + 1, done)
    return spark.read.schema(state.schema).parquet(*[f"{rounds}/{i}" for i in range(done + 1)]).where(~F.col("removes")).select(
        g,
        F.col("n_inicial").cast("long").alias("n_inicial"),
        F.col("n").cast("long").alias("n_final"),
        F.col("m").alias("media"),
        F.when(F.col("n") >= 2, F.col("s")).alias("desvio"),
        F.col("rodadas").cast("int").alias("rodadas"),
    )


def anomaly_scores(
    readings: DataFrame, threshold: float = 5.0, accuracy: int = 10_000, key: list[str] | None = None
) -> DataFrame:
    """Score each reading by how far it lies from its series' usual values.

    Normal behaviour of a series is its median and median absolute deviation
    (both from bounded-memory approximate quantiles, per series).  The score
    is ``|v - median| / (1.4826 * MAD)``; readings above ``threshold`` are
    flagged.  A series whose MAD is zero scores 0 at its median and flags
    any other value.

    The model has a row per series, so the last join hashes it and leaves the readings unsorted.
    """
    key = key or SERIES_KEY
    vals = readings.where(F.col("valorConv").isNotNull() & F.col("data").isNotNull())
    med = vals.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("valorConv", 0.5, accuracy).alias("mediana")
    )
    dev = _nsjoin(vals.select(*key, "valorConv"), med, key).groupBy(*key).agg(
        F.percentile_approx(F.abs(F.col("valorConv") - F.col("mediana")), 0.5, accuracy).alias("mad")
    )
    model = _nsjoin(med, dev, key).hint("shuffle_hash")
    scale = F.lit(1.4826) * F.col("mad")
    diff = F.abs(F.col("valorConv") - F.col("mediana"))
    score = F.when(scale > 0, diff / scale).when(diff == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))
    scored = _nsjoin(vals.select(*key, "data", "valorConv"), model, key)
    return scored.select(
        *key, "data", "valorConv", "mediana", "mad", score.alias("score"),
        (score > F.lit(threshold)).alias("anomalia"),
    )
