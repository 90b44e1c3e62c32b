"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task's memory.  ``exact_quantiles`` finds the needed ranks by counting
instead, in three rounds that are the same at every size:

1. values are counted in bins a thousandth apart on a logarithmic scale, and
   running totals tell in which bin each rank lies;
2. each of those few bins is counted again in ``FINE_BINS`` equal parts;
3. a part holds few million different doubles at most, which are counted singly.

All bins keep the order of the values, so the result is exact, and no task sorts
more than a few million counts.  Everything is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINE_BINS = 2**22


def _nsjoin(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL; key columns are taken from the left."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = left.join(r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{k}" for k in keys])


def _log_bin(v: Column) -> Column:
    """A whole number that never falls as ``v`` rises; zero, infinite values and NaN have their own."""
    size = F.floor(F.least(F.ln(F.abs(v)) + 746, F.lit(1457.0)) * 1000).cast("int")  # ln of the least double is -744.4
    return F.when(F.isnan(v), 2_000_000).when(v == 0, 0).when(v < 0, -size).otherwise(size)


def _holding_ranks(counts: DataFrame, group: list[str], order: str) -> DataFrame:
    """Rows of ``counts`` that hold one of their ``ranks``, which then count from the row's start."""
    running = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_end")
    held = F.filter("ranks", lambda r: (r.k >= end - F.col("c")) & (r.k < end))
    own = F.transform(held, lambda r: F.struct(r.id.alias("id"), (r.k - end + F.col("c")).alias("k")))
    return counts.withColumn("_end", F.sum("c").over(running)).withColumn("ranks", own).where(F.size("ranks") > 0).drop("_end")


def _value_counts(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    return df.where(F.col(value_col).isNotNull()).groupBy(*keys, F.col(value_col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], names: list[str]
) -> DataFrame:
    """Linear-interpolation quantiles per group: ``group_cols..., n, names...``.

    Rows with a NULL value are ignored; groups keep NULL keys as a group.
    With no group columns the result has one row, also for empty input.
    """
    keys = list(group_cols)
    values = _value_counts(df, keys, value_col).withColumn("bin", _log_bin(F.col("v")))
    part = [F.sum("c").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")]

    # Position p * (n - 1) lies between two ranks, numbered 2i and 2i + 1.
    place = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array(*[
        F.struct(F.lit(2 * i + up).alias("id"), F.least(F.floor(at) + up, F.col("n") - 1).alias("k"))
        for i, at in enumerate(place) for up in (0, 1)
    ])
    coarse = values.groupBy(*keys, "bin").agg(*part)
    coarse = coarse.withColumn("n", F.sum("c").over(Window.partitionBy(*keys))).withColumn("ranks", ranks)
    coarse = _holding_ranks(coarse, keys, "bin").drop("c")

    share = (F.col("v") - F.col("lo")) / F.nullif(F.col("hi") - F.col("lo"), F.lit(0.0))
    fine = _nsjoin(values, coarse, [*keys, "bin"]).withColumn(
        "part", F.when(F.col("lo") == F.col("hi"), 0).otherwise(F.floor(share * FINE_BINS)))
    fine = fine.groupBy(*keys, "bin", "part").agg(*part, F.first("n").alias("n"), F.first("ranks").alias("ranks"))
    fine = _holding_ranks(fine, [*keys, "bin"], "part").drop("c")

    single = _nsjoin(values, fine, [*keys, "bin"]).where(F.col("v").between(F.col("lo"), F.col("hi")))
    single = _holding_ranks(single, [*keys, "bin", "part"], "v").select(*keys, "n", "v", F.explode("ranks.id").alias("id"))

    value_at = [F.max(F.when(F.col("id") == i, F.col("v"))).alias(f"_{i}") for i in range(2 * len(probs))]
    found = single.groupBy(*keys).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *value_at)
    return found.select(*keys, "n", *[
        (F.col(f"_{2 * i}") + (at - F.floor(at)) * (F.col(f"_{2 * i + 1}") - F.col(f"_{2 * i}"))).alias(name)
        for i, (at, name) in enumerate(zip(place, names))
    ])


def _with_fences(df: DataFrame, group_cols: list[str], value_col: str, whisker: float) -> DataFrame:
    """Quartiles per group, and the fences ``whisker`` interquartile ranges outside them."""
    iqr = F.col("q3") - F.col("q1")
    return exact_quantiles(df, group_cols, value_col, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).select(
        "*", (F.col("q1") - whisker * iqr).alias("lo_f"), (F.col("q3") + whisker * iqr).alias("hi_f"))


def boxplot_stats(df: DataFrame, group_cols: list[str], value_col: str = "valorConv", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers within ``whisker`` IQRs and outlier count per group.

    A value below the low whisker is exactly a value below ``q1 - 1.5 iqr``
    (no value lies between that fence and the whisker), so whiskers and the
    outlier count come from one more aggregate.
    """
    keys = list(group_cols)
    q = _with_fences(df, keys, value_col, whisker)
    values = _value_counts(df, keys, value_col)
    if keys:
        fenced = _nsjoin(values, q, keys)
    else:
        row = q.select(F.struct("*")).scalar()
        fenced = values.select("*", *[row[c].alias(c) for c in q.columns])
    v = F.col("v")
    figures = ["n", "q1", "median", "q3"]
    out = fenced.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in figures],
        F.min(F.when(v >= F.col("lo_f"), v)).alias("low_whisker"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("high_whisker"),
        F.sum(F.when((v < F.col("lo_f")) | (v > F.col("hi_f")), F.col("c")).otherwise(0)).alias("n_outliers"),
    )
    return out.withColumn("n", F.coalesce("n", F.lit(0)))


def outlier_rows(df: DataFrame, value_col: str = "valorConv", whisker: float = 1.5) -> DataFrame:
    """The rows whose value lies outside the whiskers of the box plot over all rows."""
    fences = _with_fences(df, [], value_col, whisker).select(F.struct("lo_f", "hi_f")).scalar()
    v = F.col(value_col)
    return df.where((v < fences["lo_f"]) | (v > fences["hi_f"]))


def approx_quartiles(df: DataFrame, value_col: str = "valorConv", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles (rank error at most n / accuracy)."""
    v = F.col(value_col)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return df.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_group_median(df: DataFrame, group_col: str, value_col: str = "valorConv", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median per group."""
    v = F.col(value_col)
    return df.where(v.isNotNull()).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, 0.5, accuracy).alias("mediana")
    )
