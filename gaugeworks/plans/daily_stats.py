"""Daily station statistics that are kept stored and brought up to date batch by batch.

The stored rows hold counts, sums and extremes, which add up over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.timefns import local_date
from gaugeworks.sinks.days import is_written, read_days, write_days

STORED = (StructType().add("estacao", "string").add("n", "long").add("total", "double")
          .add("valor_minimo", "double").add("valor_maximo", "double"))


def _summed(readings: DataFrame) -> DataFrame:
    v = F.col("valorConv")
    return readings.where(v.isNotNull() & F.col("data").isNotNull()).groupBy("estacao", local_date("data").alias("dia")).agg(
        F.count("*").alias("n"), F.sum(v).alias("total"), F.min(v).alias("valor_minimo"), F.max(v).alias("valor_maximo"))


def create(readings: DataFrame, root: str) -> None:
    """Store the statistics of all ``readings`` in the new folder ``root``."""
    write_days(_summed(readings), root, "")


def refresh(batch: DataFrame, root: str, name: str) -> None:
    """Add a batch of readings to the statistics in ``root``.

    Only days with a reading in the batch are written.  A batch is added once: a run
    that was stopped can be started again under the same ``name``.
    """
    if is_written(batch.sparkSession, root, name):
        return
    new = _summed(batch)
    old = read_days(batch.sparkSession, root, STORED, new.select("dia").distinct())
    merged = old.unionByName(new).groupBy("estacao", "dia").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("valor_minimo").alias("valor_minimo"), F.max("valor_maximo").alias("valor_maximo"))
    write_days(merged, root, name)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The statistics as ``station_daily_stats`` gives them."""
    mean = F.col("total") / F.col("n")
    return read_days(spark, root, STORED).select("estacao", "dia", "n", mean.alias("valor_medio"), "valor_minimo", "valor_maximo")
