"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeworks.session import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and go on from that copy.

    This cuts the lineage: what follows reads only the columns it needs, and no
    lost task makes Spark work them out again.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
