"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

READINGS = "meter_readings"
REQUESTS = "history_requests"
PAYLOADS = "history_payloads"
CSV_EXPORTS = "csv_exports"
TABLE_SPECS = "table_specs"
CORRECTORS = "corrector_readings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def stored_or_none(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A stored table, or None where the folder has none of that name."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYLOADS)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)


def csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_EXPORTS)


def table_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE_SPECS)


def corrector_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CORRECTORS)
