"""Tables stored day by day, of which a write replaces only the days it has rows for.

Every write goes to a new version folder with one folder a day; then one small file
commits it.  A reader takes of each day the newest committed version.  So readers see
all of a write or nothing, and other days' files stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.timefns import local_date

NO_DAY = "0001-01-01"  # holds the rows without a time
ROWS_A_TASK = 500_000
_COMMIT = "dia date, batch string, version int"


def day_of(time: str) -> Column:
    """The local day under which a row is stored."""
    return F.coalesce(local_date(time), F.lit(NO_DAY).cast("date"))


def dealt_by_day(rows: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Deal about ``n_rows`` rows by their ``dia`` and these columns, in order.

    A task gets few days and about as many rows as any other, however large the table is.
    """
    return rows.repartitionByRange(max(1, -(-n_rows // ROWS_A_TASK)), "dia", *columns)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{root}/commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT)


def is_written(spark: SparkSession, root: str, batch: str) -> bool:
    return not _commits(spark, root).where(F.col("batch") == batch).isEmpty()


def read_days(spark: SparkSession, root: str, schema: StructType, days: DataFrame | None = None) -> DataFrame:
    """The table's rows with their ``dia``; only those of ``days`` (dia) if given.

    Only the folders that hold these rows are opened, however many versions and days there are.
    """
    newest = _commits(spark, root).groupBy("dia").agg(F.max("version").alias("version"))
    if days is not None:
        newest = newest.join(F.broadcast(days), "dia", "left_semi")
    folder = F.concat(F.lit(f"{root}/data/version="), "version", F.lit("/dia="), "dia")
    folders = [r[0] for r in newest.select(folder).collect()]  # a row per calendar day
    fields = StructType([*schema.fields]).add("dia", "date")
    if not folders:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", f"{root}/data").parquet(*folders).select(*fields.names)


def write_days(rows: DataFrame, root: str, batch: str, dealt: bool = False) -> None:
    """Replace the days that ``rows`` has by these rows; ``batch`` names the write.

    Rows that are ``dealt`` by day already are written by the tasks that hold them.
    """
    spark = rows.sparkSession
    version = (_commits(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    path = f"{root}/data/version={version}"
    # A write that was stopped left this version uncommitted.
    (rows if dealt else rows.hint("rebalance", "dia")).write.mode("overwrite").partitionBy("dia").parquet(path)
    day = F.regexp_extract("path", "/dia=([^/]+)/[^/]+$", 1).cast("date")
    days = spark.read.format("binaryFile").load(path).select(day.alias("dia")).distinct()  # opens no file
    days.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/version={version}")
