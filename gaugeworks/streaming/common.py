"""Stream sources and idempotent, versioned result tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FOLD_EVERY = 100  # batches


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    try:
        current = spark.conf.get(STATE_PROVIDER_CONF)
    except Exception:
        current = None
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        except Exception:
            pass


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream (schema taken from the files).

    ``path`` is a folder of Parquet files, or one Parquet file, which is then
    watched inside its parent folder through a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[") or _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of the newest complete version."""
    data = _versions(spark, root)
    if data is None:
        return None
    newest = data.agg(F.max("v")).collect()[0][0]
    if newest is None:
        return None
    return data.where(F.col("v") == newest).drop("v")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one version; rewriting the same version (a replayed batch) replaces it."""
    df.write.mode("overwrite").parquet(f"{root}/v={version}")


def replace_each_batch(root: str, keys: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes each batch's result as a version of its own.

    In update mode a batch holds only the ``keys`` it changed.  Given them, every
    ``FOLD_EVERY``-th batch also stores the newest row of every key, so that
    ``newest_rows`` needn't read all batches since the stream began."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)
        if keys and (batch_id + 1) % FOLD_EVERY == 0:
            rows = newest_rows(batch.sparkSession, root, keys)
            write_version(rows, f"{root}-folded", batch_id)

    return write


def newest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """Of each key, the row that the latest batch wrote, for results of ``replace_each_batch``."""
    data = _versions(spark, root)
    if data is None:
        return None
    newest = data.agg(F.max("v")).first()[0]
    folded = _versions(spark, f"{root}-folded") if newest is not None and newest >= FOLD_EVERY else None
    if folded is not None:
        # Only once a later batch has written is a batch's folded copy surely whole.
        since = folded.where(F.col("v") < F.lit(newest)).agg(F.max("v")).first()[0]
        if since is not None:
            data = data.where(F.col("v") > since).unionByName(folded.where(F.col("v") == since))
    values = [c for c in data.columns if c not in (*keys, "v")]
    newest_row = F.max_by(F.struct(*values), "v").alias("_row")
    return data.groupBy(*keys).agg(newest_row).select(*keys, "_row.*")


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes all available data, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
