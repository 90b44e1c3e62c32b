"""Writing batches of readings to catalog tables by a table specification.

A specification names a namespace (``catalog``) and a table, lists columns
with types and nullability, and sets the write mode (``append``,
``overwrite``, ``error``, ``ignore``), schema growth and partition columns.
Tables are created as Parquet tables with an explicit location below the
session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.schema import LANDING_COLUMNS, LANDING_TYPES, SPEC_TYPES
from gaugeworks.session import fresh_dir

WRITE_MODES = ("append", "overwrite", "error", "ignore")

# Spark stores NULL and '' partition values in the same folder; a blank
# partition value is written as this marker (the unit separator control
# character, escaped as %1F in folder names) and restored on reading.
BLANK_PARTITION_VALUE = "\u001f"


@dataclass
class TableSpec:
    catalog: str | None
    table_name: str | None
    columns: list[dict] = field(default_factory=list)
    write_mode: str = "append"
    merge_schema: bool = True
    partition_by: list[str] = field(default_factory=list)

    @property
    def full_name(self) -> str:
        return f"{self.catalog}.{self.table_name}"


def spec_from_row(row) -> TableSpec:
    d = row.asDict(recursive=True)
    return TableSpec(
        catalog=d.get("catalog"),
        table_name=d.get("table_name"),
        columns=list(d.get("columns") or []),
        write_mode=d.get("write_mode") or "append",
        merge_schema=bool(d.get("merge_schema")),
        partition_by=list(d.get("partition_by") or []),
    )


def load_spec(specs: DataFrame, spec_id: int) -> TableSpec:
    """The specification with ``spec_id`` (a handful of configuration rows)."""
    rows = specs.where(F.col("spec_id") == spec_id).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"no single table spec with id {spec_id}")
    return spec_from_row(rows[0])


def qualified_name(catalog: str | None, table: str | None) -> str:
    """Quoted ``namespace.table``; empty or missing names are rejected."""
    for label, value in (("catalog", catalog), ("table", table)):
        if value is None or not str(value).strip():
            raise ValueError(f"invalid {label} name: {value!r}")
        if "`" in value:
            raise ValueError(f"invalid {label} name: {value!r}")
    return f"`{catalog}`.`{table}`"


def spec_columns(spec_cols: list[dict]) -> list[tuple[str, T.DataType, bool]]:
    """Column names, Spark types and nullability of a spec; an empty list
    means the fourteen landing columns.  Names equal ignoring case are
    rejected."""
    if not spec_cols:
        return [(n, LANDING_TYPES[n], True) for n in LANDING_COLUMNS]
    out, seen = [], {}
    for c in spec_cols:
        name = c["name"]
        key = name.lower()
        if key in seen:
            raise ValueError(f"column {name!r} repeats {seen[key]!r} ignoring case")
        seen[key] = name
        type_name = (c.get("type") or "").strip().lower()
        nullable = c.get("nullable")
        out.append((name, SPEC_TYPES.get(type_name, T.StringType()), True if nullable is None else bool(nullable)))
    return out


def conform_schema(df: DataFrame, spec_cols: list[dict]) -> DataFrame:
    """Shape rows to a declared column list: chosen columns in order, cast to
    their types, NULL for missing ones; a NULL in a non-nullable column fails
    the job when the rows are computed."""
    cols = []
    for name, dtype, nullable in spec_columns(spec_cols):
        c: Column = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        if not nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {name}"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def missing_required(spec_cols: list[dict]) -> Column:
    """Names of the required columns that a row lacks a value for, in the specification's order."""
    required = [name for name, _type, nullable in spec_columns(spec_cols) if not nullable]
    lacking = [F.when(F.col(name).isNull(), F.lit(name)) for name in required]
    return F.filter(F.array(*lacking).cast("array<string>"), lambda name: name.isNotNull())


def ensure_namespace(spark: SparkSession, catalog: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{catalog}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def _text_columns(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]


def blanks_as_marker(df: DataFrame, cols) -> DataFrame:
    """Rows ready to be partitioned by ``cols``."""
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(BLANK_PARTITION_VALUE)).otherwise(F.col(c)) for c in _text_columns(df, cols)})


def blanks_restored(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) == BLANK_PARTITION_VALUE, F.lit("")).otherwise(F.col(c)) for c in _text_columns(df, cols)})


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name.replace("`", "")) if c.isPartition]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Rows of a table written here, with blank partition values restored."""
    return blanks_restored(spark.table(name), partition_columns(spark, name))


def grow_schema(spark: SparkSession, name: str, batch: DataFrame, may_add: bool = True) -> list[str]:
    """Add the batch's new columns to a table; a column whose type differs
    from the table's, or a new one unless ``may_add``, fails before anything
    is altered."""
    current = {f.name.lower(): f for f in spark.table(name).schema.fields}
    added, conflicts = [], []
    for f in batch.schema.fields:
        have = current.get(f.name.lower())
        if have is None:
            added.append(f)
        elif have.dataType != f.dataType:
            conflicts.append(f"{f.name}: {f.dataType.simpleString()} against {have.dataType.simpleString()}")
    if conflicts:
        raise TypeError("type conflict with table " + name + ": " + "; ".join(conflicts))
    if added and not may_add:
        raise ValueError(f"batch adds columns {[f.name for f in added]} and schema merging is off")
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [f.name for f in added]


def _aligned(spark: SparkSession, name: str, batch: DataFrame) -> DataFrame:
    target = spark.table(name).schema
    have = set(batch.columns)
    return batch.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ])


def write_table(
    spark: SparkSession,
    batch: DataFrame,
    catalog: str | None,
    table: str | None,
    mode: str = "append",
    merge_schema: bool = True,
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> str:
    """Write a batch to ``catalog.table``, creating the namespace and the
    table when missing.  Returns the quoted table name.  Rows are clustered by
    partition value; Spark splits a large value by size over several tasks.

    * ``append`` adds the batch (appending a batch twice keeps both copies);
    * ``overwrite`` leaves exactly the batch;
    * ``error`` fails if the table exists;
    * ``ignore`` leaves an existing table unchanged.

    With ``merge_schema`` a write may add columns to the table; without it new
    columns fail the write.  A column whose type differs from the table's always
    does.  An existing table keeps its own partitioning.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    name = qualified_name(catalog, table)
    ensure_namespace(spark, catalog)
    exists = table_exists(spark, name)
    if exists and mode == "error":
        raise RuntimeError(f"table {catalog}.{table} already exists")
    if exists and mode == "ignore":
        return name
    parts = partition_columns(spark, name) if exists else list(partition_by or [])
    if not exists:
        data = blanks_as_marker(batch, parts)
        path = location or fresh_dir(spark, f"table-{table}")
        if parts:
            data = data.hint("rebalance", *parts)
            data.write.format("parquet").option("path", path).partitionBy(*parts).saveAsTable(name)
        else:
            data.write.format("parquet").option("path", path).saveAsTable(name)
        return name
    grow_schema(spark, name, batch, merge_schema)
    data = blanks_as_marker(_aligned(spark, name, batch), parts)
    if parts:
        data = data.hint("rebalance", *parts)
    data.write.insertInto(name, overwrite=mode == "overwrite")
    return name


RECEIPT_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECEIPT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("full_table_name", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("total_records_in_table", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("write_mode", T.StringType()),
    T.StructField("merge_schema", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def land_with_receipt(
    spark: SparkSession,
    batch: DataFrame,
    spec: TableSpec,
    run_ts: dt.datetime,
    raise_errors: bool = False,
) -> DataFrame:
    """Conform a batch to the spec, write it, and reconcile the write.

    The batch is read twice, for the write and the count, so pass stored rows.
    On failure the receipt carries the error (or it is raised with
    ``raise_errors``).
    """
    base = dict(full_table_name=spec.full_name, write_mode=spec.write_mode,
                merge_schema=spec.merge_schema, timestamp=run_ts)
    try:
        shaped = conform_schema(batch, spec.columns)
        name = write_table(spark, shaped, spec.catalog, spec.table_name, spec.write_mode,
                           spec.merge_schema, spec.partition_by)
        processed = shaped.count()
        table = spark.table(name)
        row = dict(base, status="success", records_processed=processed,
                   total_records_in_table=table.count(), columns=table.columns, error=None)
    except Exception as exc:
        if raise_errors:
            raise
        row = dict(base, status="error", records_processed=None, total_records_in_table=None,
                   columns=None, error=f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
    return spark.createDataFrame([tuple(row[f.name] for f in RECEIPT_SCHEMA.fields)], RECEIPT_SCHEMA)


def replace_table_contents(spark: SparkSession, name: str, rows: DataFrame, location: str | None = None) -> None:
    """Atomically replace what table ``name`` holds with ``rows``.

    The rows are written to a new folder first; only then is the table
    pointed at it with one metadata change, so readers see either the old
    or the new contents and the source of ``rows`` may be the table itself.
    The old folder is left in place.  A partitioned table is overwritten
    partition by partition from that folder instead.
    """
    path = location or fresh_dir(spark, "table-version")
    rows.write.mode("error").parquet(path)
    parts = partition_columns(spark, name)
    if parts:  # each partition has a folder of its own, so the rows go in by an overwrite
        staged = _aligned(spark, name, spark.read.schema(rows.schema).parquet(path))
        blanks_as_marker(staged, parts).write.insertInto(name, overwrite=True)
        return
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name.replace("`", ""))
