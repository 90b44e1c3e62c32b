"""Station names, tags and units written several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from gaugeworks.session import ship_package


def canonical_name(name: str | None) -> str | None:
    """NFC form, outer blanks removed, inner blank runs made one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@pandas_udf(T.StringType())
def _canonical(names: pd.Series) -> pd.Series:
    return names.map(canonical_name)


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Raw station spellings that share a canonical form with another spelling,
    with the rows under each spelling.

    Rows are first reduced to one count per raw name (partial aggregation),
    so the Python normalisation only sees the distinct names.
    """
    ship_package(readings.sparkSession)
    raw = (
        readings.where(F.col("estacao").isNotNull() & (F.regexp_replace("estacao", r"\s", "") != ""))
        .groupBy("estacao")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = raw.withColumn("canonical", _canonical("estacao"))
    w = Window.partitionBy("canonical")
    return (
        named.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("canonical", "estacao", "n")
    )


def station_variables_canonical(readings: DataFrame) -> DataFrame:
    """``station_variables`` with spelling variants counted as one station.

    Rows are first combined per (raw name, variable code), so the Python
    normalisation sees only those pairs and a hot station is combined on the
    map side.  The second grouping by canonical name runs over the pairs.
    NULL names stay a group of their own; blank names share the group ``''``.
    """
    ship_package(readings.sparkSession)
    v = F.col("valorConv")
    pairs = readings.groupBy("estacao", "codVar").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("s"),
        F.count(v).alias("c"),
    )
    named = pairs.withColumn("estacao_canonica", _canonical("estacao"))
    agg = named.groupBy("estacao_canonica").agg(
        F.count_distinct("estacao").alias("grafias"),
        F.sum("n").alias("total_registros"),
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("valor_medio"),
        F.count_distinct("codVar").alias("variaveis_unicas"),
    )
    return agg.orderBy(F.desc("total_registros"), F.asc_nulls_first("estacao_canonica"))


def canonical_code(col: Column) -> Column:
    """Canonical form of a tag or unit code: outer blanks removed, ``³``
    written ``3``, lower case."""
    return F.lower(F.translate(F.trim(col), "³", "3"))


def code_spelling_variants(readings: DataFrame, columns: tuple[str, ...] = ("tag", "unidade")) -> DataFrame:
    """Spellings of tags and units that share a canonical form with another
    spelling of the same column, with the rows under each spelling.

    The canonical form is the text without outer blanks, lower-cased, with
    ``³`` written ``3`` (so ``m³``, ``m3`` and ``M3 `` are one unit, while
    ``Nm3/h`` stays apart from ``m³/h``).  One scan feeds all columns: each
    row yields one (column, spelling) pair per column, combined on the map
    side before the shuffle; the canonical grouping runs over the distinct
    spellings only.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).alias("grafia")) for c in columns
    ]))
    raw = (
        readings.select(pairs.alias("_p"))
        .select("_p.coluna", "_p.grafia")
        .where(F.col("grafia").isNotNull() & (F.trim("grafia") != ""))
        .groupBy("coluna", "grafia")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = raw.withColumn("canonica", canonical_code(F.col("grafia")))
    w = Window.partitionBy("coluna", "canonica")
    return (
        named.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("coluna", "canonica", "grafia", "n")
    )
