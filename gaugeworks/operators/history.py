"""One history of readings from several sources, and readings that changed between responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import local_date
from gaugeworks.session import spread

READING = ["idIntegracao", "tag", "codVar", "data"]
_DETAILS = ["unidade", "descricao", "estacao"]


def consolidated_history(sources: dict[str, DataFrame]) -> DataFrame:
    """Each reading of any source once, taken whole from one row.

    ``sources`` maps a name to rows in landing columns with ``coletado_em``.  A row with a
    value comes before one without, then the latest collected, then the largest value, then
    the source named first.  So neither the order nor repeats of rows matter.  Rows without
    a complete key are left out.  Rows are dealt by series and day before they are sorted and
    grouped: readings that arrive together then stay together and compress well in the shuffle.
    """
    order = {name: len(sources) - i for i, name in enumerate(sources)}
    rows = reduce(DataFrame.union, (
        df.select(*READING, "valorConv", *_DETAILS, "coletado_em", F.lit(order[name]).alias("_order"), F.lit(name).alias("origem"))
        for name, df in sources.items())).dropna(subset=READING)
    best = F.max(F.struct(F.col("valorConv").isNotNull().alias("has_value"), "coletado_em", "valorConv", "_order", "origem", *_DETAILS))
    # The hash and the time lead the key, so sorts rarely compare its texts.
    series_day = F.xxhash64("idIntegracao", "tag", "codVar", local_date("data"))
    found = spread(rows.withColumn("_h", series_day), "_h").groupBy("_h", "data", "idIntegracao", "tag", "codVar").agg(best.alias("best"))
    return found.select(*READING, "best.valorConv", *(f"best.{c}" for c in _DETAILS), "best.origem", "best.coletado_em")


def revised_readings(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Readings for which different responses gave different values.

    ``records`` are the records of responses with ``request_id``, ``payload_id`` and
    ``fetched_at``.  Only values of one grain and calculation are compared; records of an
    unknown request are compared with each other.  Of several values at one fetch time the
    largest counts as first or last.  Records without a complete key or a value are left out.
    """
    asked = requests.select("request_id", "groupBy", "calcBy").distinct()
    known = records.dropna(subset=[*READING, "valorConv"]).select("request_id", "payload_id", "fetched_at", *READING, "valorConv").join(asked, "request_id", "left")
    v = F.col("valorConv")
    reading = [*READING, "groupBy", "calcBy"]
    found = known.groupBy(*reading).agg(
        F.count_distinct("payload_id").alias("n_respostas"), F.min(v).alias("least"), F.max(v).alias("most"),
        F.min(F.struct("fetched_at", (-v).alias("value"))).alias("first"), F.max(F.struct("fetched_at", v.alias("value"))).alias("last"))
    return found.where("least < most").select(
        *reading, "n_respostas", (-F.col("first.value")).alias("primeiro_valor"), F.col("last.value").alias("ultimo_valor"), F.col("last.fetched_at").alias("ultimo_em"))
