"""Flow readings with the pressure and temperature known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import local_date
from gaugeworks.schema import FLOW_TAG, PRESSURE_TAG, TEMPERATURE_TAG

CONDITIONS = {"pressao": PRESSURE_TAG, "temperatura": TEMPERATURE_TAG}


def flow_operating_conditions(readings: DataFrame) -> DataFrame:
    """Each flow reading with the latest pressure and temperature of its metering point.

    A condition counts from its own time on, however old it is; of several values at one
    time the largest counts, for flows as well.  A flow before the first one has NULL.

    The latest reading is looked up within the day.  Where a day has none yet, it comes from
    the last one of the days before, found from one row per metering point and day.
    """
    point, is_flow = ["idIntegracao", "day"], F.col("tag") == FLOW_TAG
    rows = readings.where(F.col("tag").isin(FLOW_TAG, *CONDITIONS.values())).where("data is not null and valorConv is not null and idIntegracao != ''")
    known = rows.groupBy("idIntegracao", local_date("data").alias("day"), "tag", F.when(is_flow, F.col("codVar")).alias("codVar"), "data").agg(
        F.max("valorConv").alias("value"))
    latest = {name: F.max(F.when(F.col("tag") == tag, F.struct("data", "value"))) for name, tag in CONDITIONS.items()}
    until_now = Window.partitionBy(*point).orderBy("data").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flows = known.withColumns({name: found.over(until_now) for name, found in latest.items()}).where(is_flow)

    days = known.groupBy(*point).agg(*(found.alias(name) for name, found in latest.items()))
    before = Window.partitionBy("idIntegracao").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*point, *(F.max(name).over(before).alias(f"{name}_before") for name in CONDITIONS))
    found = flows.join(days, point).withColumns({name: F.coalesce(name, f"{name}_before") for name in CONDITIONS})
    return found.select("idIntegracao", "codVar", "data", F.col("value").alias("vazao"), *(
        c for name in CONDITIONS for c in (F.col(f"{name}.value").alias(name), F.col(f"{name}.data").alias(f"{name}_em"))))
