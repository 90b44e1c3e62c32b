"""Volume correctors: flow against counter, load profiles and daily volumes from counters.

A meter is ``(idIntegracao, codMed)``.  Its counter readings are the positive values of
the totalizer tag; of several at one time the largest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timefns import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, local_date, local_month
from gaugeworks.operators.series import consecutive_pairs
from gaugeworks.schema import FLOW_TAG, TOTALIZER_TAG

METER = ["idIntegracao", "codMed"]


def _metered(readings: DataFrame) -> DataFrame:
    return readings.where("data is not null and valorConv is not null and idIntegracao != '' and codMed != ''")


def _flow_comparisons(readings: DataFrame) -> DataFrame:
    """Flow readings beside the counter at both ends of their minutes, where it didn't fall.

    ``at`` is the start of the minutes in microseconds, ``counter`` and ``later`` are the
    counter's values, and ``flow`` holds the mean flow (``value``) and its ``minutes``.
    """
    v = F.col("valorConv")
    flow = F.when((F.col("tag") == FLOW_TAG) & (F.col("intervaloLeituraMin") > 0), F.struct(v.alias("value"), F.col("intervaloLeituraMin").cast("long").alias("minutes")))
    counter = F.when((F.col("tag") == TOTALIZER_TAG) & (v > 0), v)
    points = _metered(readings).where(F.col("tag").isin(FLOW_TAG, TOTALIZER_TAG)).groupBy(*METER, F.unix_micros("data").alias("at")).agg(
        F.max(counter).alias("counter"), F.max(flow).alias("flow"))
    ends = points.where("flow is not null and counter is not null").select(
        *METER, (F.col("at") - F.col("flow.minutes") * F.lit(MICROS_PER_MINUTE)).alias("at"), F.col("counter").alias("later"), "flow")
    starts = points.where("counter is not null").select(*METER, "at", "counter")
    return ends.join(starts, [*METER, "at"]).where("later >= counter")


def flow_counter_check(readings: DataFrame) -> DataFrame:
    """Per meter and local day, the volume counted beside the volume that the flow implies.

    A flow reading is the mean flow over the minutes before it.  It is compared where the
    counter was read at both ends of those minutes and didn't fall.  ``razao`` is NULL
    where nothing was counted.  Repeated readings change nothing.
    """
    compared = _flow_comparisons(readings)
    counted, implied = F.sum(F.col("later") - F.col("counter")), F.sum(F.col("flow.value") * F.col("flow.minutes") / 60)
    return compared.groupBy(*METER, local_date(F.timestamp_micros("at")).alias("dia")).agg(
        F.count("*").alias("n"), counted.alias("volume_contador"), implied.alias("volume_vazao"),
        (implied / F.nullif(counted, F.lit(0.0))).alias("razao"))


def hourly_load_profile(readings: DataFrame) -> DataFrame:
    """Volume of each meter per clock hour, without holes.

    What was counted between two readings is spread evenly over the time between them;
    ``estimado`` marks hours with a share of more than 60 minutes' volume.  Pairs whose
    counter fell are left out.  Repeated readings change nothing.
    """
    counters = _metered(readings).where((F.col("tag") == TOTALIZER_TAG) & (F.col("valorConv") > 0))
    pairs = consecutive_pairs(counters, METER, "data", ["valorConv"], point_aggs=[F.max("valorConv").alias("valorConv")]).where("valorConv >= prev_valorConv")
    hour = lambda t: F.floor(t / F.lit(MICROS_PER_HOUR))
    spans = pairs.select(*METER, (F.col("valorConv") - F.col("prev_valorConv")).alias("volume"),
                         F.unix_micros("prev_data").alias("since"), F.unix_micros("data").alias("until"))
    shared = spans.withColumn("hour", F.explode(F.sequence(hour(F.col("since")), hour(F.col("until") - 1))))
    start, length = F.col("hour") * MICROS_PER_HOUR, F.col("until") - F.col("since")
    inside = F.least(start + MICROS_PER_HOUR, "until") - F.greatest(start, "since")
    return shared.groupBy(*METER, F.timestamp_micros(start).alias("hora")).agg(
        F.sum(F.col("volume") * inside / length).alias("volume"), F.bool_or(length > MICROS_PER_HOUR).alias("estimado"))


def unmetered_gas(readings: DataFrame) -> DataFrame:
    """Periods in which a meter's counter stood still while gas flowed, and the volume lost.

    A period is a longest run of comparisons (see ``flow_counter_check``) that all have a
    flow but no increment.  It is known by how many other comparisons of the meter come before:
    counted within each day, and added up over a meter's days.
    """
    flow, still = F.col("flow.value"), (F.col("flow.value") > 0) & (F.col("later") == F.col("counter"))
    end = F.col("at") + F.col("flow.minutes") * F.lit(MICROS_PER_MINUTE)
    compared = _flow_comparisons(readings).select(
        *METER, "at", end.alias("end"), F.floor(end / F.lit(MICROS_PER_DAY)).alias("day"),
        still.alias("still"), (flow * F.col("flow.minutes") / 60).alias("volume"))
    moving = F.count_if(~F.col("still"))
    before = Window.partitionBy(*METER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = compared.groupBy(*METER, "day").agg(moving.alias("n")).select(*METER, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = moving.over(Window.partitionBy(*METER, "day").orderBy("end"))
    runs = compared.withColumn("inside", inside).where("still").join(days, [*METER, "day"])
    return runs.groupBy(*METER, (F.col("earlier") + F.col("inside")).alias("run")).agg(
        F.timestamp_micros(F.min_by("at", "end")).alias("inicio"), F.timestamp_micros(F.max("end")).alias("fim"),
        F.count("*").alias("n"), F.sum("volume").alias("volume_nao_medido")).drop("run")


SAME_PEAK = 1e-9  # sums this close to the largest, relative to it, count as equal


def network_peak_load(readings: DataFrame) -> DataFrame:
    """Per local month, the hour in which all meters together used most, and each meter's share in it.

    Of hours with equal sums the first counts.  A meter has a row for each month with an hourly
    volume of its own; ``participacao`` is NULL where the network used nothing.
    """
    profile = hourly_load_profile(readings).select(*METER, "hora", "volume", local_month("hora").alias("mes"))
    hours = profile.groupBy("mes", "hora").agg(F.sum("volume").alias("total"))
    most = hours.groupBy("mes").agg(F.max("total").alias("most"))
    peaks = hours.join(F.broadcast(most), "mes").where(F.col("total") >= F.col("most") * (1 - SAME_PEAK))
    peaks = peaks.groupBy("mes").agg(F.min(F.struct("hora", "total")).alias("peak"))  # a row per calendar month
    at_peak = F.coalesce(F.max(F.when(F.col("hora") == F.col("peak.hora"), F.col("volume"))), F.lit(0.0))
    return profile.join(F.broadcast(peaks), "mes").groupBy("mes", *METER, "peak").agg(
        at_peak.alias("volume_no_pico"), F.max("volume").alias("maior_volume")).select(
        "mes", *METER, F.col("peak.hora").alias("hora_pico"), "volume_no_pico",
        (F.col("volume_no_pico") / F.nullif(F.col("peak.total"), F.lit(0.0))).alias("participacao"), "maior_volume")


def closed_day_corrections(readings: DataFrame, hours: int = 48) -> DataFrame:
    """Each meter's daily volume as it was known when the day was closed, and as it is now.

    A local day closes ``hours`` after it ends.  ``n_tardias`` counts the day's reading times of
    which nothing had been collected by then.  A volume is NULL where no two readings give one.
    Repeated rows change nothing.

    A day's first reading is compared with the last one before that day.  For every reading
    there is a first day for which it can be that one: the day after its own, or later if
    it was collected after that day closed.  So the latest of all readings whose first day
    has come is found from one row per meter and day.
    """
    counters = _metered(readings).where((F.col("tag") == TOTALIZER_TAG) & (F.col("valorConv") > 0))
    closed_on = F.unix_date(local_date(F.timestamp_micros(F.unix_micros("data_coleta") - hours * MICROS_PER_HOUR)))
    counters = counters.select(*METER, "data", "valorConv", F.unix_date(local_date("data")).alias("day"), closed_on.alias("known"))

    value = F.col("valorConv")
    points = counters.groupBy(*METER, "day", "data").agg(
        F.max(F.when(F.col("known") <= F.col("day"), value)).alias("closed"), F.max(value).alias("now"))
    before = Window.partitionBy(*METER, "day").orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("closed", "now")
    rise = lambda later, earlier: F.when(later >= earlier, later - earlier)
    inside = {f"{k}_rise": rise(F.col(k), F.last(k, ignorenulls=True).over(before)) for k in kinds}
    days = points.withColumns(inside).groupBy(*METER, "day").agg(
        F.count_if(F.col("closed").isNull()).alias("n_tardias"),
        *(F.sum(f"{k}_rise").alias(f"{k}_rise") for k in kinds),
        *(F.min_by(k, F.when(F.col(k).isNotNull(), F.col("data"))).alias(f"{k}_first") for k in kinds))

    latest = counters.groupBy(*METER, "day", "known").agg(F.max(F.struct("data", "valorConv")).alias("latest"))
    first_days = F.array(F.struct((F.col("day") + 1).alias("day"), F.lit("now").alias("kind")),
                         F.struct(F.when(F.col("known").isNotNull(), F.greatest(F.col("day") + 1, "known")).alias("day"), F.lit("closed").alias("kind")))
    latest = latest.select(*METER, "latest", F.explode(first_days).alias("from")).groupBy(*METER, F.col("from.day").alias("day")).agg(
        *(F.max(F.when(F.col("from.kind") == k, F.col("latest"))).alias(f"{k}_latest") for k in kinds)).where("day is not null")
    so_far = Window.partitionBy(*METER).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    both = days.join(latest, [*METER, "day"], "full").withColumns({f"{k}_latest": F.max(f"{k}_latest").over(so_far) for k in kinds})

    def volume(kind: str):
        start = rise(F.col(f"{kind}_first"), F.col(f"{kind}_latest.valorConv"))
        return F.coalesce(F.col(f"{kind}_rise") + start, f"{kind}_rise", start)

    return both.where("n_tardias is not null").select(
        *METER, F.date_from_unix_date("day").alias("dia"), "n_tardias", volume("closed").alias("volume_fechado"), volume("now").alias("volume_atual"))
