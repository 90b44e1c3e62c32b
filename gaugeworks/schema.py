"""Column names, landing types and fixed constants of the measurement data."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of one reading as the history service sends them.
READING_FIELDS = [
    "codVar",
    "tag",
    "idIntegracao",
    "unidade",
    "descricao",
    "data",
    "valorConv",
    "valorConvFormat",
    "estacao",
    "codEst",
    "codMed",
    "intervaloLeituraMin",
]

# The two batch audit times added on landing.
AUDIT_FIELDS = ["data_coleta", "processamento_timestamp"]

LANDING_COLUMNS = READING_FIELDS + AUDIT_FIELDS

# Canonical landing types, in landing order.
LANDING_TYPES = {
    "codVar": T.StringType(),
    "tag": T.StringType(),
    "idIntegracao": T.StringType(),
    "unidade": T.StringType(),
    "descricao": T.StringType(),
    "data": T.TimestampType(),
    "valorConv": T.DoubleType(),
    "valorConvFormat": T.DoubleType(),
    "estacao": T.StringType(),
    "codEst": T.StringType(),
    "codMed": T.StringType(),
    "intervaloLeituraMin": T.IntegerType(),
    "data_coleta": T.TimestampType(),
    "processamento_timestamp": T.TimestampType(),
}

LANDING_SCHEMA = T.StructType(
    [T.StructField(name, LANDING_TYPES[name], True) for name in LANDING_COLUMNS]
)

# Field roles used by the cleaning policies.
TEXT_FIELDS = ["tag", "idIntegracao", "unidade", "descricao", "estacao"]
CODE_FIELDS = ["codVar", "codEst", "codMed"]
VALUE_FIELDS = ["valorConv", "valorConvFormat"]
INTERVAL_FIELD = "intervaloLeituraMin"
NUMERIC_FIELDS = VALUE_FIELDS + [INTERVAL_FIELD]

# A series of readings: one variable of one metering point.
SERIES_KEY = ["idIntegracao", "tag", "codVar"]

# The service and its users work in local time at -03:00.
LOCAL_OFFSET_MINUTES = -180
LOCAL_OFFSET_TEXT = "-03:00"

# Magnitude bands of the converted value: upper edges (exclusive) and labels.
# Values at or above the last edge fall in the last label.
BAND_EDGES = [1_000_000.0, 5_000_000.0, 10_000_000.0]
BAND_LABELS = ["Baixo (< 1M)", "Médio (1M-5M)", "Alto (5M-10M)", "Muito Alto (> 10M)"]

# Tag of the cumulative volume counters (totalizers).
TOTALIZER_TAG = "HistTotal"
# Tags of the flow, pressure and temperature readings.
FLOW_TAG = "HistVazao"
PRESSURE_TAG = "HistPressao"
TEMPERATURE_TAG = "HistTemp"

# Spark SQL type names accepted in table specifications; others mean string.
SPEC_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "integer": T.IntegerType(),
    "timestamp": T.TimestampType(),
}
