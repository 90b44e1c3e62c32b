"""Expressions over JSON payload text, built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; records and fields are then
read with ``try_variant_get``.  This keeps the difference between an absent
key (SQL NULL) and an explicit JSON ``null`` (a variant null), which the
cleaning policies treat differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import parse_decimal_text

# A body with a repeated key is valid JSON whose last value wins.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_json_semantics(spark: SparkSession) -> None:
    """Let the JSON parser accept repeated keys, keeping the last value."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def prepare(df: DataFrame) -> DataFrame:
    enable_json_semantics(df.sparkSession)
    return df


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Ends a text that is parsed as the first element of an array.
END_OF_BODY = "end of body"


def parse_body(body: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON.

    The parser stops after the first complete value and ignores what follows,
    so the text is read as the first of two array elements: anything behind its
    value then breaks the array or moves the second element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(f', "{END_OF_BODY}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == END_OF_BODY
    return F.when(whole & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def kind_of(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL for SQL NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind_of(v)
    return F.coalesce(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
        F.lit(False),
    )


def is_string(v: Column) -> Column:
    return F.coalesce(kind_of(v) == "STRING", F.lit(False))


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null; false for an absent key (SQL NULL)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_array(v: Column) -> Column:
    """ARRAY<VARIANT> when the value is a JSON array, else NULL."""
    return v.try_cast("array<variant>")


def record_struct(v: Column, keys: list[str]) -> Column:
    """The values under ``keys`` of a JSON object as one struct of VARIANT
    fields, read in one pass; NULL when the value is not an object.  Inside
    the struct an absent key is SQL NULL and an explicit null a variant null."""
    spec = "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"
    return F.try_variant_get(v, "$", spec)


def text_of(v: Column) -> Column:
    """Text of a scalar: strings unchanged, numbers in shortest decimal form."""
    return F.try_variant_get(v, "$", "string")


def number_of(v: Column) -> Column:
    """Double of a JSON number or of a plain decimal string, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double")).when(
        is_string(v), parse_decimal_text(text_of(v))
    )


def is_bad_number(v: Column) -> Column:
    """A present, non-null value that is not a number or a plain decimal string."""
    present = v.isNotNull() & ~is_json_null(v)
    return present & number_of(v).isNull()


def record_json(v: Column) -> Column:
    return F.to_json(v)
