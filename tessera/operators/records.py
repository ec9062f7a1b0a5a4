"""Record-level operators: JSON field extraction, completeness and per-key ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_integer_field(text: Column, name: str) -> Column:
    """The top-level field ``name`` of JSON text when the text is an object and the value an integer.

    Anything else gives null: null or invalid text, a non-object, a missing
    field, a JSON null, a string (even of digits), a fraction, or an integer
    outside the 32-bit range.  The text is parsed once into a variant, whose
    stored type tells a number from a string.
    """
    doc = F.try_parse_json(text)
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    is_integer = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_object & is_integer, F.try_variant_get(doc, f"$.{name}", "int"))


def extract_json_fields(df: DataFrame, col: str, fields: dict) -> DataFrame:
    """Add one column per ``{output: field}``: the integer value of that top-level JSON field."""
    out = df
    for alias, field in fields.items():
        out = out.withColumn(alias, json_integer_field(F.col(col), field))
    return out


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Silently drop rows where any required column is null."""
    return df.dropna(subset=list(required))


def min_max_by_key(df: DataFrame, key: str, value: str, min_name: str = "min",
                   max_name: str = "max") -> DataFrame:
    """Minimum and maximum of ``value`` per ``key``.

    Both aggregates are partial on the map side, so a key holding a third of
    the rows leaves each task as one row.
    """
    return df.groupBy(key).agg(F.min(value).alias(min_name), F.max(value).alias(max_name))
