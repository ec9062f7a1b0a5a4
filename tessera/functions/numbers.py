"""Strict parsing of decimal numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite

# A decimal number: optional sign, digits with at most one decimal point,
# optional exponent (E or e, optional sign, digits).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space trimmed from both ends of a field, carriage returns included.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Trim every kind of white space (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_decimal(field: Column) -> Column:
    """The field's value as a finite double, or null when it is not a decimal number.

    ``try_cast`` keeps the result independent of the ANSI setting, and the
    regular expression rejects what a cast would accept but the format does
    not (``NaN``, ``Infinity``, hexadecimal, trailing ``d`` or ``f``).  Values
    that overflow to infinity are rejected as well.
    """
    text = strip_space(field)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)
