"""Strict text-to-number parsing.

Spark's own casts are lenient in places a data contract must not be: a
non-ANSI cast truncates ``'1.5'`` to 1, and an ANSI cast aborts the job on
bad text.  These helpers first check the text against a regular expression and
then use ``try_cast``, so a malformed value becomes NULL and never fails the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType

from tidewater.functions._util import as_col

# Whitespace allowed around a number: space, tab, LF, VT, FF, CR.
SPACE = r"[ \t\n\x0B\f\r]"
# An optional sign and decimal digits (group 1), with optional surrounding whitespace.
INTEGER_TEXT = rf"^{SPACE}*([+-]?[0-9]+){SPACE}*$"
# An optional sign, digits with an optional fraction and an optional exponent (group 1).
DECIMAL_TEXT = rf"^{SPACE}*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?){SPACE}*$"

# Declared decimals land in decimal(38,10): 28 integer and 10 fraction digits.
CONTRACT_DECIMAL = DecimalType(38, 10)

DECLARED_TYPES = {
    "string": StringType(),
    "integer": IntegerType(),
    "decimal": CONTRACT_DECIMAL,
}


def _guarded(c: Column, text_pattern: str, type_name: str) -> Column:
    # The guard admits only whitespace around the number, which the cast trims.
    return F.when(c.rlike(text_pattern), c.try_cast(type_name))


def strict_int(c) -> Column:
    """32-bit integer from text, or NULL if the text is not an in-range integer."""
    text = as_col(c)
    number = text.try_cast("int")
    # A number written plainly needs no further check.
    return F.when(number.cast("string") == text, number).otherwise(_guarded(text, INTEGER_TEXT, "int"))


def strict_bigint(c) -> Column:
    """64-bit integer from text, or NULL if the text is not an in-range integer."""
    return _guarded(as_col(c), INTEGER_TEXT, "bigint")


def strict_decimal(c) -> Column:
    """decimal(38,10) from text, rounded half up, or NULL if malformed or too large."""
    return _guarded(as_col(c), DECIMAL_TEXT, "decimal(38,10)")


def positive_bigint_key(c) -> Column:
    """True if the text denotes an integer from 1 to 2**63-1; never NULL."""
    return F.coalesce(strict_bigint(c) > 0, F.lit(False))


def cast_declared(c, declared_type: str) -> Column:
    """Cast text to a contract's declared type (string, integer or decimal)."""
    if declared_type == "string":
        return as_col(c)
    if declared_type == "integer":
        return strict_int(c)
    if declared_type == "decimal":
        return strict_decimal(c)
    raise ValueError(f"unknown declared type {declared_type!r}")


__all__ = [
    "CONTRACT_DECIMAL",
    "DECLARED_TYPES",
    "cast_declared",
    "positive_bigint_key",
    "strict_bigint",
    "strict_decimal",
    "strict_int",
]
