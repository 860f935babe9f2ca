"""Row validation: verdict columns and good/bad splits.

Each split derives both sides from one predicate that is never NULL, so every
input row lands on exactly one side -- three-valued logic cannot drop a row.
All operators are narrow (no shuffle) and stay in whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.contract import Contract
from tidewater.functions.casts import positive_bigint_key
from tidewater.functions.text import DISALLOWED_CHAR_PATTERN, first_disallowed_char

NULL_CHECK = "null_check"
SPECIAL_CHAR = "special_char"
SIDE = "side"


def null_verdict(cols: list[str]) -> Column:
    """'null' if any listed column is NULL, else ''; an empty list passes every row."""
    any_null = reduce(or_, [F.col(c).isNull() for c in cols], F.lit(False))
    return F.when(any_null, F.lit("null")).otherwise(F.lit(""))


def flag_nulls(df: DataFrame, cols: list[str], name: str = NULL_CHECK) -> DataFrame:
    """Add ``null_check``: 'null' if any of ``cols`` is NULL, else ''.

    The text ``\\N`` is a value, not NULL; scrub and normalise first to treat
    placeholders as missing.
    """
    return df.withColumn(name, null_verdict(cols))


def flag_special_chars(
    df: DataFrame, cols: list[str], pattern: str = DISALLOWED_CHAR_PATTERN, name: str = SPECIAL_CHAR
) -> DataFrame:
    """Add ``special_char``: the leftmost disallowed character of the first offending column."""
    return df.withColumn(name, first_disallowed_char(*cols, pattern=pattern))


def filter_positive_key(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose text key denotes an integer from 1 to 2**63-1."""
    return df.where(positive_bigint_key(key))


def required_ok(key: str, verdict: str = NULL_CHECK) -> Column:
    """Never-NULL predicate: empty null verdict and a valid positive key."""
    return (F.col(verdict) == "") & positive_bigint_key(key)


def split_required(df: DataFrame, key: str, verdict: str = NULL_CHECK) -> tuple[DataFrame, DataFrame]:
    """(good, bad) by the null verdict and key validity; both keep the verdict column."""
    ok = required_ok(key, verdict)
    return df.where(ok), df.where(~ok)


def clean_chars(verdict: str = SPECIAL_CHAR) -> Column:
    return F.col(verdict) == ""


def split_special_chars(df: DataFrame, verdict: str = SPECIAL_CHAR) -> tuple[DataFrame, DataFrame]:
    """(good, bad): good rows drop the verdict; bad rows keep the offending character."""
    ok = clean_chars(verdict)
    return df.where(ok).drop(verdict), df.where(~ok)


def with_side(df: DataFrame, good: Column, name: str = SIDE) -> DataFrame:
    """Label each row 'good' or 'bad' by a never-NULL predicate."""
    return df.withColumn(name, F.when(good, F.lit("good")).otherwise(F.lit("bad")))


def project_contract(df: DataFrame, contract: Contract, *extra: str) -> DataFrame:
    """Only the contract columns (plus ``extra``), in contract order."""
    return df.select(*contract.names, *extra)
