"""Value transforms: scrub placeholders, normalise blanks, stamp loads, cast types.

Each transform is a single flat projection (``withColumns``/``select``), so a
long column list never nests expressions and Catalyst collapses it into the
surrounding stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.contract import Contract
from tidewater.functions.casts import cast_declared
from tidewater.functions.text import NULL_TOKEN_PATTERN, blank_to_null, scrub_tokens

BATCH_DATE = "_batch_date"
INGESTED_AT = "_ingested_at"


def evenly_dealt(df: DataFrame) -> DataFrame:
    """The same rows in tasks of a bounded size, in however few pieces their files can be read."""
    return df.hint("rebalance", *df.columns)


def scrub_null_tokens(df: DataFrame, cols: list[str], pattern: str = NULL_TOKEN_PATTERN) -> DataFrame:
    """Delete every occurrence of null, none and \\N from ``cols`` (case-sensitive, unanchored)."""
    if not cols:
        return df
    return df.withColumns({c: scrub_tokens(c, pattern) for c in cols})


def normalize_blanks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim spaces from ``cols`` and turn '' into NULL."""
    if not cols:
        return df
    return df.withColumns({c: blank_to_null(c) for c in cols})


def stamp_ingest_time(df: DataFrame, at: _dt.datetime, name: str = INGESTED_AT) -> DataFrame:
    """Add one load timestamp, fixed once per run, to every row."""
    return df.withColumn(name, F.lit(at).cast("timestamp"))


def batch_date_column(text_col: str = "batch_date"):
    """A ``yyyyMMdd`` text batch date as a DATE."""
    return F.to_date(F.col(text_col), "yyyyMMdd")


def cast_to_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast contract columns from text to their declared types; other columns untouched.

    Integers are 32-bit, decimals ``decimal(38,10)`` rounded half up; text that
    does not parse, or overflows, becomes NULL and never fails the job.
    """
    casts = {name: cast_declared(name, t) for name, t in contract.declared() if t != "string"}
    return df.withColumns(casts) if casts else df
