"""Shared fragments for the plain-SQL statements of what each job returns.

Each job module keeps, next to its code, SQL that computes the same result
directly over the landed tables (registered as views under their names).
The statements are written for DuckDB and serve as independent checks of the
Spark plans in the test suite.
"""

from __future__ import annotations

from tidewater.functions.casts import DECIMAL_TEXT, INTEGER_TEXT
from tidewater.functions.text import DISALLOWED_CHAR_PATTERN, NULL_TOKEN_PATTERN

# Contract columns of the feeds, in contract order.
AIRPORT_COLUMNS = [
    "airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
    "altitude", "timezone", "dst", "tz_database_time_zone", "type", "source",
]
AIRLINE_COLUMNS = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active"]
ROUTE_COLUMNS = [
    "airline", "airline_id", "source_airport", "source_airport_id", "destination_airport",
    "destination_airport_id", "codeshare", "stops", "equipment",
]


def cols(names: list[str], prefix: str = "") -> str:
    return ", ".join(prefix + n for n in names)


def first_bad_char(*names: str) -> str:
    return f"regexp_extract(concat_ws('', {', '.join(names)}), '{DISALLOWED_CHAR_PATTERN}', 0)"


def scrubbed(c: str) -> str:
    return f"regexp_replace({c}, '{NULL_TOKEN_PATTERN}', '', 'g')"


def blank_null(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def as_int(c: str, sql_type: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_extract({c}, '{INTEGER_TEXT}', 1) AS {sql_type})"


def as_decimal(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '{DECIMAL_TEXT}', 1) AS DECIMAL(38,10))"


def desc_nulls_last(names: list[str]) -> str:
    return ", ".join(f"{n} DESC NULLS LAST" for n in names)
