"""Column-level building blocks: text checks, scrubbing, strict casts, CSV fields."""

from tidewater.functions.casts import (
    CONTRACT_DECIMAL,
    cast_declared,
    positive_bigint_key,
    strict_bigint,
    strict_decimal,
    strict_int,
)
from tidewater.functions.text import (
    DISALLOWED_CHAR_PATTERN,
    NULL_TOKEN_PATTERN,
    blank_to_null,
    first_disallowed_char,
    scrub_tokens,
    strip_bom,
)

__all__ = [
    "CONTRACT_DECIMAL",
    "DISALLOWED_CHAR_PATTERN",
    "NULL_TOKEN_PATTERN",
    "blank_to_null",
    "cast_declared",
    "first_disallowed_char",
    "positive_bigint_key",
    "scrub_tokens",
    "strict_bigint",
    "strict_decimal",
    "strict_int",
    "strip_bom",
]
