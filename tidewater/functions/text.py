"""Column expressions for character checks, null-token scrubbing and blank handling.

Every function returns a built-in Spark ``Column`` so the work stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._util import as_col

# Characters a character-checked column may hold: ASCII letters and digits,
# the six marks [ \ ] ^ _ ` (the span between 'Z' and 'a'), | / * and the
# hyphen, plus space, tab, LF, VT, FF and CR.  Anything else -- other
# punctuation such as . ' ( @ # %, and every non-ASCII character -- is
# disallowed.  The class is written so Java and RE2 read it alike.
DISALLOWED_CHAR_PATTERN = r"[^A-Za-z0-9\[\\\]^_`|/*\- \t\n\x0B\f\r]"

# Placeholder tokens deleted from replace-tagged columns: the words null and
# none (lower case only) and the two characters backslash-N.
NULL_TOKENS = ["null", "none", "\\N"]
NULL_TOKEN_PATTERN = r"null|none|\\N"

# The byte-order mark that some CSV producers put before the first line.
BOM = "\ufeff"


def first_disallowed_char(*cols, pattern: str = DISALLOWED_CHAR_PATTERN) -> Column:
    """Leftmost disallowed character of the first column holding one, else ''.

    NULL columns hold no character, so later columns are still checked.
    ``concat_ws`` skips NULLs, and because the pattern matches exactly one
    character, the leftmost match in the concatenation is the leftmost match
    of the first offending column.
    """
    if not cols:
        return F.lit("")
    return F.regexp_extract(F.concat_ws("", *[as_col(c) for c in cols]), pattern, 0)


def scrub_tokens(c, pattern: str = NULL_TOKEN_PATTERN) -> Column:
    """Delete every non-overlapping match of ``pattern``, left to right; NULL stays NULL."""
    text = as_col(c)
    scrubbed = F.regexp_replace(text, pattern, "")
    if pattern != NULL_TOKEN_PATTERN:
        return scrubbed
    # Few values hold a token, and looking for one is much cheaper than replacing.
    clean = reduce(and_, [~F.contains(text, F.lit(token)) for token in NULL_TOKENS])
    return F.when(clean, text).otherwise(scrubbed)


def blank_to_null(c) -> Column:
    """Trim spaces from both ends and turn the empty string into NULL."""
    return F.nullif(F.trim(as_col(c)), F.lit(""))


def strip_bom(c) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(as_col(c), "^" + BOM, "")
