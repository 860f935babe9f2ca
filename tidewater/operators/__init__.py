"""DataFrame-to-DataFrame operators. Only sinks and plans trigger actions."""

from tidewater.operators.audit import counted, load_audit, observed_rows
from tidewater.operators.profiling import approx_distinct, duplicate_rows
from tidewater.operators.quality import (
    filter_positive_key,
    flag_nulls,
    flag_special_chars,
    project_contract,
    split_required,
    split_special_chars,
    with_side,
)
from tidewater.operators.ranking import latest_per_key, newest_first, top_rank_per_group
from tidewater.operators.runs import attach_runs, feed_runs
from tidewater.operators.transforms import (
    cast_to_contract,
    normalize_blanks,
    scrub_null_tokens,
    stamp_ingest_time,
)

__all__ = [
    "approx_distinct",
    "attach_runs",
    "cast_to_contract",
    "counted",
    "duplicate_rows",
    "feed_runs",
    "filter_positive_key",
    "flag_nulls",
    "flag_special_chars",
    "latest_per_key",
    "load_audit",
    "newest_first",
    "normalize_blanks",
    "observed_rows",
    "project_contract",
    "scrub_null_tokens",
    "split_required",
    "split_special_chars",
    "stamp_ingest_time",
    "top_rank_per_group",
    "with_side",
]
