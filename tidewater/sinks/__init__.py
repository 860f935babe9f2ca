"""Writers: appends, replacements, per-run partitions and compaction."""

from tidewater.sinks.files import (
    sink_csv_append,
    sink_csv_overwrite,
    sink_parquet_compact,
    sink_parquet_overwrite,
    sink_parquet_publish,
    write_partitions,
)

__all__ = [
    "sink_csv_append",
    "sink_csv_overwrite",
    "sink_parquet_compact",
    "sink_parquet_overwrite",
    "sink_parquet_publish",
    "write_partitions",
]
