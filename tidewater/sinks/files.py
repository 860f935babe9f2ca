"""File sinks: appends, replacements, per-run partitions and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.sources.files import CSV_OPTIONS


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS).option("header", "false")
    return w


def sink_csv_append(df: DataFrame, path: str) -> None:
    """Add headerless CSV files to a folder; a replay adds its rows again."""
    _writer(df, "csv").mode("append").save(path)


def sink_csv_overwrite(df: DataFrame, path: str) -> None:
    """Replace a folder with headerless CSV files of ``df``."""
    _writer(df, "csv").mode("overwrite").save(path)


def sink_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a folder with Parquet files of ``df``."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_compact(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Replace a folder with few, evenly sized Parquet files.

    With ``num_files`` the rows are spread over exactly that many files.
    Without it, a rebalance lets adaptive execution merge small partitions
    and split large ones to the advisory size, so file sizes stay bounded
    at any scale instead of funnelling everything through one task.
    """
    out = df.repartition(num_files) if num_files else df.hint("rebalance")
    sink_parquet_overwrite(out, path)


def sink_parquet_publish(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Replace a published table with ``df``.

    By default the files are written straight from ``df``'s partitions: a
    table that comes out of a shuffle already has partitions sized by
    adaptive execution, and one copied from a scan has files sized by its
    input splits, so no further shuffle is spent.  ``num_files`` asks for an
    exact file count instead.
    """
    if num_files:
        sink_parquet_compact(df, path, num_files)
    else:
        sink_parquet_overwrite(df, path)


def write_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", rebalance: bool = False
) -> None:
    """Write ``df`` into ``path``, replacing only the partitions ``df`` holds.

    Re-running a load that wrote the same partitions replaces them instead of
    adding its rows twice, so a job restarted after a failure converges to the
    state of one clean run.  Other partitions are never touched.  Rows are
    written straight from ``df``'s tasks; ``rebalance`` first groups them by
    partition, for inputs that scatter each partition over many tasks.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (
        _writer(out, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )
