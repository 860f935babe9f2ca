"""Folder layout of a feed's load target and the lineage columns history keeps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.contract import Contract
from tidewater.operators.ranking import latest_per_key, newest_first
from tidewater.sinks.files import sink_csv_overwrite, sink_parquet_overwrite, write_partitions
from tidewater.sources.files import read_folder
from tidewater.sources.generations import Generations

RUN_ID = "_run_id"
BATCH_DATE = "_batch_date"
INGESTED_AT = "_ingested_at"
# History is partitioned by batch date and segment.  Each run appends its own
# segment 'run-<run_id>', which a re-run of the same run replaces; compaction
# merges a date's segments into one 'compacted' segment.
SEGMENT = "_segment"
HISTORY_PARTITIONS = [BATCH_DATE, SEGMENT]
COMPACTED = "compacted"
# Rows recovered from a run's rejects have segments of their own, '<RECOVERED>...run-<run_id>'.
RECOVERED = "recovered-"


def run_segment(run_id_col: Column) -> Column:
    return F.concat(F.lit("run-"), run_id_col.cast("string"))


class BatchNotFound(RuntimeError):
    """A run found no rows for its batch date; it fails and writes nothing."""


@dataclass(frozen=True)
class Layout:
    """Sibling folders under one root: rejects, history, snapshot, audit, good, bad."""

    root: str
    fmt: str = "parquet"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def history_root(self) -> str:
        return f"{self.root}/history"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def snapshot_state(self) -> str:
        """Newest history row per key with its load stamp, kept for incremental merges."""
        return f"{self.root}/snapshot_state"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def good(self) -> str:
        return f"{self.root}/good"

    @property
    def bad(self) -> str:
        return f"{self.root}/bad"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def history(self, spark: SparkSession) -> Generations:
        return Generations(spark, self.history_root)


def history_schema(contract: Contract) -> StructType:
    """Contract columns as text, the load stamp and run, then the partition columns."""
    fields = list(contract.text_schema().fields)
    fields += [
        StructField(INGESTED_AT, TimestampType(), True),
        StructField(RUN_ID, LongType(), True),
        StructField(BATCH_DATE, DateType(), True),
        StructField(SEGMENT, StringType(), True),
    ]
    return StructType(fields)


def append_history(spark: SparkSession, rows, layout: "Layout", rebalance: bool = False, prefix: str = "") -> None:
    """Add history rows (carrying ``_run_id``) as their runs' segments of the current generation.

    ``rebalance`` groups the rows by segment first, for many runs in one write.
    ``prefix`` keeps rows that are added to a run later in segments of their own.
    Where a compaction has replaced the generation meanwhile, the rows are
    written to the new one as well.
    """
    gens = layout.history(spark)
    path = gens.current_or_first()
    while True:
        write_partitions(rows.withColumn(SEGMENT, F.concat(F.lit(prefix), run_segment(F.col(RUN_ID)))), path, HISTORY_PARTITIONS,
                         layout.fmt, rebalance)
        gens.mark_complete(path)
        now = gens.current_or_first()
        if now == path:
            return
        path = now


def history_files(spark: SparkSession, path: str) -> dict[str, frozenset[str]]:
    """Data files of a generation by segment, as ``<batch date folder>/<segment folder>``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_DATE}=*/{SEGMENT}=*/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    segments: dict[str, set[str]] = {}
    for status in found:
        date, segment, name = str(status.getPath().toString()).split("/")[-3:]
        if not name.startswith(("_", ".")):
            segments.setdefault(f"{date}/{segment}", set()).add(name)
    return {segment: frozenset(names) for segment, names in segments.items()}


def _is_compacted(segment: str) -> bool:
    return segment.endswith(f"{SEGMENT}={COMPACTED}")


def _read_generation(spark: SparkSession, path: str, contract: Contract, fmt: str, only: list[str] | None = None):
    """Rows of a generation, or of some of its files.

    Compacted rows of a run that has its own segment again are out of date and left out.
    """
    rows = read_folder(spark, path, history_schema(contract), fmt, only)
    loaded = [s.partition(f"{SEGMENT}=run-")[2] for s in history_files(spark, path)]
    again = [int(run) for run in loaded if run.isdigit()]
    stale = spark.createDataFrame([(r,) for r in again], f"{RUN_ID} long").withColumn(SEGMENT, F.lit(COMPACTED))
    return rows.join(F.broadcast(stale), [RUN_ID, SEGMENT], "left_anti").select(*rows.columns) if again else rows


def _held_path(generation: str) -> str:
    return f"{generation}-held"


def read_new_history(spark: SparkSession, contract: Contract, layout: "Layout", known: set[str]):
    """History rows of the files not in ``known``, and the names of all files the history has now.

    No other file is opened.  Compacted files count as known if all files they
    were made from are.
    """
    path = layout.history(spark).current()
    if path is None:
        return spark.createDataFrame([], history_schema(contract)).drop(SEGMENT), set()
    segments = history_files(spark, path)
    files = {f"{segment}/{name}" for segment, names in segments.items() for name in names}
    new = files - known
    compacted = {f for f in new if _is_compacted(f.rpartition("/")[0])}
    if compacted and known:
        held = spark.read.schema("file string").parquet(_held_path(path)).collect()
        if known.issuperset(r.file for r in held):
            new -= compacted
    only = None if new == files else sorted(new)
    return _read_generation(spark, path, contract, layout.fmt, only).drop(SEGMENT), files


def empty_partitions(spark: SparkSession, schema: StructType, folders: list[str], fmt: str) -> None:
    """Replace each partition folder by one without rows; ``schema`` has the columns stored in it."""
    nothing = spark.createDataFrame([], schema)
    for folder in folders:
        (sink_csv_overwrite if fmt == "csv" else sink_parquet_overwrite)(nothing, folder)


def scan_history(spark: SparkSession, history_root: str, contract: Contract, fmt: str = "parquet"):
    """Every row appended so far, duplicates and replays included, with lineage columns.

    ``history_root`` holds the generation folders; the newest committed one
    is read.
    """
    path = Generations(spark, history_root).current()
    schema = history_schema(contract)
    if path is None:
        return spark.createDataFrame([], schema).drop(SEGMENT)
    return _read_generation(spark, path, contract, fmt).drop(SEGMENT)


def read_history(spark: SparkSession, contract: Contract, layout: "Layout"):
    """The current history generation; an empty table before the first load."""
    return scan_history(spark, layout.history_root, contract, layout.fmt)


def compact_history(spark: SparkSession, contract: Contract, layout: "Layout") -> str:
    """Rewrite the current history generation into fewer files; returns the new path.

    All segments of a batch date merge into one 'compacted' segment, and rows
    are rebalanced on the batch date so adaptive execution sizes the files:
    small dates share a task, a large date is split across several.  The new
    generation becomes visible only once its write job has committed, so
    readers see the old files or the new ones, never both.  Runs appended to
    the old generation while it was rewritten, or repeated there, are copied to
    the new one unless they have been loaded into it again.  A repeat that
    removes files just being read makes the compaction fail without effect.
    """
    gens = layout.history(spark)
    source = gens.current()
    if source is None:
        raise FileNotFoundError(f"no history under {layout.history_root}")
    target = gens.next()
    before = history_files(spark, source)
    held = [(f"{segment}/{name}",) for segment, names in before.items() for name in names]
    spark.createDataFrame(held, "file string").coalesce(1).write.mode("overwrite").parquet(_held_path(target))
    rows = _read_generation(spark, source, contract, layout.fmt).withColumn(SEGMENT, F.lit(COMPACTED))
    (
        rows.hint("rebalance", BATCH_DATE)
        .write.format(layout.fmt)
        .mode("errorifexists")
        .partitionBy(*HISTORY_PARTITIONS)
        .save(target)
    )
    loaded = history_files(spark, target)
    late = [s for s, names in history_files(spark, source).items() if names != before.get(s) and s not in loaded]
    if late:
        rows = read_folder(spark, source, history_schema(contract), layout.fmt, sorted(late))
        write_partitions(rows, target, HISTORY_PARTITIONS, layout.fmt)
    return target


def rejects_schema(contract: Contract, extra: list[str]) -> StructType:
    """Contract columns and ``extra`` text columns, then the run partition column."""
    fields = list(contract.text_schema().fields)
    fields += [StructField(c, StringType(), True) for c in extra]
    fields.append(StructField(RUN_ID, LongType(), True))
    return StructType(fields)


AUDIT_FOLDER_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("batch_date", StringType(), True),
        StructField("output", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("feed", StringType(), True),
        StructField("path", StringType(), True),
        StructField("columns", ArrayType(StringType()), True),
        StructField("_written_at", TimestampType(), True),
    ]
)
AUDIT_COLUMNS = ["run_id", "batch_date", "output", "n_rows"]


def append_audit(audit, path: str, feed: str | None = None,
                 outputs: dict[str, tuple[str, list[str]]] | None = None) -> None:
    """Append audit rows as one small file, stamped with the write time.

    ``outputs`` maps each output name to the folder it was written to and
    the columns written there; both are recorded with the feed.  A re-run
    appends its rows again; :func:`read_audit` keeps the newest row per run
    and output, so the audit reflects the last completed attempt.
    """
    outputs = outputs or {}
    where = F.lit(None).cast("string")
    cols = F.lit(None).cast("array<string>")
    for name, (out_path, out_cols) in outputs.items():
        hit = F.col("output") == name
        where = F.when(hit, F.lit(out_path)).otherwise(where)
        cols = F.when(hit, F.array(*[F.lit(c) for c in out_cols])).otherwise(cols)
    audit.select(
        *AUDIT_COLUMNS,
        F.lit(feed).cast("string").alias("feed"),
        where.alias("path"),
        cols.cast("array<string>").alias("columns"),
        F.current_timestamp().alias("_written_at"),
    ).coalesce(1).write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str, detailed: bool = False):
    """Newest audit row per run and output; ``detailed`` adds feed, path and columns."""
    rows = spark.read.schema(AUDIT_FOLDER_SCHEMA).parquet(path)
    newest = latest_per_key(rows, ["run_id", "output"], newest_first("_written_at"))
    return newest.select(*AUDIT_COLUMNS, *(["feed", "path", "columns"] if detailed else []))
