"""File sources: positional CSV scans, dated batch folders and landed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.contract import Contract

# Options that make a headerless CSV round trip keep every value as written:
# standard doubled-quote escaping, no whitespace trimming on either side, and
# load stamps kept to the microsecond.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def scan_contract_csv(
    spark: SparkSession, path: str, contract: Contract, header: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read CSV files by position into the contract's columns, all as text.

    Empty fields become NULL; ``\\N`` stays text; short rows are padded with
    NULL and long rows cut.  Nothing is inferred.  ``multi_line`` is for files
    whose quoted values hold line breaks and whose lines end in LF; each is
    then read by one task.
    """
    reader = spark.read.option("multiLine", "true").option("lineSep", "\n") if multi_line else spark.read
    return (
        reader.schema(contract.text_schema())
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def batch_date_for(as_of: _dt.date, lag_days: int = 1) -> str:
    """The ``yyyyMMdd`` folder a run on ``as_of`` loads: ``as_of`` minus ``lag_days``."""
    return (as_of - _dt.timedelta(days=lag_days)).strftime("%Y%m%d")


def batch_folder(base: str, feed: str, batch_date: str) -> str:
    return f"{base.rstrip('/')}/{feed}/{batch_date}"


def scan_dated_batch(
    spark: SparkSession,
    base: str,
    feed: str,
    contract: Contract,
    batch_date: str | None = None,
    as_of: _dt.date | None = None,
    lag_days: int = 1,
    header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read only the folder ``<base>/<feed>/<yyyyMMdd>/`` and tag rows with ``batch_date``.

    Give ``batch_date`` directly or derive it from ``as_of`` and ``lag_days``.
    A missing folder is an error raised by Spark.
    """
    if batch_date is None:
        if as_of is None:
            raise ValueError("give batch_date or as_of")
        batch_date = batch_date_for(as_of, lag_days)
    df = scan_contract_csv(spark, batch_folder(base, feed, batch_date) + "/*.csv", contract, header, multi_line)
    return df.withColumn("batch_date", F.lit(batch_date))


# The 8-digit folder that holds a file, with or without a 'batch_date=' prefix.
FOLDER_DATE = r"/(?:batch_date=)?([0-9]{8})/[^/]+$"


def scan_batch_folders(spark: SparkSession, base: str, feed: str, contract: Contract,
                       header: bool = False, multi_line: bool = False) -> DataFrame:
    """Read every dated folder ``<base>/<feed>/<yyyyMMdd>/*.csv`` at once, for backfills.

    Each row carries the ``batch_date`` of the folder it came from, taken
    from the file path.
    """
    df = scan_contract_csv(spark, f"{base.rstrip('/')}/{feed}/*/*.csv", contract, header, multi_line)
    return df.withColumn("batch_date", F.regexp_extract(F.col("_metadata.file_path"), FOLDER_DATE, 1))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                only: list[str] | None = None) -> DataFrame:
    """Read a folder written by a sink, with an explicit schema (partition columns included).

    ``only`` names the files or subfolders to read, relative to ``path``; others are not opened.
    For CSV the NULL marker is set to a character that never occurs in text,
    so an unquoted empty field reads back as NULL and a quoted one as ''.
    Quoted values may hold line breaks.
    """
    reader = spark.read.schema(schema)
    if only is not None:
        if not only:
            return spark.createDataFrame([], schema)
        reader = reader.option("basePath", path)
        path = [f"{path}/{name}" for name in only]
    if fmt == "csv":
        return (
            reader.options(**CSV_OPTIONS)
            .option("header", "false")
            .option("nullValue", "\u0000")
            .option("multiLine", "true")
            .option("lineSep", "\n")
            .csv(path)
        )
    return reader.format(fmt).load(path)
