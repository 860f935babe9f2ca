"""Streaming loads: batch folders are picked up as they land.

The source is a folder of batch folders (``<root>/<yyyyMMdd>/...`` or
``<root>/batch_date=<yyyyMMdd>/...``); the batch date is taken from each
file's path.  Spark's file source records every file it has processed in the
query's checkpoint, so a restarted query neither skips nor repeats a folder.

Each sink is written so that a micro-batch replayed after a failure replaces
its own output instead of adding to it:

* per-micro-batch outputs go to a ``_batch_id=<n>`` partition that a retry
  overwrites;
* the upserted snapshot is written as generation ``g<n>`` computed from the
  newest generation before ``n``, so a retry recomputes the same generation;
* appends use Spark's file sink, whose commit log makes them exactly-once.

Upserts compare rows by batch date first, so the result does not depend on
how folders are grouped into micro-batches or the order in which they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from tidewater.contract import Contract
from tidewater.operators.quality import NULL_CHECK, SIDE, SPECIAL_CHAR, flag_special_chars, project_contract
from tidewater.operators.ranking import latest_per_key, newest_first
from tidewater.operators.transforms import normalize_blanks
from tidewater.plans import airline as airline_plan
from tidewater.plans import route as route_plan
from tidewater.sinks.files import write_partitions
from tidewater.sources.files import CSV_OPTIONS, FOLDER_DATE
from tidewater.sources.generations import Generations

BATCH_ID = "_batch_id"
BATCH_DATE = "_batch_date"


def batch_folder_stream(spark: SparkSession, root: str, contract: Contract, fmt: str = "csv",
                        max_files_per_trigger: int | None = None, extra: StructType | None = None) -> DataFrame:
    """Stream the rows of every batch folder under ``root`` with a ``batch_date`` column.

    CSV files are read by position into the contract's text columns; Parquet
    files must carry those columns by name.  ``extra`` adds columns present
    in the files beyond the contract.
    """
    schema = contract.text_schema()
    for f in (extra.fields if extra else []):
        schema = schema.add(f)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        rows = reader.options(**CSV_OPTIONS).option("header", "false").csv(root)
    else:
        rows = reader.format(fmt).load(root)
    return rows.withColumn("batch_date", F.regexp_extract(F.col("_metadata.file_path"), FOLDER_DATE, 1))


# ---------------------------------------------------------------- airport upsert


def upsert_snapshot(previous: DataFrame | None, accepted: DataFrame, contract: Contract, key: str) -> DataFrame:
    """Newest row per key over the previous snapshot and the new accepted rows.

    A later batch date wins; within one batch date, the row greatest in the
    other contract columns (NULL losing).  Both inputs carry ``_batch_date``.
    """
    others = [c for c in contract.names if c != key]
    rows = accepted if previous is None else previous.unionByName(accepted)
    return latest_per_key(rows, [key], newest_first(BATCH_DATE, *others)).select(*contract.names, BATCH_DATE)


def start_airport_upsert(stream: DataFrame, contract: Contract, snapshot_root: str, quarantine: str,
                         checkpoint: str, key: str = "airport_id", available_now: bool = True) -> StreamingQuery:
    """Quarantine rejected rows and upsert accepted rows into a generational snapshot."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_special_chars(batch, contract.tagged("special_character")).persist()
        try:
            bad = flagged.where(F.col(SPECIAL_CHAR) != "").select(
                *contract.names, SPECIAL_CHAR, "batch_date", F.lit(batch_id).cast("bigint").alias(BATCH_ID)
            )
            write_partitions(bad, quarantine, [BATCH_ID], rebalance=False)
            good = normalize_blanks(flagged.where(F.col(SPECIAL_CHAR) == ""), contract.names).select(
                *contract.names, F.to_date("batch_date", "yyyyMMdd").alias(BATCH_DATE)
            )
            gens = Generations(spark, snapshot_root)
            earlier = [n for n in gens.complete() if n < batch_id]
            previous = spark.read.parquet(gens.path(earlier[-1])) if earlier else None
            merged = upsert_snapshot(previous, good, contract, key)
            merged.write.mode("overwrite").parquet(gens.path(batch_id))
        finally:
            flagged.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_snapshot(spark: SparkSession, snapshot_root: str, contract: Contract) -> DataFrame:
    current = Generations(spark, snapshot_root).current()
    if current is None:
        return spark.createDataFrame([], contract.text_schema())
    return project_contract(spark.read.parquet(current), contract)


# ---------------------------------------------------------------- running reject counts


def start_reject_counts(stream: DataFrame, contract: Contract, counts_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a running count of rejected rows per offending character as streaming state."""
    spark = stream.sparkSession
    counts = (
        flag_special_chars(stream, contract.tagged("special_character"))
        .where(F.col(SPECIAL_CHAR) != "")
        .groupBy(SPECIAL_CHAR)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(Generations(spark, counts_root).path(batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    current = Generations(spark, counts_root).current()
    if current is None:
        return spark.createDataFrame([], "special_char string, n_rows bigint")
    return spark.read.parquet(current).select(SPECIAL_CHAR, F.col("n_rows").cast("bigint"))


# ---------------------------------------------------------------- route accumulate


def start_route_accumulate(stream: DataFrame, contract: Contract, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Scrub and normalise every row, appending to a Parquet sink exactly once."""
    rows = route_plan.clean(stream, contract).select(*contract.names, "batch_date")
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- airline quarantine


def start_airline_quarantine(stream: DataFrame, contract: Contract, good_sink: str, quarantine: str,
                             checkpoint: str, key: str = "airline_id", available_now: bool = True) -> StreamingQuery:
    """Route each row to the good sink or the quarantine sink by required fields and key."""

    def each(batch: DataFrame, batch_id: int) -> None:
        sided = airline_plan.classify(batch, contract, key).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        sided = sided.persist()
        try:
            cols = [*contract.names, NULL_CHECK, "batch_date", BATCH_ID]
            write_partitions(sided.where(F.col(SIDE) == "good").select(*cols), good_sink, [BATCH_ID], rebalance=False)
            write_partitions(sided.where(F.col(SIDE) == "bad").select(*cols), quarantine, [BATCH_ID], rebalance=False)
        finally:
            sided.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_quarantine_sides(spark: SparkSession, contract: Contract, good_sink: str, quarantine: str) -> DataFrame:
    schema = contract.text_schema().add(NULL_CHECK, StringType()).add("batch_date", StringType()).add(BATCH_ID, LongType())
    good = spark.read.schema(schema).parquet(good_sink).withColumn(SIDE, F.lit("good"))
    bad = spark.read.schema(schema).parquet(quarantine).withColumn(SIDE, F.lit("bad"))
    return good.unionByName(bad).select(SIDE, *contract.names, NULL_CHECK)
