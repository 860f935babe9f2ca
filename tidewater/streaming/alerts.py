"""Alerts for batches that aren't loaded in time, kept up to date from the stream of load runs.

The clock is the latest start of any run, of whatever feed, so an alert is
raised as soon as some run starts after the deadline.  After each micro-batch
the first load of every batch date and the alerts so far are written as a new
generation, computed from the newest one before it: a micro-batch that is
replayed after a failure writes the same again, and a restarted query goes on
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import write_partitions
from tidewater.sources.files import read_folder
from tidewater.sources.generations import Generations

# Days between the batches of each feed, and the weekday (1: Sunday) they are due on if that is a week.
EVERY_DAYS = {"airport": 1, "airline": 7, "route": 1}
WEEKLY_ON = 2
# A batch has to be loaded before midnight UTC so many days after its date.
DUE_AFTER_DAYS = 2

LOADS = "feed string, batch_date string, first struct<at: timestamp, run_id: bigint>"
ALERTS = "feed string, batch_date string, due_at timestamp, loaded_at timestamp"
EVENTS = f"event string, {ALERTS}, _batch_id long"


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def first_loads(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """The first run of each batch date that has a batch, and, with a NULL feed, the latest start of any run.

    ``runs`` has ``feed``, ``batch_date``, ``run_id`` and ``started_at``, ``batches`` the ``feed`` and ``batch_date`` of every batch.
    """
    at = F.struct(F.col("started_at").alias("at"), F.col("run_id").cast("bigint").alias("run_id"))
    dated = runs.where(F.col("feed").isin(*EVERY_DAYS) & F.col("batch_date").rlike("^[0-9]{8}$"))
    dated = dated.where(F.try_to_date("batch_date", "yyyyMMdd").isNotNull()).join(batches, ["feed", "batch_date"], "left_semi")
    none = F.lit(None).cast("string")
    clock = runs.agg(F.max(at).alias("first")).where("first is not null").select(none.alias("feed"), none.alias("batch_date"), "first")
    return dated.groupBy("feed", "batch_date").agg(F.min(at).alias("first")).union(clock)


def merged_loads(loads: DataFrame) -> DataFrame:
    """One row for each feed and batch date out of those of several micro-batches."""
    first = F.when(F.col("feed").isNull(), F.max("first")).otherwise(F.min("first"))
    return loads.groupBy("feed", "batch_date").agg(first.alias("first"))


def missed_batches(loads: DataFrame) -> DataFrame:
    """Every batch that wasn't loaded before its deadline, with the start of the run that loaded it later, if any.

    Batches are expected from the date that the feed's first run loaded.
    """
    day = F.try_to_date("batch_date", "yyyyMMdd")
    begins = loads.where("feed is not null").groupBy("feed").agg(F.min_by(day, "first").alias("begin"))
    clock = loads.where("feed is null").select(F.col("first.at").alias("now"))
    every = F.element_at(F.create_map(*[F.lit(x) for pair in EVERY_DAYS.items() for x in pair]), F.col("feed"))
    # One row: the clock.
    due = (
        begins.join(F.broadcast(clock))
        .withColumn("last", F.date_sub(F.to_date("now"), DUE_AFTER_DAYS - 1))
        .where("begin <= last")
        .select("feed", "now", every.alias("every"), F.explode(F.sequence("begin", "last")).alias("day"))
        .where((F.col("every") == 1) | (F.dayofweek("day") == WEEKLY_ON))
        .select("feed", F.date_format("day", "yyyyMMdd").alias("batch_date"), _midnight(F.date_add("day", DUE_AFTER_DAYS)).alias("due_at"), "now")
        .where("due_at <= now")
    )
    loaded = loads.select("feed", "batch_date", F.col("first.at").alias("loaded_at"))
    return due.join(loaded, ["feed", "batch_date"], "left").where("loaded_at is null or loaded_at >= due_at").select(
        "feed", "batch_date", "due_at", "loaded_at"
    )


def start_load_alerts(runs: DataFrame, batches: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of load runs and keep the alerts under ``root``.

    ``root/alerts`` has all alerts; ``root/events`` has, for each micro-batch, those
    that it ``raised`` and those that it ``closed``, each once.
    """
    spark = runs.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        loads, alerts = Generations(spark, f"{root}/loads"), Generations(spark, f"{root}/alerts")

        def before(gens: Generations, schema: str) -> DataFrame:
            earlier = [n for n in gens.complete() if n < batch_id]
            return spark.read.schema(schema).parquet(gens.path(earlier[-1])) if earlier else spark.createDataFrame([], schema)

        merged_loads(before(loads, LOADS).union(first_loads(batch, batches))).write.mode("overwrite").parquet(loads.path(batch_id))
        missed_batches(spark.read.schema(LOADS).parquet(loads.path(batch_id))).write.mode("overwrite").parquet(alerts.path(batch_id))
        now = spark.read.schema(ALERTS).parquet(alerts.path(batch_id))
        old = before(alerts, ALERTS).select("feed", "batch_date", F.lit(True).alias("known"), F.col("loaded_at").alias("closed_at"))
        new = now.join(old, ["feed", "batch_date"], "left")
        raised = new.where("known is null").select(F.lit("raised").alias("event"), *now.columns)
        closed = new.where("loaded_at is not null and closed_at is null").select(F.lit("closed").alias("event"), *now.columns)
        write_partitions(raised.union(closed).withColumn("_batch_id", F.lit(batch_id).cast("long")), f"{root}/events", ["_batch_id"])

    writer = runs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far; ``loaded_at`` is NULL while a batch is still missing."""
    current = Generations(spark, f"{root}/alerts").current()
    return spark.createDataFrame([], ALERTS) if current is None else spark.read.schema(ALERTS).parquet(current)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_folder(spark, f"{root}/events", EVENTS)
