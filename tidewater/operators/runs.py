"""Attach load runs to the batch rows they read.

A run schedule holds one row per job invocation -- a few per feed per day --
while batch tables hold the data.  Joining on ``batch_date`` with a shuffle
would send each date to a single task (a feed has only a few hundred dates).
Spark broadcasts the schedule while it is below ``autoBroadcastJoinThreshold``;
beyond that, adaptive execution splits the busy dates of the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def feed_runs(load_runs: DataFrame, feed: str, before=None) -> DataFrame:
    """The runs of one feed, optionally only those started before an instant."""
    runs = load_runs.where(F.col("feed") == feed)
    if before is not None:
        runs = runs.where(F.col("started_at") < F.lit(before).cast("timestamp"))
    return runs.select("run_id", "batch_date", "started_at")


def attach_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Each batch row once per run that loaded its ``batch_date``.

    Runs whose date has no rows contribute nothing (such a run fails and
    changes nothing); a replayed date yields its rows again.
    """
    r = runs.select(
        F.col("run_id"), F.col("batch_date").alias("__run_date"), F.col("started_at")
    )
    joined = batches.join(r, F.col("batch_date") == F.col("__run_date"))
    return joined.drop("__run_date")
