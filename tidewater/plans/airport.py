"""Airport loads: character validation, accepted history, newest row per airport.

A load run reads one dated batch, flags each row with the first disallowed
character of its character-checked columns, sets rejected rows aside, appends
accepted rows (trimmed, blanks made NULL, stamped with the run's start) to the
history, and rebuilds the snapshot -- the newest accepted row per key -- from
the whole history.  Keys are never deleted: a rejected update leaves the
earlier row in place.

Two ways to run it, with identical results:

* :func:`load_airport_batch` -- one run, the daily job;
* :func:`backfill_airport_runs` -- many runs in one set-based Spark job, for
  replays and backfills.  Runs are attached to their batches with a bounded
  broadcast join, so no shuffle touches the batch rows until the per-key
  snapshot, and the snapshot is built once instead of once per run.

Everything else in this module derives analytics from the same DataFrames
(history rows, rejected rows, snapshot) without touching files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tidewater.contract import Contract, load_contract
from tidewater.functions.casts import strict_decimal
from tidewater.functions.text import blank_to_null
from tidewater.operators.audit import audit_rows, counted, observed_rows
from tidewater.operators.checksums import read_changed_parts, write_checksummed
from tidewater.operators.quality import SPECIAL_CHAR, flag_special_chars, project_contract
from tidewater.operators.ranking import latest_per_key, newest_first, top_rank_per_group
from tidewater.operators.profiling import approx_distinct
from tidewater.operators.runs import attach_runs, feed_runs
from tidewater.operators.transforms import batch_date_column, cast_to_contract, normalize_blanks
from tidewater.plans.layout import (
    BATCH_DATE,
    HISTORY_PARTITIONS,
    INGESTED_AT,
    RECOVERED,
    RUN_ID,
    SEGMENT,
    BatchNotFound,
    Layout,
    append_audit,
    append_history,
    compact_history,
    empty_partitions,
    history_files,
    history_schema,
    read_audit,
    read_history,
    read_new_history,
    rejects_schema,
)
from tidewater.plans import sqlparts as _q
from tidewater.sinks.files import sink_parquet_publish, write_partitions
from tidewater.sources.generations import Generations
from tidewater.session import fresh_folder
from tidewater.sources.files import read_folder, read_table

FEED = "airport"
KEY = "airport_id"
DIFF_START = "2024-01-01T00:00:00Z"
REJECT_EXTRA = [SPECIAL_CHAR, "batch_date"]


# ---------------------------------------------------------------- row logic


def flag_batch(batches: DataFrame, contract: Contract) -> DataFrame:
    """Add ``special_char`` from the contract's character-checked columns."""
    return flag_special_chars(batches, contract.tagged("special_character"))


def _is_clean() -> F.Column:
    return F.col(SPECIAL_CHAR) == ""


def accepted_rows(flagged_runs: DataFrame, contract: Contract) -> DataFrame:
    """History rows from flagged batch rows carrying ``run_id, started_at``."""
    good = flagged_runs.where(_is_clean())
    good = normalize_blanks(good, contract.names)
    return good.select(
        *contract.names,
        F.col("started_at").cast("timestamp").alias(INGESTED_AT),
        batch_date_column("batch_date").alias(BATCH_DATE),
        F.col("run_id").cast("bigint").alias(RUN_ID),
    )


def rejected_rows(flagged_runs: DataFrame, contract: Contract) -> DataFrame:
    """Rejected rows exactly as read, with their character, batch date and run."""
    return flagged_runs.where(~_is_clean()).select(
        *contract.names, *REJECT_EXTRA, F.col("run_id").cast("bigint").alias(RUN_ID)
    )


def snapshot_order(contract: Contract, key: str = KEY) -> list:
    """Newest load first; ties to the row greatest in the other columns, NULL losing."""
    others = [c for c in contract.names if c != key]
    return newest_first(INGESTED_AT, *others)


def snapshot_from_history(history: DataFrame, contract: Contract, key: str = KEY) -> DataFrame:
    """One row per key (NULL is one key): the accepted row with the latest stamp."""
    winners = latest_per_key(history, [key], snapshot_order(contract, key))
    return project_contract(winners, contract)


def history_rows(contract: Contract, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row the given runs append to history, derived without files."""
    return accepted_rows(attach_runs(flag_batch(batches, contract), runs), contract)


def reject_rows(contract: Contract, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row the given runs set aside, derived without files."""
    return rejected_rows(attach_runs(flag_batch(batches, contract), runs), contract)


# ---------------------------------------------------------------- audits


def run_audit(history: DataFrame, rejects: DataFrame, runs: DataFrame, key: str = KEY) -> DataFrame:
    """``(run_id, batch_date, output, n_rows)``: good, bad and snapshot rows per run.

    A run appears if it wrote at least one row (good or bad).  The snapshot
    size after a run is the number of keys first accepted at or before it:
    each key's first stamp is found with one aggregation by key, and the
    per-run running total is taken over one row per run.
    """
    good = history.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("good"))
    bad = rejects.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("bad"))
    counts = good.join(bad, RUN_ID, "full").na.fill(0, ["good", "bad"])
    r = runs.select(F.col("run_id").cast("bigint").alias(RUN_ID), "batch_date", "started_at")
    found = counts.join(r, RUN_ID)

    first = history.groupBy(key).agg(F.min(F.struct(INGESTED_AT, RUN_ID)).getField(RUN_ID).alias(RUN_ID))
    new_keys = first.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("new_keys"))
    sized = found.join(new_keys, RUN_ID, "left").na.fill(0, ["new_keys"])
    # One row per run, so a single ordered window is cheap.
    cum = Window.orderBy("started_at", RUN_ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = sized.withColumn("snapshot", F.sum("new_keys").over(cum))

    outputs = F.explode(
        F.array(
            *[F.struct(F.lit(o).alias("output"), F.col(o).cast("bigint").alias("n_rows")) for o in ("good", "bad", "snapshot")]
        )
    )
    return sized.select(F.col(RUN_ID).alias("run_id"), "batch_date", outputs.alias("o")).select(
        "run_id", "batch_date", "o.output", "o.n_rows"
    )


def upsert_metrics(history: DataFrame, rejects: DataFrame, runs: DataFrame,
                   contract: Contract, key: str = KEY) -> DataFrame:
    """Per run: keys inserted, updated or unchanged by the upsert, and rows rejected.

    The snapshot row of a key after a run that accepted it is that run's
    winner for the key; the row before is the winner of the key's previous
    run.  Winners are first reduced to one row per (key, run) -- at most one
    row per run for even the hottest key -- and then compared along each
    key's runs.
    """
    others = [c for c in contract.names if c != key]
    per_run = latest_per_key(history, [key, RUN_ID], newest_first(*others))
    row = F.struct(*others)
    w = Window.partitionBy(key).orderBy(INGESTED_AT, RUN_ID)
    had = F.lag(F.lit(1)).over(w).isNotNull()
    same = F.coalesce(row.eqNullSafe(F.lag(row).over(w)), F.lit(False))
    kind = F.when(~had, "inserted").when(same, "unchanged").otherwise("updated")
    kinds = per_run.select(RUN_ID, kind.alias("kind"))
    per = kinds.groupBy(RUN_ID).agg(
        *[F.count_if(F.col("kind") == k).cast("bigint").alias(k) for k in ("inserted", "updated", "unchanged")]
    )
    bad = rejects.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("rejected"))
    counts = per.join(bad, RUN_ID, "full").na.fill(0, ["inserted", "updated", "unchanged", "rejected"])
    r = runs.select(F.col("run_id").cast("bigint").alias(RUN_ID), "batch_date")
    return counts.join(r, RUN_ID).select(
        F.col(RUN_ID).alias("run_id"), "batch_date", "inserted", "updated", "unchanged", "rejected"
    )


def change_log(history: DataFrame, runs: DataFrame, contract: Contract, key: str = KEY) -> DataFrame:
    """One row per key a run inserted or changed, naming the columns that changed.

    Same reduction as :func:`upsert_metrics`: each run's winner per key,
    compared with the key's previous winner; unchanged keys give no row.
    """
    others = [c for c in contract.names if c != key]
    per_run = latest_per_key(history, [key, RUN_ID], newest_first(*others))
    w = Window.partitionBy(key).orderBy(INGESTED_AT, RUN_ID)
    had = F.lag(F.lit(1)).over(w).isNotNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    marked = per_run.select(
        RUN_ID, key, F.when(~had, "inserted").otherwise("updated").alias("change"),
        F.when(had, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    out = marked.where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))
    r = runs.select(F.col("run_id").cast("bigint").alias(RUN_ID), "batch_date")
    return out.join(r, RUN_ID).select(F.col(RUN_ID).alias("run_id"), "batch_date", key, "change", "changed_columns")


def key_versions(history: DataFrame, contract: Contract, key: str = KEY) -> DataFrame:
    """Per key: history rows, distinct versions (NULLs equal), distinct runs, batch range.

    History is first reduced to one row per (key, version, run) with its row
    count and batch range -- a partial aggregate, so a key loaded millions of
    times collapses map-side -- and the distinct counts then run over those
    few rows per key.
    """
    per_version_run = history.groupBy(key, F.struct(*contract.names).alias("__version"), RUN_ID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(BATCH_DATE).alias("__first"), F.max(BATCH_DATE).alias("__last"),
    )
    return per_version_run.groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("loads"),
        F.count_distinct("__version").alias("versions"),
        F.count_distinct(RUN_ID).alias("runs"),
        F.min("__first").alias("first_batch"),
        F.max("__last").alias("last_batch"),
    )


def keys_only_rejected(history: DataFrame, rejects: DataFrame, key: str = KEY) -> DataFrame:
    """Keys (trimmed, '' as NULL, NULL one key) rejected by some run and accepted by none."""
    rej = rejects.select(blank_to_null(key).alias(key), "batch_date").groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rejected"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    acc = history.select(F.col(key).alias("__acc")).distinct()
    return rej.join(acc, rej[key].eqNullSafe(acc["__acc"]), "left_anti")


def top_altitude_per_country(snapshot: DataFrame) -> DataFrame:
    """Per country (exact text, NULL one group), every airport tied for the highest altitude."""
    typed = snapshot.select("country", KEY, "name", strict_decimal("altitude").alias("altitude"))
    top = top_rank_per_group(typed.where(F.col("altitude").isNotNull()), ["country"],
                             [F.col("altitude").desc()])
    return top.select("country", KEY, "name", "altitude")


def latest_raw(batches: DataFrame, key: str = KEY) -> DataFrame:
    """Newest raw row per exact-text key across all batches, ties by the other columns."""
    names = [c for c in batches.columns if c not in ("batch_date", "file_name")]
    winners = latest_per_key(batches, [key], newest_first("batch_date", *[c for c in names if c != key]))
    return winners.select(*names)


def snapshot_diff(before: DataFrame, after: DataFrame, contract: Contract, key: str = KEY) -> DataFrame:
    """Keys whose snapshot row differs between two snapshots, with both versions.

    ``change`` is ``inserted`` for keys that only ``after`` has, else
    ``updated``; a NULL key is one key, and NULLs compare equal.
    """
    others = [c for c in contract.names if c != key]
    old = before.select(F.col(key).alias("__key"), F.struct(*others).alias("__old"))
    new = after.select(key, F.struct(*others).alias("__new"))
    both = new.join(old, new[key].eqNullSafe(old["__key"]), "left").where(~F.col("__new").eqNullSafe(F.col("__old")))
    change = F.when(F.col("__old").isNull(), "inserted").otherwise("updated")
    versions = [F.col(f"__{age}.{c}").alias(f"{age}_{c}") for c in others for age in ("old", "new")]
    return both.select(key, change.alias("change"), *versions)


def special_char_flags(batches: DataFrame, contract: Contract) -> DataFrame:
    return flag_batch(batches, contract).select("batch_date", "file_name", *contract.names, SPECIAL_CHAR)


def typed_batches(batches: DataFrame, contract: Contract) -> DataFrame:
    return cast_to_contract(batches.select("batch_date", "file_name", *contract.names), contract)


def reject_reasons(batches: DataFrame, contract: Contract) -> DataFrame:
    """Per batch date and offending character, rows rejected (each batch once)."""
    flagged = flag_batch(batches, contract).where(~_is_clean())
    return flagged.groupBy("batch_date", SPECIAL_CHAR).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- file jobs


def read_rejects(spark: SparkSession, contract: Contract, layout: Layout) -> DataFrame:
    return read_folder(spark, layout.rejects, rejects_schema(contract, REJECT_EXTRA), layout.fmt)


def publish_snapshot(spark: SparkSession, contract: Contract, layout: Layout, key: str = KEY,
                     num_files: int | None = None) -> int:
    """Rebuild the snapshot from the whole history, replacing it; returns its row count."""
    snap, obs = counted(snapshot_from_history(read_history(spark, contract, layout), contract, key), "snapshot")
    sink_parquet_publish(snap, layout.snapshot, num_files)
    return observed_rows(obs)


def _runs_path(state: str) -> str:
    return f"{state}-runs"


def _files_path(state: str) -> str:
    return f"{state}-files"


def _merged_runs(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(f"{RUN_ID} long").parquet(_runs_path(state))


def _state_schema(contract: Contract) -> StructType:
    return StructType([*contract.text_schema().fields, StructField(INGESTED_AT, TimestampType())])


def _write_state(state: DataFrame, runs: DataFrame, files: set[str], path: str) -> None:
    """Write what a state holds, then the state itself: it counts once it is complete."""
    runs.write.mode("overwrite").parquet(_runs_path(path))
    names = state.sparkSession.createDataFrame([(f,) for f in sorted(files)], "file string")
    names.coalesce(1).write.mode("overwrite").parquet(_files_path(path))
    state.write.mode("overwrite").parquet(path)


def prepare_rewrite(spark: SparkSession, contract: Contract, layout: Layout, runs: DataFrame) -> None:
    """Call this before ``runs`` (``run_id``) get new history rows in place of their old ones.

    If any of them is in the merge state, the next merge starts over.  Rows
    that were recovered from their rejects leave the history, as the runs are
    about to reject them again.
    """
    ids = runs.select(F.col("run_id").cast("bigint").alias(RUN_ID))
    gens = Generations(spark, layout.snapshot_state)
    current = gens.current()
    if current is not None and not _merged_runs(spark, current).join(ids, RUN_ID, "left_semi").isEmpty():
        nothing = spark.createDataFrame([], _state_schema(contract))
        _write_state(nothing, spark.createDataFrame([], f"{RUN_ID} long"), set(), gens.next())
    history = layout.history(spark).current()
    found = [s for s in history_files(spark, history) if f"{SEGMENT}={RECOVERED}" in s] if history else []
    if found:
        own = spark.createDataFrame([(s, int(s.rpartition("run-")[2])) for s in found], f"segment string, {RUN_ID} long")
        stored = StructType([f for f in history_schema(contract) if f.name not in HISTORY_PARTITIONS])
        folders = [f"{history}/{r.segment}" for r in own.join(ids, RUN_ID, "left_semi").collect()]
        empty_partitions(spark, stored, folders, layout.fmt)


def merge_snapshot(spark: SparkSession, contract: Contract, layout: Layout,
                   key: str = KEY, num_files: int | None = None) -> int:
    """Advance the snapshot by the runs it lacks instead of re-ranking all history.

    The newest history row per key is kept, with its load stamp, as numbered
    generations under ``layout.snapshot_state``, each with the names of the
    history files and the ids of the runs it holds.  Only files of the history
    that are not among these are opened, so runs that were backfilled, or that
    stopped before they published, come in with the next one.  Work per run is
    proportional to the snapshot plus those runs, not to the whole history.
    Without a state, or after :func:`prepare_rewrite`, that is everything.
    """
    gens = Generations(spark, layout.snapshot_state)
    current = gens.current()
    cols = [*contract.names, INGESTED_AT]
    known = set()
    if current is not None:
        known = {r.file for r in spark.read.schema("file string").parquet(_files_path(current)).collect()}
    new, files = read_new_history(spark, contract, layout, known)
    rows, runs = new.select(*cols), new.select(RUN_ID)
    if current is not None:
        rows = spark.read.schema(_state_schema(contract)).parquet(current).unionByName(rows)
        runs = _merged_runs(spark, current).union(runs)
    target = gens.next()
    _write_state(latest_per_key(rows, [key], snapshot_order(contract, key)), runs.distinct(), files, target)
    snap, obs = counted(project_contract(spark.read.parquet(target), contract), "snapshot")
    sink_parquet_publish(snap, layout.snapshot, num_files)
    return observed_rows(obs)


def _audit_outputs(spark: SparkSession, contract: Contract, layout: Layout) -> dict:
    history_cols = [*contract.names, INGESTED_AT, RUN_ID, BATCH_DATE]
    return {
        "good": (layout.history(spark).current_or_first(), history_cols),
        "bad": (layout.rejects, [*contract.names, *REJECT_EXTRA, RUN_ID]),
        "snapshot": (layout.snapshot, contract.names),
    }


def write_rejects(rejects: DataFrame, contract: Contract, layout: Layout, rebalance: bool = False) -> None:
    write_partitions(rejects.select(*contract.names, *REJECT_EXTRA, RUN_ID), layout.rejects, [RUN_ID], layout.fmt,
                     rebalance)


def _as_column(value) -> F.Column:
    return value if isinstance(value, F.Column) else F.lit(value)


def load_airport_batch(spark: SparkSession, contract: Contract, batch: DataFrame, run_id: int,
                       batch_date: str, started_at, layout: Layout, key: str = KEY,
                       steps: tuple[str, ...] = ("rejects", "history", "snapshot", "audit"),
                       snapshot: str = "rebuild") -> DataFrame:
    """Run one airport load and return its audit rows.

    ``batch`` holds the rows of one batch folder (see
    :func:`tidewater.sources.files.scan_dated_batch`).  A batch with no rows
    raises :class:`BatchNotFound` before anything is written.  Every write
    replaces only this run's partitions, so re-running a run that stopped
    part-way -- after its rejects, or after its history -- converges to the
    state of one uninterrupted run.  ``steps`` selects which writes to do.
    ``snapshot='merge'`` advances the snapshot incrementally (see
    :func:`merge_snapshot`) instead of rebuilding it from the whole history.
    """
    flagged = flag_batch(batch, contract).withColumns(
        {"run_id": F.lit(run_id).cast("bigint"), "batch_date": F.lit(batch_date),
         "started_at": _as_column(started_at).cast("timestamp")}
    ).persist()
    try:
        if flagged.isEmpty():
            raise BatchNotFound(f"{contract.feed} batch {batch_date} has no rows")
        rejects, bad_obs = counted(rejected_rows(flagged, contract), "bad")
        history, good_obs = counted(accepted_rows(flagged, contract), "good")
        if "rejects" in steps:
            write_rejects(rejects, contract, layout)
        if "history" in steps:
            prepare_rewrite(spark, contract, layout, spark.createDataFrame([(int(run_id),)], "run_id long"))
            append_history(spark, history, layout)
        if "snapshot" not in steps:
            return audit_rows(spark, [])
        if snapshot == "merge":
            n_snapshot = merge_snapshot(spark, contract, layout, key)
        else:
            n_snapshot = publish_snapshot(spark, contract, layout, key)
        if "rejects" not in steps:
            n_bad = rejects.count()
        else:
            n_bad = observed_rows(bad_obs)
        n_good = observed_rows(good_obs) if "history" in steps else history.count()
        audit = audit_rows(
            spark, [(int(run_id), batch_date, o, n) for o, n in (("good", n_good), ("bad", n_bad), ("snapshot", n_snapshot))]
        )
        if "audit" in steps:
            append_audit(audit, layout.audit, contract.feed, _audit_outputs(spark, contract, layout))
        return audit
    finally:
        flagged.unpersist()


def backfill_airport_runs(spark: SparkSession, contract: Contract, batches: DataFrame,
                          runs: DataFrame, layout: Layout, key: str = KEY,
                          num_files: int | None = None,
                          steps: tuple[str, ...] = ("rejects", "history", "snapshot", "audit")) -> DataFrame:
    """Apply many airport runs in one pass; same folders as running them in order.

    ``batches`` holds the rows of all batch folders with a ``batch_date``
    column; ``runs`` holds ``run_id, batch_date, started_at``.  Rejects and
    history are written per run, the snapshot is rebuilt once from the whole
    history, and the audit of every run, counted from the written folders, is
    appended.  ``steps`` selects the outputs to write.  Returns the audit rows.
    """
    flagged = attach_runs(flag_batch(batches, contract), runs)
    rejects, history = rejected_rows(flagged, contract), accepted_rows(flagged, contract)
    if "rejects" in steps:
        write_rejects(rejects, contract, layout, rebalance=True)
    if "history" in steps:
        prepare_rewrite(spark, contract, layout, runs)
        append_history(spark, history, layout, rebalance=True)
    if "snapshot" in steps:
        publish_snapshot(spark, contract, layout, key, num_files)
    if "rejects" in steps and "history" in steps:
        # Audit what was written: narrow columns of the written folders, no
        # second pass of the character check over the raw batches.
        history, rejects = read_history(spark, contract, layout), read_rejects(spark, contract, layout)
    audit = run_audit(history, rejects, runs, key)
    if "audit" in steps:
        append_audit(audit, layout.audit, contract.feed, _audit_outputs(spark, contract, layout))
        return read_audit(spark, layout.audit)
    return audit



# ---------------------------------------------------------------- jobs over landed tables
#
# Each job takes the folder holding the landed tables: ``feed_contracts`` (the
# raw contract lines), ``load_runs`` (the run schedule) and
# ``airport_batches`` (every delivered batch row, tagged with its
# ``batch_date`` folder).


def load_inputs(spark: SparkSession, data_dir: str, before=None) -> tuple[Contract, DataFrame, DataFrame]:
    """The airport contract, all batch rows and the runs, if need be only those started before an instant."""
    contract = load_contract(read_table(spark, data_dir, "feed_contracts"), FEED)
    batches = read_table(spark, data_dir, "airport_batches")
    runs = feed_runs(read_table(spark, data_dir, "load_runs"), FEED, before)
    return contract, batches, runs


def airport_validate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all airport runs into a fresh target and return the published snapshot."""
    contract, batches, runs = load_inputs(spark, data_dir)
    layout = Layout(fresh_folder(spark, "airport-load"))
    backfill_airport_runs(spark, contract, batches, runs, layout)
    return read_folder(spark, layout.snapshot, contract.text_schema())


def airport_accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all airport runs and return the history folder as written."""
    contract, batches, runs = load_inputs(spark, data_dir)
    layout = Layout(fresh_folder(spark, "airport-history"))
    backfill_airport_runs(spark, contract, batches, runs, layout, steps=("history",))
    return read_history(spark, contract, layout).select(*contract.names, BATCH_DATE, INGESTED_AT)


def airport_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all airport runs, compact the history and return it read back."""
    contract, batches, runs = load_inputs(spark, data_dir)
    layout = Layout(fresh_folder(spark, "airport-compact"))
    backfill_airport_runs(spark, contract, batches, runs, layout, steps=("history",))
    compact_history(spark, contract, layout)
    return read_history(spark, contract, layout).select(*contract.names, BATCH_DATE, INGESTED_AT)


def airport_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the last airport run after its reject write, resume it, return the snapshot.

    All runs but the last are applied; the last writes only its rejects (as
    if the job died before the history append), then runs again in full.
    Because every write replaces only that run's partitions, the result is
    the snapshot of an uninterrupted replay.
    """

    contract, batches, runs = load_inputs(spark, data_dir)
    found = runs.join(batches.select("batch_date").distinct(), "batch_date", "left_semi")
    last = (
        found.orderBy(F.col("started_at").desc())
        .select("run_id", "batch_date", F.unix_micros("started_at").alias("us"))
        .limit(1)
        .collect()
    )
    layout = Layout(fresh_folder(spark, "airport-resume"))
    if not last:
        return spark.createDataFrame([], contract.text_schema())
    last = last[0]
    earlier = runs.where(F.col("run_id") != last["run_id"])
    backfill_airport_runs(spark, contract, batches, earlier, layout)
    batch = batches.where(F.col("batch_date") == last["batch_date"])
    stamp = F.timestamp_micros(F.lit(last["us"]))
    load_airport_batch(spark, contract, batch, last["run_id"], last["batch_date"], stamp, layout,
                       steps=("rejects",))
    load_airport_batch(spark, contract, batch, last["run_id"], last["batch_date"], stamp, layout)
    return spark.read.schema(contract.text_schema()).parquet(layout.snapshot)


def snapshot_upto(contract: Contract, batches: DataFrame, runs: DataFrame, last: DataFrame) -> DataFrame:
    """The snapshot after the newest run of ``last``; without one it is empty."""
    at = F.struct("started_at", "run_id")
    newest = last.agg(F.max(at).alias("last"))
    done = runs.join(F.broadcast(newest), at <= F.col("last")).drop("last")
    return snapshot_from_history(history_rows(contract, batches, done), contract)


def airport_snapshot_diff(spark: SparkSession, data_dir: str, first: int | None = None,
                          second: int | None = None) -> DataFrame:
    """What changed in the snapshot between two runs.

    By default the last run before 2024 and the last of all; without such a run, its snapshot is empty.
    """
    contract, batches, runs = load_inputs(spark, data_dir)
    early = runs.where(F.col("started_at") < F.lit(DIFF_START).cast("timestamp"))
    snapshots = [
        snapshot_upto(contract, batches, runs, default if run is None else runs.where(F.col("run_id") == run))
        for run, default in ((first, early), (second, runs))
    ]
    return snapshot_diff(*snapshots, contract)


def airport_snapshot_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the last load that found a batch changed in the snapshot, told from two stored snapshots.

    Only parts of them whose checksums differ are compared row by row.
    """
    contract, batches, runs = load_inputs(spark, data_dir)
    found = runs.join(batches.select("batch_date").distinct(), "batch_date", "left_semi")
    newest = found.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    earlier = found.join(newest, "run_id", "left_anti")
    paths = []
    for last in (earlier, newest):
        paths.append(fresh_folder(spark, "airport-snapshot"))
        write_checksummed(snapshot_upto(contract, batches, runs, last), paths[-1], KEY)
    return snapshot_diff(*read_changed_parts(spark, *paths, contract.text_schema()), contract)


def airport_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, runs = load_inputs(spark, data_dir)
    return reject_rows(contract, batches, runs).select(*contract.names, SPECIAL_CHAR)


def airport_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, runs = load_inputs(spark, data_dir)
    return run_audit(history_rows(contract, batches, runs), reject_rows(contract, batches, runs), runs)


def airport_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, runs = load_inputs(spark, data_dir)
    return upsert_metrics(history_rows(contract, batches, runs), reject_rows(contract, batches, runs),
                          runs, contract)


def airport_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the keys it inserted into or changed in the snapshot, and which columns."""
    contract, batches, runs = load_inputs(spark, data_dir)
    return change_log(history_rows(contract, batches, runs), runs, contract)


def airport_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, runs = load_inputs(spark, data_dir)
    return key_versions(history_rows(contract, batches, runs), contract)


def airport_keys_only_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, runs = load_inputs(spark, data_dir)
    return keys_only_rejected(history_rows(contract, batches, runs), reject_rows(contract, batches, runs))


def snapshot_as_of(spark: SparkSession, data_dir: str, instant) -> DataFrame:
    """The snapshot as it stood at ``instant``: only runs started before it count."""
    contract, batches, runs = load_inputs(spark, data_dir, before=instant)
    return snapshot_from_history(history_rows(contract, batches, runs), contract)


def airport_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot at the start of 2024 (UTC)."""
    import datetime as _dt

    return snapshot_as_of(spark, data_dir, _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc))


def _snapshot(spark: SparkSession, data_dir: str):
    contract, batches, runs = load_inputs(spark, data_dir)
    return contract, snapshot_from_history(history_rows(contract, batches, runs), contract)


def airport_top_altitude_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_altitude_per_country(_snapshot(spark, data_dir)[1])


def airport_typed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, snap = _snapshot(spark, data_dir)
    return cast_to_contract(snap, contract)


def airport_special_char_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, _ = load_inputs(spark, data_dir)
    return special_char_flags(batches, contract)


def airport_typed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, _ = load_inputs(spark, data_dir)
    return typed_batches(batches, contract)


def airport_latest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_raw(read_table(spark, data_dir, "airport_batches"))


def airport_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    contract, batches, _ = load_inputs(spark, data_dir)
    return reject_reasons(batches, contract)


def airport_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys among rows that pass the character check: the size the snapshot will have.

    Keys are trimmed; blank and missing ones are one key.
    """
    contract, batches, _ = load_inputs(spark, data_dir)
    known = F.coalesce(F.concat(F.lit("="), blank_to_null(KEY)), F.lit(""))
    clean = flag_batch(batches, contract).where(_is_clean()).select(known.alias(KEY))
    return approx_distinct(clean, [KEY], name="approx_keys")


# ---------------------------------------------------------------- the same results in plain SQL

_A = _q.AIRPORT_COLUMNS
_OTHERS = _A[1:]


def _history_sql(run_filter: str = "") -> str:
    return f"""
runs AS (SELECT run_id, batch_date, started_at AT TIME ZONE 'UTC' AS started_at
         FROM load_runs WHERE feed = 'airport' {run_filter}),
flagged AS (
  SELECT b.*, r.run_id, r.started_at, {_q.first_bad_char('b.name', 'b.city')} AS special_char
  FROM airport_batches b JOIN runs r ON b.batch_date = r.batch_date),
history AS (
  SELECT {', '.join(f'{_q.blank_null(c)} AS {c}' for c in _A)},
         CAST(strptime(batch_date, '%Y%m%d') AS DATE) AS _batch_date, started_at AS _ingested_at, run_id
  FROM flagged WHERE special_char = ''),
snapshot AS (
  SELECT {_q.cols(_A)} FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id
                                 ORDER BY _ingested_at DESC, {_q.desc_nulls_last(_OTHERS)}) AS rn
    FROM history) WHERE rn = 1)"""


AIRPORT_SNAPSHOT_SQL = f"WITH {_history_sql()}\nSELECT * FROM snapshot"

AIRPORT_SNAPSHOT_AS_OF_SQL = (
    "WITH " + _history_sql("AND started_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'") + "\nSELECT * FROM snapshot"
)

AIRPORT_REJECT_LOG_SQL = f"WITH {_history_sql()}\nSELECT {_q.cols(_A)}, special_char FROM flagged WHERE special_char <> ''"

AIRPORT_ACCEPTED_HISTORY_SQL = f"WITH {_history_sql()}\nSELECT {_q.cols(_A)}, _batch_date, _ingested_at FROM history"

AIRPORT_LOAD_AUDIT_SQL = f"""WITH {_history_sql()},
counts AS (
  SELECT run_id, batch_date, started_at,
         count(*) FILTER (WHERE special_char = '') AS good,
         count(*) FILTER (WHERE special_char <> '') AS bad
  FROM flagged GROUP BY run_id, batch_date, started_at),
firsts AS (SELECT airport_id, min(_ingested_at) AS first_at FROM history GROUP BY airport_id),
sized AS (SELECT c.*, (SELECT count(*) FROM firsts f WHERE f.first_at <= c.started_at) AS snap FROM counts c)
SELECT run_id, batch_date, 'good' AS output, CAST(good AS BIGINT) AS n_rows FROM sized
UNION ALL SELECT run_id, batch_date, 'bad', CAST(bad AS BIGINT) FROM sized
UNION ALL SELECT run_id, batch_date, 'snapshot', CAST(snap AS BIGINT) FROM sized"""

AIRPORT_UPSERT_METRICS_SQL = f"""WITH {_history_sql()},
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id, _ingested_at ORDER BY {_q.desc_nulls_last(_OTHERS)}) AS rn
    FROM history) WHERE rn = 1),
cmp AS (
  SELECT run_id, (lag(_ingested_at) OVER w) IS NULL AS ins,
         {' AND '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER w' for c in _OTHERS)} AS same
  FROM per_run WINDOW w AS (PARTITION BY airport_id ORDER BY _ingested_at)),
metrics AS (
  SELECT run_id, count(*) FILTER (WHERE ins) AS inserted,
         count(*) FILTER (WHERE NOT ins AND NOT same) AS updated,
         count(*) FILTER (WHERE NOT ins AND same) AS unchanged
  FROM cmp GROUP BY run_id),
rej AS (SELECT run_id, count(*) AS rejected FROM flagged WHERE special_char <> '' GROUP BY run_id),
found AS (SELECT DISTINCT run_id, batch_date FROM flagged)
SELECT f.run_id, f.batch_date,
       CAST(coalesce(m.inserted, 0) AS BIGINT) AS inserted, CAST(coalesce(m.updated, 0) AS BIGINT) AS updated,
       CAST(coalesce(m.unchanged, 0) AS BIGINT) AS unchanged, CAST(coalesce(j.rejected, 0) AS BIGINT) AS rejected
FROM found f LEFT JOIN metrics m ON f.run_id = m.run_id LEFT JOIN rej j ON f.run_id = j.run_id"""

AIRPORT_KEY_VERSIONS_SQL = f"""WITH {_history_sql()}
SELECT airport_id, CAST(count(*) AS BIGINT) AS loads,
       CAST(count(DISTINCT ({_q.cols(_A)})) AS BIGINT) AS versions,
       CAST(count(DISTINCT _ingested_at) AS BIGINT) AS runs,
       min(_batch_date) AS first_batch, max(_batch_date) AS last_batch
FROM history GROUP BY airport_id"""

AIRPORT_KEYS_ONLY_REJECTED_SQL = f"""WITH {_history_sql()},
rk AS (SELECT {_q.blank_null('airport_id')} AS airport_id, batch_date FROM flagged WHERE special_char <> '')
SELECT airport_id, CAST(count(*) AS BIGINT) AS n_rejected, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM rk WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.airport_id IS NOT DISTINCT FROM rk.airport_id)
GROUP BY airport_id"""

AIRPORT_TOP_ALTITUDE_PER_COUNTRY_SQL = f"""WITH {_history_sql()},
typed AS (SELECT country, airport_id, name, {_q.as_decimal('altitude')} AS altitude FROM snapshot)
SELECT country, airport_id, name, altitude FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY altitude DESC) AS rk FROM typed WHERE altitude IS NOT NULL)
WHERE rk = 1"""


def _typed(names: list[str]) -> str:
    out = []
    for c in names:
        if c == "airport_id":
            out.append(f"{_q.as_int(c)} AS {c}")
        elif c in ("latitude", "longitude", "altitude"):
            out.append(f"{_q.as_decimal(c)} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


AIRPORT_TYPED_SNAPSHOT_SQL = f"WITH {_history_sql()}\nSELECT {_typed(_A)} FROM snapshot"

AIRPORT_TYPED_BATCHES_SQL = f"SELECT batch_date, file_name, {_typed(_A)} FROM airport_batches"

AIRPORT_SPECIAL_CHAR_FLAGS_SQL = (
    f"SELECT batch_date, file_name, {_q.cols(_A)}, {_q.first_bad_char('name', 'city')} AS special_char "
    "FROM airport_batches"
)

AIRPORT_LATEST_RAW_SQL = f"""SELECT {_q.cols(_A)} FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY batch_date DESC, {_q.desc_nulls_last(_OTHERS)}) AS rn
  FROM airport_batches) WHERE rn = 1"""

AIRPORT_REJECT_REASONS_SQL = f"""SELECT batch_date, special_char, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT batch_date, {_q.first_bad_char('name', 'city')} AS special_char FROM airport_batches)
WHERE special_char <> '' GROUP BY batch_date, special_char"""

AIRPORT_CHANGE_LOG_SQL = f"""WITH {_history_sql()},
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id, _ingested_at ORDER BY {_q.desc_nulls_last(_OTHERS)}) AS rn
    FROM history) WHERE rn = 1),
cmp AS (
  SELECT run_id, batch_date, airport_id, (lag(_ingested_at) OVER w) IS NULL AS ins,
         list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _OTHERS)}],
                     lambda x: x IS NOT NULL) AS changed
  FROM (SELECT p.*, r.batch_date FROM per_run p JOIN runs r ON p.run_id = r.run_id)
  WINDOW w AS (PARTITION BY airport_id ORDER BY _ingested_at))
SELECT run_id, batch_date, airport_id, CASE WHEN ins THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN ins THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed_columns
FROM cmp WHERE ins OR len(changed) > 0"""
