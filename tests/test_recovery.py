"""Runs that repeat, stop, come late or meet a compaction leave the same tables as a full rebuild.

All batches are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from test_pipelines import AIRPORT, airport_batches, airport_runs, rows

from tidewater.contract import Contract
from tidewater.plans import airport
from tidewater.plans.layout import Layout, append_history, compact_history, read_history, read_new_history
from tidewater.sinks import sink_csv_overwrite
from tidewater.sources import read_folder
from tidewater.sources.generations import Generations

UTC = dt.timezone.utc
ROUTE = Contract.of("route", [("airline", "string", ["replace"]), ("stops", "integer")])


def load(spark, layout, run_id, batches=None, **kw):
    run = airport_runs(spark).where(F.col("run_id") == run_id).first()
    batches = airport_batches(spark) if batches is None else batches
    batch = batches.where(F.col("batch_date") == run.batch_date).drop("batch_date")
    return airport.load_airport_batch(spark, AIRPORT, batch, run_id, run.batch_date, run.started_at, layout, **kw)


def snapshot(spark, layout):
    return rows(spark.read.parquet(layout.snapshot))


def rebuilt(spark, layout):
    return rows(airport.snapshot_from_history(read_history(spark, AIRPORT, layout), AIRPORT))


def test_merge_takes_in_backfilled_runs(spark, scratch):
    layout = Layout(scratch)
    load(spark, layout, 1, snapshot="merge")
    runs = airport_runs(spark).where("run_id = 2")
    airport.backfill_airport_runs(spark, AIRPORT, airport_batches(spark), runs, layout)
    load(spark, layout, 5, snapshot="merge")
    assert snapshot(spark, layout) == rebuilt(spark, layout)
    assert ("1", "Alpha New", "Town", "11") in snapshot(spark, layout)


def test_merge_takes_in_a_run_that_stopped_after_its_history(spark, scratch):
    layout = Layout(scratch)
    load(spark, layout, 1, snapshot="merge")
    load(spark, layout, 2, steps=("rejects", "history"))
    load(spark, layout, 5, snapshot="merge")
    assert ("1", "Alpha New", "Town", "11") in snapshot(spark, layout)
    assert snapshot(spark, layout) == rebuilt(spark, layout)


def test_merge_starts_over_when_a_merged_run_is_repeated(spark, scratch):
    layout = Layout(scratch)
    for run in (1, 2):
        load(spark, layout, run, snapshot="merge")
    mended = airport_batches(spark).where("airport_id = '1'").withColumn("name", F.lit("Mended"))
    load(spark, layout, 2, mended, snapshot="merge")
    assert snapshot(spark, layout) == rebuilt(spark, layout)
    assert sum(n for r, n in snapshot(spark, layout).items() if r[0] is None) == 0


def test_a_run_repeated_after_compaction_replaces_its_rows(spark, scratch):
    layout = Layout(scratch)
    for run in (1, 2):
        load(spark, layout, run)
    before = rows(read_history(spark, AIRPORT, layout))
    compact_history(spark, AIRPORT, layout)
    load(spark, layout, 2)
    assert rows(read_history(spark, AIRPORT, layout)) == before
    compact_history(spark, AIRPORT, layout)
    assert rows(read_history(spark, AIRPORT, layout)) == before


def test_rows_appended_during_a_compaction_stay(spark, scratch, monkeypatch):
    layout = Layout(scratch)
    load(spark, layout, 1)
    from tidewater.plans import layout as module

    original, done = module._read_generation, []

    def append_meanwhile(*args):
        found = original(*args)
        if not done:
            done.append(True)
            runs = airport_runs(spark).where("run_id = 2")
            append_history(spark, airport.history_rows(AIRPORT, airport_batches(spark), runs), layout)
        return found

    monkeypatch.setattr(module, "_read_generation", append_meanwhile)
    compact_history(spark, AIRPORT, layout)
    monkeypatch.undo()
    assert {r._run_id for r in read_history(spark, AIRPORT, layout).select("_run_id").collect()} == {1, 2}


def test_a_merge_opens_only_new_segments(spark, scratch):
    layout = Layout(scratch)

    def unread():
        state = Generations(spark, layout.snapshot_state).current()
        known = {r.file for r in spark.read.parquet(f"{state}-files").collect()}
        new, _ = read_new_history(spark, AIRPORT, layout, known)
        return {f.split("_segment=")[1].split("/")[0] for f in new.inputFiles()}

    load(spark, layout, 1, snapshot="merge")
    load(spark, layout, 2, snapshot="merge")
    assert unread() == set()
    load(spark, layout, 5, steps=("rejects", "history"))
    assert unread() == {"run-5"}
    compact_history(spark, AIRPORT, layout)
    assert unread() == {"compacted"}  # as it holds a run that isn't merged yet
    airport.merge_snapshot(spark, AIRPORT, layout)
    assert snapshot(spark, layout) == rebuilt(spark, layout)
    compact_history(spark, AIRPORT, layout)
    assert unread() == set()
    load(spark, layout, 3, snapshot="merge")
    assert snapshot(spark, layout) == rebuilt(spark, layout)


def test_a_run_repeated_during_a_compaction_keeps_its_new_rows(spark, scratch, monkeypatch):
    layout = Layout(scratch)
    for run in (1, 2):
        load(spark, layout, run)
    from tidewater.plans import layout as module

    original, done = module.write_partitions, []
    history_files = module.history_files

    def repeat_meanwhile(session, path):
        found = history_files(session, path)
        if path.endswith("g00001") and not done:  # the new generation has just been written
            done.append(True)
            mended = airport_batches(spark).where("batch_date = '20240102' and airport_id = '1'").withColumn("name", F.lit("Mended"))
            runs = airport_runs(spark).where("run_id = 2")
            fresh = airport.history_rows(AIRPORT, mended, runs).withColumn("_segment", F.lit("run-2"))
            original(fresh, layout.history(spark).path(0), module.HISTORY_PARTITIONS)
        return found

    monkeypatch.setattr(module, "history_files", repeat_meanwhile)
    compact_history(spark, AIRPORT, layout)
    monkeypatch.undo()
    assert done
    got = rows(read_history(spark, AIRPORT, layout).where("_run_id = 2").select("airport_id", "name"))
    assert got == {("1", "Mended"): 1}


def test_csv_values_keep_their_line_breaks(spark, scratch):
    values = [("a\nb", "1"), ("c\rd", None), ("e\r\nf,", "2"), ('g"h\n"', ""), ("\\\\", " ")]
    df = spark.createDataFrame(values, ROUTE.text_schema())
    sink_csv_overwrite(df, f"{scratch}/t")
    assert rows(read_folder(spark, f"{scratch}/t", ROUTE.text_schema(), "csv")) == rows(df)


def test_audit_of_runs_that_start_together(spark):
    at = dt.datetime(2024, 1, 2, tzinfo=UTC)
    runs = spark.createDataFrame([(1, "20240101", at), (2, "20240102", at)], "run_id long, batch_date string, started_at timestamp")
    data = [("20240101", "1", "A", "T", "1"), ("20240102", "2", "B", "T", "1")]
    batches = spark.createDataFrame(data, airport_batches(spark).schema)
    history, rejects = (f(AIRPORT, batches, runs) for f in (airport.history_rows, airport.reject_rows))
    got = {(r.run_id, r.output): r.n_rows for r in airport.run_audit(history, rejects, runs).collect()}
    assert (got[1, "snapshot"], got[2, "snapshot"]) == (1, 2)


def test_snapshot_diff(spark):
    names = AIRPORT.text_schema()
    before = spark.createDataFrame([("1", "A", None, "1"), ("2", "B", None, "2"), (None, "N", None, None)], names)
    after = spark.createDataFrame([("1", "A", None, "1"), ("2", "C", None, "2"), (None, "N", "x", None), ("3", "D", None, None)], names)
    got = {r[0]: tuple(r)[1:4] for r in airport.snapshot_diff(before, after, AIRPORT).collect()}
    assert got == {"2": ("updated", "B", "C"), None: ("updated", "N", "N"), "3": ("inserted", None, "D")}
