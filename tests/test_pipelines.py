"""Load jobs over hand-built batches: one run at a time equals one backfill.

The batches are made up for the tests: a few airports with updates, a
rejected update, a replayed batch, blank padding and NULLs.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.contract import Contract
from tidewater.plans import airport
from tidewater.plans.layout import BatchNotFound, Layout, read_audit
from tidewater.sources.generations import Generations

UTC = dt.timezone.utc
AIRPORT = Contract.of("airport", [("airport_id", "integer"), ("name", "string", ["special_character"]),
                                  ("city", "string", ["special_character"]), ("altitude", "decimal")])


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def airport_batches(spark):
    data = [
        ("20240101", "1", "Alpha", "Town", "10"),
        ("20240101", " 2 ", "Beta  ", None, "20"),
        ("20240101", "3", "Gamma.", "X", "30"),          # rejected: '.'
        ("20240101", "4", "Delta", "Y", "40"),
        ("20240101", "4", "Delta", "Y", "40"),           # exact copy
        ("20240102", "1", "Alpha New", "Town", "11"),
        ("20240102", "4", "Dëlta", "Y", "41"),           # rejected update keeps the earlier row
        ("20240102", None, "NoKey", "Z", None),
        ("20240102", "  ", "Blank", "Z", "1"),
        ("20240103", "2", "Beta", "City", "abc"),
    ]
    return spark.createDataFrame(data, "batch_date string, airport_id string, name string, city string, altitude string")


def airport_runs(spark):
    data = [
        (1, "20240101", dt.datetime(2024, 1, 2, 1, tzinfo=UTC)),
        (2, "20240102", dt.datetime(2024, 1, 3, 1, tzinfo=UTC)),
        (3, "20240101", dt.datetime(2024, 1, 3, 5, tzinfo=UTC)),   # replay
        (4, "20240105", dt.datetime(2024, 1, 4, 1, tzinfo=UTC)),   # no batch
        (5, "20240103", dt.datetime(2024, 1, 5, 1, tzinfo=UTC)),   # late
    ]
    return spark.createDataFrame(data, "run_id long, batch_date string, started_at timestamp")


def run_in_order(spark, batches, runs, layout):
    for r in runs.orderBy("started_at").collect():
        batch = batches.where(F.col("batch_date") == r.batch_date).drop("batch_date")
        try:
            airport.load_airport_batch(spark, AIRPORT, batch, r.run_id, r.batch_date, r.started_at, layout)
        except BatchNotFound:
            pass


def test_single_runs_equal_backfill(spark, scratch):
    batches, runs = airport_batches(spark), airport_runs(spark)
    one, many = Layout(f"{scratch}/one"), Layout(f"{scratch}/many")
    run_in_order(spark, batches, runs, one)
    airport.backfill_airport_runs(spark, AIRPORT, batches, runs, many)
    for read in (airport.read_history, airport.read_rejects):
        assert rows(read(spark, AIRPORT, one)) == rows(read(spark, AIRPORT, many))
    assert rows(spark.read.parquet(one.snapshot)) == rows(spark.read.parquet(many.snapshot))
    assert rows(read_audit(spark, one.audit)) == rows(read_audit(spark, many.audit))


def test_snapshot_semantics(spark, scratch):
    layout = Layout(scratch)
    airport.backfill_airport_runs(spark, AIRPORT, airport_batches(spark), airport_runs(spark), layout)
    snap = {r.airport_id: r for r in spark.read.parquet(layout.snapshot).collect()}
    assert set(snap) == {"1", "2", "4", None}
    assert snap["1"].name == "Alpha"          # the replay of the first batch is the newest load
    assert snap["4"].name == "Delta"          # the rejected update did not replace it
    assert snap["2"].city == "City"           # the late batch is the newest load
    assert snap[None].name == "NoKey"         # NULL and blank keys are one key; ties go to the greater row
    audit = {(r.run_id, r.output): r.n_rows for r in read_audit(spark, layout.audit).collect()}
    assert audit[(1, "good")] == 4 and audit[(1, "bad")] == 1
    assert audit[(3, "snapshot")] == audit[(2, "snapshot")]   # a replay adds no key
    assert not any(run == 4 for run, _ in audit)             # the missing batch wrote nothing


def test_missing_batch_writes_nothing(spark, scratch):
    layout = Layout(scratch)
    empty = airport_batches(spark).where("false").drop("batch_date")
    with pytest.raises(BatchNotFound):
        airport.load_airport_batch(spark, AIRPORT, empty, 9, "20240109", dt.datetime(2024, 1, 9, tzinfo=UTC), layout)
    assert Generations(spark, layout.history_root).current() is None


def test_resume_after_stop_converges(spark, scratch):
    batches, runs = airport_batches(spark), airport_runs(spark)
    clean, resumed = Layout(f"{scratch}/clean"), Layout(f"{scratch}/resumed")
    run_in_order(spark, batches, runs, clean)
    run_in_order(spark, batches, runs.where("run_id < 5"), resumed)
    last = runs.where("run_id = 5").collect()[0]
    batch = batches.where(F.col("batch_date") == last.batch_date).drop("batch_date")
    for steps in (("rejects",), ("rejects", "history")):
        airport.load_airport_batch(spark, AIRPORT, batch, 5, last.batch_date, last.started_at, resumed, steps=steps)
    airport.load_airport_batch(spark, AIRPORT, batch, 5, last.batch_date, last.started_at, resumed)
    assert rows(spark.read.parquet(clean.snapshot)) == rows(spark.read.parquet(resumed.snapshot))
    assert rows(airport.read_history(spark, AIRPORT, clean)) == rows(airport.read_history(spark, AIRPORT, resumed))
    assert rows(read_audit(spark, clean.audit)) == rows(read_audit(spark, resumed.audit))


def test_compaction_keeps_rows_in_fewer_files(spark, scratch):
    layout = Layout(scratch)
    batches, runs = airport_batches(spark), airport_runs(spark)
    run_in_order(spark, batches.repartition(4), runs, layout)
    gens = layout.history(spark)
    before_path = gens.current()
    before = rows(airport.read_history(spark, AIRPORT, layout))
    snapshot_before = rows(spark.read.parquet(layout.snapshot))
    after_path = airport.compact_history(spark, AIRPORT, layout)
    assert gens.current() == after_path != before_path
    assert rows(airport.read_history(spark, AIRPORT, layout)) == before
    assert gens.count_files(after_path, ".parquet") < gens.count_files(before_path, ".parquet")
    airport.publish_snapshot(spark, AIRPORT, layout)
    assert rows(spark.read.parquet(layout.snapshot)) == snapshot_before


ROUTE = Contract.of("route", [("airline", "string", ["replace"]), ("stops", "integer"), ("equipment", "string", ["replace"])])


AIRLINE = Contract.of("airline", [("airline_id", "integer"), ("name", "string", ["null_check"]),
                                  ("active", "string", ["null_check"])])


PLANE = Contract.of("plane", [("name", "string"), ("iata_code", "string"), ("icao_code", "string")])


def test_csv_history_layout_matches_parquet(spark, scratch):
    batches, runs = airport_batches(spark), airport_runs(spark)
    pq, csv = Layout(f"{scratch}/pq"), Layout(f"{scratch}/csv", fmt="csv")
    airport.backfill_airport_runs(spark, AIRPORT, batches, runs, pq)
    airport.backfill_airport_runs(spark, AIRPORT, batches, runs, csv)
    assert rows(airport.read_history(spark, AIRPORT, pq)) == rows(airport.read_history(spark, AIRPORT, csv))
    assert rows(airport.read_rejects(spark, AIRPORT, pq)) == rows(airport.read_rejects(spark, AIRPORT, csv))
    assert rows(spark.read.parquet(pq.snapshot)) == rows(spark.read.parquet(csv.snapshot))


def test_incremental_snapshot_equals_rebuild(spark, scratch):
    batches, runs = airport_batches(spark), airport_runs(spark)
    rebuilt, merged = Layout(f"{scratch}/rebuilt"), Layout(f"{scratch}/merged")
    run_in_order(spark, batches, runs, rebuilt)
    for r in runs.orderBy("started_at").collect():
        batch = batches.where(F.col("batch_date") == r.batch_date).drop("batch_date")
        try:
            airport.load_airport_batch(spark, AIRPORT, batch, r.run_id, r.batch_date, r.started_at, merged,
                                       snapshot="merge")
        except BatchNotFound:
            pass
    assert rows(spark.read.parquet(rebuilt.snapshot)) == rows(spark.read.parquet(merged.snapshot))
    assert rows(read_audit(spark, rebuilt.audit)) == rows(read_audit(spark, merged.audit))


def test_replaying_last_batch_leaves_snapshot_unchanged(spark, scratch):
    batches, runs = airport_batches(spark), airport_runs(spark)
    layout = Layout(scratch)
    airport.backfill_airport_runs(spark, AIRPORT, batches, runs, layout)
    before = rows(spark.read.parquet(layout.snapshot))
    last = runs.orderBy(F.col("started_at").desc()).collect()[0]
    batch = batches.where(F.col("batch_date") == last.batch_date).drop("batch_date")
    airport.load_airport_batch(spark, AIRPORT, batch, 99, last.batch_date, dt.datetime(2024, 2, 1, tzinfo=UTC), layout)
    assert rows(spark.read.parquet(layout.snapshot)) == before


def test_audit_records_paths_and_columns(spark, scratch):
    layout = Layout(scratch)
    airport.backfill_airport_runs(spark, AIRPORT, airport_batches(spark), airport_runs(spark), layout)
    detail = {(r.run_id, r.output): r for r in read_audit(spark, layout.audit, detailed=True).collect()}
    good, bad, snap = detail[(1, "good")], detail[(1, "bad")], detail[(1, "snapshot")]
    assert good.feed == "airport" and good.path.startswith(layout.history_root)
    assert bad.path == layout.rejects and "special_char" in bad.columns
    assert snap.columns == AIRPORT.names
