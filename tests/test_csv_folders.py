"""The production path: dated CSV folders, one run at a time, against one backfill.

The airport rows are made up for the test; files carry a BOM, CRLF line ends,
quoted commas, padding and empty fields as delivered CSV files do.
"""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tidewater.contract import Contract
from tidewater.plans import airport
from tidewater.plans.layout import BatchNotFound, Layout, read_audit, scan_history
from tidewater.sources import scan_batch_folders, scan_dated_batch

UTC = dt.timezone.utc
AIRPORT = Contract.of("airport", [("airport_id", "integer"), ("name", "string", ["special_character"]),
                                  ("city", "string", ["special_character"]), ("altitude", "decimal")])
FILES = {
    "20240101": '\ufeff1,Alpha,Town,10\r\n2,"Beta, the",X,20\r\n3,Gam.ma,Y,\r\n',
    "20240102": "1,Alpha Two,Town,11\r\n 4 ,Delta,,40\r\n4,Delta,,40\r\n",
    "20240103": "2,Beta,City,21\r\n",
}
RUNS = [(1, "20240101", dt.datetime(2024, 1, 2, tzinfo=UTC)), (2, "20240102", dt.datetime(2024, 1, 3, tzinfo=UTC)),
        (3, "20240104", dt.datetime(2024, 1, 4, tzinfo=UTC)), (4, "20240101", dt.datetime(2024, 1, 5, tzinfo=UTC)),
        (5, "20240103", dt.datetime(2024, 1, 6, tzinfo=UTC))]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(base):
    for day, text in FILES.items():
        os.makedirs(f"{base}/airport/{day}", exist_ok=True)
        with open(f"{base}/airport/{day}/part-0.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_daily_runs_from_folders_equal_backfill(spark, scratch):
    land(f"{scratch}/landing")
    daily = Layout(f"{scratch}/daily")
    for run_id, day, started in RUNS:
        if not os.path.isdir(f"{scratch}/landing/airport/{day}"):
            continue  # the scheduler finds no folder; the run fails and writes nothing
        batch = scan_dated_batch(spark, f"{scratch}/landing", "airport", AIRPORT, batch_date=day)
        try:
            airport.load_airport_batch(spark, AIRPORT, batch.drop("batch_date"), run_id, day, started, daily)
        except BatchNotFound:
            pass
    runs = spark.createDataFrame(RUNS, "run_id long, batch_date string, started_at timestamp")
    backfill = Layout(f"{scratch}/backfill")
    airport.backfill_airport_runs(spark, AIRPORT, scan_batch_folders(spark, f"{scratch}/landing", "airport", AIRPORT),
                                  runs, backfill)
    assert rows(spark.read.parquet(daily.snapshot)) == rows(spark.read.parquet(backfill.snapshot))
    assert rows(read_audit(spark, daily.audit)) == rows(read_audit(spark, backfill.audit))
    history = scan_history(spark, backfill.history_root, AIRPORT)
    assert rows(history.select("airport_id", "name")) == rows(airport.read_history(spark, AIRPORT, daily)
                                                              .select("airport_id", "name"))
    snap = {r.airport_id: r for r in spark.read.parquet(daily.snapshot).collect()}
    assert snap["1"].name == "Alpha"            # replayed after the update, so it wins again
    assert snap["2"].name == "Beta"             # the late batch is the newest load
    assert snap["4"].city is None and "3" not in snap
    assert history.where(F.col("airport_id") == "1").count() == 3
