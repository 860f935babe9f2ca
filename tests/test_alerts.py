"""Alerts on missing batches, from made-up runs."""

import datetime as dt

from tidewater.streaming import alerts

UTC = dt.timezone.utc
RUNS = "run_id long, feed string, batch_date string, started_at timestamp"


def test_each_alert_is_raised_and_closed_once_also_after_a_restart(spark, scratch):
    at = lambda day, hour=1: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    batches = spark.createDataFrame([("route", f"202401{d:02}") for d in range(1, 9)] + [("airline", "20240101")], "feed string, batch_date string")
    steps = [
        [(1, "route", "20240101", at(2)), (2, "airline", "20240101", at(2))],
        [(3, "plane", None, at(4, 0))],                     # moves the clock to the deadline of the 2nd
        [(4, "route", "20240102", at(4)), (5, "route", "20240102", at(4, 2))],  # late, then a replay
        [(6, "route", "20240104", at(5, 2)), (7, "route", "bad", at(5, 3)), (8, "airline", "20240108", at(12))],
    ]
    missing = {("raised", f"202401{d:02}") for d in (3, 5, 6, 7, 8, 9, 10)}
    want = [{("raised", "20240102")}, {("closed", "20240102")}, missing]
    seen = []
    for n, step in enumerate(steps):
        spark.createDataFrame(step, RUNS).coalesce(1).write.mode("append").parquet(f"{scratch}/runs")
        stream = spark.readStream.schema(RUNS).parquet(f"{scratch}/runs")
        alerts.start_load_alerts(stream, batches, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        if n:
            events = alerts.read_events(spark, f"{scratch}/out").collect()
            seen.append({(r.event, r.batch_date) for r in events} - {e for s in seen for e in s})
            assert len(events) == len({(r.event, r.feed, r.batch_date) for r in events})
    assert seen == want
    late = alerts.read_alerts(spark, f"{scratch}/out").where("loaded_at is not null").collect()
    assert [(r.batch_date, r.due_at.day, r.loaded_at.hour) for r in late] == [("20240102", 4, 1)]
