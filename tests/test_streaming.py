"""Streaming loads over dated CSV folders that land between runs.

The route and airline rows are made up for the tests.
"""

import os
from collections import Counter

from tidewater.contract import Contract
from tidewater.streaming import jobs

ROUTE = Contract.of("route", [("airline", "string", ["replace"]), ("stops", "integer"), ("equipment", "string", ["replace"])])
AIRLINE = Contract.of("airline", [("airline_id", "integer"), ("name", "string", ["null_check"]),
                                  ("active", "string", ["null_check"])])


def land(root, day, text):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    with open(f"{root}/{day}/part-0.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


AIRPORT = Contract.of("airport", [("airport_id", "integer"), ("name", "string", ["special_character"]),
                                  ("city", "string", ["special_character"])])


def test_airport_upsert_does_not_depend_on_arrival_order(spark, scratch):
    days = {"20240101": "1,Old,Town\r\n2,Keep,Here\r\n", "20240102": "1,New,Town\r\n2,Bad.,Here\r\n",
            "20240103": "3,Late, Arrival \r\n"}

    def run(root, order):
        for day in order:
            land(f"{root}/landing", day, days[day])
            stream = jobs.batch_folder_stream(spark, f"{root}/landing", AIRPORT, "csv", 1)
            jobs.start_airport_upsert(stream, AIRPORT, f"{root}/snap", f"{root}/quar", f"{root}/ck").awaitTermination()
        return rows(jobs.read_snapshot(spark, f"{root}/snap", AIRPORT))

    in_order = run(f"{scratch}/a", ["20240101", "20240102", "20240103"])
    backfilled = run(f"{scratch}/b", ["20240102", "20240103", "20240101"])
    assert in_order == backfilled == Counter({("1", "New", "Town"): 1, ("2", "Keep", "Here"): 1,
                                              ("3", "Late", "Arrival"): 1})
