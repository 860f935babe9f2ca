"""File sources and sinks on small files written by the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tidewater.contract import Contract
from tidewater.sinks import sink_csv_append, sink_csv_overwrite, sink_parquet_compact
from tidewater.sources import Generations, batch_date_for, read_folder, scan_contract_csv, scan_dated_batch

C = Contract.of("t", [("id", "integer"), ("name", "string"), ("code", "string")])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_positional_scan_edge_cases(spark, scratch):
    write(f"{scratch}/in/a.csv", '\ufeff1,Alpha,A1\r\n\r\n2,,""\r\n3,\\N\r\n4,a,b,c\r\n5, pad ,x\r\n')
    got = [tuple(r) for r in scan_contract_csv(spark, f"{scratch}/in", C).orderBy("id").collect()]
    assert got == [("1", "Alpha", "A1"), ("2", None, None), ("3", "\\N", None), ("4", "a", "b"), ("5", " pad ", "x")]


def test_header_is_a_setting(spark, scratch):
    write(f"{scratch}/in/a.csv", "Name,IATA Code,ICAO Code\nJet,J1,JA\n")
    assert scan_contract_csv(spark, f"{scratch}/in", C, header=True).count() == 1
    assert scan_contract_csv(spark, f"{scratch}/in", C, header=False).count() == 2


def test_dated_batch_reads_one_folder(spark, scratch):
    for day in ("20240101", "20240102"):
        write(f"{scratch}/base/feed/{day}/part.csv", f"{day[-1]},n{day},c\n")
    assert batch_date_for(dt.date(2024, 1, 3)) == "20240102"
    df = scan_dated_batch(spark, f"{scratch}/base", "feed", C, as_of=dt.date(2024, 1, 3))
    assert [tuple(r) for r in df.collect()] == [("2", "n20240102", "c", "20240102")]
    with pytest.raises(AnalysisException):
        scan_dated_batch(spark, f"{scratch}/base", "feed", C, batch_date="20240109").collect()


def test_csv_sinks_round_trip_and_append(spark, scratch):
    rows = [("1", " lead", None), ("2", 'q"uote,comma', ""), ("3", "\\N", "x")]
    df = spark.createDataFrame(rows, "id string, name string, code string")
    sink_csv_append(df, f"{scratch}/hist")
    sink_csv_append(df, f"{scratch}/hist")
    back = read_folder(spark, f"{scratch}/hist", C.text_schema(), "csv")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows * 2)
    sink_csv_overwrite(df.limit(1), f"{scratch}/hist")
    assert read_folder(spark, f"{scratch}/hist", C.text_schema(), "csv").count() == 1


def test_compact_sink_file_count(spark, scratch):
    df = spark.range(1000).repartition(10).selectExpr("cast(id as string) as id")
    sink_parquet_compact(df, f"{scratch}/two", num_files=2)
    assert Generations(spark, scratch).count_files(f"{scratch}/two", ".parquet") == 2
    assert spark.read.parquet(f"{scratch}/two").count() == 1000


def test_generation_visible_only_once_committed(spark, scratch):
    gens = Generations(spark, f"{scratch}/t")
    assert gens.current() is None and gens.next().endswith("g00000")
    spark.range(3).write.parquet(gens.path(0))
    assert gens.current() == gens.path(0)
    os.makedirs(gens.path(1))                       # a rewrite in progress, not committed
    spark.range(5).write.mode("overwrite").parquet(gens.path(1) + "/_temporary_probe")
    assert gens.current() == gens.path(0)
    assert gens.next().endswith("g00002")             # never reuse the unfinished folder
    gens.mark_complete(gens.path(1))
    assert gens.current() == gens.path(1)
