"""Physical plans: no Python in the row path, partial per-key limits, broadcast run schedule."""

from conftest import data_dir
from tidewater.plans import airport


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_limits_each_key_before_the_shuffle(spark):
    text = plan(airport.airport_typed_snapshot(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_run_schedule_is_broadcast(spark):
    text = plan(airport.airport_reject_log(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    df = airport.airport_reject_reasons(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "latitude" not in read_schema and "name" in read_schema


def _exchanges(df) -> int:
    return plan(df).count("Exchange hashpartitioning") + plan(df).count("Exchange SinglePartition")


def test_row_operators_do_not_shuffle(spark):
    from tidewater.contract import Contract
    from tidewater.operators import (
        cast_to_contract, flag_nulls, flag_special_chars, normalize_blanks, scrub_null_tokens, split_required,
    )

    c = Contract.of("t", [("id", "integer"), ("name", "string"), ("alt", "decimal")])
    df = spark.read.parquet(data_dir("sf0.001") + "/airport_batches.parquet").select(
        "airport_id", "name", "altitude").toDF("id", "name", "alt")
    flagged = flag_special_chars(flag_nulls(df, ["name"]), ["name"])
    out = cast_to_contract(normalize_blanks(scrub_null_tokens(flagged, ["name"]), ["name"]), c)
    good, bad = split_required(out, "id")
    for d in (out, good, bad):
        assert _exchanges(d) == 0


def test_latest_per_key_shuffles_once(spark):
    from tidewater.operators import latest_per_key, newest_first

    df = spark.read.parquet(data_dir("sf0.001") + "/airport_batches.parquet")
    assert _exchanges(latest_per_key(df, ["airport_id"], newest_first("batch_date", "name"))) == 1
