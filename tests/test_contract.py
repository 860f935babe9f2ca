"""Contract lines: dirt is cleaned, unknown types fail, files load whole."""

import pytest

from tidewater.contract import Contract, ContractError, load_contract, load_contract_file, parse_contract_lines

# Contract lines as they arrive: BOM, CR endings, stray quotes, padding.
DIRTY = [
    ("airport", 1, '"airport_id,Integer\r'),
    ("airport", 2, "name,String,special_character\r"),
    ("airport", 3, " city , string , special_character , null_check \r"),
    ("airport", 4, 'source,string"'),
    ("airline", 1, "\ufeffairline_id,Integer\r"),
    ("airline", 2, "name,String,null_check,,"),
]


def lines(spark, rows):
    return spark.createDataFrame(rows, "feed string, line_no int, line string")


def test_parse_cleans_dirt(spark):
    rows = {(r.feed, r.ordinal): r for r in parse_contract_lines(lines(spark, DIRTY)).collect()}
    assert rows[("airport", 1)].column_name == "airport_id"
    assert rows[("airport", 1)].declared_type == "integer"
    assert rows[("airport", 3)].column_name == "city"
    assert rows[("airport", 3)].rules == ["special_character", "null_check"]
    assert rows[("airport", 4)].declared_type == "string"
    assert rows[("airline", 1)].column_name == "airline_id"
    assert rows[("airline", 2)].rules == ["null_check"]


def test_load_contract(spark):
    c = load_contract(lines(spark, DIRTY), "airport")
    assert c.names == ["airport_id", "name", "city", "source"]
    assert c.tagged("special_character") == ["name", "city"]
    assert c.tagged("null_check") == ["city"]


def test_unknown_type_fails_the_job(spark):
    bad = lines(spark, [("x", 1, "a,Float")])
    with pytest.raises(Exception, match="unknown declared type"):
        parse_contract_lines(bad).collect()


def test_gap_in_ordinals_is_an_error(spark):
    with pytest.raises(ContractError):
        load_contract(lines(spark, [("x", 1, "a,string"), ("x", 3, "b,string")]), "x")


def test_contract_file(spark, scratch):
    path = f"{scratch}/airport_schema.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('"airport_id,Integer\r\nname,String,special_character\r\ncity,String,special_character\r\nsource,string"')
    c = load_contract_file(spark, path, "airport")
    assert c.names == ["airport_id", "name", "city", "source"]
    assert c.declared()[0] == ("airport_id", "integer")


def test_contract_of():
    c = Contract.of("f", [("a", "Integer"), ("b", "decimal", ["replace"])])
    assert c.tagged("replace") == ["b"]
    with pytest.raises(ContractError):
        Contract.of("f", [("a", "float")])


def test_copied_lines_count_once_and_conflicts_fail(spark):
    copies = DIRTY + [("airport", 2, "name,String,special_character\r")]
    assert load_contract(lines(spark, copies), "airport").names == ["airport_id", "name", "city", "source"]
    clash = DIRTY + [("airport", 2, "label,String")]
    with pytest.raises(ContractError):
        load_contract(lines(spark, clash), "airport")
