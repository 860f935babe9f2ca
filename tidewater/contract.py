"""Column contracts: ``<feed>_schema.csv`` files of ``name,type[,rule...]`` lines.

A contract fixes a feed's columns by position, declares a type per column and
tags columns with rules:

* ``special_character`` -- the column may only hold allowed characters;
* ``null_check`` -- the column is required;
* ``replace`` -- null placeholders are deleted from the column.

Contract lines are parsed with Spark expressions (:func:`parse_contract_lines`)
so the same code serves a table of lines or a folder of contract files.  The
parsed definition of one feed is a handful of rows -- one per column -- and is
brought to the driver as a :class:`Contract`, because column names and rules
shape the query plans that process the feed's data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.casts import DECLARED_TYPES
from tidewater.functions.text import BOM

RULES = ("special_character", "null_check", "replace")

PARSED_COLUMNS = ["feed", "ordinal", "column_name", "declared_type", "rules"]


class ContractError(ValueError):
    """A contract is malformed: unknown type, gap in ordinals, or no columns."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared_type: str
    rules: tuple[str, ...] = ()


@dataclass(frozen=True)
class Contract:
    feed: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def tagged(self, rule: str) -> list[str]:
        """Columns carrying ``rule``, in contract order."""
        return [c.name for c in self.columns if rule in c.rules]

    def declared(self) -> list[tuple[str, str]]:
        return [(c.name, c.declared_type) for c in self.columns]

    def text_schema(self) -> StructType:
        """Every contract column as nullable text: how a positional CSV scan sees it."""
        return StructType([StructField(c.name, StringType(), True) for c in self.columns])

    def typed_schema(self) -> StructType:
        return StructType(
            [StructField(c.name, DECLARED_TYPES[c.declared_type], True) for c in self.columns]
        )

    @staticmethod
    def of(feed: str, columns: list[tuple]) -> Contract:
        """Build a contract from ``(name, type[, rules])`` tuples."""
        specs = []
        for entry in columns:
            name, declared = entry[0], entry[1].lower()
            if declared not in DECLARED_TYPES:
                raise ContractError(f"{feed}.{name}: unknown declared type {entry[1]!r}")
            specs.append(ColumnSpec(name, declared, tuple(entry[2]) if len(entry) > 2 else ()))
        if not specs:
            raise ContractError(f"{feed}: contract has no columns")
        return Contract(feed, tuple(specs))


def _clean_line(line: Column) -> Column:
    # Strip a leading BOM, then every CR and double quote.
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.translate(no_bom, '\r"', "")


def parse_contract_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(feed, line_no, line)`` rows into column definitions.

    Output: ``feed, ordinal, column_name, declared_type, rules`` -- one row per
    line.  Fields are trimmed of spaces, the type is lower-cased, and rules are
    the remaining non-empty fields in line order.  An unknown declared type
    fails the job when the result is evaluated.
    """
    fields = F.transform(F.split(_clean_line(F.col("line")), ",", -1), lambda f: F.trim(f))
    declared = F.lower(F.get(fields, 1))
    known = declared.isin(*DECLARED_TYPES)
    checked_type = F.when(known, declared).otherwise(
        F.raise_error(
            F.concat(
                F.lit("contract error: unknown declared type '"),
                F.coalesce(F.get(fields, 1), F.lit("<missing>")),
                F.lit("' in feed "),
                F.col("feed"),
                F.lit(" line "),
                F.col("line_no").cast("string"),
            )
        )
    )
    rules = F.filter(F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))), lambda r: r != "")
    # In a filter, the check also runs where no one reads the type.
    return lines.where(checked_type.isNotNull()).select(
        F.col("feed"),
        F.col("line_no").cast("int").alias("ordinal"),
        F.get(fields, 0).alias("column_name"),
        declared.alias("declared_type"),
        rules.alias("rules"),
    )


def read_contract_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a ``<feed>_schema.csv`` file into ``(feed, line_no, line)`` rows.

    The file is read whole so line numbers are exact; contract files are a
    few hundred bytes.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return lines.where(F.trim(F.translate("line", "\r", "")) != "").select(
        F.lit(feed).alias("feed"), (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def contract_from_rows(feed: str, rows: list) -> Contract:
    """Validate parsed rows of one feed and build its :class:`Contract`."""
    if not rows:
        raise ContractError(f"{feed}: no contract lines")
    rows = sorted(rows, key=lambda r: r["ordinal"])
    ordinals = [r["ordinal"] for r in rows]
    if len(set(ordinals)) != len(ordinals):
        raise ContractError(f"{feed}: different definitions for one column position in {ordinals}")
    if ordinals != list(range(1, len(rows) + 1)):
        raise ContractError(f"{feed}: ordinals {ordinals} do not run from 1 without gaps")
    specs = []
    for r in rows:
        if not r["column_name"]:
            raise ContractError(f"{feed}: line {r['ordinal']} has no column name")
        specs.append(ColumnSpec(r["column_name"], r["declared_type"], tuple(r["rules"] or ())))
    return Contract(feed, tuple(specs))


def load_contract(lines: DataFrame, feed: str) -> Contract:
    """Parse one feed's contract lines and bring the definition to the driver.

    Only the rows of ``feed`` are collected -- one per contract column; exact
    copies of a line count once.
    """
    parsed = parse_contract_lines(lines.where(F.col("feed") == feed)).distinct()
    rows = [r.asDict() for r in parsed.collect()]
    return contract_from_rows(feed, rows)


def load_contract_file(spark: SparkSession, path: str, feed: str) -> Contract:
    return load_contract(read_contract_lines(spark, path, feed), feed)
