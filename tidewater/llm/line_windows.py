"""Remove passages of three lines or more that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import text_key, written
from tidewater.sources import read_table

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` (the text's key) and ``places``, the lines (from 0) to remove, where there are any.

    Every run of three lines is hashed.  Where a run has occurred before, in
    order of ``doc_id``, text and line, its lines are to go, except those that
    are also part of that first occurrence.  So each removed line has an equal
    one before it that stays.  Runs of blank lines only don't count.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(F.trim(line)))
    blank = F.xxhash64(F.lit(""))
    windows = F.when(
        F.size("lines") >= WINDOW_LINES,
        F.transform(
            F.sequence(F.lit(1), F.size("lines") - WINDOW_LINES + 1),
            lambda i: F.when(
                F.exists(F.slice("lines", i, WINDOW_LINES), lambda h: h != blank),
                F.xxhash64(F.slice("lines", i, WINDOW_LINES)),
            ),
        ),
    )
    places = written(
        docs.filter("text is not null")
        .select("doc_id", text_key().alias("body"), lines.alias("lines"))
        .select("doc_id", "body", F.posexplode(windows).alias("place", "window"))
        .filter("window is not null"),
        "line-windows",
    )
    occurrence = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "body", "place")
    first = (
        places.groupBy("window")
        .agg(F.count("*").alias("n"), F.min(occurrence).alias("first"))
        .filter("n > 1")
        .drop("n")
    )
    same_row = F.expr("doc_id <=> first.doc_id and body = first.body")
    start = F.when(same_row, F.greatest("place", F.col("first.place") + WINDOW_LINES)).otherwise(F.col("place"))
    covered = (
        places.join(first, "window")
        .filter(~(same_row & (F.col("place") == F.col("first.place"))))
        .select("doc_id", "body", start.alias("start"), (F.col("place") + WINDOW_LINES - 1).alias("end"))
        .select("doc_id", "body", F.explode(F.sequence("start", "end")).alias("place"))
    )
    return covered.groupBy("doc_id", "body").agg(F.collect_set("place").alias("places"))


def _without(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``, which ascend: the stretches between them, joined."""

    def kept(lines: Column) -> Column:
        after, until = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines)))
        return F.flatten(F.zip_with(after, until, lambda a, b: F.slice(lines, a + 2, b - a - 1)))

    # As the one element of an array, the split text is worked out once, not once a stretch.
    return F.array_join(F.transform(F.array(F.split(text, "\n", -1)), kept)[0], "\n")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, later copies of repeated passages cut from ``text``, and ``removed_lines``.

    ``docs`` needs ``doc_id`` and ``text``.  Texts of fewer than three lines and
    null texts stay as they are.  Rows that repeat a ``doc_id`` and its text count as one
    document and get the same result.
    """
    found = repeated_lines(docs).select(
        F.coalesce("doc_id", F.lit(0)).alias("number"), F.col("doc_id").isNull().alias("unnumbered"),
        "body", F.sort_array("places").alias("places"),
    )
    # The row travels as one value, so that its columns may have any names.
    keyed = docs.select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("number"),
        F.col("doc_id").isNull().alias("unnumbered"), text_key().alias("body"),
    )
    rest = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("places")))
    cut = keyed.join(found, ["number", "unnumbered", "body"], "left").select(
        "row", F.struct(rest.alias("text"), F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines")).alias("cut")
    )
    return cut.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "removed_lines")], "cut.*")


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """The table ``documents`` without later copies of repeated three-line passages."""
    docs = read_table(spark, data_dir, "documents")
    return without_repeated_lines(docs).select("doc_id", "removed_lines", "text")
