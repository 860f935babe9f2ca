"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_folder


def written(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a table once and read it back, so later steps neither repeat its work nor need its executors.

    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(column: str = "text") -> Column:
    """A 16-byte fingerprint of a text; a null text counts as an empty one.

    Together with ``doc_id`` it tells rows of a document table apart, also
    where a ``doc_id`` is null or repeated.
    """
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def picked(docs: DataFrame, chosen: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``docs`` named by ``doc_id`` and ``body`` in ``chosen``, each once, with columns ``extra`` of ``chosen``.

    Of rows that repeat both a ``doc_id`` and its text, one is returned.
    """
    keys = ["number", "unnumbered", "body"]
    number, unnumbered = F.coalesce("doc_id", F.lit(0)).alias("number"), F.col("doc_id").isNull().alias("unnumbered")
    right = chosen.select(number, unnumbered, "body", F.struct(F.lit(0), *extra).alias("added"))
    # The row travels as one value, so that its columns may have any names.
    left = docs.select(number, unnumbered, text_key().alias("body"), F.struct("*").alias("row"))
    return left.join(right, keys).dropDuplicates(keys).select("row.*", *[F.col("added")[c].alias(c) for c in extra])
