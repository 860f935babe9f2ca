"""Stored tables whose changes are found without reading what stayed the same.

A table is written in parts by the hash of its key, with the number of rows and
a checksum of each part beside them.  Two such tables are compared by their
checksums first; only parts that differ are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"
# Enough for tables of some gigabytes; choose more, so that a part stays below a gigabyte or so.
PARTS = 32


def _row_hash(columns: list[str]):
    """A hash that also tells in which columns a row is NULL, as NULLs by themselves leave a hash as it is."""
    return F.xxhash64(*[value for c in columns for value in (F.col(c), F.col(c).isNull())])


def write_checksummed(df: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Write ``df`` to a new folder in parts by ``key``; a NULL key is a key like any other.

    Checksums don't depend on the order of rows, and count repeated rows as often as they occur.
    """
    rows = df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/rows")
    stored = df.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    sums = stored.groupBy(PART).agg(
        F.count("*").alias("n_rows"), F.sum(_row_hash(df.columns).cast("decimal(38,0)")).alias("checksum")
    )
    sums.withColumn("parts", F.lit(parts)).coalesce(1).write.parquet(f"{path}/checksums")


def changed_parts(spark: SparkSession, before: str, after: str) -> list[int]:
    """Parts that differ between two stored tables: a list no longer than their number of parts."""
    schema = f"{PART} int, n_rows long, checksum decimal(38,0), parts int"
    old, new = (spark.read.schema(schema).parquet(f"{path}/checksums") for path in (before, after))
    if old.union(new).select("parts").distinct().count() > 1:
        raise ValueError("tables stored in different numbers of parts can't be compared")
    state = F.struct("n_rows", "checksum").alias("state")
    both = old.select(PART, state).alias("old").join(new.select(PART, state).alias("new"), PART, "full")
    return sorted(r[0] for r in both.where(~F.col("old.state").eqNullSafe(F.col("new.state"))).select(PART).collect())


def read_changed_parts(spark: SparkSession, before: str, after: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of both stored tables in parts that differ; all other rows are the same in both."""
    parts = changed_parts(spark, before, after)
    full = StructType([*schema.fields]).add(PART, "integer")
    old, new = (
        spark.read.schema(full).parquet(f"{path}/rows").where(F.col(PART).isin(parts)).drop(PART) for path in (before, after)
    )
    return old, new
