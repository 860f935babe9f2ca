"""Load audits: row counts and column lists of what a load wrote.

Counts are taken while rows are written (``DataFrame.observe``), so auditing a
write costs no second scan of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

AUDIT_SCHEMA = StructType(
    [
        StructField("output", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("columns", ArrayType(StringType()), False),
    ]
)

RUN_AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("batch_date", StringType(), True),
        StructField("output", StringType(), False),
        StructField("n_rows", LongType(), False),
    ]
)


def load_audit(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per output: ``(output, n_rows, columns)``, counted by Spark.

    Each count is a partial-then-final aggregate, so only one number per task
    crosses the shuffle.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("output"),
            F.col("n_rows"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
        )
        for name, df in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the returned DataFrame is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("n_rows", 0) or 0)


def audit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a run audit table from ``(run_id, batch_date, output, n_rows)`` tuples."""
    return spark.createDataFrame(rows, RUN_AUDIT_SCHEMA)
