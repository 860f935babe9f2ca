"""Profiles of loaded data: copies, approximate distinct counts, per-group tallies.

All are aggregates with partial (map-side) combination, so hot keys are
reduced before the shuffle.  Approximate counts use HyperLogLog++ sketches:
only fixed-size sketches are exchanged, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches.  At 1% the
# estimate stays inside a 5% error band with a wide margin (5 sigma).
APPROX_RSD = 0.01


def duplicate_rows(df: DataFrame, cols: list[str] | None = None, name: str = "copies") -> DataFrame:
    """Distinct rows (NULLs equal) that occur more than once, with their copy count."""
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def approx_distinct(df: DataFrame, cols: list[str], group_by: list[str] | None = None,
                    name: str = "approx_distinct", rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL value combinations of ``cols``.

    A combination with any NULL part is not counted.
    """
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    value = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
    est = F.approx_count_distinct(F.when(present, value), rsd).cast("double").alias(name)
    if group_by:
        return df.groupBy(*group_by).agg(est)
    return df.agg(est)


# Values treated as stand-ins for a missing value when profiling, compared after
# trimming spaces and lower-casing: the empty string, null, none, backslash-N
# (lower-cased to backslash-n), n/a and -.
PLACEHOLDERS = ["", "null", "none", "\\n", "n/a", "-"]


def null_profile(df: DataFrame, cols: list[str], group_by: list[str]) -> DataFrame:
    """Per group and column: rows, NULL values and placeholder values.

    One aggregation computes every count for every column at once (partial
    aggregation before the shuffle), and the result is unpivoted to one row
    per group and column.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        placeholder = F.lower(F.trim(F.col(c))).isin(*PLACEHOLDERS)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__null__{c}"),
                 F.count_if(F.coalesce(placeholder, F.lit(False))).alias(f"__ph__{c}")]
    wide = df.groupBy(*group_by).agg(*aggs)
    long = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null__{c}").alias("n_null"),
                 F.col(f"__ph__{c}").alias("n_placeholder"))
        for c in cols
    ]))
    return wide.select(*group_by, F.col("__n").alias("n_rows"), long.alias("s")).select(
        *group_by, "s.column_name", F.col("n_rows").cast("bigint"), F.col("s.n_null").cast("bigint"),
        F.col("s.n_placeholder").cast("bigint"),
    )
