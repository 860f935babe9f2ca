"""Per-key winners: newest row per key and all rows tied for a group's top value.

Both filter a ranking function directly on ``== 1``, which Spark plans as a
``WindowGroupLimit`` on each side of the shuffle: every map task keeps only
its local winners per key before anything is exchanged, so a key holding a
third of all rows still ships a handful of rows, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions._util import as_col

_RANK = "__rank"


def newest_first(*cols) -> list[Column]:
    """Sort keys for 'greatest first, NULL losing to any value'."""
    return [as_col(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: list, order_by: list[Column]) -> DataFrame:
    """Exactly one row per key: the first under ``order_by``.  NULL keys form one group.

    Make ``order_by`` total (end with every non-key column) so the winner does
    not depend on partitioning.
    """
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_rank_per_group(df: DataFrame, keys: list, order_by: list[Column]) -> DataFrame:
    """Every row tied for first place in its group under ``order_by``."""
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn(_RANK, F.rank().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
