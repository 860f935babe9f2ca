"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are never recomputed from the documents.  Each batch of inserted,
deleted and recounted documents becomes signed amounts, summed up and committed
as a small table of its own; the totals are the sums over all committed batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.token_ids import WordTokenizer

KEYS = ("source", "lang", "tokenizer")
AMOUNTS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_amounts(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each total; amounts may be negative.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``recount``),
    ``source``, ``lang``, ``tokenizer``, ``tokens`` and, for a recount,
    ``old_tokenizer`` and ``old_tokens``, the version and number that no longer
    hold.  A null number counts as 0, a null key is a group of its own, and an
    unknown or null ``change`` fails the batch.
    """
    def amount(sign: int, tokenizer: str, tokens: str) -> Column:
        return F.struct(
            F.col(tokenizer).alias("tokenizer"), F.lit(sign).alias("documents"),
            (sign * F.coalesce(F.col(tokens), F.lit(0))).cast("long").alias("tokens"),
        )

    amounts = (
        F.when(F.col("change") == "insert", F.array(amount(1, "tokenizer", "tokens")))
        .when(F.col("change") == "delete", F.array(amount(-1, "tokenizer", "tokens")))
        .when(
            F.col("change") == "recount",
            F.array(amount(-1, "old_tokenizer", "old_tokens"), amount(1, "tokenizer", "tokens")),
        )
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    )
    rows = changes.select("source", "lang", F.explode(amounts).alias("a"))
    return rows.groupBy("source", "lang", F.col("a.tokenizer").alias("tokenizer")).agg(
        F.sum("a.documents").cast("long").alias("documents"), F.sum("a.tokens").cast("long").alias("tokens")
    )


class TokenTotals:
    """Committed batches in one folder, ``<root>/<batch id>/<attempt>``.

    An attempt counts once Spark has marked its folder complete.  A batch whose
    id is committed already is left out, so a job may repeat a batch after a
    failure.  Where two jobs commit the same id at the same time, the attempt first by name counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self, batch: str = "*") -> dict[str, str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{batch}/*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        attempts = sorted((str(f.getPath().getParent().toString()) for f in files), reverse=True)
        return {a.split("/")[-2]: a for a in attempts}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch; false if its id was committed before."""
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(f"a batch id has letters, digits, _ and - only: {batch!r}")
        if self._committed(batch):
            return False
        signed_amounts(changes).write.parquet(f"{self.root}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` for each source, language and tokenizer version that has any."""
        folders = list(self._committed().values())
        rows = self.spark.read.schema(AMOUNTS).parquet(*folders) if folders else self.spark.createDataFrame([], AMOUNTS)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 or tokens != 0")


def count_tokens(docs: DataFrame, json: str) -> DataFrame:
    """``docs`` with ``tokens``, the number of ids that a tokenizer gives for each text; null for a null text."""
    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(json)
        for batch in texts:
            sizes = [np.zeros(0, np.int64)]
            for i in range(0, len(batch), 1000):
                sizes.append(np.diff(tokenizer.encode(batch.slice(i, 1000))[1]))
            yield pa.array(np.concatenate(sizes), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn("tokens", counted("text"))
