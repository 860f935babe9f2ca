"""Mine hard negatives: vectors of another class that are nearly as close to an anchor as its positives.

A positive accepts negatives up to a share of its own score, so the positives
of an anchor ask for overlapping ranges of scores.  Their upper limits split
the scores into slots that don't overlap.  Every task keeps the best few
negatives of each slot; merged over all tasks, the slots from a positive's own
limit downwards hold its best negatives, nearest first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written

POSITIVES = 5
NEGATIVES = 3
# A negative's score is this share of the positive's, in per cent.
LOWEST, HIGHEST = 50, 95
SCALE = 256
# Vectors and anchors compared in one task, at most, and in one step of it.
TILE_ROWS = 1 << 16
TILE_ANCHORS = 1 << 13
STEP_ROWS = 1 << 12
STEP_ANCHORS = 1 << 8

_EXACT = 1 << 53
_NONE = -np.inf


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, with each component times ``scale`` rounded down to an integer.

    Rows with a null id or label, a null vector, or a null or non-finite component take
    no part, nor do vectors of another length than most have.
    """
    good = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (lengths["n"] if lengths else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("long"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products as doubles; scores beyond 2^53 don't fit and are an error."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if largest < _EXACT:
        return anchors.astype(np.float64) @ rows.astype(np.float64).T
    exact = anchors.astype(object) @ rows.astype(object).T
    if len(exact) and max(abs(exact.min()), abs(exact.max())) >= _EXACT:
        raise OverflowError("inner products of 2^53 or more")
    return exact.astype(np.float64)


def _best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` highest scores of each row, of equal ones the first; row and column of each."""
    found, lines = [], np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(1)
        some = scores[lines, at] > _NONE
        found.append((lines[some], at[some]))
        scores[lines, at] = _NONE
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (list(zip(*found)) or [[], []]))


def _tile(most: int):
    """Per anchor of a tile, its best partners in each slot; without limits, the best ones of its own label."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("vec_id", "ascending")])
        asked = tile.filter(tile.column("anchor").is_valid())
        rows = tile.filter(tile.column("anchor").is_null())
        out: dict[str, list[np.ndarray]] = {"anchor": [], "slot": [], "vec_id": [], "score": []}
        if len(asked) and len(rows):
            ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))
            names, own_ids, own_labels = (asked.column(c).to_numpy() for c in ("anchor", "vec_id", "label"))
            own = _matrix(asked.column("vector"))
            limits = asked.column("limits").to_pylist()
            for i in range(0, len(own), STEP_ANCHORS):
                these = slice(i, i + STEP_ANCHORS)
                for j in range(0, len(ids), STEP_ROWS):
                    there = slice(j, j + STEP_ROWS)
                    scores = _products(own[these], vectors[there])
                    same = own_labels[these, None] == labels[None, there]
                    if limits[i] is None:
                        scores[~same | (own_ids[these, None] == ids[None, there])] = _NONE
                        slots = [scores]
                    else:
                        scores[same] = _NONE
                        upper = np.full((len(scores), POSITIVES + 1), _NONE)
                        for k, limit in enumerate(limits[these]):
                            upper[k, : len(limit)] = limit
                        slots = (
                            np.where((scores <= upper[:, s, None]) & (scores > upper[:, s + 1, None]), scores, _NONE)
                            for s in range(POSITIVES)
                        )
                    for s, inside in enumerate(slots):
                        kept = inside.copy()
                        line, at = _best(inside, most)
                        out["anchor"].append(names[these][line])
                        out["slot"].append(np.full(len(line), s))
                        out["vec_id"].append(ids[there][at])
                        out["score"].append(kept[line, at])
        return pa.table({
            name: pa.array(np.concatenate([np.zeros(0), *values]).astype(np.int64) if name == "score" else np.concatenate([np.zeros(0, np.int64), *values]), pa.int64())
            for name, values in out.items()
        })

    return run


def _partners(vectors: DataFrame, anchors: DataFrame, n_vectors: int, n_anchors: int, most: int) -> DataFrame:
    """Compare all ``anchors`` (``anchor``, ``vec_id``, ``label``, ``vector``, ``limits``) with all ``vectors``, tile by tile.

    Returns the ``most`` best of each ``anchor`` and ``slot`` with their ``rank``.
    """
    down = max(-(-n_vectors // TILE_ROWS), 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    across = max(1, -(-n_anchors // TILE_ANCHORS))

    def dealt(number: Column, n: int) -> Column:
        return F.pmod(F.xxhash64(number), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = {"anchor": F.lit(None).cast("long"), "limits": F.lit(None).cast("array<long>")}
    rows = vectors.withColumns(none).withColumn("row", dealt("vec_id", down)).withColumn("column", every(across))
    asked = anchors.withColumn("column", dealt("anchor", across)).withColumn("row", every(down))
    columns = ["anchor", "vec_id", "label", "vector", "limits", (F.col("row") * across + F.col("column")).alias("tile")]
    found = (
        rows.select(*columns).union(asked.select(*columns))
        .repartitionById(down * across, "tile")
        .groupBy("tile")
        .applyInArrow(_tile(most), "anchor long, slot long, vec_id long, score long")
    )
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its nearest ``POSITIVES`` of the same label, up to ``NEGATIVES`` of other labels.

    Both tables have ``vec_id``, ``label`` and an integer ``vector``.  Scores are
    inner products with the anchor, equal ones in order of ``vec_id``.  A negative
    scores from ``LOWEST`` to ``HIGHEST`` per cent of its positive.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  An anchor never meets rows with its own id.  Repeated
    anchors count once; repeated vectors are partners each.
    """
    number = F.xxhash64("vec_id", "label", "vector")
    vectors = written(vectors, "hard-negative-vectors")
    asked = written(anchors.withColumn("anchor", number).dropDuplicates(["anchor"]), "hard-negative-anchors")
    sizes = vectors.count(), asked.count()
    near = _partners(vectors, asked.withColumn("limits", F.lit(None).cast("array<long>")), *sizes, POSITIVES)

    # Rounded down, also below zero.
    limit = F.expr(f"(score * {HIGHEST} - pmod(score * {HIGHEST}, 100L)) div 100")
    positives = near.groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score", limit.alias("limit")))).alias("positives")
    )
    asked = written(
        asked.join(positives, "anchor").withColumn("limits", F.col("positives.limit")), "hard-negative-positives"
    )
    slots = _partners(vectors, asked.drop("positives"), *sizes, NEGATIVES)
    ordered = F.struct(F.col("slot"), F.col("rank"), F.col("vec_id").alias("id"), F.col("score"))
    merged = slots.groupBy("anchor").agg(F.array_sort(F.collect_list(ordered)).alias("negatives"))
    windows = (
        asked.select("anchor", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
        .join(merged, "anchor")
        .select(
            "anchor_id", "positive",
            F.posexplode(F.slice(F.filter("negatives", lambda n: n["slot"] >= F.col("place")), 1, NEGATIVES)).alias("nth", "negative"),
        )
    )
    return windows.filter(F.col("negative.score") * 100 >= F.col("positive.score") * LOWEST).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("nth") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
