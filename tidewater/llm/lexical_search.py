"""Rank documents for queries by the words they share, rare words counting most.

The documents of a task are grouped by which terms of a query they hold, a mask
with a bit for each term.  A mask bounds the score of all its documents, so
masks are scored from the highest bound down until no further document can
reach the best ones found.

A term is a run of ASCII letters and digits and characters outside ASCII; only
A to Z are lower-cased.  It is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.llm.words import find_words, text_bytes, text_slices
from tidewater.sources import read_table

RESULTS = 10
# Queries and terms of documents in one task, about.
TILE_QUERIES = 1 << 11
TILE_TERMS = 1 << 21
# Terms of documents are kept if a query has one in the same cell of the hash; there are 2^20 cells.
_CELL_BITS = 20
_STEP = 64
_NO_ID = np.iinfo(np.int64).max


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and each text's first, plus the end."""
    data, bounds = text_bytes(pc.ascii_lower(texts))
    hashes, starts = find_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds)


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values).cast(kind))


def _terms(cells: np.ndarray | None):
    """Each text's number of terms, and its different ones, in the marked cells, with how often they occur."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = None if cells is None else np.unpackbits(cells).view(bool)
        for batch in batches:
            for part in text_slices(batch):
                terms, first = _counted(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                if marked is not None:
                    kept = marked[terms >> np.uint64(64 - _CELL_BITS)]
                    terms, owner = terms[kept], owner[kept]
                order = np.lexsort((terms, owner))
                terms, owner = terms[order], owner[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                bounds = np.searchsorted(owner[at], np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first), pa.int64()), _lists(terms[at].view(np.int64), bounds, pa.int64()),
                     _lists(np.diff(np.append(at, len(terms))), bounds, pa.int32())],
                    ["id", "n", "terms", "times"],
                )

    return run


TERMS = "id long, n long, terms array<long>, times array<int>"


def _cells(queries: DataFrame) -> np.ndarray:
    """The cells that terms of the queries are in, a bit for each of 2^20."""
    used = queries.select(F.explode("terms").alias("term")).select(F.shiftrightunsigned("term", 64 - _CELL_BITS).alias("cell"))
    marked = np.zeros(1 << _CELL_BITS, bool)
    marked[used.distinct().toPandas()["cell"].to_numpy(np.int64)] = True
    return np.packbits(marked)


class Shard:
    """Documents of one task, and for each term those that hold it as a bitmap."""

    def __init__(self, docs: pa.Table, wanted: np.ndarray):
        lists = docs.column("terms").combine_chunks()
        terms = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
        times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        term = np.minimum(np.searchsorted(wanted, terms), max(0, len(wanted) - 1))
        kept = wanted[term] == terms if len(wanted) else np.zeros(len(terms), bool)
        self.term, self.owner = term[kept], owner[kept]
        length = docs.column("length").to_numpy()[self.owner]
        self.value = 1_000_000_000 * times[kept] // (1000 * times[kept] + 8 * length)
        self.first = np.searchsorted(self.owner, np.arange(len(docs) + 1))
        self.most = np.zeros(len(wanted), np.int64)
        np.maximum.at(self.most, self.term, self.value)
        ids = docs.column("id")
        self.ids = pc.fill_null(ids, _NO_ID).to_numpy()
        order = np.argsort(self.term, kind="stable")
        self.by_term = self.owner[order]
        self.starts = np.searchsorted(self.term[order], np.arange(len(wanted) + 1))
        self.weights = np.zeros(len(wanted), np.int64)

    def holders(self, term: int) -> np.ndarray:
        """The documents with a term, a bit for each document."""
        held = np.zeros(len(self.ids), bool)
        held[self.by_term[self.starts[term] : self.starts[term + 1]]] = True
        return np.packbits(held)

    def masks(self, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All different masks, as rows of bytes with a bit for each bitmap, and the mask of each document."""
        bits = np.unpackbits(np.stack(bitmaps), axis=1, count=len(self.ids))
        rows = np.ascontiguousarray(np.packbits(bits, axis=0).T)
        wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
        wide[:, : rows.shape[1]] = rows
        words = wide.view(np.uint64)
        group = np.unique(words[:, 0], return_inverse=True)[1]
        for column in words.T[1:]:
            other = np.unique(column, return_inverse=True)[1]
            group = np.unique(group * (other.max() + 1) + other, return_inverse=True)[1]
        some = np.zeros(group.max() + 1, np.int64)
        some[group] = np.arange(len(group))
        return rows[some], group

    def scores(self, docs: np.ndarray) -> np.ndarray:
        """Exact scores of documents under the weights set."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[docs] - ends + sizes, sizes)
        total = np.concatenate([[0], np.cumsum(self.weights[self.term[at]] * self.value[at])])
        return total[ends] - total[ends - sizes]

    def search(self, terms: np.ndarray, weights: np.ndarray, bitmaps: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` documents with the highest scores above 0, and these; equal ones by id."""
        masks, group = self.masks(bitmaps)
        bits = np.unpackbits(masks, axis=1, count=len(terms))
        bounds = bits @ (weights * self.most[terms])
        order = np.argsort(-bounds[group], kind="stable")  # documents, from the mask with the highest bound down
        bounds = bounds[group[order]]
        self.weights[terms] = weights
        best, found, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, _STEP
        # A document with the same score as the last one found may still have a smaller id.
        while at < len(order) and bounds[at] > 0 and (len(best) < most or bounds[at] >= found[-1]):
            docs = order[at : at + step]
            best, found = np.append(best, docs), np.append(found, self.scores(docs))
            top = np.lexsort((self.ids[best], -found))[:most]
            best, found = best[top], found[top]
            at, step = at + step, 2 * step
        self.weights[terms] = 0
        return best[found > 0], found[found > 0]


def _ranked(most: int):
    def run(tile: pa.Table) -> pa.Table:
        docs, queries = tile.filter(tile.column("query").is_null()), tile.filter(tile.column("query").is_valid())
        out: list[list] = [[np.zeros(0, np.int64)] for _ in range(3)]
        if len(docs) and len(queries):
            asked = queries.column("terms").combine_chunks()
            terms = asked.flatten().to_numpy()
            weights = queries.column("weights").combine_chunks().flatten().to_numpy()
            wanted, place = np.unique(terms, return_inverse=True)
            shard = Shard(docs, wanted)
            bitmaps: dict[int, np.ndarray] = {}
            bounds = asked.offsets.to_numpy() - asked.offsets[0].as_py()
            for query, a, b in zip(queries.column("query").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                here = a + np.flatnonzero(shard.most[place[a:b]] > 0)
                if not len(here):
                    continue
                own = place[here]
                for term in own:
                    if term not in bitmaps:
                        bitmaps[term] = shard.holders(term)
                best, scores = shard.search(own, weights[here], [bitmaps[t] for t in own], most)
                for column, values in zip(out, (np.full(len(best), query), shard.ids[best], scores), strict=True):
                    column.append(values)
        query, ids, scores = (pa.array(np.concatenate(x)) for x in out)
        ids = pc.if_else(pc.equal(ids, _NO_ID), pa.scalar(None, pa.int64()), ids)
        return pa.table({"query": query, "doc_id": ids, "score": scores})

    return run


def search_documents(docs: DataFrame, queries: DataFrame, most: int = RESULTS) -> DataFrame:
    """The ``most`` documents that score highest for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are
    ignored.  Only documents with a score above 0 are returned, equal ones by
    ``doc_id``, null last.  Null and empty texts hold no terms.  Repeated documents are ranked each;
    repeated queries are answered once.
    """
    asked = (
        queries.select("item_id", "text").distinct().withColumn("id", F.xxhash64("item_id", "text"))
    )
    asked = written(
        asked.select("id", "text").mapInArrow(_terms(None), TERMS).join(asked.select("id", "item_id"), "id"), "search-queries"
    )
    found = written(
        docs.select(F.col("doc_id").alias("id"), "text").filter("text != ''").mapInArrow(_terms(_cells(asked)), TERMS).filter("n > 0"),
        "search-documents",
    )
    size = found.agg(F.count("*").alias("docs"), F.sum("n").alias("terms"), F.sum(F.size("terms")).alias("kept")).first()
    n_docs, n_terms = size["docs"], size["terms"] or 1

    # ---- weight of each term of the queries, from the number of documents that hold it
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weighted = (
        asked.select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "times")).alias("t"))
        .select("query", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))
        .join(held, "term")
        .select("query", F.struct("term", (weight * F.col("times")).alias("weight")).alias("t"))
        .filter("t.weight > 0")
        .groupBy("query")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    )
    weighted = written(weighted, "search-weights")

    # ---- all queries against all documents, in tiles
    down = max(1, -(-(size["kept"] or 0) // TILE_TERMS))
    across = max(1, -(-weighted.count() // TILE_QUERIES))
    length = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L").alias("length")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    rows = found.filter("size(terms) > 0").select(
        "id", length, "terms", "times", nothing("query", "long"), nothing("weights", "array<long>"),
        F.pmod(F.xxhash64("id", "n", "terms"), F.lit(down)).cast("int").alias("row"), every(across).alias("column"),
    )
    questions = weighted.select(
        nothing("id", "long"), nothing("length", "long"), "terms", nothing("times", "array<int>"), "query", "weights",
        every(down).alias("row"), dealt("query", across).alias("column"),
    )
    ranked = (
        rows.union(questions)
        .withColumn("tile", F.col("row") * across + F.col("column"))
        .drop("row", "column")
        .repartitionById(down * across, "tile")
        .groupBy("tile")
        .applyInArrow(_ranked(most), "query long, doc_id long, score long")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most)
        .join(asked.select(F.col("id").alias("query"), "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def documents_for_benchmark(spark, data_dir: str) -> DataFrame:
    """The documents of the table ``documents`` that are most like each item of the table ``benchmark``."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
