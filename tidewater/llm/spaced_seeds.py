"""Find benchmark passages in training documents with spaced seeds.

A seed is a fixed mask over consecutive words that looks at some positions and
ignores the others, so it still matches when an ignored word was replaced.
Seed hashes of the benchmark and of every document are joined, and the words
around each hit are compared one by one: a document holds a passage if, in
``WINDOW`` aligned words, at least ``SAME`` are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import text_key, written
from tidewater.llm.words import hash_words, text_slices, window_hashes
from tidewater.sources import read_table

WINDOW = 13
SAME = 10
# Word positions each seed looks at, and the fewest and most words of the items it is for.  However the
# allowed number of words is replaced, in a window or in a whole shorter item, one of its seeds stays intact.
_ANY = 1 << 62
MASKS = (
    ((0, 1, 2, 3, 4, 5), WINDOW, _ANY),
    ((0, 1, 3, 4, 7, 8), WINDOW, _ANY),
    ((0, 2, 3, 6, 8, 9), WINDOW, _ANY),
    ((0, 1, 4, 6, 7, 10), WINDOW, _ANY),
    ((0, 1, 3, 5, 8, 10), WINDOW, _ANY),
    ((0, 1, 4, 8, 9, 10), WINDOW, _ANY),
    ((0, 1, 2, 3, 5, 6), WINDOW, _ANY),
    ((0, 1, 2, 3), 4, WINDOW - 1),
    ((0, 1, 3, 4), 5, WINDOW - 1),
    ((0, 2, 3, 4), 5, WINDOW - 1),
    ((0, 1, 2, 4), 5, WINDOW - 1),
    ((0, 1, 2), 3, 3),
    ((0, 1), 2, 2),
    ((0,), 1, 1),
)

# The filter has 2^24 bits, 2 MB, whatever the benchmark's size.
_FILTER_BITS = 24


def _seeds(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the hash at every word, and whether the mask fits into the word's text."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    for k, (mask, _, _) in enumerate(MASKS):
        yield window_hashes(words, mask) ^ np.uint64(k), room > mask[-1]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int64)))


def _benchmark_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, first = hash_words(part.column("text"))
            size = np.repeat(np.diff(first), np.diff(first))
            rows = np.stack(
                [
                    np.where(fits & (size >= least) & (size <= most), seed, 0)
                    for (seed, fits), (_, least, most) in zip(_seeds(words, first), MASKS, strict=True)
                ],
                axis=1,
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), _lists(words, first), _lists(rows.ravel(), first * len(MASKS))],
                ["item_id", "item_words", "seeds"],
            )


def _filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64((1 << _FILTER_BITS) - 1)
    return hashes >> np.uint64(64 - _FILTER_BITS), hashes >> np.uint64(8) & last


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bits set at two places for each seed of the benchmark; a fixed 2 MB."""
    last = (1 << _FILTER_BITS) - 1
    places = seeds.select(
        F.explode(
            F.array(F.shiftrightunsigned("seed", 64 - _FILTER_BITS), F.shiftrightunsigned("seed", 8).bitwiseAND(F.lit(last)))
        ).alias("place")
    )
    rows = (
        places.groupBy(F.shiftright("place", 5).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    bits[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def _regions(known: np.ndarray):
    """Stretches of a document around its seeds that may be in the benchmark."""
    packed = np.packbits(known, bitorder="little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed, bitorder="little").view(bool)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch):
                words, first = hash_words(part.column("text"))
                at, found = [], []
                for seed, fits in _seeds(words, first):
                    one, two = _filter_places(seed)
                    hit = np.flatnonzero(bits[one] & fits)
                    hit = hit[bits[two[hit]]]
                    at.append(hit)
                    found.append(seed[hit])
                at, found = np.concatenate(at), np.concatenate(found)
                order = np.argsort(at, kind="stable")
                at, found = at[order], found[order]
                owner = np.searchsorted(first, at, side="right") - 1
                new = np.ones(len(at), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (at[1:] - at[:-1] > 2 * WINDOW)
                cuts = np.append(np.flatnonzero(new), len(at))
                ids, rows, starts, texts, hits, places = [], [], [], [], [], []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    low = max(first[owner[a]], at[a] - WINDOW)
                    high = min(first[owner[a] + 1], at[b - 1] + 2 * WINDOW)
                    ids.append(number)
                    rows.append(owner[a])
                    starts.append(low - first[owner[a]])
                    texts.append(words[low:high].astype(np.int64))
                    hits.append(found[a:b].astype(np.int64))
                    places.append((at[a:b] - low).astype(np.int32))
                    number += 1
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), part.column("doc_id").take(rows), part.column("body").take(rows),
                     pa.array(starts, pa.int64()), pa.array(texts, pa.list_(pa.int64())),
                     pa.array(hits, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
                    ["region", "doc_id", "body", "start", "words", "seeds", "places"],
                )

    return run


def _best_window(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Most equal words in any aligned window that both texts fill."""
    for batch in batches:
        same = np.zeros(batch.num_rows, np.int32)
        size = np.zeros(batch.num_rows, np.int32)
        at = np.zeros(batch.num_rows, np.int64)
        for i in range(batch.num_rows):
            text = batch.column("words")[i].values.to_numpy()
            item = batch.column("item_words")[i].values.to_numpy()
            shift = batch.column("shift")[i].as_py()
            low, high = max(0, -shift), min(len(item), len(text) - shift)
            equal = np.concatenate([[0], np.cumsum(item[low:high] == text[low + shift : high + shift])])
            size[i] = min(WINDOW, len(item))
            if high - low >= size[i]:
                windows = equal[size[i] :] - equal[: -size[i]]
                same[i] = windows.max()
                at[i] = low + shift + windows.argmax()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("body"), batch.column("item_id"),
             pa.array(batch.column("start").to_numpy() + at), pa.array(same), pa.array(size)],
            ["doc_id", "body", "item_id", "word", "same_words", "window_words"],
        )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of the benchmark, one row for each document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  ``word`` is the place in the document
    of the best window, ``same_words`` of its ``window_words`` equal the item's,
    and ``body`` is the text's key, to tell apart rows that share a
    ``doc_id``.  An item of fewer than ``WINDOW`` words has to be there as a
    whole, in the same proportion; one of fewer than five words without any change.
    Null and empty texts overlap with nothing.
    """
    items = written(
        benchmark.select("item_id", "text").mapInArrow(
            _benchmark_rows, "item_id long, item_words array<long>, seeds array<long>"
        ),
        "benchmark-items",
    ).withColumn("item", F.xxhash64("item_id", "item_words"))
    seeds = (
        items.select("item", F.posexplode("seeds").alias("place", "seed"))
        .filter("seed != 0")
        .select("item", "seed", F.expr(f"cast(place div {len(MASKS)} as int)").alias("item_place"))
    )
    regions = written(
        docs.filter("text != ''")
        .select("doc_id", "text", text_key().alias("body"))
        .mapInArrow(
            _regions(seed_filter(seeds)),
            "region long, doc_id long, body binary, start long, words array<long>, seeds array<long>, places array<int>",
        ),
        "benchmark-regions",
    )
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place")
    )
    aligned = (
        hits.join(seeds, "seed").select("region", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    )
    compared = (
        aligned.join(regions.drop("seeds", "places"), "region")
        .join(items.dropDuplicates(["item"]).drop("seeds"), "item")
        .select("doc_id", "body", "item_id", "start", "words", "item_words", "shift")
        .mapInArrow(
            _best_window,
            "doc_id long, body binary, item_id long, word long, same_words int, window_words int",
        )
        .filter(f"same_words * {WINDOW} >= window_words * {SAME}")
    )
    best = F.max_by(F.struct("word", "same_words", "window_words"), F.struct("same_words", -F.col("word"))).alias("best")
    return compared.groupBy("doc_id", "body", "item_id").agg(best).select("doc_id", "item_id", "best.*", "body")


def documents_benchmark_overlaps(spark, data_dir: str) -> DataFrame:
    """Passages of the table ``benchmark`` found in the table ``documents``."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
