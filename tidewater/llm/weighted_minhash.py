"""Near-duplicate documents by improved consistent weighted sampling.

A document is a bag of five-word shingles, each weighing its term frequency
times its inverse document frequency.  Consistent weighted samples of these
bags are joined into bands; documents that share a band are candidates,
and a pair counts as near duplicates if its exact weighted Jaccard similarity
reaches the threshold.  Documents linked directly or in a chain form a class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import picked, text_key, written
from tidewater.llm.words import mix, shingles, text_slices
from tidewater.sources import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 12
BAND_ROWS = 4

# Bytes of text whose shingles are looked up together, and shingles whose documents are counted together, about.
BLOCK_TEXT = 1 << 22
RANGE_SHINGLES = 1 << 21

# Texts and bytes of bags on each side of a tile of comparisons.
TILE_TEXTS = 512
TILE_BYTES = 1 << 23

_TABLE_BITS = 16
_BLOCK = 1 << 16
_NO_SKETCHES = pa.RecordBatch.from_pylist(
    [], pa.schema({"doc_id": pa.int64(), "body": pa.binary(), "buckets": pa.list_(pa.int64()), "documents": pa.binary()})
)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48 bits, ascending within a text), their counts, and each text's first index."""
    hashes, first = shingles(texts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keys = np.sort(owner << np.uint64(48) | hashes >> np.uint64(16))
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(start, len(keys)))
    keys = keys[start]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), counts, bounds


def _in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of rows that hold about ``BLOCK_TEXT`` bytes of text."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, max_bytes=BLOCK_TEXT):
            number = pa.array(np.full(part.num_rows, block))
            yield pa.RecordBatch.from_arrays([*part.columns, number], [*part.schema.names, "block"])
            block += 1


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each block that lie together, and the block's number."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(blocks)], strict=True):
            yield blocks[start], batch.slice(start, stop - start)


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block as one value, which takes less room in a shuffle than the texts one by one."""
    for block, rows in _runs(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
            stream.write_batch(rows)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])


def _to_bytes(keys: np.ndarray) -> bytes:
    """Ascending shingles of 48 bits: first all their upper parts, which hardly differ, then the lower ones."""
    return (keys >> np.uint64(32)).astype(np.uint16).tobytes() + keys.astype(np.uint32).tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    size = len(data) // 6
    upper = np.frombuffer(data, np.uint16, size).astype(np.uint64)
    return upper << np.uint64(32) | np.frombuffer(data, np.uint32, size, 2 * size)


def _by_range(bits: int):
    """The shingles of each block, once for every document that holds them, cut into 2 ** ``bits`` ranges."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(48 - bits)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _runs(batches):
            keys = np.sort(np.concatenate([bags(part.column("text"))[0] for part in text_slices(rows)]))
            pieces = np.split(keys, np.searchsorted(keys, edges))
            full = [i for i, piece in enumerate(pieces) if len(piece)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array(np.full(len(full), block)), pa.array([_to_bytes(pieces[i]) for i in full], pa.binary())],
                ["range", "block", "shingles"],
            )

    return run


def _shared_in_range(group: pa.Table) -> pa.Table:
    """For each block, its shingles of one range that several documents hold, and how many do."""
    held = [_from_bytes(data) for data in group.column("shingles").to_pylist()]
    shingles_, place, documents = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    documents = documents.astype(np.uint32)
    found = []
    for at in np.split(place, np.cumsum([len(keys) for keys in held])[:-1]):
        at = at[(np.diff(at, prepend=-1) > 0) & (documents[at] > 1)]
        found.append((_to_bytes(shingles_[at]), documents[at].tobytes()))
    keys, counts = zip(*found, strict=True)
    out = pa.table({"block": group.column("block"), "shingles": pa.array(keys, pa.binary()), "documents": pa.array(counts, pa.binary())})
    return out.filter(pc.greater(pc.binary_length(out.column("shingles")), 0))


def shared_shingles(blocks: DataFrame) -> DataFrame:
    """``block``, ``shingles`` and ``documents``: all shingles of a block that are in several documents, and in how many.

    ``blocks`` has ``block`` and ``text``.  Counts are exact.  Shingles are
    dealt by ranges of their hash that hold about ``RANGE_SHINGLES`` each, so
    neither tasks nor groups grow with the table.
    """
    size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word and the space after it take six characters or so.
    bits = max(0, int(size / 6 / RANGE_SHINGLES).bit_length())
    held = blocks.select("block", "text").mapInArrow(_by_range(bits), "range int, block long, shingles binary")
    return held.groupBy("range").applyInArrow(_shared_in_range, "block long, shingles binary, documents binary")


def weights(counts: np.ndarray, documents: np.ndarray, total: int) -> np.ndarray:
    """Term frequency times inverse document frequency, which is 1 for a shingle in one of ``total`` documents.

    It falls with the logarithm of the number of documents, to 1/2 for a
    shingle in all of them.  Near copies make their own shingles frequent, so
    with a limit of 0 a large family would lose its links.
    """
    return counts * (1 - np.log(documents) / (2 * np.log(max(total, 2))))


def _ordered_bits(x: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the given float32 numbers, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.uint32)
    bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
    return bits.astype(np.uint64) << np.uint64(32)


class Sampler:
    """Improved consistent weighted samples of weighted bags.

    For each sample an element gets r and c from Gamma(2, 1) and b from the
    uniform distribution, all fixed by its hash; the element with the least
    ln c - ln y - r is drawn, where ln y = r(t - b) and t = floor(ln w / r + b).
    Two bags agree in a sample with a probability equal to their weighted
    Jaccard similarity.  The random triples come from a table.
    """

    def __init__(self, samples: int):
        rng = np.random.default_rng(5)
        size = 1 << _TABLE_BITS
        self.r = rng.gamma(2, 1, size)
        self.log_c = np.log(rng.gamma(2, 1, size))
        self.b = rng.random(size)
        self.unit = _ordered_bits(self.log_c + self.r * self.b - self.r)
        self.factors = rng.integers(1, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def draw(self, keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row for each bag, none of them empty, with the drawn element of each sample."""
        low = keys & np.uint64(0xFFFFFFFF)
        other = np.flatnonzero(weights != 1.0)
        log_w = np.log(weights[other])
        out = np.empty((len(bounds) - 1, len(self.factors)), np.uint64)
        for j, factor in enumerate(self.factors):
            place = (keys * factor) >> np.uint64(64 - _TABLE_BITS)
            value = self.unit[place]
            value |= low
            if len(other):
                p = place[other]
                r, b = self.r[p], self.b[p]
                t = np.floor(log_w / r + b)
                drawn = low[other] ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF))
                value[other] = _ordered_bits(self.log_c[p] - r * (t - b) - r) | drawn
            out[:, j] = np.minimum.reduceat(value, bounds[:-1])
        return out & np.uint64(0xFFFFFFFF)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Per bag, the keys of all bands, then those of each band joined with the next one."""
    bands = samples.reshape(len(samples), -1, BAND_ROWS)
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
    single = mix((bands * factors[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
    double = mix(single * np.uint64(3) + np.roll(single, -1, axis=1))
    return np.concatenate([single, double], axis=1)


def _sketches(total: int):
    def run(block: pa.Table, shared: pa.Table) -> pa.Table:
        sampler = Sampler(BANDS * BAND_ROWS)
        known = np.concatenate([np.zeros(0, np.uint64), *map(_from_bytes, shared.column("shingles").to_pylist())])
        known_in = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(n, np.uint32) for n in shared.column("documents").to_pylist())])
        order = np.argsort(known)
        known, known_in = known[order], known_in[order]
        out = [_NO_SKETCHES]
        texts = (batch for rows in block.column("rows") for batch in pa.ipc.open_stream(rows.as_buffer()))
        for part in (part for batch in texts for part in text_slices(batch)):
            keys, counts, bounds = bags(part.column("text"))
            documents = np.ones(len(keys), np.uint32)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                documents = np.where(known[at] == keys, known_in[at], documents)
            weight = weights(counts, documents, total)
            full = np.flatnonzero(np.diff(bounds))
            rows = np.zeros((0, 2 * BANDS), np.uint64)
            edges = np.append(bounds[full], len(keys))
            pieces, at = [rows], 0
            while at < len(full):
                to = max(at + 1, int(np.searchsorted(edges, edges[at] + _BLOCK, side="right")) - 1)
                span = slice(edges[at], edges[to])
                pieces.append(band_keys(sampler.draw(keys[span], weight[span], edges[at : to + 1] - edges[at])))
                at = to
            values = np.concatenate(pieces).astype(np.int64).ravel()
            lengths = np.zeros(part.num_rows, np.int32)
            lengths[full] = 2 * BANDS
            starts = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            held = pa.array([documents[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            out.append(
                pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("body"), pa.ListArray.from_arrays(starts, pa.array(values)), held],
                    ["doc_id", "body", "buckets", "documents"],
                )
            )
        return pa.Table.from_batches(out)

    return run


def _packed(total: int):
    """A text's bag: the hashes of all shingles in 8 bytes each, then their weights in 4 bytes each.

    ``documents`` has the number of documents that hold each of them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keys, counts, bounds = bags(part.column("text"))
                documents = np.frombuffer(b"".join(part.column("documents").to_pylist()), np.uint32)
                weight = weights(counts, documents, total).astype(np.float32)
                bag = [keys[a:b].tobytes() + weight[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("body"), pa.array(bag, pa.binary())], ["body", "bag"])

    return run


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a bag and their weights."""
    size = len(data) // 12
    return np.frombuffer(data, np.uint64, size), np.frombuffer(data, np.float32, size, 8 * size).astype(np.float64)


def _similarities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros(batch.num_rows)
        for i, (a, b) in enumerate(zip(batch.column("bag"), batch.column("center_bag"), strict=True)):
            (ka, wa), (kb, wb) = _unpacked(a.as_py()), _unpacked(b.as_py())
            at = np.minimum(np.searchsorted(kb, ka), len(kb) - 1)
            both = kb[at] == ka
            shared = np.minimum(wa[both], wb[at[both]]).sum()
            found[i] = shared / (wa.sum() + wb.sum() - shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column("body"), batch.column("center"), pa.array(found)], ["body", "center", "similarity"]
        )


def candidate_pairs(bodies: DataFrame) -> DataFrame:
    """Pair every text with the most central text of each bucket it is in.

    ``bodies`` has a row for each different text: ``body``, ``copies`` and
    ``buckets``.  A text is the more central the more documents share its
    buckets, so within a family of copies the others meet the one with the
    fewest changes.  The pairs grow with the number of texts, not with the
    square of a family's size.
    """
    members = bodies.select("body", "copies", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("copies").alias("documents"))
    members = members.join(shared.filter("texts > 1"), "bucket").select("bucket", "body", "documents")
    weight = members.groupBy("body").agg(F.sum("documents").alias("weight"))
    members = written(members.join(weight, "body").select("bucket", "body", "weight"), "near-duplicate-buckets")
    centers = members.groupBy("bucket").agg(F.max(F.struct("weight", "body")).getField("body").alias("center"))
    return members.join(centers, "bucket").filter("body != center").select("body", "center").distinct()


def _links_in_tile(threshold: float):
    """Compare each text set apart with all others of its tile; links that join no new classes are left out."""

    def run(tile: pa.Table) -> pa.Table:
        apart = tile.column("apart").to_numpy()
        bags = [_unpacked(data) for data in tile.column("bag").to_pylist()]
        label = np.unique(np.array([root.hex() for root in tile.column("root").to_pylist()]), return_inverse=True)[1]
        others = np.flatnonzero(~apart)
        if not len(others):
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        starts = np.concatenate([[0], np.cumsum([len(bags[j][0]) for j in others])])[:-1]
        shingles_, place = np.unique(np.concatenate([bags[j][0] for j in others]), return_inverse=True)
        weights = np.concatenate([bags[j][1] for j in others])
        totals = np.add.reduceat(weights, starts)
        links = []
        for i in np.flatnonzero(apart):
            keys, own = bags[i]
            at = np.minimum(np.searchsorted(shingles_, keys), len(shingles_) - 1)
            known = shingles_[at] == keys
            dense = np.zeros(len(shingles_))
            dense[at[known]] = own[known]
            shared = np.add.reduceat(np.minimum(dense[place], weights), starts)
            near = others[(shared / (own.sum() + totals - shared) >= threshold) & (label[others] != label[i])]
            near = near[np.unique(label[near], return_index=True)[1]]
            links += [(i, j) for j in near]
            label[np.isin(label, label[near])] = label[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": tile.column("body").take(pa.array(a)), "b": tile.column("body").take(pa.array(b))})

    return run


def remaining_links(bodies: DataFrame, bag: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that share a bucket but are in different classes after the comparison with its center.

    In each bucket the texts outside its largest class are compared with all
    texts there.  Both sides are cut into tiles of a fixed size, so a large
    family is spread over many tasks, and a tile returns fewer links than it
    has texts.
    """
    sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
    classes = roots.join(sizes, "root").withColumnRenamed("node", "body")
    texts = (
        bodies.select("body", F.slice("buckets", 1, BANDS).alias("buckets"))
        .join(bag.select("body", F.length("bag").alias("bytes")), "body")
        .join(classes, "body", "left")
        .select("body", "bytes", F.coalesce("root", "body").alias("root"), F.coalesce("size", F.lit(1)).alias("size"), "buckets")
    )
    members = texts.select("body", "bytes", "root", "size", F.explode("buckets").alias("bucket"))
    tiles = F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("bytes") / TILE_BYTES)).cast("int")
    # Of two texts in a bucket one is the center, so they have been compared.
    mixed = (
        members.groupBy("bucket")
        .agg(tiles.alias("columns"), F.count("*").alias("texts"), F.min("root").alias("least"), F.max("root").alias("most"),
             F.max(F.struct("size", "root")).getField("root").alias("main"))
        .filter("texts > 2 and least != most")
        .select("bucket", "columns", "main")
    )
    members = written(
        members.join(mixed, "bucket").select("bucket", "body", "bytes", "root", "columns", (F.col("root") != F.col("main")).alias("apart")),
        "near-duplicate-undecided",
    )
    members = members.join(members.filter("apart").groupBy("bucket").agg(tiles.alias("rows")), "bucket")
    number = F.xxhash64("body")
    across = members.filter("apart").select(
        "bucket", "body", "root", "apart", F.pmod(number, "rows").alias("row"), F.explode(F.expr("sequence(0L, columns - 1L)")).alias("column")
    )
    down = members.select(
        "bucket", "body", "root", F.lit(False).alias("apart"), F.explode(F.expr("sequence(0L, rows - 1L)")).alias("row"), F.pmod(number, "columns").alias("column")
    )
    return (
        across.union(down)
        .join(bag, "body")
        .groupBy("bucket", "row", "column")
        .applyInArrow(_links_in_tile(threshold), "a binary, b binary")
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id``, ``class_size``, ``kept``, ``body``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    class is named after its smallest ``doc_id``.  Equal texts share a class.
    A null or empty text is alike to nothing: its row has its own ``doc_id`` as
    the class and a size of 1.  Texts without a ``doc_id`` are compared like all
    others; a class of only such texts has a null ``class_id``.  ``kept`` marks the one document of each class to
    keep; ``body`` is the text's key, for rows that share a ``doc_id``.  A row
    repeated in ``docs`` is repeated in the result.
    """
    texts = docs.select("doc_id", "text", text_key().alias("body")).filter("text != ''")
    texts = written(texts.mapInArrow(_in_blocks, "doc_id long, text string, body binary, block long"), "near-duplicate-blocks", compression="zstd")
    total = texts.count()
    sketches = written(
        texts.mapInArrow(_compressed, "block long, rows binary")
        .groupBy("block")
        .cogroup(shared_shingles(texts).groupBy("block"))
        .applyInArrow(_sketches(total), "doc_id long, body binary, buckets array<long>, documents binary"),
        "near-duplicate-sketches",
        compression="zstd",
    )
    bodies = sketches.groupBy("body").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.any_value(F.struct("buckets", "documents")).alias("any"),
    )
    bodies = bodies.select("body", "doc_id", "copies", "any.buckets", "any.documents")
    bodies = written(bodies, "near-duplicate-texts")
    pairs = written(candidate_pairs(bodies), "near-duplicate-pairs")

    wanted = pairs.select("body").union(pairs.select("center")).distinct()
    found = picked(texts, wanted.join(bodies.select("body", "doc_id", "documents"), "body"), ("documents",))
    bag = written(found.select("body", "text", "documents").mapInArrow(_packed(total), "body binary, bag binary"), "near-duplicate-bags")
    compared = pairs.join(bag, "body").join(bag.select(F.col("body").alias("center"), F.col("bag").alias("center_bag")), "center")
    links = (
        compared.select("body", "center", "bag", "center_bag")
        .mapInArrow(_similarities, "body binary, center binary, similarity double")
        .filter(F.col("similarity") >= threshold)
    )
    roots = connected_components(links.select(F.col("body").alias("a"), F.col("center").alias("b")))
    more = remaining_links(bodies, bag, roots, threshold)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    rooted = bodies.join(roots.withColumnRenamed("node", "body"), "body", "left").select(
        "body", "doc_id", "copies", F.coalesce("root", "body").alias("root")
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "body"))
    classes = rooted.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"), first.alias("first")
    )
    named = rooted.select("root", "body").join(classes, "root").select("body", "class_id", "class_size", "first")
    kept = F.expr("first.doc_id <=> doc_id and first.body = body")
    return (
        sketches.select("doc_id", "body")
        .join(named, "body")
        .select("doc_id", "class_id", "class_size", kept.alias("kept"), "body")
        .unionByName(
            docs.filter("text is null or text = ''").select(
                "doc_id",
                F.col("doc_id").alias("class_id"),
                F.lit(1).cast("long").alias("class_size"),
                F.lit(True).alias("kept"),
                text_key().alias("body"),
            )
        )
    )


def documents_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the table ``documents``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
