"""Write the token ids of a document table to files in ``doc_id`` order, and read them back.

The files are Parquet, so that any store Spark reaches can hold them.  A row is
a segment: a run of whole documents with their ids and lengths, and the token
ids of all of them in packed blocks (see ``packed_ids``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.packed_ids import pack, unpack
from tidewater.llm.token_ids import WordTokenizer, tokenizer_json
from tidewater.llm.words import text_slices
from tidewater.session import fresh_folder
from tidewater.sources import read_table

END_ID = 1
SEGMENT_BYTES = 1 << 22
SEGMENTS = "part int, start long, doc_ids array<long>, n_tokens array<long>, ids binary"


def _encode(json: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = WordTokenizer(json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SEGMENT_BYTES):
                ids, first = tokenizer.encode(rows.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                     pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(first) + 1], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary())],
                    ["part", "start", "doc_ids", "n_tokens", "ids"],
                )
                start += len(ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the files to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents are in ascending order of ``doc_id``, null first, then by a hash of
    the text.  A null text counts as empty.  ``end_id`` ends each document.
    ``tokenizer`` is the path of the tokenizer's file.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_encode(tokenizer_json(tokenizer), end_id), SEGMENTS)
        .write.parquet(path)
    )


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``start`` counted over all files; one small row for each file is summed up for it."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))


def _decode(with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("n_tokens")[i].values.to_numpy()
                ids = unpack(batch.column("ids")[i].as_py())
                ends = np.cumsum(lengths)
                if with_ids:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                else:
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    last = pa.array([zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends, lengths, strict=True)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(batch.column("start")[i].as_py() + ends - lengths),
                     pa.array(lengths), last],
                    ["doc_id", "start", "n_tokens", "ids" if with_ids else "ids_crc32"],
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from the files."""
    rows = _segments(spark, path).select("start", "doc_ids", "n_tokens", "ids")
    return rows.mapInArrow(_decode(True), "doc_id long, start long, n_tokens long, ids array<int>")


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the CRC-32 of each document's ids in place of the ids."""
    rows = _segments(spark, path).select("start", "doc_ids", "n_tokens", "ids")
    return rows.mapInArrow(_decode(False), "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table ``documents`` as token files and return what they hold for each document."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_file_checksums(spark, path)
