"""Turn a raw document table into token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns they came with, whatever their names; the last one
returns what the token files hold.  Between stages the documents are written
and read again.

A null text counts as empty in every stage: it gets a score like any other
text, is alike to nothing, holds no passage, and has a size of 0, so the mix of
sources takes it at no cost or not at all.  Rows that repeat both a ``doc_id``
and its text count as one document from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.quality_attention import ACCEPTED_SCORE, train_quality
from tidewater.llm.source_mixing import mix_sources
from tidewater.llm.spaced_seeds import benchmark_overlaps
from tidewater.llm.tables import picked, text_key, written
from tidewater.llm.token_files import token_file_checksums, write_token_files
from tidewater.llm.weighted_minhash import near_duplicate_classes
from tidewater.session import fresh_folder
from tidewater.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= ACCEPTED_SCORE)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return picked(docs, near_duplicate_classes(docs).filter("kept").select("doc_id", "body").distinct())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    found = written(found.select("doc_id", "body").distinct(), "overlaps").alias("found")
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("body")).alias("docs")
    same = F.col("row.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("docs.body") == F.col("found.body"))
    return rows.join(found, same, "left_anti").select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mix_sources(docs).groupBy("doc_id", "body").agg(F.sum("copies").cast("int").alias("copies"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    taken = picked(rows, copies.filter("copies > 0"), ("copies",))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, and what they hold for each."""
    path = fresh_folder(spark, "pipeline-tokens")
    write_token_files(docs, path)
    return token_file_checksums(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_alike),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
