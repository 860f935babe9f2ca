"""The stages from documents to token files, on rows made up for the tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.quality_attention import score_documents
from tidewater.llm.source_mixing import SHARE, SOURCE_WEIGHTS, mix_sources

# Names that the stages might use for columns of their own.
CLASHING = ["_body", "_copies", "_number", "_doc_id", "_copy", "_places", "row", "body", "copies", "kept", "score", "size"]


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def prose(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Forty unlike documents, three of nearly the same text, one that quotes the benchmark, and odd rows."""
    rng = random.Random(11)
    item = spark.read.parquet(f"{folder()}/benchmark.parquet").where("length(text) > 50").orderBy("item_id").first().text
    base = prose(rng, 150)
    texts = {i: " ".join(prose(rng, 80 + i)) for i in range(40)}
    texts |= {100: " ".join(base), 101: " ".join(base), 102: " ".join([*base[:-1], "other"])}
    texts |= {200: " ".join([*prose(rng, 60), item, *prose(rng, 60)]), 300: None, 301: ""}
    rows = [(i, t, "abc"[i % 3] if i % 4 else None) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING}).persist()


def kept(stage, spark, docs):
    """Ids that a stage keeps, with their numbers of rows; all other columns have to be as they were."""
    out = stage(spark, docs, folder())
    assert out.columns == docs.columns
    rows = out.collect()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    return Counter(r.doc_id for r in rows)


def test_good_documents_stay(spark):
    table = spark.read.parquet(f"{folder()}/documents.parquet")
    scores = score_documents(table, spark.read.parquet(f"{folder()}/labels.parquet"))
    good = Counter(r.doc_id for r in scores.where("predicted = 1").collect())
    assert 0 < len(good) < table.count()
    assert kept(corpus_pipeline.keep_good, spark, table.withColumns({c: F.lit(c) for c in CLASHING})) == good


def test_one_of_alike_stays(spark, docs):
    got = kept(corpus_pipeline.keep_one_of_alike, spark, docs)
    assert sum(got[i] for i in (100, 101, 102)) == 1
    assert {i for i in got if i < 100 or i == 200} == {*range(40), 200} and set(got.values()) == {1}


def test_documents_with_benchmark_passages_go(spark, docs):
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, docs) == Counter(r.doc_id for r in docs.where("doc_id <> 200").collect())


def test_mix_repeats_rows_as_often_as_it_takes_them(spark, docs):
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    assert kept(corpus_pipeline.mix_to_targets, spark, docs) == Counter(copies)
    assert set(copies.values()) == {1, 2}


def test_token_files_hold_every_row(spark, docs):
    twice = docs.union(docs.where("doc_id = 7"))
    rows = sorted(corpus_pipeline.write_tokens(spark, twice, folder()).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in twice.collect())
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert {r.doc_id for r in rows if r.n_tokens == 1} == {300, 301}


def shares(sizes):
    """Targets by source, found by capping one round of sources after the other."""
    weights = {s: SOURCE_WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes))}
    targets, left = {}, SHARE * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = {s: 2 * n for s, n in sizes.items() if s not in targets and weights[s] * level > 2 * n}
        if not full:
            return targets | {s: weights[s] * level for s in sizes if s not in targets}
        targets |= full
        left -= sum(full.values())


def test_mix_against_brute_force(spark):
    """Every length of every source is taken as often as its tilt, found by bisection, says."""
    rng = random.Random(12)
    most = {"a": 150, "b": 400, "c": 300, "d": 60, "e": 250}
    rows = [(s, rng.choice([3, 10, 40, 90])) for s, n in most.items() for _ in range(n)]
    table = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(rows)], "doc_id long, text string, source string")
    sizes = Counter()
    for s, n in rows:
        sizes[s] += n
    targets = shares(sizes)
    assert {s for s in sizes if targets[s] == 2 * sizes[s]} not in (set(), set(sizes))
    source = dict(enumerate(s for s, _ in rows))
    taken = Counter()
    for r in mix_sources(table).collect():
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id], r["size"]] += r.copies
    cells = Counter(rows)
    for s, target in targets.items():
        lengths = {n: c for (of, n), c in cells.items() if of == s}
        low, high = 1e-3, 1e3  # the tilt's factor for each word
        for _ in range(200):
            factor = (low * high) ** 0.5
            rates = {n: 2 / (1 + factor**-n) for n in lengths}
            low, high = (low, factor) if sum(c * n * rates[n] for n, c in lengths.items()) > target else (factor, high)
        assert all(abs(taken[s, n] - c * rates[n]) <= 1.01 for n, c in lengths.items())
