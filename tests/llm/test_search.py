"""Languages, hard negatives and lexical search on small rows made up for the tests, against brute force."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import hard_negatives, whole_vectors
from tidewater.llm.language_id import identify_languages
from tidewater.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    odd = [(10_001, None, "en"), (10_002, "", "en"), (10_003, "12 + 3 = 15!", None), (None, "the", None), (10_004, "the " * 300_000, None)]
    docs = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    found = identify_languages(docs.withColumn("score", F.lit("clash"))).cache()
    assert found.count() == docs.count()
    right = found.filter("held_out").join(docs, "doc_id").filter("text != '' and lang is not null")
    assert right.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    got = {r.doc_id: r for r in found.filter("doc_id > 10000 or doc_id is null").collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].accepted) for i in (10_001, 10_002, 10_003)] == [("und", 0.0, False)] * 3
    assert got[None].lang_pred != "und" and got[10_004].lang_pred == "en"
    assert found.filter("score < 0 or score > 1 or score is null").isEmpty()


def test_languages_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, "more", "en")], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0)).count() == 0


def mined(ids, labels, vectors, anchors):
    whole, out = np.floor(256 * vectors).astype(np.int64), set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            inside = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(inside[:3])}
    return out


def test_hard_negatives_against_brute_force(spark):
    rng = np.random.default_rng(2)
    n = 900
    labels = rng.integers(0, 4, n)
    labels[labels == 3] = rng.integers(3, 300, (labels == 3).sum())  # some labels have few rows or one
    vectors = rng.normal(size=(n, 8)).round(1) + labels[:, None] % 3 * 0.3
    vectors[100:200] = vectors[7]  # ties
    vectors[300] = 0
    ids = rng.permutation(n)
    rows = [(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, vectors)]
    odd = [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [None] + [1.0] * 7), (2003, 1, [float("inf")] * 8), (2004, 1, [1.0])]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("slot", F.lit(1)))
    got = [tuple(r) for r in hard_negatives(table, table.filter("vec_id % 10 = 0")).collect()]
    want = mined(ids, labels, vectors, np.flatnonzero(ids % 10 == 0))
    assert len(got) == len(set(got)) and set(got) == want
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_hard_negatives_with_scores_too_large_to_be_exact(spark):
    table = whole_vectors(spark.createDataFrame([(i, i % 2, [1e12]) for i in range(4)], "vec_id long, label int, embedding array<double>"))
    with pytest.raises(PySparkException):
        hard_negatives(table, table).collect()


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, most=10):
    held = [Counter(terms(t)) for _, t in docs]
    sizes = [sum(c.values()) for c in held]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    df, out = Counter(t for c in held for t in c), set()
    for item, text in queries:
        scores = []
        for (doc, _), own, n in zip(docs, held, sizes):
            s = 0
            for t in terms(text):
                if own[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    s += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * (25 + 75 * n * n_docs // n_terms)))
            if s > 0:
                scores.append((-s, math.inf if doc is None else doc))
        out |= {(item, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scores)[:most])}
    return out


def test_search_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.lexical_search.TILE_TERMS", 3000)
    monkeypatch.setattr("tidewater.llm.lexical_search.TILE_QUERIES", 10)
    rng = random.Random(12)
    words = [f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(3000)] + ["École", "ÉCOLE", "don't", "A", "a", "日本"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 120))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(None, docs[3][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 100_000)]
    queries = [(i, text(rng.choice([1, 5, 30, 150]))) for i in range(40)] + [(50, docs[3][1]), (51, None), (52, ""), (53, "nowhere"), (None, "w2 w2 w3")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string").withColumn("rank", F.lit("clash"))
    got = [tuple(r) for r in search_documents(table, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(docs, queries)
    assert search_documents(table.limit(0), asked).count() == 0
    assert search_documents(table, asked.limit(0)).count() == 0
