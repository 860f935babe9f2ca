"""Near duplicates, benchmark passages and repeated lines against brute force. All texts are made up."""

import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.line_windows import without_repeated_lines
from tidewater.llm.spaced_seeds import benchmark_overlaps
from tidewater.llm.tables import picked, text_key
from tidewater.llm.weighted_minhash import (
    _compressed,
    _from_bytes,
    _packed,
    _shared_in_range,
    _similarities,
    _to_bytes,
    near_duplicate_classes,
    shared_shingles,
    weights,
)

DOCS = "doc_id long, text string, source string, body string"


def prose(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def changed(rng, words, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed" + str(rng.random())[2:]
    return words


@pytest.fixture(scope="module")
def family(spark):
    """Texts of 200 words: a family with 0 to 3 words changed, exact copies, unlike texts and odd rows."""
    rng = random.Random(3)
    base = prose(rng, 200)
    rows = [(i, " ".join(changed(rng, base, i % 4)), "a", "x") for i in range(40)]
    rows += [(100 + i, " ".join(prose(rng, 200)), "a", "x") for i in range(20)]
    same = " ".join(prose(rng, 50))
    rows += [(200 + i, same, "b", None) for i in range(30)] + [(200, same, "b", None)]
    rows += [(300, None, None, None), (301, "", None, None), (302, "", "c", None), (None, "two words", None, None), (303, "...", "c", None)]
    return spark.createDataFrame(rows, DOCS)


def test_classes_of_near_duplicates(spark, family):
    out = near_duplicate_classes(family)
    assert out.count() == family.count()
    classes = {(r.doc_id, r.class_id, r.class_size) for r in out.collect()}
    assert {c for d, c, _ in classes if d is not None and d < 100} == {0}
    assert {(c, n) for d, c, n in classes if d in range(200, 230)} == {(200, 31)}
    alone = [*range(100, 120), *range(300, 304)]
    assert {(d, c) for d, c, _ in classes if d in alone} == {(d, d) for d in alone}
    kept = picked(family, out.filter("kept").select("doc_id", "body").distinct())
    assert kept.columns == family.columns
    assert sorted((r.doc_id for r in kept.collect()), key=lambda x: (x is not None, x)) == [None, 0, *range(100, 120), 200, *range(300, 304)]


def test_pairs_within_a_templated_family_are_found(spark):
    """Pairs of made-up texts that fill in one template: each is close to its partner only."""
    rng = random.Random(6)
    template, texts = prose(rng, 400), []
    for _ in range(150):
        filled = changed(rng, template, 6)
        texts += [changed(rng, filled, 2), changed(rng, filled, 2)]
    bags = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    close = {(i, j) for i in range(300) for j in range(i) if len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j])}
    assert close == {(i + 1, i) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()} == {(i, i - i % 2) for i in range(300)}


def test_similarity_of_phrases_repeated_very_often():
    texts = pa.record_batch({"body": pa.array([b"a", b"b"]), "text": pa.array(["one two three four five " * n for n in (70_000, 200_000)])})
    # Each text has five different shingles, here in no other document.
    texts = texts.append_column("documents", pa.array([np.ones(5, np.uint32).tobytes()] * 2))
    bag = pa.concat_arrays([part.column("bag") for part in _packed(2)([texts])])
    pair = pa.record_batch({"body": pa.array([b"a"]), "center": pa.array([b"b"]), "bag": bag[:1], "center_bag": bag[1:]})
    (found,) = _similarities([pair])
    assert found.column("similarity")[0].as_py() == pytest.approx(0.35, abs=1e-4)


def test_texts_too_long_to_share_a_tile(spark, monkeypatch):
    """Each made-up text fills a tile by itself; two of the four are near copies of each other only."""
    monkeypatch.setattr("tidewater.llm.weighted_minhash.TILE_BYTES", 1000)
    rng = random.Random(9)
    template = prose(rng, 2000)
    texts = [changed(rng, template, 30) for _ in range(3)]
    texts.append(changed(rng, texts[1], 1))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()} == {(0, 0), (1, 1), (2, 2), (3, 1)}


def test_picked_rows_keep_columns_of_any_name(spark):
    odd = ["_body", "_number", "_null", "number", "unnumbered", "body", "row", "added"]
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (1, "c")], "doc_id long, text string").withColumns({c: F.lit(c) for c in odd})
    chosen = spark.createDataFrame([(1, "c", 7), (None, "b", 8)], "doc_id long, text string, n int")
    got = picked(docs, chosen.select("doc_id", text_key().alias("body"), "n"), ("n",))
    assert {tuple(r) for r in got.collect()} == {(1, "c", *odd, 7), (None, "b", *odd, 8)}


def test_near_duplicates_without_ids(spark):
    rng = random.Random(7)
    base = prose(rng, 200)
    docs = spark.createDataFrame([(None, " ".join(changed(rng, base, n))) for n in (0, 1, 1)], "doc_id long, text string")
    got = [(r.class_id, r.class_size, r.kept) for r in near_duplicate_classes(docs).collect()]
    assert sorted(got, key=str) == [(None, 3, False), (None, 3, False), (None, 3, True)]


def test_weights_do_not_depend_on_how_texts_are_dealt(spark):
    rng = random.Random(8)
    texts = [" ".join((["one", "two", "three", "four", "five"] if i % 4 == 0 else []) + prose(rng, 10)) for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for parts in (1, 40):
        found = shared_shingles(docs.repartition(parts).withColumn("block", F.spark_partition_id().cast("long"))).collect()
        assert len({bytes(r.shingles) for r in found}) == 1
        (documents,) = {int(n) for r in found for n in np.frombuffer(r.documents, np.uint32)}
        assert weights(np.ones(1), np.array([documents]), 40)[0] == pytest.approx(1 - np.log(10) / np.log(40) / 2)


def test_counting_shingles_takes_no_longer_in_more_blocks():
    """The same made-up shingles, each in two documents, dealt to 10 and to 1,000 blocks."""
    keys = np.random.default_rng(1).integers(0, 1 << 48, 300_000, dtype=np.uint64)
    took = {}
    for blocks in (10, 1000):
        held = [np.sort(piece) for piece in np.split(np.concatenate([keys, keys]), blocks)]
        group = pa.table({"block": pa.array(range(blocks)), "shingles": pa.array([_to_bytes(piece) for piece in held], pa.binary())})
        start = time.process_time()
        found = _shared_in_range(group)
        took[blocks] = time.process_time() - start
        assert [_from_bytes(data).tolist() for data in found.column("shingles").to_pylist()] == [np.unique(piece).tolist() for piece in held]
    assert took[1000] < 10 * took[10]


def test_texts_of_a_block_travel_compressed():
    """Made-up texts of two blocks, in batches that cut the first block in two."""
    rng = random.Random(13)
    texts = [" ".join(prose(rng, 500)) for _ in range(60)]
    rows = pa.record_batch({"doc_id": pa.array([*range(59), None]), "text": pa.array(texts), "block": pa.array([7] * 40 + [8] * 20)})
    sent = pa.Table.from_batches(_compressed([rows.slice(0, 25), rows.slice(25)]))
    assert sent.column("block").to_pylist() == [7, 7, 8]
    back = [batch for data in sent.column("rows") for batch in pa.ipc.open_stream(data.as_buffer())]
    assert pa.Table.from_batches(back).to_pylist() == rows.to_pylist()
    assert sum(map(len, sent.column("rows").to_pylist())) < 0.6 * sum(map(len, texts))


def test_rare_shingles_weigh_by_their_frequency_too(spark):
    """Made-up texts: 12 of 400 share a passage, 81 % of all shingles of two of them, but 77 % by weight."""
    rng = random.Random(12)
    passage = prose(rng, 300)
    texts = [passage + prose(rng, 35) for _ in range(12)] + [prose(rng, 8) for _ in range(388)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()} == {(i, i) for i in range(400)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (40, 30, 20, 8, 3)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    hidden = list(items[1])
    for i in range(4, 30, 7):
        hidden[i] = "other"  # one word in seven replaced
    docs = [
        (1, " ".join(prose(rng, 60) + items[0] + prose(rng, 60))),
        (2, " ".join(prose(rng, 60) + hidden).upper()),
        (3, " ".join(prose(rng, 300))),
        (4, " ".join(prose(rng, 50) + items[2][:9] + prose(rng, 50))),  # half a passage is none
        (5, " ".join([*items[3], "end"])),
        (6, None), (7, ""), (None, " ".join(items[0])), (1, "same id, clean"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(1, 0), (2, 1), (5, 3), (None, 0)}
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_however_words_are_replaced(spark):
    """Every way to replace as many words as allowed, in made-up items of 1 to 13 words."""
    rng = random.Random(5)
    items = {n: prose(rng, n) for n in range(1, 14)}
    around, docs, expected = prose(rng, 20), [], set()
    for n, words in items.items():
        allowed = n * 3 // 13
        for gone in combinations(range(n), allowed):
            expected.add((len(docs), n))
            docs.append((len(docs), " ".join(around + ["other" if i in gone else w for i, w in enumerate(words)] + around)))
        docs.append((len(docs), " ".join(around + ["other"] * (allowed + 1) + words[allowed + 1 :] + around)))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_repeated_lines_go_but_their_first_copy_stays(spark):
    docs = [
        (1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, "q\nq\nq\nq\nq"), (5, "\n\n\n\n"), (6, None), (7, ""),
        (8, "b\nc\nd\nnew\nb\nc\nd"),
    ]
    out = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").withColumn("places", F.lit(1)))
    got = {r.doc_id: (r.text, r.removed_lines) for r in out.collect()}
    assert got == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: ("q\nq\nq", 2), 5: ("\n\n\n\n", 0), 6: (None, 0), 7: ("", 0),
        8: ("new", 6),
    }


def cut(texts):
    """Repeated runs of three lines removed one window after the other, in order of position in ``texts``."""
    seen, out = {}, []
    for t, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[i : i + 3])
            if not any(window):
                continue
            first = seen.setdefault(window, (t, i))
            if first != (t, i):
                gone |= {i, i + 1, i + 2} - ({first[1], first[1] + 1, first[1] + 2} if first[0] == t else set())
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_repeated_lines_against_brute_force(spark):
    rng = random.Random(10)
    texts = ["\n".join(rng.choice(["a", "b", " a", "", "c"]) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert [got[i] for i in range(150)] == cut(texts)


def test_repeated_lines_of_very_long_texts(spark):
    """Two made-up texts of 200,000 lines, every other stretch of the second copied from the first."""
    one = [f"line {i}" for i in range(200_000)]
    two = [line if i // 10 % 2 else f"own {line}" for i, line in enumerate(one)]
    docs = spark.createDataFrame([(1, "\n".join(one)), (2, "\n".join(two))], "doc_id long, text string").withColumns(
        {c: F.lit(c) for c in ("_places", "_number", "places", "row", "body")}
    )
    got = {r.doc_id: (r.removed_lines, r.text, r._places, r.row) for r in without_repeated_lines(docs).collect()}
    assert got == {1: (0, "\n".join(one), "_places", "row"), 2: (100_000, "\n".join(t for t in two if t[0] == "o"), "_places", "row")}
