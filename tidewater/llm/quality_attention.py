"""Score text quality by attention over passages.

Labels say whether a document as a whole is good, not which part of it spoils
it.  So every passage is encoded by itself, a gated attention layer weighs the
passages, and the weighted mean is scored; encoder, attention and score are
learned together from document labels (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import find_words, text_bytes, text_slices
from tidewater.sources import read_table

PASSAGE_WORDS = 40
# Labelled documents to learn from, at most; those with the least hash of their id.
TRAINING_DOCUMENTS = 12_000
ACCEPTED_SCORE = 0.3
LOOK_BACK = 8
HIDDEN = 24
ATTENTION = 12
STEPS = 1500
BATCH = 256

# Kinds of characters whose shares describe a passage.
CHARACTERS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*",
    "|/\\<>{}[]=+_^~`@",
)


def _kinds() -> np.ndarray:
    kinds = np.full(256, len(CHARACTERS), np.uint8)  # the last kind: outside ASCII, and control characters
    for k, characters in enumerate(CHARACTERS):
        for c in characters:
            kinds[ord(c)] = k
    return kinds


KIND_OF_BYTE = _kinds()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and each text's first passage, plus the end.

    A passage is ``PASSAGE_WORDS`` words with what stands between them; the
    last one may be shorter.  A text without words, also an empty or null one, is one passage.
    """
    data, bounds = text_bytes(texts)
    hashes, starts = find_words(data, bounds)
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(passages)])
    owner = np.repeat(np.arange(len(texts)), passages)
    place = np.arange(begin[-1]) - begin[owner]
    word = np.minimum(first[owner] + place * PASSAGE_WORDS, first[owner + 1])
    byte = np.where(place == 0, bounds[owner], np.append(starts, len(data))[word])
    word_ends, byte_ends = np.append(word[1:], len(starts)), np.append(byte[1:], len(data))

    def sums(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[high] - total[low]

    kinds = KIND_OF_BYTE[data]
    size = np.maximum(1, byte_ends - byte)
    words = np.maximum(1, word_ends - word)
    columns = [sums(kinds == k, byte, byte_ends) / size for k in range(len(CHARACTERS) + 1)]
    in_text = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    seen = np.zeros(len(hashes), bool)
    for back in range(1, LOOK_BACK + 1):
        same = np.zeros(len(hashes), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (in_text[back:] >= back)
        seen |= same
        if back in (1, 2, 4):
            columns.append(sums(same, word, word_ends) / words)
    columns += [sums(seen, word, word_ends) / words, words / size, np.log1p(words) / 4, (byte_ends == byte).astype(float)]
    return np.stack(columns, axis=1).astype(np.float32), begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of all documents, and the steps that lead to them."""
        w, at = self.weights, first[:-1]
        owner = np.repeat(np.arange(len(at)), np.diff(first))
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        energy = (value * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, at)[owner])
        share /= np.add.reduceat(share, at)[owner]
        z = np.add.reduceat(h * share[:, None], at, axis=0)
        score = _sigmoid(z @ w["score"] + w["score_bias"])
        return {"x": x, "h": h, "value": value, "gate": gate, "share": share, "z": z, "score": score, "owner": owner}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self.forward(features, first)
        error = (s["score"] - labels) / len(labels)
        to_h = (error[:, None] * w["score"])[s["owner"]]
        along = (to_h * s["h"]).sum(1)
        to_energy = s["share"] * (along - np.add.reduceat(along * s["share"], first[:-1])[s["owner"]])
        to_value = to_energy[:, None] * w["attend"] * s["gate"] * (1 - s["value"] ** 2)
        to_gate = to_energy[:, None] * w["attend"] * s["value"] * s["gate"] * (1 - s["gate"])
        to_h = to_h * s["share"][:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_x = to_h * (1 - s["h"] ** 2)
        return {
            "encode": s["x"].T @ to_x, "encode_bias": to_x.sum(0),
            "value": s["h"].T @ to_value, "gate": s["h"].T @ to_gate,
            "attend": (s["value"] * s["gate"]).T @ to_energy,
            "score": s["z"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def score(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1; higher is better."""
        model = self

        @F.arrow_udf("double")
        def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.array(model.score_texts(batch))

        return quality(text)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        scores = [np.zeros(0)]
        for part in text_slices(pa.record_batch([texts], ["text"])):
            scores.append(self.forward(*encode_passages(part.column("text")))["score"])
        return np.concatenate(scores).astype(np.float64)


def fit(features: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> AttentionModel:
    """Learn from the passages of each document and its label, by Adam."""
    rng = np.random.default_rng(seed)
    together = np.concatenate(features)
    n = together.shape[1]
    weights = {
        "encode": rng.normal(0, n**-0.5, (n, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
        "value": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)), "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        "attend": rng.normal(0, ATTENTION**-0.5, ATTENTION), "score": np.zeros(HIDDEN), "score_bias": np.zeros(1),
    }
    model = AttentionModel(together.mean(0), together.std(0) + 1e-3, weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(labels), BATCH)
        first = np.concatenate([[0], np.cumsum([len(features[i]) for i in chosen])])
        found = model.gradients(np.concatenate([features[i] for i in chosen]), first, labels[chosen])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in found.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """One in five documents, by a checksum of the id; these never serve to learn."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, first = encode_passages(batch.column("text"))
        rows = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from up to ``most`` labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: not); rows that hold
    a null don't count, and of repeated ones the lowest label does.  Only texts
    and labels are used.  Without both labels, or any documents, every score is one half.
    """
    known = (
        labels.filter("doc_id is not null and quality is not null")
        .filter(~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text")
        .mapInArrow(_passages, "doc_id long, label double, features binary")
        .toPandas()
        .sort_values(["doc_id", "features"])
    )
    if not len(rows):
        rows = rows.reindex([0]).assign(label=0.5, features=encode_passages(pa.array([""]))[0].tobytes())
    width = encode_passages(pa.array([""]))[0].shape[1]
    features = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"]]
    steps = STEPS if rows["label"].nunique() > 1 else 0
    return fit(features, rows["label"].to_numpy(), steps)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``."""
    model = train_quality(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int")
    )


def documents_quality(spark, data_dir: str) -> DataFrame:
    """Quality scores of the table ``documents``, learned from the table ``labels``."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
