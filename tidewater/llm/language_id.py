"""Tell the language of texts by averaged embeddings of hashed subwords.

A text is all its runs of two to four bytes, taken word by word with the
word's edges.  Each has an embedding, found by hash; their mean goes through a
linear softmax.  Embeddings and softmax are learned together by stochastic
gradient descent.  Documents kept apart while learning then calibrate the
probabilities and set the one below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.quality_attention import held_out
from tidewater.llm.words import BLOCK_BYTES, text_bytes, text_slices
from tidewater.sources import read_table

UNKNOWN = "und"
LETTER = r"\p{L}"
# Documents to learn from: of each language, on average, and of all, at most.
OF_EACH_LANGUAGE = 1_000
TRAINING_DOCUMENTS = 6_000
# Subwords of each of them to learn from, spread over the whole text.
TRAINING_SUBWORDS = 2_048
BUCKET_BITS = 15
DIMENSIONS = 16
STEPS = 500
BATCH = 64
LEARNING_RATE = 0.5
# One in so many training documents calibrates, and accepted predictions are right this often there.
CALIBRATE_EVERY = 5
PRECISION = 0.99

_BUCKETS = 1 << BUCKET_BITS
_LONGEST = 4


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(11).integers(1, 1 << 32, 256, dtype=np.uint32)
    for b in range(128):
        if not chr(b).isalpha():
            codes[b] = 0
    return codes


BYTE_CODES = _byte_codes()


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For runs of two, three and four bytes, the bucket of the run at each byte, or ``_BUCKETS`` where there is none.

    A run may begin and end beside a word, but holds no other byte outside it.
    The last ``_LONGEST`` bytes only serve to complete runs that begin before them.
    """
    codes, n = BYTE_CODES[data], len(data) - _LONGEST
    inside = codes != 0
    value, whole = codes[:n], np.ones(n, bool)
    for size in range(2, _LONGEST + 1):
        value = value * np.uint32(0x01000193) + codes[size - 1 : size - 1 + n]
        if size == 2:
            valid = inside[:n] | inside[1 : n + 1]
        else:
            whole = whole & inside[size - 2 : size - 2 + n]
            valid = whole
        mixed = (value ^ value >> np.uint32(15)) * np.uint32(0x9E3779B1)
        yield np.where(valid, mixed >> np.uint32(32 - BUCKET_BITS), np.uint32(_BUCKETS))


def _prepared(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts in lower case, each after a blank, and where each starts, plus the end."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    data, bounds = text_bytes(pc.binary_join_element_wise(pa.scalar("", lower.type), lower, pa.scalar(" ", lower.type)))
    return np.concatenate([data, np.zeros(_LONGEST, np.uint8)]), bounds


@dataclass
class LanguageModel:
    """``table`` has what a subword of each bucket adds to the score of each language, and a last row of zeros."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A row for each text with the score of each language, over all subwords of the whole text."""
        data, bounds = _prepared(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        end = len(data) - _LONGEST
        columns = np.ascontiguousarray(self.table.T)
        for at in range(0, end, BLOCK_BYTES):
            stop = min(end, at + BLOCK_BYTES)
            low, high = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds[:-1], stop)
            cuts = np.maximum(bounds[low:high] - at, 0)
            for buckets in subwords(data[at : stop + _LONGEST]):
                count[low:high] += np.add.reduceat(buckets < _BUCKETS, cuts, dtype=np.int64)
                for k, column in enumerate(columns):
                    total[low:high, k] += np.add.reduceat(column[buckets], cuts, dtype=np.float64)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        power = np.exp((scores - scores.max(1, keepdims=True)) / self.temperature)
        return power / power.sum(1, keepdims=True)

    def identify(self, text: Column) -> Column:
        """``language``, the likeliest one, its probability ``score``, and whether that suffices: ``accepted``."""
        model = self

        @F.arrow_udf("language string, score double, accepted boolean")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                pieces = [np.zeros((0, len(model.languages)))]
                pieces += [model.scores(part.column("text")) for part in text_slices(pa.record_batch([texts], ["text"]))]
                chances = model.probabilities(np.concatenate(pieces)) if len(texts) else pieces[0]
                best = chances.argmax(1)
                score = chances[np.arange(len(best)), best]
                names = pa.array(model.languages, pa.string()).take(pa.array(best))
                yield pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= model.least)], ["language", "score", "accepted"])

        nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        if not self.languages:
            return nothing
        return F.when(F.coalesce(text.rlike(LETTER), F.lit(False)), language(text)).otherwise(nothing)


def _softmax(x: np.ndarray) -> np.ndarray:
    power = np.exp(x - x.max(1, keepdims=True))
    return power / power.sum(1, keepdims=True)


def fit(samples: list[np.ndarray], names: list[str], steps: int = STEPS, seed: int = 3) -> LanguageModel:
    """Learn from the subword buckets of each document and its language."""
    languages, target = np.unique(np.array(names, object), return_inverse=True)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (_BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    usable = np.flatnonzero([len(s) > 0 for s in samples])
    calibrates = usable[::CALIBRATE_EVERY] if len(usable) >= 2 * CALIBRATE_EVERY else usable
    learns = np.setdiff1d(usable, calibrates) if len(calibrates) < len(usable) else usable
    for step in range(steps if len(learns) and len(languages) > 1 else 0):
        chosen = rng.choice(learns, BATCH)
        sizes = np.array([len(samples[i]) for i in chosen])
        cells = np.repeat(np.arange(BATCH) * _BUCKETS, sizes) + np.concatenate([samples[i] for i in chosen])
        share = np.bincount(cells, minlength=BATCH * _BUCKETS).reshape(BATCH, _BUCKETS).astype(np.float32) / sizes[:, None].astype(np.float32)
        mean = share @ embed
        error = _softmax(mean @ out + bias)
        error[np.arange(BATCH), target[chosen]] -= 1
        error /= BATCH
        rate = LEARNING_RATE * (1 - step / steps)
        # A subword is a small part of a text, so its embedding moves by as much more as texts have subwords.
        embed -= rate * 100 * (share.T @ (error @ out.T))
        out -= rate * 10 * (mean.T @ error)
        bias -= rate * error.sum(0)
    table = np.concatenate([embed @ out, np.zeros((1, len(languages)), np.float32)])
    model = LanguageModel(languages.tolist(), table, bias.astype(np.float64))
    if len(calibrates) and len(languages) > 1:
        _calibrate(model, np.stack([table[samples[i]].mean(0) + bias for i in calibrates]).astype(np.float64), target[calibrates])
    return model


def _calibrate(model: LanguageModel, scores: np.ndarray, target: np.ndarray) -> None:
    """Set the temperature that makes the known languages likeliest, and the least probability to accept."""
    rows = np.arange(len(target))

    def surprise(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(scores)[rows, target] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=surprise)
    chances = model.probabilities(scores)
    best = chances.max(1)
    order = np.argsort(-best, kind="stable")
    right = np.cumsum((chances.argmax(1) == target)[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    # If all may be accepted, one chance in as many as there are languages is what knowing nothing gives.
    model.least = 1.0 if not len(enough) else 1 / len(model.languages) if enough[-1] == len(order) - 1 else best[order[enough[-1]]]


def _samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            data, _ = _prepared(batch.column("text").slice(i, 1))
            found = np.concatenate([b[b < _BUCKETS] for b in subwords(data)]).astype("<u2")
            rows.append(found[:: max(1, -(-len(found) // TRAINING_SUBWORDS))].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())], ["doc_id", "lang", "subwords"])


def train_languages(docs: DataFrame, each: int = OF_EACH_LANGUAGE, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about ``each`` documents of a ``lang``, at most ``most`` in all, outside the held-out fifth.

    They are chosen by a hash of their ``doc_id``, all of them in a language that
    has fewer; of more than ``most`` languages, the commonest count.  Only ``text``
    and ``lang`` are learned from.  Rows without an id, a language or a letter don't
    count, and of rows that share an id one does.  Without any, the model knows no
    language.
    """
    known = docs.select("doc_id", "lang", "text").filter("doc_id is not null and lang is not null").filter(~held_out())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    languages = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(most)
    share = F.broadcast(languages.select("lang", (F.lit(each) / F.col("n")).alias("share")))
    chosen = (
        known.select("doc_id", "lang", place.alias("place")).join(share, "lang").filter("place < share")
        .select("place", "doc_id", "lang").distinct().orderBy("place", "doc_id", "lang").limit(most).select("doc_id", "lang")
    )
    rows = (
        known.join(F.broadcast(chosen), ["doc_id", "lang"])
        .mapInArrow(_samples, "doc_id long, lang string, subwords binary")
        .groupBy("doc_id")
        .agg(F.min(F.struct("lang", "subwords")).alias("row"))
        .select("doc_id", "row.*")
        .filter("length(subwords) > 0")
        .toPandas()
        .sort_values("doc_id")
    )
    return fit([np.frombuffer(x, "<u2") for x in rows["subwords"]], rows["lang"].tolist())


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``lang_pred`` is the likeliest of the learned languages, also where it is not
    ``accepted``; a null text, or one without a letter, gets ``und`` and a score of 0.
    """
    found = docs.select("doc_id", held_out().alias("held_out"), train_languages(docs).identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def documents_languages(spark, data_dir: str) -> DataFrame:
    """The language of every text of the table ``documents``."""
    return identify_languages(read_table(spark, data_dir, "documents"))
