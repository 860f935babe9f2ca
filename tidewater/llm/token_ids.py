"""Token ids of whole Arrow text columns, encoding each different word once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_TOGETHER = 500
LETTERS_ONLY = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file, to send to the executors."""
    with open(path or tokenizer_path(), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts with a tokenizer whose pre-tokenizer splits at white space and drops it.

    For such a tokenizer the ids of a text are those of its words in order, so
    each different word of a call is encoded once.
    """

    def __init__(self, json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in some order end to end, and where those of each word start and how many they are."""
        # Words of letters only end with their one id that ends a word, so many can be encoded as one text.
        plain = pc.match_substring_regex(words, LETTERS_ONLY).to_numpy(zero_copy_only=False)
        if not self.ends_word.any():
            plain[:] = False
        many = words.filter(pa.array(plain)).to_pylist()
        ids = np.concatenate(self._ids([" ".join(many[i : i + WORDS_TOGETHER]) for i in range(0, len(many), WORDS_TOGETHER)]))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        single = self._ids(words.filter(pa.array(~plain)).to_pylist())
        starts, lengths = np.zeros(len(words), np.int32), np.zeros(len(words), np.int32)
        lengths[plain] = np.diff(ends, prepend=0)
        lengths[~plain] = [len(x) for x in single[1:]]
        starts[plain] = ends - lengths[plain]
        starts[~plain] = len(ids) + np.cumsum(lengths[~plain]) - lengths[~plain]
        return np.concatenate([ids, *single]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (unsigned 32 bits), and each text's first index, plus the end."""
        # Marks after a letter are tokens of their own in any case; apart, there are fewer different words.
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([.,!#$%&*])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        ids, starts, lengths = self._word_ids(coded.dictionary)
        word = coded.indices.to_numpy()
        size = lengths[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat((starts[word] - ends[:-1]).astype(np.int32), size)
        source += np.arange(len(source), dtype=np.int32)
        return ids[source], ends[bounds]
