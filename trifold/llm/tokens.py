"""Token ids of whole texts, encoding each distinct word of a batch once.

A byte-level BPE tokenizer first splits a text into words with their leading
space and then merges bytes inside each word, so equal words always get equal
ids. Texts are therefore cut at spaces, the distinct words are encoded, and
the ids are put together again. Texts where a space stands between other white
space, which the tokenizer groups differently, are encoded whole, as are all
texts with a tokenizer of another kind and those that hold the name of a
special token, which the tokenizer turns into that token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_BLANK = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_GROUPED_SPACE = f"{_BLANK} ({_BLANK}|$)"
_WORDS_AT_ONCE = 50
_UNITS_AT_ONCE = 200_000


class TextEncoder:
    """Encodes texts with the tokenizer in a JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
            and not settings.get("normalizer")
        )
        self.special = [token["content"] for token in settings.get("added_tokens") or []]
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit numbers; none for a null or empty text."""
        texts = texts.fill_null("")
        if not self.by_word:
            yield from self._encode_each(texts.to_pylist())
            return
        grouped = pc.match_substring_regex(texts, _GROUPED_SPACE).to_numpy(zero_copy_only=False)
        for token in self.special:
            grouped = grouped | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = self._encode_each(texts.filter(pa.array(grouped)).to_pylist())
        parts = pc.split_pattern(pc.if_else(pa.array(grouped), "", texts), " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        encoded = parts.flatten().dictionary_encode()
        openings = parts.flatten().take(pa.array(bounds[:-1])).dictionary_encode()
        units = encoded.indices.to_numpy().astype(np.int64)
        units[bounds[:-1]] = len(encoded.dictionary) + openings.indices.to_numpy()
        ids, first, length = self._encode_units(encoded.dictionary.to_pylist(), openings.dictionary.to_pylist())
        for low, high in _runs(bounds, _UNITS_AT_ONCE):
            chosen = units[bounds[low] : bounds[high]]
            n = length[chosen]
            ends = np.concatenate(([0], np.cumsum(n)))
            joined = ids[np.arange(ends[-1]) + np.repeat(first[chosen] - ends[:-1], n)]
            cuts = ends[bounds[low : high + 1] - bounds[low]]
            for i in range(low, high):
                yield next(whole) if grouped[i] else joined[cuts[i - low] : cuts[i - low + 1]]

    def _encode_each(self, texts: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(texts), _WORDS_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[i : i + _WORDS_AT_ONCE], add_special_tokens=False):
                yield np.array(found.ids, dtype=np.uint32)

    def _encode_units(self, words: list[str], openings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of every word with a space before it, then of every opening word without one.

        Returns all ids in a row with each unit's first place and number of ids.
        """
        length = np.zeros(len(words) + len(openings), dtype=np.int64)
        first = np.zeros_like(length)
        # White space at a word's edge would run into its neighbour's space.
        alone = [i for i, w in enumerate(words) if not w or w[0].isspace() or w[-1].isspace()]
        separate = set(alone)
        plain = [i for i in range(len(words)) if i not in separate]
        rows = [words[i] for i in plain]
        lines = [" " + " ".join(rows[i : i + _WORDS_AT_ONCE]) for i in range(0, len(rows), _WORDS_AT_ONCE)]
        found = list(self._encode_each(lines))
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        starts = np.flatnonzero(self.opens_word[ids])
        first[plain] = starts
        length[plain] = np.diff(np.append(starts, len(ids)))
        others = list(self._encode_each([" " + words[i] for i in alone] + openings))
        places = alone + list(range(len(words), len(length)))
        sizes = np.array([len(x) for x in others], dtype=np.int64)
        length[places] = sizes
        first[places] = len(ids) + np.cumsum(sizes) - sizes
        return np.concatenate([ids, *others]), first, length


def _runs(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring lists with about ``most`` elements together, or one list that has more."""
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, "right")) - 1)
        yield low, high
        low = high


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, loaded once per Python process."""
    return TextEncoder(path)
