"""Encode texts to token IDs with the tokenizers library, using a per-word cache.

If a tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs. Most words
in a corpus are repeats, so each task encodes only new words and reads the rest from its cache. For
any other tokenizer, texts are encoded whole.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from comanda.llm.batches import binary_array, to_byte_buffers, lengths_to_offsets
from comanda.llm.words import split_words

# Approximate memory limit for each task's word cache.
MAX_REMEMBERED_BYTES = 160 << 20
_BYTES_PER_ENTRY = 130

# Tokenizer steps that never operate across whitespace, or across a letter and trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_IS_PUNCTUATION = bytes(chr(code) in ".,;:!?" for code in range(256))
_IS_LETTER = np.array([chr(code) in string.ascii_letters for code in range(256)])


class TextEncoder:
    """Encodes texts with a JSON tokenizer ``definition`` and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._wordwise = _is_wordwise(json.loads(definition))
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self.id_bytes = (max(end_id, len(self._ends_word) - 1, 1).bit_length() + 7) // 8

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the count per text, both including the end IDs."""
        ids, offsets = self._by_words(texts) if self._wordwise else self._whole(texts)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known_bytes > MAX_REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        words = split_words(_separate_punctuation(texts), lower=False)
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        self._learn(unique_words[cache_misses])
        packed_ids[cache_misses] = np.fromiter(
            map(self._known.get, unique_words[cache_misses]), object, len(cache_misses)
        )
        data, offsets = to_byte_buffers(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view("<u4"), offsets[words.offsets] // 4

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode and cache ``words``.

        Alphabetic words are encoded as one string per batch and split at their end-of-word tokens.
        """
        alphabetic_words, other_words = [], []
        for word in words:
            (alphabetic_words if word.decode().isalpha() else other_words).append(word)
        for batch in batched(alphabetic_words, 128):
            ids = self._ids(b" ".join(batch).decode())
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            if len(end_offsets) == len(batch):
                self._remember(batch, ids, end_offsets)
            else:
                other_words += batch
        for batch in batched(other_words, 128):
            encoding = self._tokenizer.encode(
                [word.decode() for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            end_offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(batch)), "right"
            )
            self._remember(batch, np.array(encoding.ids, "<u4"), end_offsets)

    def _remember(
        self, words: Sequence[bytes], ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        packed_ids = ids.tobytes()
        byte_offsets = [0, *(4 * end_offsets).tolist()]
        self._known.update(
            zip(words, [packed_ids[start:end] for start, end in pairwise(byte_offsets)])
        )
        self._known_bytes += _BYTES_PER_ENTRY * len(words) + 2 * len(packed_ids)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation that follows an ASCII letter, to reduce distinct words."""
    data, offsets = to_byte_buffers(texts)
    punct_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    punct_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    return binary_array(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether every tokenizer step is known to process each word independently."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and next(iter(pre_tokenizer.get("pretokenizers", [pre_tokenizer])), None)
        in _WORDWISE_SPLITS
        and all(
            step["type"] == "ByteLevel"
            for step in pre_tokenizer.get("pretokenizers", [])[1:]
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )
