"""Tokenizer file loading, with a cached fast path for tokenizers that encode words independently."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cointrail.llm import arrays
from cointrail.llm.words import NOT_SPACE, Words, split_words, translate_bytes

MAX_REMEMBERED_WORDS = 800_000
MAX_REMEMBERED_BYTES = 32 * 1024 * 1024

_WORD_SLOTS = 2**22

# Latin and Cyrillic letters whose normalization and lowercasing are context-independent.
_LETTERS = [
    chr(codepoint)
    for codepoint in (*range(0x130), *range(0x400, 0x460))
    if chr(codepoint).isalpha()
]
_PUNCTUATION = np.isin(np.arange(256), list(b""".,:;!?"()#$%&*"""))
_PROBE_TEXT = (
    "Two  WORDS,\tit's 12.5 Ünd\r\n\nreallyunlikelyword... Где? The end. (x), y.z, "
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@dataclass
class TextEncoder:
    """Encodes texts as token IDs using a `tokenizers` definition, without adding special tokens.

    A tokenizer that lowercases and drops whitespace gives a word the same IDs in any context. If a
    probe text confirms this, each distinct word is encoded once. Otherwise texts are encoded whole.
    """

    definition: str

    @classmethod
    def read(cls, path: str) -> "TextEncoder":
        return cls(Path(path).read_text("utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of `texts` as a ragged array `(ids, offsets)`."""
        return self._by_word(texts) if self._works_by_word else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    @cached_property
    def _word_ids(self) -> "_WordIds":
        return _WordIds(self._tokenizer)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_to_ragged(
            [_encode_to_packed_ids(self._tokenizer, text) for text in texts.to_pylist()]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        id_bytes, byte_offsets = arrays.to_ragged_bytes(
            self._word_ids.of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return id_bytes.view(np.uint32), byte_offsets[offsets] // 4


class _ByteStringBuffer:
    """An append-only list of byte strings, stored in one buffer to avoid per-object overhead."""

    def __init__(self):
        self.data = bytearray()
        self._offsets = array("q", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def extend(self, strings: list[bytes]) -> None:
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._offsets.frombytes((len(self.data) + lengths.cumsum()).tobytes())
        self.data += b"".join(strings)

    def take(self, places: np.ndarray) -> pa.Array:
        """Return the strings at the indices in `places`, with null for negative indices."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self.data)]
        strings = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return strings.take(pa.array(places, mask=places < 0))


class _WordIds:
    """A size-bounded, lazily populated cache of packed token IDs per word.

    Words made only of `_LETTERS` go directly to the tokenizer's model, using precomputed normalizer
    and pre-tokenizer output for each letter. This is several times faster than the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spellings = {}
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            normalize = tokenizer.normalizer.normalize_str
            pre_tokenizer = tokenizer.pre_tokenizer
            self._spellings = {
                letter: pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
                for letter in _LETTERS
            }
        self._forget()

    def of(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct `words`, encoding any cache misses."""
        cache_bytes = len(self._words.data) + len(self._ids.data)
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or cache_bytes > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        data, offsets = arrays.to_ragged_bytes(words)
        word_spans = Words(
            data, offsets, offsets[:-1], np.diff(offsets), np.arange(len(offsets))
        )
        slots = (word_spans.hashes() % _WORD_SLOTS).view(np.int64)
        # Each slot points to the last word hashed to it, so compare words to detect collisions.
        indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).fill_null(True)
        misses = np.flatnonzero(is_miss)
        uncached_words = np.asarray(words.filter(is_miss)).tolist()
        self._places[slots[misses]] = indices[misses] = len(self._words) + np.arange(
            len(misses)
        )
        self._ids.extend(list(map(self._encode, uncached_words)))
        self._words.extend(uncached_words)
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._places = np.full(_WORD_SLOTS, -1, np.int32)

    def _encode(self, word: bytes) -> bytes:
        letters = list(map(self._spellings.get, word.decode()))
        if all(letters):
            return array(
                "I", [token.id for token in self._merge("".join(letters))]
            ).tobytes()
        return _encode_to_packed_ids(self._tokenizer, word.decode())


def _encode_to_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array(
        "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    ).tobytes()


def _unpack_to_ragged(packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    return np.frombuffer(b"".join(packed_ids), np.uint32), arrays.lengths_to_offsets(
        lengths
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and before punctuation that follows one of `_LETTERS`."""
    is_letter_end = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, _LETTERS):
        is_letter_end[lead_bytes or slice(None), last_byte] = True
    words = split_words(texts)
    split_points = np.flatnonzero(translate_bytes(words.data, _PUNCTUATION))
    split_points = split_points[
        is_letter_end[words.data[split_points - 2], words.data[split_points - 1]]
    ]
    starts = np.sort(np.concatenate([words.starts, split_points]), kind="stable")
    ends = np.sort(
        np.concatenate([words.starts + words.lengths, split_points]), kind="stable"
    )
    non_space_bytes = words.data[translate_bytes(words.data, NOT_SPACE)]
    pre_tokens = arrays.to_binary_array(
        non_space_bytes, arrays.lengths_to_offsets(ends - starts)
    )
    return pre_tokens, np.searchsorted(starts, words.text_offsets)
