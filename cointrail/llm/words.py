"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cointrail.llm.arrays import (
    mix,
    sliding_uint64,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
)

# Lookup tables marking the bytes that are part of a word. Non-ASCII bytes always are.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans in `data`. `text_offsets` delimits each text's bytes and `offsets` its words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = sliding_uint64(self.data)
        hashes = mix(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(long_indices), extra_chunk_counts
        )
        chunk_lengths = np.minimum(self.lengths[word_indices] - chunk_offsets, 8)
        chunk_hashes = mix(
            chunks[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        chunk_hashes = mix(chunk_hashes + chunk_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes + self.lengths.view(np.uint64)


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE, lower: bool = False
) -> Words:
    """Split texts into runs of word bytes. Each text in the returned `data` has a trailing space."""
    data, text_offsets = to_ragged_bytes(
        pad_texts(pc.utf8_lower(texts) if lower else texts, "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff(translate_bytes(data, is_word_byte), prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words(
        data, text_offsets, starts, ends - starts, np.searchsorted(starts, text_offsets)
    )


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return `table[data]` for a table of one-byte entries, without upcasting bytes to indices."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)
