"""Vectorized banded alignment for batches of symbol sequence pairs.

An alignment with at most `d` edits stays within a band of `d + 1` diagonals of the edit distance
matrix (Ukkonen, "Algorithms for approximate string matching", 1985). Cells on an anti-diagonal are
independent, so each step fills the whole band for a batch of pairs of similar length.
"""

from itertools import pairwise

import numpy as np

from cointrail.llm import arrays

_CELLS_PER_STEP = 100_000
_NARROW_BAND_WIDTH = 1_024


def max_edit_distance(
    length_a: np.ndarray, length_b: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the largest edit distance for which `1 - distance / max length >= threshold`."""
    return np.floor((1 - threshold) * np.maximum(length_a, length_b) + 1e-9).astype(
        np.int64
    )


def are_similar(
    symbols: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Check whether each row pair `(a, b)` of a ragged array meets the edit similarity threshold.

    Long pairs are tried with narrow bands first, so near-duplicates avoid the full-width cost.
    """
    lengths = np.diff(offsets)
    symbols = np.pad(symbols, (0, 1))
    max_edits = max_edit_distance(lengths[a], lengths[b], threshold)
    length_diff = np.abs(lengths[a] - lengths[b])
    is_similar = np.zeros(len(a), bool)
    is_pending = length_diff <= max_edits
    band_width = _NARROW_BAND_WIDTH
    while is_pending.any():
        limits = np.minimum(max_edits, band_width)
        candidates = np.flatnonzero(is_pending & (length_diff <= limits))
        candidates = candidates[np.argsort(lengths[a[candidates]])]
        for start, end in pairwise(
            arrays.find_run_offsets(np.frexp(lengths[a[candidates]] + 32)[1])
        ):
            length_bucket = candidates[start:end]
            for chunk in arrays.chunk_by_size(
                limits[length_bucket] + 8, _CELLS_PER_STEP
            ):
                batch = length_bucket[chunk]
                is_similar[batch] = _within_edit_distance(
                    symbols, offsets, a[batch], b[batch], limits[batch]
                )
        is_pending &= ~is_similar & (max_edits > band_width)
        band_width *= 8
    return is_similar


def _within_edit_distance(
    symbols: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Check whether each pair's edit distance is at most its limit.

    Both sequences get identical padding at both ends. This preserves their distance and lets pairs
    of different lengths run for the same number of steps. Arrays have one column per pair.
    """
    length_a, length_b = (offsets[rows + 1] - offsets[rows] for rows in (a, b))
    final_diagonal = length_b - length_a
    min_diagonal = -((limits - final_diagonal) // 2)
    half_width = int(limits.max()) // 2 + 1
    step_count = int(length_a.max()) + half_width
    positions = np.arange(step_count + half_width)[:, None]
    reversed_a = _gather_padded(
        symbols, offsets[a], length_a, step_count - 1 - positions
    )
    shifted_b = _gather_padded(symbols, offsets[b], length_b, min_diagonal + positions)

    # Running edit distance per diagonal. The two outermost are constant sentinels outside the band.
    distances = np.abs(min_diagonal + np.arange(-1, 2 * half_width + 1)[:, None])
    distances[[0, -1]] = limits + 1
    distances = distances.astype(np.min_scalar_type(4 * half_width + 2))
    odd = distances[0::2].copy()
    even = distances[1::2].copy()
    phases = (even[:-1], odd[:-1], odd[1:]), (odd[1:], even[:-1], even[1:])
    for step in range(step_count):
        window_a = reversed_a[step_count - 1 - step :][:half_width]
        for start, (cells, left, right) in enumerate(phases, step):
            cells += window_a != shifted_b[start : start + half_width]
            np.minimum(cells, np.minimum(left, right) + 1, out=cells)
        if step % 256 == 0 and (np.minimum(odd, even) > limits).all():
            break
    distances[0::2], distances[1::2] = odd, even
    return distances[final_diagonal - min_diagonal + 1, np.arange(len(a))] <= limits


def _gather_padded(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Gather each sequence's symbols at `positions`, using `symbols[-1]` when out of bounds."""
    return symbols.take(
        np.where((positions >= 0) & (positions < lengths), starts + positions, -1)
    )
