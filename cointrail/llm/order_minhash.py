"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance", 2019) over word k-mers.

Each k-mer is labelled with its occurrence number, so repeats are distinct. A sketch consists of the
k-mers with the smallest labelled hashes, arranged in text order, which makes it order-sensitive.
"""

from dataclasses import dataclass

import numpy as np

from cointrail.llm import arrays

_POSITION_MASK = np.uint64(2**32 - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` independent sketches, each of `minima` k-mers of `words_per_kmer` words.

    If two texts' labelled k-mers have Jaccard similarity `j` and appear in the same order, each
    sketch collides with probability about `j ** minima`. One edit changes up to `words_per_kmer`
    k-mers, so k-mers must be short: replacing every fifth word changes every five-word k-mer.

    The defaults are tuned for an edit similarity of 0.8. At that level, at least one sketch
    collides for 99.5% of pairs with random edits (`j` = 0.34), and for 87% with worst-case edit
    spacing (`j` = 1/4). At 0.85, recall is 99.9% even with worst-case spacing.
    """

    words_per_kmer: int = 3
    minima: int = 3
    sketches: int = 128
    seed: int = 0

    def of(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of sketch hashes for each row of a ragged array of word hashes."""
        kmers, offsets = self._kmers(words, offsets)
        labelled = hash_with_occurrences(kmers, offsets)
        positions = np.arange(len(kmers), dtype=np.uint64)
        multipliers = (
            np.random.SeedSequence(self.seed).generate_state(self.sketches, "u8") | 1
        )
        selected_positions = np.empty(
            (len(offsets) - 1, self.sketches, self.minima), np.int64
        )
        for sketch_idx, multiplier in enumerate(multipliers):
            # Pack each k-mer's position into its hash's low bits, so the min also gives the argmin.
            packed = labelled * multiplier
            packed &= ~_POSITION_MASK
            packed |= positions
            for rank in range(self.minima):
                min_positions = (
                    np.minimum.reduceat(packed, offsets[:-1]) & _POSITION_MASK
                )
                selected_positions[:, sketch_idx, rank] = min_positions
                packed[min_positions] |= ~_POSITION_MASK
        sketch_hashes = multipliers
        for kmer_idx in np.sort(selected_positions).transpose(2, 0, 1):
            sketch_hashes = arrays.mix(sketch_hashes + kmers[kmer_idx])
        return sketch_hashes.view(np.int64)

    def _kmers(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash every k-mer, including the zero-padded ones at both ends of each text.

        Without padding, one edit could change every k-mer of a short text. An empty text has one
        k-mer.
        """
        k = self.words_per_kmer
        padded = np.insert(words, np.repeat(offsets, k), 0)
        hashes = np.zeros(len(padded) - k + 1, np.uint64)
        for position in range(k):
            hashes = hashes * _MULTIPLIER + padded[position : position + len(hashes)]
        counts = np.maximum(np.diff(offsets) + k - 1, 1)
        starts = offsets[:-1] + k * np.arange(len(counts)) + 1
        return hashes[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(
            counts
        )


def hash_with_occurrences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each value of a ragged array together with its occurrence number within its row."""
    keys = values + arrays.offsets_to_row_indices(offsets).view(np.uint64) * _MULTIPLIER
    order = np.argsort(keys, kind="stable")
    run_lengths = np.diff(arrays.find_run_offsets(keys[order]))
    occurrence_idx = np.empty(len(values), np.uint64)
    occurrence_idx[order] = arrays.concat_ranges(
        np.zeros_like(run_lengths), run_lengths
    )
    return arrays.mix(values + occurrence_idx * _MULTIPLIER)
