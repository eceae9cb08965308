"""One shard of a BM25 inverted index, where documents are both indexed and used as queries."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cointrail.llm import arrays
from cointrail.llm.words import ALPHANUMERIC, split_words

K1 = 1.2
B = 0.75

# Document frequencies are stored in this many term hash buckets, regardless of corpus size.
NUM_TERM_BUCKETS = 2**20

# A bag of words has one entry per distinct term and replaces the text to avoid tokenizing it again.
_BAG_ENTRY_DTYPE = np.dtype([("term", "<i8"), ("count", "<i4")])

_TEXT_BITS = 22
_CELLS_PER_PRODUCT = 2**19
_POSTINGS_PER_SUM = 2**18
# Terms found in at least one in this many documents are stored as dense rows, which sum faster.
_DENSE_THRESHOLD = 10
# Weights are quantized to this step, so sums are exact and identical texts tie across shards.
_WEIGHT_STEP = 2.0**-24
# Weights stay below 256 even with 2**63 documents, so a quantized weight fits in 32 bits.
_POSTING_DTYPE = np.dtype([("text", "<u4"), ("steps", "<u4")])


@dataclass(frozen=True)
class Postings:
    """Distinct (term, text) pairs with their term frequencies, sorted by term and then by text."""

    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Postings":
        pairs = hashes << _TEXT_BITS | arrays.offsets_to_row_indices(offsets).view(
            np.uint64
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        terms = pairs >> _TEXT_BITS
        text_indices = pairs & (1 << _TEXT_BITS) - 1
        return cls(terms.view(np.int64), text_indices.view(np.int64), counts)

    @classmethod
    def of_bags(cls, bags: pa.Array) -> "Postings":
        entries, offsets = _unpack_bags(bags)
        terms, order = _sort_with_indices(entries["term"])
        return cls(
            terms,
            arrays.offsets_to_row_indices(offsets).take(order),
            entries["count"].take(order),
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. `frequencies` is indexed by `term % NUM_TERM_BUCKETS`."""

    documents: int
    mean_length: float
    frequencies: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        doc_freqs = np.minimum(
            self.frequencies[terms % NUM_TERM_BUCKETS], self.documents
        )
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


@dataclass(frozen=True)
class Queries:
    """The distinct terms of each query, as a ragged array of indices into `vocabulary`."""

    vocabulary: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> "Queries":
        vocabulary, indices = np.unique(terms, return_inverse=True)
        return cls(vocabulary, indices.astype(np.int32), offsets)

    def only(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ragged array of terms filtered by a boolean `mask` over `vocabulary`."""
        selected = np.flatnonzero(mask.take(self.terms))
        return self.terms.take(selected), np.searchsorted(selected, self.offsets)


def to_bags_of_words(texts: pa.Array) -> pa.Array:
    """Serialize each text's distinct terms and counts as bytes. Bags are returned unchanged."""
    if texts.type in (pa.binary(), pa.large_binary()):
        return texts
    postings = Postings.of(*hash_terms(texts))
    entries = np.empty(len(postings.terms), _BAG_ENTRY_DTYPE)
    order = np.sort(postings.texts << 32 | np.arange(len(entries))) & 2**32 - 1
    entries["term"], entries["count"] = postings.terms[order], postings.counts[order]
    offsets = arrays.lengths_to_offsets(
        np.bincount(postings.texts, minlength=len(texts))
    )
    return arrays.to_binary_array(
        entries.view(np.uint8), offsets * _BAG_ENTRY_DTYPE.itemsize
    )


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of the distinct terms of each text or bag, hashed as in the index."""
    entries, offsets = _unpack_bags(to_bags_of_words(texts))
    return entries["term"].copy(), offsets


def count_terms(bags: pa.Array) -> int:
    """Return the total number of terms in the bags, including repeats."""
    return int(_unpack_bags(bags)[0]["count"].sum())


def _unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_ragged_bytes(bags)
    return data.view(_BAG_ENTRY_DTYPE), offsets // _BAG_ENTRY_DTYPE.itemsize


def _sort_with_indices(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted terms and their indices. Much faster if indices fit in the spare bits."""
    if len(terms) > 1 << _TEXT_BITS:
        order = np.argsort(terms, kind="stable")
        return terms.take(order), order
    packed = (terms << _TEXT_BITS | np.arange(len(terms))).view(np.uint64)
    packed.sort()
    return (packed >> _TEXT_BITS).view(np.int64), packed.view(np.int64) & (
        1 << _TEXT_BITS
    ) - 1


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric terms and return their hashes as a ragged array."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return words.hashes(), words.offsets


class InvertedIndex:
    """An inverted index over texts or bags of words, weighted by corpus-wide statistics."""

    def __init__(self, texts: pa.Array, corpus: CorpusStatistics):
        postings = Postings.of_bags(to_bags_of_words(texts))
        self._by_term = arrays.find_run_offsets(postings.terms)
        self._sizes = np.diff(self._by_term)
        self._terms = postings.terms[self._by_term[:-1]]
        lengths = np.bincount(postings.texts, postings.counts, len(texts))
        length_norms = K1 * (1 - B + B * lengths / (corpus.mean_length or 1))
        weights = (
            postings.counts
            * (K1 + 1)
            / (postings.counts + length_norms.take(postings.texts))
        )
        weights *= np.repeat(corpus.idf(self._terms) / _WEIGHT_STEP, self._sizes)

        # Store each posting list contiguously so that a search can copy it in one piece.
        packed = np.empty(len(weights), _POSTING_DTYPE)
        packed["text"], packed["steps"] = postings.texts, np.ceil(weights, out=weights)
        self._texts = packed["text"]
        self._postings = arrays.to_binary_array(packed.view(np.int64), self._by_term)

        self._is_dense = self._sizes * _DENSE_THRESHOLD >= len(texts)
        self._dense_row = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(texts)))
        dense_terms = np.flatnonzero(self._is_dense)
        self._add_steps(self._dense, dense_terms, self._sizes[dense_terms])

    def _add_steps(
        self, sums: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the quantized weights of `terms` to `sums`, using `counts[i]` postings for row `i`."""
        offsets = arrays.lengths_to_offsets(counts).tolist()
        posting_lists = self._postings.take(terms)
        postings = np.frombuffer(
            posting_lists.buffers()[2] or b"", _POSTING_DTYPE, offsets[-1]
        )
        text_indices = postings["text"]
        weights = postings["steps"]
        for row, (start, end) in zip(sums, pairwise(offsets)):
            np.add.at(
                row,
                text_indices[start:end].astype(np.intp),
                weights[start:end].astype(float),
            )

    @cached_property
    def _by_text(self) -> tuple[np.ndarray, np.ndarray]:
        text_indices = self._texts.astype(np.int64)
        terms = (
            np.sort(text_indices << 32 | arrays.offsets_to_row_indices(self._by_term))
            % 2**32
        )
        return terms, arrays.lengths_to_offsets(
            np.bincount(text_indices, minlength=self._dense.shape[1])
        )

    def scores(self, query: int) -> np.ndarray:
        """Score every text against the distinct terms of the text at index `query`."""
        terms, offsets = self._by_text
        terms = terms[offsets[query] : offsets[query + 1]]
        is_dense = self._is_dense[terms]
        sparse_terms = terms[~is_dense]
        sums = self._dense[self._dense_row[terms[is_dense]]].sum(axis=0, keepdims=True)
        self._add_steps(
            sums, sparse_terms, self._sizes[sparse_terms].sum(keepdims=True)
        )
        return sums[0] * _WEIGHT_STEP

    def search(self, queries: Queries) -> Iterator[np.ndarray]:
        """Yield the scores of all texts for each query, in query order."""
        for block in self.search_blocks(queries):
            yield from block

    def search_blocks(self, queries: Queries) -> Iterator[np.ndarray]:
        """Yield the rows of `search` batched into matrices of bounded size."""
        term_indices = np.searchsorted(self._terms, queries.vocabulary)
        is_known = np.append(self._terms, -1)[term_indices] == queries.vocabulary
        is_dense = is_known & np.append(self._is_dense, False)[term_indices]
        dense_terms, dense_offsets = queries.only(is_dense)
        sparse_terms, sparse_offsets = queries.only(is_known & ~is_dense)
        num_queries = len(queries.offsets) - 1
        query_matrix = np.zeros((num_queries, len(self._dense)), bool)
        query_matrix[
            arrays.offsets_to_row_indices(dense_offsets),
            self._dense_row.take(term_indices.take(dense_terms)),
        ] = True
        sparse_terms = term_indices.take(sparse_terms)
        posting_counts = np.diff(
            arrays.lengths_to_offsets(self._sizes.take(sparse_terms))[sparse_offsets]
        )
        for chunk in arrays.chunk_by_size(
            np.full(num_queries, max(self._dense.shape)), _CELLS_PER_PRODUCT
        ):
            block = query_matrix[chunk].astype(float) @ self._dense
            offsets = sparse_offsets[chunk.start :]
            for subchunk in arrays.chunk_by_size(
                posting_counts[chunk], _POSTINGS_PER_SUM
            ):
                terms = sparse_terms[offsets[subchunk.start] : offsets[subchunk.stop]]
                self._add_steps(block[subchunk], terms, posting_counts[chunk][subchunk])
            block *= _WEIGHT_STEP
            yield block
