"""Exact BM25 retrieval: score every query against every index shard, then merge the top hits."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cointrail.llm import arrays, bm25
from cointrail.llm.runtime import Batches, map_batches

HIT_DTYPE = np.dtype([("node", "<i8"), ("unused", "<i8"), ("score", "<f8")])

# Per-row overhead on top of the text size, which bounds the row count of a shard of tiny texts.
ROW_BYTES = 256

_HIT_LIST_SCHEMA = "query bigint, hits binary"


def best_neighbours(
    texts: DataFrame,
    queries: Broadcast,
    corpus: Broadcast,
    depth: int,
    shard_bytes: int,
    row_filter: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return `(query, hits)` with the top `depth` of all `(node, unused, bag)` rows per query.

    Hits are `HIT_DTYPE` records sorted by descending score, then ascending node. A task indexes
    the rows that pass `row_filter`, about `shard_bytes` of bags at a time.
    """
    search = partial(_search, queries, corpus, depth, shard_bytes)
    sc = texts.sparkSession.sparkContext
    # Each task emits a hit list for every query, so cap the task count at the available parallelism.
    coalesced = texts.select("node", "unused", "bag").coalesce(sc.defaultParallelism)
    hit_lists = map_batches(
        coalesced, lambda batches: search(row_filter(batches)), _HIT_LIST_SCHEMA
    )
    return hit_lists.groupBy("query").applyInArrow(
        lambda group: _merge(depth, group), _HIT_LIST_SCHEMA
    )


def group_hits_by_query(hit_lists: pa.Table, query_count: int) -> list[np.ndarray]:
    """Convert the output of `best_neighbours` to one `HIT_DTYPE` array per query, in query order."""
    hits_by_query = dict(
        zip(
            hit_lists["query"].to_pylist(),
            (hits.as_buffer() for hits in hit_lists["hits"]),
        )
    )
    return [
        np.frombuffer(hits_by_query.get(query) or b"", HIT_DTYPE)
        for query in range(query_count)
    ]


def _search(
    queries: Broadcast,
    corpus: Broadcast,
    depth: int,
    shard_bytes: int,
    batches: Batches,
) -> Batches:
    # A buffer is pruned only once it exceeds 2 * depth hits. Its lowest retained score then becomes
    # the query's minimum score.
    buffers = [bytearray() for _ in queries.value.offsets[1:]]
    min_scores = np.zeros((len(buffers), 1))
    for shard in _iter_shards(batches, shard_bytes):
        index = bm25.InvertedIndex(shard["bag"].combine_chunks(), corpus.value)
        query_offset = 0
        node = shard["node"].to_numpy()
        unused = shard["unused"].to_numpy()
        for scores in index.search_blocks(queries.value):
            flat_indices = np.flatnonzero(
                scores >= min_scores[query_offset : query_offset + len(scores)]
            )
            hits, text_indices = np.empty(
                len(flat_indices), HIT_DTYPE
            ), flat_indices - flat_indices // len(shard) * len(shard)
            hits["node"], hits["unused"] = node[text_indices], unused[text_indices]
            hits["score"] = scores.take(flat_indices)
            byte_offsets = (
                np.searchsorted(flat_indices, np.arange(len(scores) + 1) * len(shard))
                * HIT_DTYPE.itemsize
            )
            packed = hits.view(np.uint8).data
            for query, (start, end) in enumerate(
                pairwise(byte_offsets.tolist()), query_offset
            ):
                buffers[query] += packed[start:end]
                if len(buffers[query]) > 2 * depth * HIT_DTYPE.itemsize:
                    top_hits = _select_top_hits(
                        np.frombuffer(buffers[query], HIT_DTYPE), depth
                    )
                    buffers[query], min_scores[query] = (
                        bytearray(top_hits.tobytes()),
                        top_hits["score"].min(),
                    )
            query_offset += len(scores)
        del index
    for chunk in arrays.chunk_by_size(
        np.array(list(map(len, buffers))), arrays.SLICE_BYTES
    ):
        packed = [
            _select_top_hits(np.frombuffer(hits, HIT_DTYPE), depth).tobytes()
            for hits in buffers[chunk]
        ]
        yield pa.record_batch(
            {"query": np.arange(chunk.start, chunk.stop), "hits": packed}
        )


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in arrays.slice_batches(
        batches, min(shard_bytes, arrays.SLICE_BYTES), "bag"
    ):
        buffered.append(batch)
        buffered_bytes += batch["bag"].nbytes + ROW_BYTES * len(batch)
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _merge(depth: int, hit_lists: pa.Table) -> pa.Table:
    hits = _select_top_hits(_concat_hits(hit_lists["hits"].to_pylist()), depth)
    hits = hits.take(np.lexsort((hits["node"], -hits["score"])))
    return pa.table({"query": hit_lists["query"][:1], "hits": [hits.tobytes()]})


def _concat_hits(buffers: list) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), HIT_DTYPE)


def _select_top_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    """Return the top `depth` hits, unsorted."""
    if len(hits) <= depth:
        return hits
    cutoff = np.partition(hits["score"], -depth)[-depth]
    above = np.flatnonzero(hits["score"] > cutoff)
    tied = np.flatnonzero(hits["score"] == cutoff)
    return hits.take(
        np.concatenate([above, tied[hits["node"][tied].argsort()]])[:depth]
    )
