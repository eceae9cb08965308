"""Near-duplicate detection by edit similarity, using Order MinHash LSH and banded alignment.

Exact duplicates are collapsed first. Each bucket (the texts that share a sketch) has a pivot, and
each text is aligned with its two most frequent pivots, which clusters near-duplicates in linear
time. Buckets that still span multiple clusters are then searched exhaustively, tile by tile, for
edges between those clusters. The resulting groups are identical to those from aligning all pairs
in every bucket, with no cap on candidates.

Boilerplate lines or passages create oversized buckets of otherwise dissimilar texts. Prefix and
positional filtering compare those texts only if they also share one of their rarest words and have
enough words remaining after it, which always holds for similar texts. A long passage puts the same
texts in many buckets, so overlapping buckets are merged to avoid shuffling a text to each one.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cointrail.llm import arrays
from cointrail.llm.alignment import max_edit_distance, are_similar
from cointrail.llm.groups import (
    TILE_KEY,
    find_connected_components,
    merge_overlapping_buckets,
    tiles,
    with_representatives,
)
from cointrail.llm.order_minhash import OrderMinHash, hash_with_occurrences
from cointrail.llm.rows import (
    KEY_SCHEMA,
    assign_unique_keys,
    select_keyed_texts,
    drop_rows_by_key,
)
from cointrail.llm.runtime import Batches, map_batches, workspace
from cointrail.llm.tallies import aggregate_cells
from cointrail.llm.words import split_words
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_with_count

SIMILARITY_THRESHOLD = 0.8
BLOCK_ROWS = 256

_EDGE_SCHEMA = "a bigint, b bigint"
_PREFIX_WORDS_SCHEMA = (
    "bucket bigint, cluster bigint, is_short boolean, is_long boolean, nodes array<bigint>, "
    "fewest bigint, most bigint"
)
# A single pivot per text would leave groups of near-duplicates fragmented until the tile stage.
_PIVOTS_PER_TEXT = 2
_MAX_FILTER_COLUMNS = 16_384
_NUM_WORD_BUCKETS = 2**20
# Longer texts have about as many prefix words as sketches, so bucketing them by word is no cheaper.
_SHORT_TEXT_WORDS = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketch: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `group_id` (the minimum id in its group) and a `kept` flag.

    Texts are lowercased and split on ASCII whitespace. Two texts are linked if they share a sketch
    and `1 - word edit distance / longer word count` is at least `similarity`. Groups are the
    connected components of these links. Null, empty and blank texts all form a single group.

    Exactly one row per group is kept, even with duplicate ids or rows. Null ids sort first.
    Other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        texts = select_keyed_texts(
            assign_unique_keys(docs.select(id_col, text_col), id_col), text_col
        )
        return persist_result(
            _find_representatives(texts, similarity, sketch).select(
                F.col("key.id").alias(id_col),
                F.col("leader.id").alias("group_id"),
                (F.col("key") == F.col("leader")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketch: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns unchanged."""
    keyed_docs = assign_unique_keys(docs, id_col)
    with workspace(docs.sparkSession) as persist_result:
        representatives = _find_representatives(
            select_keyed_texts(keyed_docs, text_col), similarity, sketch
        )
        return drop_rows_by_key(
            keyed_docs,
            persist_result(representatives.filter("key != leader").select("key")),
        )


def _find_representatives(
    texts: DataFrame, similarity: float, sketch: OrderMinHash
) -> DataFrame:
    """Return `(key, leader)` for each text, where `leader` is the minimum key in its group."""
    schema = f"{KEY_SCHEMA}, digest binary, sketches array<bigint>"
    sketched = materialize(
        map_batches(texts, partial(_compute_sketches, sketch), schema)
    )
    nodes = materialize(
        sketched.groupBy("digest")
        .agg(F.min("key").alias("least"), F.first("sketches").alias("sketches"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_candidate_buckets(nodes)
    words = _words(texts, nodes.join(members.select("node").distinct(), "node"))
    pivot_edges = materialize(_link_to_pivots(members, words, similarity))
    cluster_edges = _link_clusters(
        members, find_connected_components(pivot_edges), words, similarity
    )
    representatives = materialize(
        with_representatives(nodes, pivot_edges.union(cluster_edges)).select(
            "digest", "leader"
        )
    )
    return lookup_join(
        sketched.select("key", "digest"), representatives, ["digest"]
    ).select("key", "leader")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return `(bucket, node, pivot)` for buckets with more than one node."""
    members = nodes.select("node", F.explode("sketches").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize(bucket_stats.filter("size > 1").drop("size"))
    return materialize(lookup_join(members, pivots, ["bucket"]))


def _words(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(node, sketches, words)` for the given nodes, with words as 32-bit hashes."""
    node_keys = materialize(nodes.selectExpr("least AS key", "node", "sketches"))
    node_texts = texts.join(node_keys.hint("shuffle_hash"), "key").drop("key")
    schema = "node bigint, sketches array<bigint>, words binary"
    return materialize(map_batches(node_texts, _pack_word_hashes, schema))


def _link_to_pivots(
    members: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Link each text to its most frequent pivots, if similar. Larger groups have more pivots."""
    pivot_counts = (
        members.filter("node != pivot")
        .repartition("node")
        .groupBy("node", "pivot")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "pivot")
    )
    top_pivots = pivot_counts.withColumn("rank", rank).filter(
        F.col("rank") <= _PIVOTS_PER_TEXT
    )
    pairs = materialize(top_pivots.select("node", "pivot"))
    pairs = lookup_join(
        pairs, words.selectExpr("node AS pivot", "words AS pivot_words"), ["pivot"]
    )
    pairs = pairs.join(words.drop("sketches"), "node")
    return map_batches(pairs, partial(_align_pairs, similarity), _EDGE_SCHEMA)


def _link_clusters(
    members: DataFrame, components: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    cluster = F.coalesce("cluster", "node").alias("cluster")
    labelled = materialize(
        members.join(components, "node", "left").select("bucket", "node", cluster)
    )
    multi_cluster = _find_multi_cluster_buckets(labelled)
    candidates = multi_cluster.filter("NOT is_crowded").select(*labelled.columns)
    oversized, oversized_count = materialize_with_count(
        multi_cluster.filter("is_crowded").select(*labelled.columns)
    )
    if oversized_count:
        candidates = materialize(
            candidates.unionByName(_apply_prefix_filter(oversized, words, similarity))
        )
    merged = materialize(merge_overlapping_buckets(candidates, BLOCK_ROWS))
    by_tile = tiles(merged, BLOCK_ROWS).join(words, "node").groupBy(*TILE_KEY)
    return by_tile.applyInArrow(
        lambda tile: _align_tile(similarity, tile), _EDGE_SCHEMA
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, flagging oversized buckets as `is_crowded`."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("cluster") < F.max("cluster")).alias("several"),
        (F.count("*") > BLOCK_ROWS).alias("is_crowded"),
    )
    multi_cluster = materialize(bucket_stats.filter("several").drop("several"))
    return materialize(lookup_join(members, multi_cluster, ["bucket"]))


def _apply_prefix_filter(
    oversized: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Rebucket `(bucket, node, cluster)` rows by prefix filtering, preserving all similar pairs.

    Under any global word ordering, two similar texts must share a word in their prefixes
    (Chaudhuri, Ganti and Kaushik, 2006). Words are ordered rarest first, and short texts get one
    bucket per prefix word. Long texts keep their original buckets if another cluster shares one of
    their prefix words. Words unique to one cluster sort first and get no bucket, however frequent.
    """
    by_node = oversized.groupBy("node").agg(
        F.min("cluster").alias("cluster"), F.collect_list("bucket").alias("buckets")
    )
    nodes = materialize(by_node.join(words.drop("sketches"), "node"))
    word_counts = nodes.sparkSession.sparkContext.broadcast(_count_shared_words(nodes))
    extract_prefixes = partial(
        _extract_prefix_words, word_counts, similarity, _SHORT_TEXT_WORDS
    )
    by_word = _split_by_overlap(
        map_batches(nodes.drop("buckets"), extract_prefixes, _PREFIX_WORDS_SCHEMA)
    )
    prefix_members = _find_multi_cluster_buckets(materialize(by_word)).withColumn(
        "node", F.explode("nodes")
    )
    short_members = prefix_members.filter("is_short").select(*oversized.columns)
    long_nodes = prefix_members.filter("is_long").select("node").distinct()
    long_members = nodes.join(long_nodes, "node").selectExpr(
        "explode(buckets) AS bucket", "node", "cluster"
    )
    return short_members.unionByName(long_members)


def _split_by_overlap(early: DataFrame) -> DataFrame:
    """Split each prefix word's bucket at gaps between the `[fewest, most]` overlap ranges.

    This is positional filtering (Xiao, Wang, Lin and Yu, 2008). If a word is the first one shared
    by two similar texts, their overlap is bounded below by what each text's length requires, and
    above by its word count from that position on. The overlap lies in both ranges, so no such pair
    is separated.
    """
    bucket_window = Window.partitionBy("bucket").orderBy("fewest")
    previous_max = F.max("most").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = early.withColumn(
        "start", F.when(F.col("fewest") > previous_max, F.col("fewest"))
    )
    sub_bucket = F.xxhash64("bucket", F.max("start").over(bucket_window))
    return with_starts.withColumn("bucket", sub_bucket).drop("fewest", "most", "start")


def _iter_labelled_words(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with a ragged array of word hashes, labelled by occurrence number."""
    for batch in batches:
        for chunk in arrays.chunk_by_size(
            np.diff(_unpack_word_hashes(batch["words"])[1]), arrays.SLICE_BYTES
        ):
            words, offsets = _unpack_word_hashes(batch["words"][chunk])
            yield batch[chunk], hash_with_occurrences(words, offsets).view(
                np.int64
            ), offsets


def _count_shared_words(texts: DataFrame) -> np.ndarray:
    """Count word occurrences per hash bucket, returning 0 for buckets used by only one cluster."""

    def mask_unshared_counts(aggregates: np.ndarray) -> np.ndarray:
        counts, min_cluster, max_cluster = aggregates
        return counts * (min_cluster < max_cluster)

    cluster_words = texts.select("cluster", "words")
    reducers = (np.add, np.minimum, np.maximum)
    return aggregate_cells(
        cluster_words,
        _emit_word_counts,
        _NUM_WORD_BUCKETS,
        reducers,
        mask_unshared_counts,
    )


def _emit_word_counts(batches: Batches) -> Iterator[tuple]:
    for batch, words, offsets in _iter_labelled_words(batches):
        cluster = np.repeat(batch["cluster"].to_numpy(), np.diff(offsets))
        yield words % _NUM_WORD_BUCKETS, 1, cluster, cluster


def _extract_prefix_words(
    uses: Broadcast, similarity: float, short_words: int, batches: Batches
) -> Batches:
    """Yield each text's `max edit distance + 1` rarest words, omitting those unique to its cluster.

    Near-duplicates have almost identical prefixes, so each slice is pre-aggregated by word.
    """
    for batch, words, offsets in _iter_labelled_words(batches):
        lengths = np.diff(offsets)
        row_idx = arrays.offsets_to_row_indices(offsets)
        counts = uses.value[words % _NUM_WORD_BUCKETS]
        prefix_lengths = np.minimum(
            max_edit_distance(lengths, lengths, similarity) + 1, lengths
        )
        positions = arrays.concat_ranges(offsets[:-1], prefix_lengths)
        prefix_idx = np.lexsort((words, counts, row_idx))[positions]
        prefix_idx, positions = (
            prefix_idx[counts[prefix_idx] > 0],
            positions[counts[prefix_idx] > 0],
        )
        min_overlap = lengths - max_edit_distance(lengths, lengths, similarity)
        # Texts that require no word overlap share a dedicated bucket.
        unconstrained = np.flatnonzero(min_overlap <= 0)
        max_overlap = np.append(
            offsets[row_idx[prefix_idx] + 1] - positions, lengths[unconstrained]
        )
        bucket = np.append(words[prefix_idx], np.zeros_like(unconstrained))
        row_idx = np.append(row_idx[prefix_idx], unconstrained)
        keys = {
            "bucket": bucket,
            "cluster": batch["cluster"].take(row_idx),
            # A short text that may be similar to a long one counts as both.
            "is_short": lengths[row_idx] <= short_words,
            "is_long": lengths[row_idx] >= similarity * short_words,
        }
        values = {
            "nodes": batch["node"].take(row_idx),
            "fewest": min_overlap[row_idx],
            "most": max_overlap,
        }
        by_word = pa.table(keys | values).group_by(list(keys), use_threads=False)
        aggregated = by_word.aggregate(list(zip(values, ("list", "min", "max"))))
        yield from aggregated.rename_columns([*keys, *values]).to_batches()


def _split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return words.hashes(), words.offsets


def _compute_sketches(sketch: OrderMinHash, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        words, offsets = _split_and_hash_words(batch["text"])
        sketches = sketch.of(words, offsets).ravel()
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [
                    xxh3_128_digest(words[start:end])
                    for start, end in pairwise(offsets)
                ],
                "sketches": arrays.to_list_array(
                    sketches, np.arange(len(offsets)) * sketch.sketches
                ),
            }
        )


def _pack_word_hashes(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        words, offsets = _split_and_hash_words(batch["text"])
        packed = arrays.to_binary_array(words.astype(np.uint32), offsets)
        yield pa.record_batch(
            {"node": batch["node"], "sketches": batch["sketches"], "words": packed}
        )


def _unpack_word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_ragged_bytes(words)
    return data.view(np.uint32), offsets // 4


def _align_pairs(similarity: float, batches: Batches) -> Batches:
    for pairs in batches:
        words, offsets = _unpack_word_hashes(
            pa.concat_arrays([pairs["words"], pairs["pivot_words"]])
        )
        row_idx = np.arange(len(pairs))
        is_similar = are_similar(
            words, offsets, row_idx, row_idx + len(pairs), similarity
        )
        yield pa.record_batch({"a": pairs["node"], "b": pairs["pivot"]}).filter(
            is_similar
        )


def _align_tile(similarity: float, tile: pa.Table) -> pa.Table:
    """Return edges connecting the similar texts in a tile, skipping already connected pairs."""
    node, cluster, block = (
        tile[name].to_numpy() for name in ("node", "cluster", "block")
    )
    order_key = node if tile["first_block"][0] == tile["second_block"][0] else block
    words, offsets = _unpack_word_hashes(tile["words"].combine_chunks())
    pairs = np.argwhere(
        (order_key[:, None] < order_key)
        & _share_enough_words(words, offsets, similarity)
    )
    a, b = np.random.default_rng(0).permutation(_select_pairs_for_tile(tile, pairs)).T
    _, first_rows, cluster_idx = np.unique(
        cluster, return_index=True, return_inverse=True
    )
    root = first_rows[cluster_idx]
    batch_size = len(node)
    while (disconnected := root[a] != root[b]).any():
        (batch_a, a), (batch_b, b) = np.split(a[disconnected], [batch_size]), np.split(
            b[disconnected], [batch_size]
        )
        is_similar = are_similar(words, offsets, batch_a, batch_b, similarity)
        root = arrays.union_components(root, batch_a[is_similar], batch_b[is_similar])
        batch_size = 2 * batch_size
    return pa.table({"a": node[first_rows], "b": node[root[first_rows]]}).filter(
        root[first_rows] != first_rows
    )


def _select_pairs_for_tile(tile: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Return the row pairs that share a sketch and are assigned to this tile's bucket.

    A pair is assigned to the bucket holding its first shared sketch, and to any bucket it shares
    through a prefix word.
    """
    if not len(pairs):
        return pairs
    sketches = arrays.to_ragged_values(tile["sketches"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    origins, offsets = arrays.to_ragged_values(tile["origins"].combine_chunks())
    in_word_bucket = np.logical_or.reduceat(~np.isin(origins, sketches), offsets[:-1])
    a, b = pairs.T
    matches = sketches[a] == sketches[b]
    has_first_match = np.isin(sketches, origins)[a, matches.argmax(axis=1)]
    return pairs[
        matches.any(axis=1) & (has_first_match | in_word_bucket[a] & in_word_bucket[b])
    ]


def _share_enough_words(
    words: np.ndarray, offsets: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a pairwise mask of the texts with enough word overlap to possibly be similar.

    Overlap is an upper bound on the words an alignment can match. Words are hashed to matrix
    columns, and collisions can only overestimate the overlap.
    """
    lengths = np.diff(offsets)
    num_columns = min(8 * int(lengths.mean()) + 1, _MAX_FILTER_COLUMNS)
    counts = np.zeros((len(lengths), num_columns), np.float32)
    column_idx = (hash_with_occurrences(words, offsets) % num_columns).view(np.int64)
    np.add.at(
        counts.ravel(),
        arrays.offsets_to_row_indices(offsets) * num_columns + column_idx,
        np.float32(1),
    )
    unmatched = counts @ (counts == 0).astype(np.float32).T
    max_edits = max_edit_distance(lengths[:, None], lengths, similarity)
    return np.maximum(unmatched, unmatched.T) <= max_edits
