"""Pack related documents into training sequences using lexical retrieval.

Each window starts with a seed document and is filled greedily with the unused documents that have
the highest BM25 scores for that seed across the corpus. A document that overflows the window is
split, and its remainder seeds another window.

Seeds are processed in passes. Each pass broadcasts a batch of seeds to every index shard and merges
their top neighbours. Seeds then claim documents in order, skipping those already assigned. A seed
that cannot fill its window claims nothing and is retried in a later pass, so it never falls back to
a lower-scoring neighbour. Once the remaining documents fit in one shard, a single task packs them,
and only the final sequence can be short.

To avoid an anti-join against used documents on every pass, tasks filter them out with a bitmap. The
pool is compacted whenever it halves in size, which costs at most one full copy in total.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cointrail.llm import arrays, bm25
from cointrail.llm.packing_progress import Progress
from cointrail.llm.retrieval import ROW_BYTES, best_neighbours, group_hits_by_query
from cointrail.llm.rows import KEY_SCHEMA, assign_unique_keys, select_keyed_texts
from cointrail.llm.runtime import (
    Batches,
    map_batches,
    materialize_bucketed,
    release_broadcasts,
    get_shuffle_partitions,
    workspace,
)
from cointrail.llm.tallies import aggregate_cells
from cointrail.llm.vocabularies import TextEncoder
from cointrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    new_scoped_path,
)

SHARD_BYTES = 6 * 1024 * 1024

# Per-pass memory limits. Seeds that don't fit are deferred to a later pass.
SEEDS_PER_PASS = 2_048
TERMS_PER_PASS = 2_000_000
HITS_PER_PASS = 2**20

_SEQUENCE_BITS = 32
# A run is a contiguous series of pieces, identified by its first node and split into sequences.
# `unused` is the number of tokens remaining in the document before the piece is taken.
_PLAN_COLUMNS = ("run", "position", "node", "unused", "length")
_PLAN_SCHEMA = ", ".join(f"{name} bigint" for name in _PLAN_COLUMNS)


def pack_related_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into pieces that fill sequences of at most `window` tokens.

    Each document is encoded as its token ids followed by `end_id` (`doc_tokens` in total), and each
    token belongs to exactly one piece. A piece has its document's id column, its `start` and
    `length` in that document, its `sequence_id`, its contiguous `offset` in that sequence, and its
    `ids` as little-endian uint32. Sequence ids are not consecutive. Ties go to the smaller id.

    A null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are packed
    normally, and other columns are ignored. A task holds one shard of about `shard_bytes` at a
    time. Every seed is scored against all shards, so the cost is quadratic in corpus size.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    sc = docs.sparkSession.sparkContext
    with workspace(docs.sparkSession) as persist_result:
        texts = select_keyed_texts(
            assign_unique_keys(docs.select(id_col, text_col), id_col), text_col
        )
        stored = _encode_texts(texts, encoder, end_id)
        corpus_stats = sc.broadcast(_compute_corpus_statistics(stored))
        plan = _build_packing_plan(stored, corpus_stats, window, shard_bytes)
        start = F.col("doc_tokens") - F.col("unused")
        sequence_id = F.shiftleft("run", _SEQUENCE_BITS) + F.expr(
            f"position div {window}"
        )
        return persist_result(
            stored.join(plan.hint("shuffle_hash"), "key").select(
                F.col("key.id").alias(id_col),
                start.alias("start"),
                "length",
                "doc_tokens",
                sequence_id.alias("sequence_id"),
                (F.col("position") % window).alias("offset"),
                F.substring("ids", 4 * start + 1, 4 * F.col("length")).alias("ids"),
            )
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into unpadded `(sequence_id, length, ids)` rows."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(ordered_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids.alias("ids")
    )


def fill_windows(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[tuple[int, int, int]]:
    """Fill successive windows greedily, yielding `(document, start, length)` for each piece."""
    penalty = np.zeros(len(lengths))
    capacity, neighbour_scores = window, penalty
    for _ in lengths:
        document = int((neighbour_scores + penalty).argmax())
        penalty[document] = -np.inf
        start, is_seed = 0, False
        while start < lengths[document]:
            length = min(capacity, lengths[document] - start)
            is_seed = capacity == window
            yield document, start, length
            start = start + length
            capacity = capacity - length or window
        if is_seed:
            neighbour_scores = score_fn(document)


def _compute_corpus_statistics(stored: DataFrame) -> bm25.CorpusStatistics:
    """Compute BM25 statistics, collecting one count per term bucket regardless of corpus size."""
    sums = aggregate_cells(
        stored.select("bag"), _emit_document_frequencies, bm25.NUM_TERM_BUCKETS + 2
    )
    num_docs, num_terms = sums[bm25.NUM_TERM_BUCKETS :].tolist()
    return bm25.CorpusStatistics(
        num_docs, num_terms / max(num_docs, 1), sums[: bm25.NUM_TERM_BUCKETS]
    )


def _emit_document_frequencies(batches: Batches) -> Iterator[tuple]:
    """Yield per-bucket document frequencies, plus document and term totals in two extra buckets."""
    for batch in batches:
        yield bm25.distinct_terms(batch["bag"])[0] % bm25.NUM_TERM_BUCKETS, 1
        yield [bm25.NUM_TERM_BUCKETS, bm25.NUM_TERM_BUCKETS + 1], [
            len(batch),
            bm25.count_terms(batch["bag"]),
        ]


def _assign_node_ids(keys: DataFrame) -> DataFrame:
    """Return `(key, node)` with consecutive zero-based node ids in key order."""
    sorted_keys = materialize(
        keys.orderBy("key").select(
            "key",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        )
    )
    partition_stats = sorted(
        sorted_keys.groupBy("part").agg(F.min("at"), F.count("*")).collect()
    )
    offsets = arrays.lengths_to_offsets(
        [count for _, _, count in partition_stats]
    ).tolist()
    shifts = [
        (partition, offset - min_id)
        for (partition, min_id, _), offset in zip(partition_stats, offsets)
    ]
    shifts = F.broadcast(_create_local_df(keys, shifts, ("part", "shift")))
    return sorted_keys.join(shifts, "part").selectExpr("key", "`at` + shift AS node")


def _create_local_df(
    reference_df: DataFrame, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return reference_df.sparkSession.createDataFrame(
        pa.table(list(columns), list(column_names))
    )


def _encode_texts(texts: DataFrame, encoder: TextEncoder, end_id: int) -> DataFrame:
    """Materialize each text's node id, token ids, bag of words and sizes.

    This avoids tokenizing or shuffling the texts again on each pass.
    """
    spark = texts.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    node_ids = _assign_node_ids(texts.select("key"))
    # Match the join key types exactly so the join and the bucketing share one shuffle of the texts.
    texts = texts.withColumn("key", F.col("key").cast(node_ids.schema["key"].dataType))
    partitioned = texts.repartition(get_shuffle_partitions(spark), "key")
    with_node_ids = partitioned.join(node_ids.hint("shuffle_hash"), "key")
    with_sizes = with_node_ids.withColumn("size", F.octet_length("text") + ROW_BYTES)
    schema = (
        "node bigint, size int, ids binary, doc_tokens bigint, bag binary, terms bigint"
    )
    encoded = map_batches(
        with_sizes,
        partial(_encode, broadcast_encoder, end_id),
        f"{KEY_SCHEMA}, {schema}",
    )
    stored = materialize_bucketed(encoded, "key")
    broadcast_encoder.destroy()
    return stored


def _encode(encoder: Broadcast, end_id: int, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        tokens, offsets = encoder.value.encode(batch["text"])
        tokens = np.insert(tokens, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        bags = bm25.to_bags_of_words(batch["text"])
        yield (
            batch.drop_columns("text")
            .append_column("ids", arrays.to_binary_array(tokens.astype("<u4"), offsets))
            .append_column("doc_tokens", pa.array(np.diff(offsets)))
            .append_column("bag", bags)
            .append_column("terms", pa.array(np.diff(bm25.distinct_terms(bags)[1])))
        )


def _build_packing_plan(
    stored: DataFrame, corpus_stats: Broadcast, window: int, shard_bytes: int
) -> DataFrame:
    """Return one row per piece, with `_PLAN_COLUMNS` and the `key` of its document."""
    spark = stored.sparkSession
    plan_path = new_scoped_path(spark)
    batch_size = SEEDS_PER_PASS
    pool = stored.selectExpr(
        "key", "node", "size", "terms", "doc_tokens AS unused", "bag"
    )
    progress = Progress.start(corpus_stats.value.documents)

    def append_to_plan(pieces: DataFrame) -> tuple[DataFrame, int, int]:
        """Append `pieces` and return the updated plan with the bytes and tokens they consume."""
        keyed_pieces = pool.select("key", "node", "size").join(
            F.broadcast(pieces), "node"
        )
        observation = Observation()
        metrics = F.expr("sum(if(length = unused, size, 0)) AS size"), F.expr(
            "sum(length) AS tokens"
        )
        keyed_pieces.repartition(1).observe(observation, *metrics).drop(
            "size"
        ).write.parquet(plan_path, "append")
        plan = spark.read.schema(f"{KEY_SCHEMA}, {_PLAN_SCHEMA}").parquet(plan_path)
        return plan, observation.get["size"] or 0, observation.get["tokens"] or 0

    def plan_final_shard(shard: pa.Table) -> pa.Table:
        return _plan_shard(shard, corpus_stats.value, window)

    pool_bytes, pool_tokens = pool.agg(F.sum("size"), F.sum("unused")).first()
    materialized_bytes = pool_bytes
    while True:
        if not pool_tokens or pool_bytes <= shard_bytes or pool_tokens <= window:
            remaining = _filter_remaining(
                pool.select("node", "unused", "bag"), progress
            )
            return append_to_plan(
                materialize(
                    _apply_in_single_task(remaining, plan_final_shard, _PLAN_SCHEMA)
                )
            )[0]
        release_broadcasts(spark)
        if 2 * pool_bytes <= materialized_bytes:
            pool, materialized_bytes = (
                materialize(_filter_remaining(pool, progress)),
                pool_bytes,
            )
        # Request at most half of the remaining tokens so seeds have enough candidates.
        seeds, queries = _select_seeds(
            pool, progress, max(min(batch_size, pool_tokens // (2 * window)), 1)
        )
        search_progress = progress.without_rests(
            {seed.node for seed in seeds if seed.is_rest}
        )
        # `window` hits can fill any window, so a pass with a single seed always succeeds.
        top_k = min(max(HITS_PER_PASS, window) // len(seeds) + 1, len(seeds) * window)
        hit_lists = best_neighbours(
            pool, queries, corpus_stats, top_k, shard_bytes, search_progress.unused_rows
        )
        pieces, num_deferred = _plan_seeds_on_executor(seeds, hit_lists, window)
        queries.destroy()
        _, consumed_bytes, consumed_tokens = append_to_plan(pieces)
        pool_bytes = pool_bytes - consumed_bytes
        pool_tokens = pool_tokens - consumed_tokens
        progress = progress.after(
            pieces.selectExpr("node", "unused - length AS left").toArrow()
        )
        # When seeds contend for the same documents, shrink the batch so each gets more hits.
        batch_size = (
            len(seeds) // 2
            if 2 * num_deferred > len(seeds)
            else min(2 * batch_size or 1, SEEDS_PER_PASS)
        )


def _filter_remaining(pool: DataFrame, progress: Progress) -> DataFrame:
    return map_batches(pool, progress.unused_rows, pool.schema.simpleString())


def _apply_in_single_task(
    rows: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `step` to all rows in one executor task. Pass or shard limits keep the input small."""
    return (
        rows.withColumn("group", F.lit(0)).groupBy("group").applyInArrow(step, schema)
    )


def _select_seeds(
    pool: DataFrame, progress: Progress, count: int
) -> tuple[list, Broadcast]:
    """Return the next seeds and their queries: split documents first, then the lowest node ids."""
    nodes = progress.next_nodes(count)
    ranked_nodes = [
        (rank, node, progress.rests.get(node, 0)) for rank, node in enumerate(nodes)
    ]
    candidates = pool.join(
        F.broadcast(_create_local_df(pool, ranked_nodes, ("turn", "node", "rest"))),
        "node",
    )
    unused_expr = "if(rest > 0, rest, unused) AS unused"
    sizes = candidates.selectExpr(
        "turn", "node", unused_expr, "terms", "rest > 0 AS is_rest"
    )
    seeds = sorted(sizes.coalesce(1).collect())
    seeds = seeds[
        next(
            arrays.chunk_by_size(
                np.array([seed.terms for seed in seeds]), TERMS_PER_PASS
            )
        )
    ]
    bags = candidates.filter(F.col("turn") < len(seeds)).select("turn", "bag")
    fields = _apply_in_single_task(
        bags, _pack_queries, "type string, data binary"
    ).collect()
    queries = bm25.Queries(*(np.frombuffer(field.data, field.type) for field in fields))
    return seeds, pool.sparkSession.sparkContext.broadcast(queries)


def _pack_queries(bags: pa.Table) -> pa.Table:
    sorted_bags = bags.sort_by("turn")["bag"].combine_chunks()
    fields = vars(bm25.Queries.of(*bm25.distinct_terms(sorted_bags))).values()
    dtypes = [field.dtype.str for field in fields]
    data = [field.tobytes() for field in fields]
    return pa.table({"type": dtypes, "data": data})


def _plan_seeds_on_executor(
    seeds: list, hit_lists: DataFrame, window: int
) -> tuple[DataFrame, int]:
    """Run `_plan_seed_windows` on an executor to avoid collecting the hits to the driver."""

    def plan_windows(hits: pa.Table) -> pa.Table:
        pieces, num_deferred = _plan_seed_windows(
            seeds, group_hits_by_query(hits, len(seeds)), window
        )
        columns = np.array(pieces, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T
        return pa.table(
            [*columns, np.full(len(pieces), num_deferred)], [*_PLAN_COLUMNS, "waiting"]
        )

    # Add a sentinel row so long seeds still fill windows when there are no hits.
    hit_lists = hit_lists.union(hit_lists.sparkSession.sql("SELECT -1L, X''"))
    plan = _apply_in_single_task(
        hit_lists, plan_windows, f"{_PLAN_SCHEMA}, waiting bigint"
    )
    pieces, num_deferred = materialize_with_metric(
        plan, F.coalesce(F.max("waiting"), F.lit(len(seeds)))
    )
    return pieces.drop("waiting"), num_deferred


def _plan_seed_windows(
    seeds: list, hit_lists: list[np.ndarray], window: int
) -> tuple[list[tuple], int]:
    """Return `_PLAN_COLUMNS` rows for the seeds' full windows, and the number of deferred seeds."""
    pieces, assigned, num_deferred = [], set(), 0
    for seed, hits in zip(seeds, hit_lists):
        if seed.node in assigned:
            continue
        members, capacity = [(seed.node, seed.unused)], -seed.unused % window
        for node, unused in zip(hits["node"].tolist(), hits["unused"].tolist()):
            if capacity <= 0:
                break
            if node != seed.node and node not in assigned:
                members.append((node, unused))
                capacity -= unused
        if capacity > 0:
            # Defer the seed, but still emit any windows it can fill on its own.
            members, num_deferred = members[:1], num_deferred + 1
            if seed.unused < window:
                continue
        assigned.update(node for node, _ in members)
        position = 0
        end = sum(unused for _, unused in members) // window * window
        for node, unused in members:
            while unused and position < end:
                length = min(unused, window - position % window)
                pieces.append((seed.node, position, node, unused, length))
                position, unused = position + length, unused - length
    return pieces, num_deferred


def _plan_shard(
    shard: pa.Table, corpus_stats: bm25.CorpusStatistics, window: int
) -> pa.Table:
    shard = shard.sort_by("node")
    node = shard["node"].to_numpy()
    unused = shard["unused"].to_numpy()
    index = bm25.InvertedIndex(shard["bag"].combine_chunks(), corpus_stats)
    document, start, length = np.array(
        list(fill_windows(unused.tolist(), index.scores, window))
    ).T
    run = np.full(len(length), node[0])
    position = arrays.lengths_to_offsets(length)[:-1]
    return pa.table(
        [run, position, node[document], unused[document] - start, length],
        list(_PLAN_COLUMNS),
    )
