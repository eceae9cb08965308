"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into `m` segments, with one hash table per segment. If the Hamming distance
between two codes is less than `m * (r + 1)`, at least one segment differs by at most `r` bits
(Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).
Iteration `r` therefore probes every table at radius `r`, and a query is complete once its k-th
verified distance is below that bound.

The tables are partitioned into cells by each segment's leading bits, and skewed cells are salted
into multiple slices. A query is routed only to the cells within the search radius, where it probes
the remaining bits.
"""

from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.runtime import (
    Batches,
    iter_rows,
    map_batches,
    get_shuffle_partitions,
    workspace,
)
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

SLICE_ROWS = 16_384
QUERY_BLOCK_ROWS = 1_024

_PROBES_PER_STEP = 500_000
_CELL_KEY = ["segment", "cell"]
_CELL_SCHEMA = "segment bigint, cell bigint"
_NEIGHBOUR_SCHEMA = "code binary, neighbour_id bigint, distance int"


@dataclass(frozen=True)
class _Segments:
    """Segment layout for `width`-byte codes. A segment's first `cell_bits` bits are its cell id."""

    width: int
    count: int
    cell_bits: int

    @classmethod
    def suited_to(cls, width: int, rows: int) -> "_Segments":
        """Choose segments of about `log2(rows)` bits, so that each probe matches about one row."""
        count = ceil(8 * width / max(log2(rows + 1), 4))
        cell_bits = max(rows // SLICE_ROWS, 1).bit_length() - 1
        return cls(width, count, min(cell_bits, 8 * width // count))

    def bits(self, segment: int) -> range:
        start, end = (8 * self.width * i // self.count for i in (segment, segment + 1))
        return range(start, end)

    def key_bits(self, segment: int) -> int:
        return len(self.bits(segment)) - self.cell_bits

    def cells_and_keys(
        self, codes: np.ndarray, segment: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = np.unpackbits(codes, axis=1)[:, self.bits(segment)]
        return np.divmod(
            bits @ (1 << np.arange(bits.shape[1])[::-1]), 1 << self.key_bits(segment)
        )

    def matrix(self, codes: bytes | np.ndarray) -> np.ndarray:
        return np.frombuffer(codes, np.uint8).reshape(-1, self.width)


def sign_code(vector: Column) -> Column:
    """Quantize a vector to a binary code with one bit per component, set if it is positive.

    Bits are packed most significant first. Null and NaN components map to 0. Returns null for a
    null or empty vector.
    """

    def encode_hex_byte(start: Column) -> Column:
        def append_sign_bit(acc: Column, index: Column) -> Column:
            value = F.get(vector, index)
            return 2 * acc + F.when((value > 0) & ~F.isnan(value), 1).otherwise(0)

        byte = F.aggregate(F.sequence(start, start + 7), F.lit(0), append_sign_bit)
        return F.lpad(F.hex(byte), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_hex_byte
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id_col: str = "vec_id",
    code_col: str = "code",
) -> DataFrame:
    """Find the `k` nearest rows to each query by Hamming distance.

    Returns `(query_id, rank, neighbour_id, distance)`. Ranks start at 1, and ties are broken by
    ascending id. A query that is also in `rows` matches itself. If there are fewer than `k` rows,
    all are returned. Codes are binary values; shorter ones are right-padded with zeros. Rows and
    queries are deduplicated, and dropped if their id or code is null. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, rows = (
        df.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(code_col).alias("code")
        )
        for df in (queries, rows)
    )
    with workspace(rows.sparkSession) as persist_result:
        max_length = F.max(F.length("code"))
        inputs, widths = zip(
            *(materialize_with_metric(df, max_length) for df in (queries, rows))
        )
        width = max(w or 1 for w in widths)
        padded_code = F.rpad("code", width, F.lit(b"\0"))
        queries, rows = (df.dropna().withColumn("code", padded_code) for df in inputs)
        # Among rows with the same code, only the k smallest ids can appear in any query's top k.
        entries, num_entries = materialize_with_count(
            _top_k_distinct(rows, ["id"], k).drop("rank")
        )
        segments = _Segments.suited_to(width, num_entries)
        neighbours = _search(
            queries.select("code").distinct(), _index(entries, segments), segments, k
        )
        results = lookup_join(queries.distinct(), materialize(neighbours), ["code"])
        return persist_result(
            results.selectExpr("id AS query_id", "rank", "neighbour_id", "distance")
        )


def _top_k_distinct(rows: DataFrame, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the top `k` distinct rows per code with their `rank`. Also prunes before shuffling."""
    rank = F.dense_rank().over(Window.partitionBy("code").orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _index(entries: DataFrame, segments: _Segments) -> DataFrame:
    """Build the index with one row per slice, salting each cell in proportion to its row count."""
    schema = f"{_CELL_SCHEMA}, id bigint, code binary"
    assigned = materialize(
        map_batches(entries, partial(_assign_cells, segments), schema)
    )
    with_counts = lookup_join(
        assigned, materialize(assigned.groupBy(*_CELL_KEY).count()), _CELL_KEY
    )
    salt = F.pmod(F.xxhash64("id", "code"), F.ceil(F.col("count") / SLICE_ROWS))
    slices = with_counts.withColumn("slice", salt).groupBy(*_CELL_KEY, "slice")
    return materialize(
        slices.applyInArrow(_pack_cell, f"{_CELL_SCHEMA}, ids binary, codes binary")
    )


def _search(
    codes: DataFrame, index: DataFrame, segments: _Segments, k: int
) -> DataFrame:
    """Find the `k` nearest rows to each code by incrementally increasing the search radius.

    Until a code has `k` neighbours, a placeholder row with a null neighbour ranks last and the
    `kth` distance is null.
    """
    null_cols = [
        "bigint(NULL) AS neighbour_id",
        "int(NULL) AS distance",
        "int(NULL) AS kth",
    ]
    pending = materialize(codes).selectExpr("code", "1 AS rank", *null_cols)
    completed = []
    max_radius = ceil(8 * segments.width / segments.count)
    for radius in range(max_radius + 1):
        schema = f"{_CELL_SCHEMA}, queries binary, limits binary"
        routed = map_batches(
            pending.filter("rank = 1"),
            partial(_route_queries, segments, radius),
            schema,
        )
        joined = index.join(routed.hint("merge"), _CELL_KEY)
        joined = joined.repartition(
            get_shuffle_partitions(codes.sparkSession), F.xxhash64(*joined.columns)
        )
        candidates = map_batches(
            joined, partial(_probe_cells, segments, radius, k), _NEIGHBOUR_SCHEMA
        )
        order_by = [F.asc_nulls_last("distance"), "neighbour_id"]
        kth_distance = F.max(F.when(F.col("rank") == k, F.col("distance"))).over(
            Window.partitionBy("code")
        )
        is_complete = (F.col("kth") < segments.count * (radius + 1)).eqNullSafe(True)
        ranked, num_pending = materialize_with_metric(
            _top_k_distinct(
                candidates.union(pending.select(*candidates.columns)), order_by, k
            )
            .withColumn("kth", kth_distance)
            .withColumn("open", ~is_complete & (radius < max_radius)),
            F.count_if("open"),
        )
        completed.append(ranked.filter("NOT open AND neighbour_id IS NOT NULL"))
        pending = ranked.filter("open")
        if not num_pending:
            break
    return reduce(DataFrame.union, completed)


def _assign_cells(segments: _Segments, batches: Batches) -> Batches:
    for batch in batches:
        codes = segments.matrix(arrays.to_ragged_bytes(batch["code"])[0])
        for segment in range(segments.count):
            cells, _ = segments.cells_and_keys(codes, segment)
            key_cols = {"segment": np.full(len(cells), segment), "cell": cells}
            yield pa.record_batch(key_cols | {"id": batch["id"], "code": batch["code"]})


def _pack_cell(rows: pa.Table) -> pa.Table:
    ids = rows["id"].to_numpy()
    codes = arrays.to_ragged_bytes(rows["code"].combine_chunks())[0]
    key_cols = {name: rows[name][:1] for name in _CELL_KEY}
    return pa.table(key_cols | {"ids": [ids.tobytes()], "codes": [codes.tobytes()]})


def _route_queries(segments: _Segments, radius: int, batches: Batches) -> Batches:
    """Route blocks of queries to every cell within Hamming distance `radius` of their own cell."""
    masks = np.concatenate(
        [
            _generate_flip_masks(segments.cell_bits, weight)
            for weight in range(radius + 1)
        ]
    )
    block_size = max(min(QUERY_BLOCK_ROWS, _PROBES_PER_STEP // len(masks)), 1)
    for block in (
        batch.slice(i, block_size)
        for batch in batches
        for i in range(0, len(batch), block_size)
    ):
        codes = segments.matrix(arrays.to_ragged_bytes(block["code"])[0])
        max_distances = block["kth"].fill_null(8 * segments.width).to_numpy()
        for segment in range(segments.count):
            cells = (
                segments.cells_and_keys(codes, segment)[0][:, None] ^ masks
            ).ravel()
            order = np.argsort(cells, kind="stable")
            offsets = arrays.find_run_offsets(cells[order])
            query_idx = order // len(masks)
            yield pa.record_batch(
                {
                    "segment": np.full(len(offsets) - 1, segment),
                    "cell": cells[order[offsets[:-1]]],
                    "queries": arrays.to_binary_array(
                        codes[query_idx].ravel(), offsets * segments.width
                    ),
                    "limits": arrays.to_binary_array(max_distances[query_idx], offsets),
                }
            )


def _probe_cells(segments: _Segments, radius: int, k: int, batches: Batches) -> Batches:
    """Yield the top `k` rows per query and slice whose segment differs by exactly `radius` bits.

    Rows farther than a query's current k-th distance cannot enter its top `k`, so they are pruned.
    """
    for row in iter_rows(batches):
        ids = np.frombuffer(row["ids"], np.int64)
        segment = row["segment"]
        codes = segments.matrix(row["codes"])
        queries = segments.matrix(row["queries"])
        table = _DirectAddressTable(
            segments.cells_and_keys(codes, segment)[1], segments.key_bits(segment)
        )
        cells, keys = segments.cells_and_keys(queries, segment)
        remaining_radius = radius - np.bitwise_count(cells ^ row["cell"]).astype(
            np.int64
        )
        for query_idx, code_idx in table.matches(keys, remaining_radius):
            distance = np.bitwise_count(queries[query_idx] ^ codes[code_idx]).sum(
                axis=1, dtype=np.int32
            )
            in_range = np.flatnonzero(
                distance <= np.frombuffer(row["limits"], np.int32)[query_idx]
            )
            top_k = in_range[
                _top_k_indices_per_query(
                    query_idx[in_range], distance[in_range], ids[code_idx[in_range]], k
                )
            ]
            offsets = np.arange(len(top_k) + 1) * segments.width
            yield pa.record_batch(
                {
                    "code": arrays.to_binary_array(
                        queries[query_idx[top_k]].ravel(), offsets
                    ),
                    "neighbour_id": ids[code_idx[top_k]],
                    "distance": distance[top_k],
                }
            )


def _top_k_indices_per_query(
    query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` smallest distinct `(distance, id)` pairs for each query."""
    order = np.lexsort((ids, distance, query))
    run_offsets = [
        arrays.find_run_offsets(column[order]) for column in (query, distance, ids)
    ]
    is_run_start = np.zeros(len(order) + 1, bool)
    is_run_start[np.concatenate(run_offsets)] = True
    order = order[is_run_start[:-1]]
    offsets = arrays.find_run_offsets(query[order])
    return order[arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


class _DirectAddressTable:
    """A direct-address table that maps keys of `bits` bits to row indices."""

    def __init__(self, keys: np.ndarray, bits: int):
        self._bits = bits
        self._rows = np.argsort(keys)
        self._sizes = np.bincount(keys, minlength=1 << bits)
        self._starts = arrays.lengths_to_offsets(self._sizes)

    def matches(self, keys: np.ndarray, distances: np.ndarray):
        """Yield bounded chunks of `(key indices, row indices)` at exactly each key's distance."""
        for distance in np.unique(distances).tolist():
            masks = _generate_flip_masks(self._bits, distance)
            key_idx = np.flatnonzero(distances == distance)
            for key_chunk in arrays.chunk_by_size(
                np.full(len(key_idx), len(masks)), _PROBES_PER_STEP
            ):
                probes = keys[key_idx[key_chunk], None] ^ masks
                starts = self._starts[probes]
                sizes = self._sizes[probes]
                match_counts = sizes.sum(axis=1)
                for chunk in arrays.chunk_by_size(match_counts, _PROBES_PER_STEP):
                    row_idx = self._rows[
                        arrays.concat_ranges(
                            starts[chunk].ravel(), sizes[chunk].ravel()
                        )
                    ]
                    yield np.repeat(
                        key_idx[key_chunk][chunk], match_counts[chunk]
                    ), row_idx


@cache
def _generate_flip_masks(bits: int, weight: int) -> np.ndarray:
    """Return all bitmasks of width `bits` with exactly `weight` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << bit for bit in range(bits)], weight)), np.int64
    )
