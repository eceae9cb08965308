"""Byte-level BPE that encodes each distinct word in the corpus once.

1. Texts are split into pre-tokens ("words"). Before any shuffle, each block of texts is dictionary
   encoded into its distinct words and a layout: the dictionary slot of the word at each position.
2. Words are hash partitioned, so all requests for a word reach the same shard. The word is encoded
   there once, and its token ids are joined back to each requesting block.
3. Each block reassembles its texts' token ids by position.

A word is shuffled once per block regardless of its frequency, so common words cause no hot keys.
The words that a block sends to one shard are packed into one compressed row, which keeps the
intermediate data close to the size of the compressed corpus. Decoding looks up ids in a broadcast
table of token bytes.
"""

import zlib
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, groupby, pairwise
from math import ceil
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.rows import sanitize_text
from cointrail.llm.runtime import (
    Batches,
    iter_rows,
    map_batches,
    materialize_bucketed,
    ship_package,
    get_shuffle_partitions,
)

# The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_WORDS = 3_000_000
WORDS_PER_SHARD = 400_000

# A dictionary entry uses as much memory as several layout positions.
_POSITIONS_PER_SLOT = 8
_BLOCK_SCHEMA = "row_ids array<bigint>, lengths binary, layout binary, word_count bigint, words binary"
_REQUEST_SCHEMA = "shard int, block bigint, slots binary, words binary"
_RESPONSE_SCHEMA = "block bigint, slots binary, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, and the pattern that splits a text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(b64decode, fields[0::2]), map(int, fields[1::2]))), pattern
        )

    @cached_property
    def word_encoder(self) -> tiktoken.Encoding:
        """An encoder that treats its whole input as a single word."""
        return tiktoken.Encoding(
            "word", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def splitter(self) -> regex.Pattern:
        """Compile the split pattern. `regex` may support a newer Unicode version than `tiktoken`,
        so letters and numbers unknown to `tiktoken` are excluded from those character classes.
        """
        pattern = self.pattern
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        characters = (
            np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
        )
        for char_class in (r"\p{L}", r"\p{N}"):
            regex_chars = "".join(regex.findall(f"{char_class}+", characters))
            probe = tiktoken.Encoding(
                "probe",
                pat_str=f"{char_class}+",
                mergeable_ranks=byte_ranks,
                special_tokens={},
            )
            tiktoken_chars = bytes(probe.encode_ordinary(regex_chars)).decode()
            code_points = np.array(
                sorted(map(ord, set(regex_chars) - set(tiktoken_chars))), np.int64
            )
            runs = pairwise(
                arrays.find_run_offsets(code_points - np.arange(len(code_points)))
            )
            if excluded := "".join(
                f"{chr(code_points[start])}-{chr(code_points[end - 1])}"
                for start, end in runs
            ):
                pattern = pattern.replace(
                    char_class,
                    f"[{char_class}--[{excluded[0]}-{excluded[-1]}&&[{excluded}]]]",
                )
        return regex.compile(pattern, regex.VERSION1)

    def token_table(self) -> pa.Array:
        """Return token bytes indexed by id, plus a final replacement character for unknown ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)]
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every row of `docs`, returning the id column and the text's token ids in `ids`.

    No special tokens are used. Null or empty text produces no tokens. Rows with null or duplicate
    ids are encoded normally, and other columns are ignored. A block holds about `block_words` words.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    blocks = map_batches(
        texts,
        partial(_build_word_blocks, vocabulary.splitter(), block_words),
        _BLOCK_SCHEMA,
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    # Layouts are the bulk of the data. Bucket them so the join with the responses doesn't shuffle them.
    blocks = materialize_bucketed(blocks, "block")
    word_count = blocks.agg(F.sum("word_count")).first()[0] or 0
    shard_count = max(ceil(word_count / WORDS_PER_SHARD), get_shuffle_partitions(spark))
    requests = map_batches(
        blocks.select("block", "words"),
        partial(_build_shard_requests, shard_count),
        _REQUEST_SCHEMA,
    )
    requests_by_shard = requests.repartitionById(
        shard_count, "shard"
    ).sortWithinPartitions("shard")
    encoder = partial(_encode_shard_requests, spark.sparkContext.broadcast(vocabulary))
    responses = map_batches(requests_by_shard, encoder, _RESPONSE_SCHEMA)
    response_list = F.collect_list(F.struct("slots", "ids"))
    responses_by_block = responses.groupBy("block").agg(response_list.alias("answers"))
    joined = blocks.drop("words").join(
        responses_by_block.hint("merge"), "block", "left"
    )
    return map_batches(joined, _reassemble_token_ids, "id bigint, ids array<int>").toDF(
        id_col, "ids"
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids to bytes, adding or replacing the `decoded` column.

    The token table is only as large as the vocabulary, so it is broadcast to every task. A null
    list decodes to empty bytes, and a null or unknown id to U+FFFD.
    """
    ship_package(encoded.sparkSession)
    broadcast_table = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        table = broadcast_table.value
        chunks = [pa.array([], pa.binary())]
        ids, offsets = arrays.to_ragged_values(id_lists)
        for rows in arrays.chunk_by_size(np.diff(offsets), arrays.SLICE_BYTES):
            bounds = offsets[rows.start : rows.stop + 1]
            chunk_ids = ids[bounds[0] : bounds[-1]]
            indices = np.where(
                (chunk_ids >= 0) & (chunk_ids < len(table)), chunk_ids, len(table) - 1
            )
            data, byte_offsets = arrays.to_ragged_bytes(
                table.take(indices.astype(np.int32))
            )
            chunks.append(
                arrays.to_binary_array(data, byte_offsets[bounds - bounds[0]])
            )
        return pa.concat_arrays(chunks)

    return encoded.withColumn("decoded", decode_ids(ids_col))


class _WordBlock:
    """A dictionary-encoded block of texts. Each distinct word is stored once, in a numbered slot."""

    def __init__(self):
        self.slots = defaultdict(count().__next__)
        self.layout = array("I")
        self.row_ids, self.lengths = [], []

    def add(self, row_id: int | None, words: list[str]) -> None:
        self.layout.extend(map(self.slots.__getitem__, words))
        self.row_ids.append(row_id)
        self.lengths.append(len(words))

    def load(self) -> int:
        return max(
            len(self.layout),
            _POSITIONS_PER_SLOT * (len(self.slots) + len(self.row_ids)),
        )

    def row(self) -> pa.RecordBatch:
        # Assign the lowest slots to the most frequent words so that the layout compresses well.
        layout = np.frombuffer(self.layout, np.uint32)
        words = list(self.slots)
        order = np.argsort(-np.bincount(layout), kind="stable")
        return pa.record_batch(
            {
                "row_ids": pa.array([self.row_ids], pa.list_(pa.int64())),
                "lengths": [_pack_numbers(self.lengths)],
                "layout": [_pack_numbers(np.argsort(order).astype(np.uint32)[layout])],
                "word_count": [len(words)],
                "words": [
                    _pack_words([words[slot].encode() for slot in order.tolist()])
                ],
            }
        )


def _build_word_blocks(
    splitter: regex.Pattern, block_words: int, batches: Batches
) -> Batches:
    block = _WordBlock()
    for batch in arrays.slice_batches(batches):
        for row_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            block.add(row_id, splitter.findall(text))
            if block.load() >= block_words:
                yield block.row()
                block = _WordBlock()
    if block.row_ids:
        yield block.row()


def _build_shard_requests(shard_count: int, batches: Batches) -> Batches:
    """Hash partition each block's words into one request per shard."""
    for row in iter_rows(batches):
        words = np.array(_unpack_words(row["words"]), object)
        shard_ids = np.fromiter(map(zlib.crc32, words), np.int64) % shard_count
        order = np.argsort(shard_ids, kind="stable")
        groups = [
            order[start:end]
            for start, end in pairwise(arrays.find_run_offsets(shard_ids[order]))
        ]
        if groups:
            yield pa.record_batch(
                {
                    "shard": pa.array(
                        [shard_ids[slots[0]] for slots in groups], pa.int32()
                    ),
                    "block": [row["block"]] * len(groups),
                    "slots": [
                        _pack_numbers(np.diff(slots, prepend=0)) for slots in groups
                    ],
                    "words": [_pack_words(words[slots]) for slots in groups],
                }
            )


def _encode_shard_requests(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Encode each shard's requests. Response ids are offset by 1 so that 0 terminates each word."""
    encode_word = vocabulary.value.word_encoder.encode_ordinary
    for _, requests in groupby(iter_rows(batches), itemgetter("shard")):
        cache: dict[bytes, bytes] = {}
        for request in requests:
            words = _unpack_words(request["words"])
            for word in words:
                if word not in cache:
                    cache[word] = array(
                        "i", [*encode_word(word.decode()), -1]
                    ).tobytes()
            ids = _pack_numbers(
                np.frombuffer(b"".join(map(cache.get, words)), np.int32) + 1
            )
            yield pa.record_batch(
                {"block": [request["block"]], "slots": [request["slots"]], "ids": [ids]}
            )


def _reassemble_token_ids(batches: Batches) -> Batches:
    for block in iter_rows(batches):
        ids, starts, sizes = _index_ids_by_slot(block["answers"] or [])
        layout = _unpack_numbers(block["layout"])
        lengths = _unpack_numbers(block["lengths"])
        offsets = arrays.lengths_to_offsets(lengths)
        for rows in arrays.chunk_by_size(lengths + 1, arrays.SLICE_BYTES):
            bounds = offsets[rows.start : rows.stop + 1]
            slots = layout[bounds[0] : bounds[-1]]
            tokens = ids[arrays.concat_ranges(starts[slots], sizes[slots])]
            token_offsets = arrays.lengths_to_offsets(sizes[slots])[bounds - bounds[0]]
            row_ids = pa.array(block["row_ids"][rows], pa.int64())
            yield pa.record_batch(
                {"id": row_ids, "ids": arrays.to_list_array(tokens, token_offsets)}
            )


def _index_ids_by_slot(
    responses: list[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all token ids in the responses, with each slot's start offset and token count."""
    empty = [np.zeros(0, np.int32)]
    slots = np.concatenate(
        empty + [_unpack_numbers(response["slots"]).cumsum() for response in responses]
    )
    ids = (
        np.concatenate(
            empty + [_unpack_numbers(response["ids"]) for response in responses]
        )
        - 1
    )
    ends = np.flatnonzero(ids < 0)
    sizes = np.diff(ends, prepend=-1) - 1
    slot_order = np.argsort(slots)
    return ids, (ends - sizes)[slot_order], sizes[slot_order]


def _pack_numbers(numbers: Sequence[int]) -> bytes:
    """Compress 32-bit integers, split into byte planes (low bytes first) to group similar bytes."""
    planes = np.asarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return planes.T.flatten().view("<i4")


def _pack_words(words: Sequence[bytes]) -> bytes:
    """Compress words, terminating each with 0xFF, which never occurs in UTF-8."""
    return zstandard.compress(b"\xff".join([*words, b""]))


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(b"\xff")[:-1]
