"""Tests for packing progress against reference counts of unused tokens per document."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cointrail.llm.packing_progress import Progress

PIECES_SCHEMA = pa.schema([("node", "int64"), ("left", "int64")])


def count_unused_tokens(progress: Progress, lengths: list[int]) -> dict[int, int]:
    batch = pa.record_batch({"node": range(len(lengths)), "unused": lengths})
    unused_table = pa.Table.from_batches(progress.unused_rows([batch[:3], batch[3:]]))
    return dict(zip(*unused_table.to_pydict().values()))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=20),
    st.lists(st.lists(st.integers(0, 19), max_size=30), min_size=1),
    st.integers(1, 25),
)
def test_partially_packed_documents_come_first_and_fully_packed_are_skipped(
    lengths, passes, count
):
    progress = Progress.start(len(lengths))
    remaining = dict(enumerate(lengths))
    for nodes in passes:
        pieces = []
        for node in filter(remaining.get, nodes):
            remaining[node] -= 1
            pieces.append({"node": node, "left": remaining[node]})
        progress = progress.after(pa.Table.from_pylist(pieces, PIECES_SCHEMA))
        unstarted = {
            node: tokens
            for node, tokens in remaining.items()
            if tokens == lengths[node]
        }
        partially_packed = {
            node: tokens
            for node, tokens in remaining.items()
            if 0 < tokens < lengths[node]
        }
        assert progress.next_nodes(count) == [*partially_packed, *unstarted][:count]
        assert count_unused_tokens(progress, lengths) == partially_packed | unstarted
        assert (
            count_unused_tokens(progress.without_rests(set(partially_packed)), lengths)
            == unstarted
        )
