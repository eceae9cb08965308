"""Track which documents remain to be packed, so each task can filter its rows locally."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cointrail.llm.runtime import Batches


@dataclass(frozen=True)
class Progress:
    """A bitmap of nodes with at least one piece, and the remaining token counts of split documents.

    `rests` stays small because each seed splits at most one document, and remainders seed next.
    """

    nodes: int
    begun: np.ndarray
    rests: dict[int, int]

    @classmethod
    def start(cls, num_nodes: int) -> "Progress":
        return cls(num_nodes, np.zeros(num_nodes // 8 + 1, np.uint8), {})

    def after(self, pieces: pa.Table) -> "Progress":
        """Return the progress after `pieces`, each a `node` and its remaining tokens (`left`)."""
        nodes = pieces["node"].to_numpy()
        remaining = pieces["left"].to_numpy()
        bitmap = self.begun.copy()
        np.bitwise_or.at(bitmap, nodes // 8, (1 << nodes % 8).astype(np.uint8))
        order = np.argsort(-remaining)
        remainders = self.rests | dict(
            zip(nodes[order].tolist(), remaining[order].tolist())
        )
        return Progress(
            self.nodes,
            bitmap,
            {node: tokens for node, tokens in remainders.items() if tokens},
        )

    def without_rests(self, nodes: set[int]) -> "Progress":
        """Return a copy with the remainders of `nodes` marked as consumed."""
        return replace(
            self, rests={node: self.rests[node] for node in self.rests.keys() - nodes}
        )

    def next_nodes(self, count: int) -> list[int]:
        """Return up to `count` nodes with unused tokens: split documents first, then lowest ids."""
        nodes = (
            8 * np.flatnonzero(self.begun != 255)[:count, None] + np.arange(8)
        ).ravel()
        unstarted = nodes[(nodes < self.nodes) & self._is_whole(nodes)]
        return [*sorted(self.rests), *unstarted.tolist()][:count]

    def unused_rows(self, batches: Batches) -> Batches:
        """Update `unused` in `(node, unused, ...)` rows and drop those with no tokens remaining."""
        split_nodes, remaining = (
            pa.array(values, pa.int64())
            for values in (list(self.rests), self.rests.values())
        )
        for batch in batches:
            unstarted_tokens = pc.if_else(
                self._is_whole(batch["node"].to_numpy()), batch["unused"], 0
            )
            unused = pc.coalesce(
                remaining.take(pc.index_in(batch["node"], split_nodes)),
                unstarted_tokens,
            )
            updated = batch.set_column(
                batch.schema.get_field_index("unused"), "unused", unused
            )
            yield updated.filter(pc.greater(unused, 0))

    def _is_whole(self, nodes: np.ndarray) -> np.ndarray:
        return (self.begun[nodes // 8] >> nodes % 8) % 2 == 0
