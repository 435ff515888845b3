"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.shared import stored

#: Links that a task contracts at once, about.
CONTRACTED_TOGETHER = 1_000_000


def _least_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some links, and the smallest node each is linked to through them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    least = np.arange(len(nodes))
    while (least[x] != least[y]).any():
        left, right = least[x], least[y]
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while (least != least[least]).any():
            least = least[least]
    return nodes, nodes[least]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link nodes to the smallest one they reach, from links sorted by ``a`` and ``b``.

    ``unsettled`` marks what comes from links that were not yet all between a
    smallest node and others that have no further link.
    """
    waiting, count = [], 0

    def flush() -> tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]:
        a, b = (np.concatenate(part) for part in zip(*waiting, strict=True))
        node, least = _least_linked(a, b)
        moved = node != least
        nearest = b[np.searchsorted(a, a)]
        unsettled = np.full(moved.sum(), ((nearest < a) & (nearest != b)).any())
        # The last node may have more neighbours to come, which need its smallest one.
        first = np.searchsorted(a, a[-1])
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(least[moved]), pa.array(unsettled)], names=["a", "b", "unsettled"]), (a[first : first + 1], b[first : first + 1])

    for batch in batches:
        if batch.num_rows:
            waiting.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
            count += batch.num_rows
        if count >= CONTRACTED_TOGETHER:
            found, last = flush()
            yield found
            waiting, count = [last], 0
    if count:
        yield flush()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, long) with the smallest node it is linked to.

    Deals the links by node and contracts those of each task until every node
    is linked to the smallest one only: every node hands its neighbours the
    smallest node known to it, so even long chains contract in few steps, and
    no step holds all neighbours of a node in memory. A step costs one shuffle.
    Returns ``node`` and ``component``.
    """
    links, settled = edges.where("a != b").select("a", "b"), False
    while not settled:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        dealt = both.repartition("a").sortWithinPartitions("a", "b")
        links = stored(dealt.mapInArrow(_contract, "a long, b long, unsettled boolean"), "links")
        settled = links.where("unsettled").isEmpty()
        links = links.select("a", "b")
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
