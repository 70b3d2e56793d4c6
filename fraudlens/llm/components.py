"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from fraudlens.operators.lookups import lookup
from fraudlens.sources.workspace import materialise

LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the materialised edge list ``(a, b)`` with a representative node as its ``component``.

    Each node is merged into the node with the lowest random priority among itself and its neighbours. This shrinks
    any graph, including a long chain, by a constant factor, and repeats until the remaining edges fit in one task.
    """
    if links.count() <= LINKS_PER_TASK:
        return materialise(
            links.select("a", "b")
            .coalesce(1)
            .mapInArrow(_label, "node bigint, component bigint")
        )

    pairs = [
        struct(col(src).alias("node"), col(dst).alias("near"))
        for src in "ab"
        for dst in "ab"
    ]
    leader = min_by("near", xxhash64(lit(depth), "near"))
    leaders = materialise(
        links.select(inline(array(*pairs))).groupBy("node").agg(leader.alias("leader"))
    )
    remapped = lookup(links, "a", leaders.withColumnRenamed("leader", "a"))
    remapped = lookup(
        materialise(remapped), "b", leaders.withColumnRenamed("leader", "b")
    )
    contracted = remapped.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    labelled = lookup(
        leaders,
        "leader",
        connected_components(materialise(contracted.distinct()), depth + 1),
        "left",
    )
    return materialise(
        labelled.select("node", coalesce("component", "leader").alias("component"))
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the labels after adding the edges ``(a, b)``. Each label is the smallest node in its component."""
    while True:
        a, b = labels[a], labels[b]
        needs_merge = a != b
        if not needs_merge.any():
            return labels
        a = a[needs_merge]
        b = b[needs_merge]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, node_idx = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
