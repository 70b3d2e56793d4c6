"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built from a bounded sample partitions the space into cells. Each point first searches its own cell, which
gives an upper bound on the distance to its neighbours, and then searches only the other cells within that distance.
The sample affects load balancing only, never the results.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
)

from fraudlens.operators.lookups import lookup
from fraudlens.sources.workspace import materialise

POINTS_PER_CELL = 20_000
MAX_CELLS = 1 << 15
SAMPLES_PER_CELL = 16
POINTS_PER_LEAF = 128
DISTANCES_AT_ONCE = 1 << 20

# Pickle this module by value so that executors can run the numpy routines without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class KdTree:
    """A complete k-d tree in heap order. At node ``n``, a point goes right if ``point[axes[n]] >= cuts[n]``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Build a tree with at least ``min_leaves`` leaves, halving each node on its highest-variance axis."""
        num_internal = (1 << math.ceil(math.log2(max(min_leaves, 1)))) - 1
        axes = np.zeros(num_internal, int)
        cuts = np.zeros(num_internal)
        subsets = {0: points}
        for node in range(num_internal):
            subset = subsets.pop(node)
            if len(subset):
                axes[node] = subset.std(axis=0).argmax()
                values = np.sort(subset[:, axes[node]])
                first_above_min = min(
                    np.searchsorted(values, values[0], side="right"), len(values) - 1
                )
                cuts[node] = values[max(len(values) // 2, first_above_min)]
            is_right = subset[:, axes[node]] >= cuts[node]
            subsets[2 * node + 1], subsets[2 * node + 2] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(axes, cuts)

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with its own leaf and every leaf that could hold a point closer than its radius."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        for _ in range(len(self.cuts).bit_length()):
            offsets = points[indices, self.axes[nodes]] - self.cuts[nodes]
            crosses = np.abs(offsets) < radii[indices]
            positions, sides = np.nonzero(
                np.column_stack([(offsets < 0) | crosses, (offsets >= 0) | crosses])
            )
            indices = indices[positions]
            nodes = 2 * nodes[positions] + 1 + sides
        return indices, nodes - len(self.cuts)


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Add ``neighbours`` to a materialised DataFrame with a unique ``id`` and a ``point`` (array of finite doubles).

    ``neighbours`` holds the ``distance`` and ``id`` of up to ``count`` nearest other rows, sorted by distance.
    Duplicate points are neighbours at distance 0, and each distinct point is queried only once.
    """
    # A point can match itself, so fetch one extra neighbour. No query needs more than k duplicates of a point.
    k = count + 1
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    targets = materialise(
        points.select("id", "point", duplicate_rank.alias("copy")).filter(
            col("copy") <= k
        )
    )
    find_cells = _cell_function(targets)
    targets = targets.withColumn("cell", find_cells("point", lit(0.0))[0])

    def search(query_df: DataFrame) -> DataFrame:
        cogrouped = (
            query_df.select("cell", "id", "point")
            .groupBy("cell")
            .cogroup(targets.groupBy("cell"))
        )
        schema = "id bigint, found array<struct<distance double, id bigint>>"
        return cogrouped.applyInArrow(
            lambda queries, candidates: _search_cell(queries, candidates, k), schema
        )

    own_cell = materialise(search(targets.filter("copy = 1")).join(targets, "id"))
    radius = coalesce(get("found", count)["distance"], lit(math.inf))
    other_cells = search(
        own_cell.withColumn(
            "cell", explode(array_remove(find_cells("point", radius), col("cell")))
        )
    )
    nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias(
        "neighbours"
    )
    matches = own_cell.unionByName(other_cells, allowMissingColumns=True)
    merged = materialise(
        matches.groupBy("id").agg(F.max("point").alias("point"), nearest).drop("id")
    )
    without_self = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["id"] != col("id")), 1, count
    )
    return lookup(points, "point", merged).withColumn("neighbours", without_self)


def _cell_function(targets: DataFrame) -> Callable[[str, Column], Column]:
    """Build a UDF that maps a point and a radius to the cells that need to be searched."""
    row_count = targets.count()
    num_cells = min(row_count / POINTS_PER_CELL, MAX_CELLS)
    sample = targets.sample(
        fraction=SAMPLES_PER_CELL
        * num_cells
        / max(row_count, SAMPLES_PER_CELL * num_cells, 1),
        seed=0,
    )
    tree = KdTree.build(
        _to_matrix(sample.select("point").toArrow()["point"].combine_chunks()),
        num_cells,
    )

    @arrow_udf("array<bigint>")
    def find_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        indices, leaves = tree.leaves_within(_to_matrix(points), radii.to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, np.arange(len(points) + 1)), leaves
        )

    return find_cells


def _search_cell(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Find nearest neighbours within a cell using a local k-d tree: each query's own leaf first, then nearby leaves."""
    candidates, count = candidates.sort_by("id"), min(count, len(candidates))
    query_points, points = (
        _to_matrix(table["point"].combine_chunks()) for table in (queries, candidates)
    )
    distances = np.full((len(query_points), count), np.inf)
    nearest = np.zeros((len(query_points), count), int)
    if len(query_points) and count:
        tree = KdTree.build(points, len(points) / POINTS_PER_LEAF)
        members_by_leaf = dict(
            _group_by_leaf(*tree.leaves_within(points, np.zeros(len(points))))
        )

        def search_leaves(indices: np.ndarray, leaves: np.ndarray) -> None:
            for leaf, query_indices in _group_by_leaf(indices, leaves):
                members = members_by_leaf.get(leaf, query_indices[:0])
                for batch in np.array_split(
                    query_indices,
                    len(query_indices) * len(members) // DISTANCES_AT_ONCE + 1,
                ):
                    all_distances = np.hstack(
                        [
                            np.linalg.norm(
                                query_points[batch, None] - points[members], axis=2
                            ),
                            distances[batch],
                        ]
                    )
                    all_indices = np.hstack(
                        [
                            np.broadcast_to(members, (len(batch), len(members))),
                            nearest[batch],
                        ]
                    )
                    top_k = np.argsort(all_distances, axis=1, kind="stable")[:, :count]
                    distances[batch], nearest[batch] = (
                        np.take_along_axis(arr, top_k, 1)
                        for arr in (all_distances, all_indices)
                    )

        indices, own_leaves = tree.leaves_within(
            query_points, np.zeros(len(query_points))
        )
        search_leaves(indices, own_leaves)
        indices, leaves = tree.leaves_within(query_points, distances[:, -1])
        is_other_leaf = leaves != own_leaves[indices]
        search_leaves(indices[is_other_leaf], leaves[is_other_leaf])
    matches = pa.StructArray.from_arrays(
        [distances.ravel(), candidates["id"].to_numpy()[nearest.ravel()]],
        ["distance", "id"],
    )
    return pa.table(
        {
            "id": queries["id"],
            "found": pa.ListArray.from_arrays(
                np.arange(len(query_points) + 1) * count, matches
            ),
        }
    )


def _group_by_leaf(
    indices: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return zip(leaf_ids, np.split(indices[order], starts[1:]))


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 1)
