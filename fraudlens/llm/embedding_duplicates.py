"""Near-duplicate embedding detection using an exact range join with pivot-based partitioning.

On the unit sphere, a cosine similarity of at least ``t`` is a Euclidean distance of at most ``r = sqrt(2 - 2t)``.
Each vector is assigned to the cell of its nearest pivot (its home cell, where it is a *resident*) and replicated
as a *visitor* to every other cell that the triangle inequality cannot prove to be farther away than ``r``. Cells
are then joined independently. Large cells are split into tiles of bounded size, and each tile returns link counts
and a spanning forest instead of its pairs. Vectors within ``r / 2`` of a pivot are all within ``r`` of each
other, so large clusters of near-duplicates are counted without pairwise comparison.

The result is always exact, but the speedup depends on the data: vectors distributed uniformly over a
high-dimensional sphere lie near every cell boundary, which makes the join quadratic in the number of vectors.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from fraudlens.llm.arrays import mix, spread
from fraudlens.llm.components import connected_components, merge_labels
from fraudlens.llm.frames import broadcast_model, digest
from fraudlens.operators.lookups import lookup, unique_column_names
from fraudlens.operators.partitioning import num_shuffle_partitions
from fraudlens.sources.workspace import materialise

TILE_RESIDENTS = 16_384
TILE_VISITORS = 32_768
TILE_COMPONENTS = 1 << 22
MIN_PIVOTS = 8
MAX_PIVOTS = 2048
PIVOT_COMPONENTS = 1 << 22
SLAB = 512
COSINES_AT_ONCE = 1 << 21
COPIES_AT_ONCE = 4096
# Tolerance on the distance bounds, so that rounding errors can only cause extra replication.
_SLACK = 1e-6
_MET = "node bigint, links bigint, root bigint"


class PivotPartitioner:
    """Partition vectors into two cells per unit pivot: a *core*, within half the radius, and an outer cell.

    Outer cells are numbered first, then cores. Vectors whose dimension differs from the pivots' share a final cell.
    """

    def __init__(self, candidates: np.ndarray, radius: float):
        distances = _cosine_to_euclidean(candidates @ candidates.T)
        selected = []
        # Skip candidates close to a selected pivot, as they would only split its core.
        for i in range(len(candidates)):
            if (distances[i, selected] > radius / 2).all():
                selected.append(i)
        self._pivots = candidates[selected]
        self._apart = distances[np.ix_(selected, selected)]
        self._radius = radius
        self.is_core = np.repeat(
            [False, True, False], [len(selected), len(selected), 1]
        )

    def __len__(self) -> int:
        return len(self.is_core)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a mask of the cells to probe, including its own unless that is a core."""
        num_pivots = len(self._pivots)
        probe_mask = np.zeros((len(vectors), len(self)), bool)
        home_cells = np.full(len(vectors), len(self) - 1)
        if num_pivots and vectors.shape[1] == self._pivots.shape[1]:
            # Unlike a matrix product, einsum sums in a fixed order, so cell assignment is deterministic across passes.
            distances = _cosine_to_euclidean(
                np.einsum("vd,pd->vp", _l2_normalise(vectors), self._pivots)
            )
            nearest = distances.argmin(axis=1)
            min_dist = distances.min(axis=1, keepdims=True)
            radius = self._radius + _SLACK
            in_core = min_dist <= self._radius / 2 - _SLACK
            in_triangle_bound = distances - min_dist <= 2 * radius
            is_near = in_triangle_bound & (
                distances**2 - min_dist**2 <= 2 * radius * self._apart[nearest] + _SLACK
            )
            # Outer cells probe cores. Cells of the same type probe one way only, chosen by parity to balance the load.
            offsets = np.arange(num_pivots) - nearest[:, None]
            is_probe_side = (offsets != 0) & ((offsets > 0) == (offsets % 2 == 0))
            probe_mask[:, :num_pivots] = is_near & ~in_core & is_probe_side
            probe_mask[:, num_pivots:-1] = (
                is_near & (distances <= 1.5 * radius) & (~in_core | is_probe_side)
            )
            home_cells = nearest + num_pivots * in_core[:, 0]
        probe_mask[np.arange(len(vectors)), home_cells] = ~self.is_core[home_cells]
        return home_cells, probe_mask


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link all pairs of rows whose double-precision cosine similarity is at least the threshold.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest key in the row's
    connected component, including its own; and ``kept``, whether ``component_id`` equals the row's key.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never link. Identical vectors, including those of duplicate rows, are linked and are
    deduplicated before the join. Null keys sort last, so ``component_id`` is null only if every key in the
    component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector_col = col(vector)
    vector_digest = when(_is_valid_vector(vector_col), digest(vector_col))
    hashed = df.select(
        vector_digest.alias("digest"), col(key).alias("id"), vector_col.alias("vector")
    )
    distinct_vectors = (
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
    )
    nodes = materialise(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )

    matches = _range_join(nodes.select("node", "copies", "vector"), threshold)
    forest = matches.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    linked = nodes.drop("vector").join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = linked.join(connected_components(forest), "node", "left").withColumns(
        {
            "links": coalesce("links", lit(0)) + col("copies") - 1,
            "component": coalesce("component", "node"),
        }
    )
    linked = materialise(linked.filter("links > 0"))
    min_keys = materialise(linked.groupBy("component").agg(F.min("id").alias("first")))

    links_col, min_key_col = unique_column_names(df, 2)
    link_stats = materialise(
        lookup(linked, "component", min_keys).select("digest", "links", "first")
    )
    component_id = coalesce(min_key_col, key)
    output_cols = {
        "n_links": coalesce(links_col, lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col(key)),
    }
    return (
        lookup(
            df, vector_digest, link_stats.toDF("digest", links_col, min_key_col), "left"
        )
        .withColumns(output_cols)
        .drop(links_col, min_key_col)
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _range_join(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each linked node's count of linked rows and its spanning tree ``root``, per tile or core."""
    spark = nodes.sparkSession
    most_common = (
        nodes.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dim, num_vectors = most_common or (1, 0)
    tile_capacity = [
        max(1, min(limit, TILE_COMPONENTS // dim))
        for limit in (TILE_RESIDENTS, TILE_VISITORS)
    ]

    num_pivots = min(
        MIN_PIVOTS + num_vectors // tile_capacity[0],
        MAX_PIVOTS,
        PIVOT_COMPONENTS // dim,
    )
    sample = (
        nodes.filter(size("vector") == dim)
        .orderBy(xxhash64("vector"))
        .limit(num_pivots)
        .select("vector")
    )
    pivots = _l2_normalise(
        _scaled(
            sample.toArrow()["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dim)
        )
    )
    partitioner = PivotPartitioner(pivots, float(_cosine_to_euclidean(threshold)))
    get_partitioner = broadcast_model(spark, partitioner)
    repartitioned = nodes.repartition(num_shuffle_partitions(spark), "node")
    resident_counts, visitor_counts, row_counts, roots = _collect_cell_stats(
        repartitioned, get_partitioner, len(partitioner)
    )
    grid = np.ceil(
        np.column_stack([resident_counts, visitor_counts]) / tile_capacity
    ).astype(np.int64)

    def count_core_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_partitioner = get_partitioner()
        for batch, home_cells, _ in _assign_cells(batches, task_partitioner):
            columns = {
                "node": batch["node"],
                "links": row_counts[home_cells] - batch["copies"].to_numpy(),
                "root": roots[home_cells],
            }
            yield pa.record_batch(columns).filter(task_partitioner.is_core[home_cells])

    schema = f"node bigint, copies bigint, vector {nodes.schema['vector'].dataType.simpleString()}"
    replicated = repartitioned.mapInArrow(
        lambda batches: _replicate_to_tiles(batches, get_partitioner(), grid),
        f"{schema}, tile bigint, visiting boolean, at_home boolean",
    )
    tiles = replicated.repartition(num_shuffle_partitions(spark), "tile").groupBy(
        "tile"
    )
    tile_links = materialise(
        tiles.applyInArrow(lambda tile: _join_tile(tile, threshold), _MET)
    )
    return tile_links.union(
        materialise(repartitioned.mapInArrow(count_core_links, _MET))
    )


def _collect_cell_stats(
    nodes: DataFrame, shared: Callable[[], PivotPartitioner], num_cells: int
) -> np.ndarray:
    """Return four per-cell arrays: resident count, visitor count, resident row count and a representative node."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resident_counts, visitor_counts, row_counts, roots = stats = np.zeros(
            (4, num_cells), np.int64
        )
        for batch, home_cells, probe_mask in _assign_cells(batches, shared()):
            visitor_counts += probe_mask.sum(axis=0)
            np.add.at(resident_counts, home_cells, 1)
            np.add.at(row_counts, home_cells, batch["copies"].to_numpy())
            np.maximum.at(roots, home_cells, batch["node"].to_numpy())
        yield pa.record_batch(
            [np.arange(num_cells), *stats],
            ["cell", "residents", "visitors", "rows", "root"],
        )

    partition_stats = nodes.mapInArrow(
        compute_partition_stats,
        "cell bigint, residents bigint, visitors bigint, rows bigint, root bigint",
    )
    totals = np.zeros((num_cells, 4), np.int64)
    agg_exprs = [*map(F.sum, ["residents", "visitors", "rows"]), F.max("root")]
    for cell, *stats in partition_stats.groupBy("cell").agg(*agg_exprs).collect():
        totals[cell] = stats
    return totals.T


def _assign_cells(
    batches: Iterator[pa.RecordBatch], partitioner: PivotPartitioner
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), SLAB):
            for group, vectors in _group_by_dimension(batch.slice(start, SLAB)):
                yield group, *partitioner.place(vectors)


def _replicate_to_tiles(
    batches: Iterator[pa.RecordBatch], partitioner: PivotPartitioner, grid: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replicate each resident across one row of the cell's tile grid, and each visitor across one column."""
    heights, widths = grid.T
    tile_offsets = np.cumsum(heights * widths) - heights * widths
    for batch, home_cells, probe_mask in _assign_cells(batches, partitioner):
        salts = (mix(batch["node"].to_numpy()) >> 1).astype(np.int64)
        for is_visitor, (row_indices, cells) in enumerate(
            [(np.arange(len(batch)), home_cells), np.nonzero(probe_mask)]
        ):
            replica_idx, source_idx = spread(
                np.zeros_like(cells), (heights if is_visitor else widths)[cells]
            )
            row_idx = row_indices[source_idx]
            cell = cells[source_idx]
            tile_row, tile_col = (
                (replica_idx, salts[row_idx] % widths[cell])
                if is_visitor
                else (salts[row_idx] % heights[cell], replica_idx)
            )
            tile_metadata = {
                "tile": tile_offsets[cell] + tile_row * widths[cell] + tile_col,
                "visiting": np.full(len(row_idx), bool(is_visitor)),
                "at_home": home_cells[row_idx] == cell,
            }
            for start in range(0, len(row_idx), COPIES_AT_ONCE):
                chunk = slice(start, start + COPIES_AT_ONCE)
                columns = dict(
                    zip(batch.column_names, batch.take(row_idx[chunk]).columns)
                )
                yield pa.record_batch(
                    columns
                    | {name: values[chunk] for name, values in tile_metadata.items()}
                )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    results = []
    for batch, vectors in _group_by_dimension(tile.combine_chunks().to_batches()[0]):
        nodes, copies, is_visitor, in_home_cell = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("node", "copies", "visiting", "at_home")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for a, b in _find_similar_pairs(
            vectors, np.flatnonzero(is_visitor), np.flatnonzero(~is_visitor), threshold
        ):
            dedup_mask = ~in_home_cell[a] | (nodes[a] < nodes[b])
            a, b = a[dedup_mask], b[dedup_mask]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = merge_labels(roots, a, b)
        results.append(
            pa.table(
                {"node": nodes, "links": link_counts, "root": nodes[roots]}
            ).filter(link_counts > 0)
        )
    return pa.concat_tables(results)


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
):
    """Yield similar pairs, comparing in float32 and rechecking in float64 when within the worst-case rounding error."""
    unit_f32 = _l2_normalise(vectors).astype(np.float32)
    max_error = (vectors.shape[1] + 4) * 2.0**-23
    right_matrix = unit_f32[right].T
    chunk_size = COSINES_AT_ONCE // max(len(right), SLAB)
    for start in range(0, len(left) if len(right) else 0, chunk_size):
        cosines = (unit_f32[left[start : start + chunk_size]] @ right_matrix).ravel()
        candidates = np.flatnonzero(cosines >= threshold - max_error)
        a = left[start + candidates // len(right)]
        b = right[candidates % len(right)]
        is_match = cosines[candidates] >= threshold + max_error
        borderline = np.flatnonzero(~is_match)
        for pairs in np.array_split(borderline, len(borderline) // SLAB + 1):
            x, y = vectors[a[pairs]], vectors[b[pairs]]
            is_match[pairs] = (x * y).sum(axis=1) / np.sqrt(
                (x * x).sum(axis=1) * (y * y).sum(axis=1)
            ) >= threshold
        yield a[is_match], b[is_match]


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    dims = batch["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        group = batch.filter(dims == dim)
        yield group, _scaled(group["vector"].flatten().to_numpy().reshape(-1, dim))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale to near 1 by a power of two, so that squaring neither overflows nor underflows."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines):
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))
