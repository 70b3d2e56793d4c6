"""Find and partition candidate spans for repeated substrings of a given length, without shuffling text.

The anchor of a window is its substring with the smallest hash (a minimizer; Roberts et al., 2004), so equal
windows have equal anchors. A window whose anchor is unique in the corpus cannot repeat. Every other window gets
its anchor's partition key (``home``), which is the ID of one piece containing that anchor. Adjacent windows of a
duplicated passage then mostly share a partition key and can be merged into one span.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from fraudlens.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    find_sorted,
    mix,
    run_bounds,
)
from fraudlens.llm.frames import broadcast_model
from fraudlens.operators.partitioning import num_shuffle_partitions
from fraudlens.sources.workspace import materialise

PIECE_WINDOWS = 1 << 15
BYTES_AT_ONCE = 1 << 15
RUNS_PER_SLICE = 200_000
SAMPLED_PIECES = 128
HOT_IN_SAMPLE = 4
MAX_HOT_ANCHORS = 200_000

# A run of consecutive windows in a piece that share an anchor. "target" holds the anchor, then its partition key.
_RUN = np.dtype(
    [("target", "<i8"), ("piece", "<i8"), ("first", "<u2"), ("last", "<u2")]
)
_PARCELS = "slice bigint, runs binary"


@dataclass(frozen=True)
class AnchorConfig:
    """Minimizer settings: the ``window`` and ``anchor`` sizes in bytes, and the hash ``seed``."""

    window: int
    anchor: int
    seed: int

    @property
    def is_finest(self) -> bool:
        """Whether the anchor covers the whole window, giving each distinct window its own partition key."""
        return self.anchor == self.window

    def runs(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the runs covering all windows in a batch of pieces. Each piece must be at least one window long."""
        hasher = RollingHash(BYTES_AT_ONCE + PIECE_WINDOWS + self.window, self.seed)
        piece_ids = batch["piece"].to_numpy()
        contents = batch["bytes"]
        offsets = lengths_to_offsets(pc.binary_length(contents).to_numpy())
        group_bounds = run_bounds(offsets[:-1] // BYTES_AT_ONCE)
        run_arrays = [np.empty(0, _RUN)]
        for start, end in zip(group_bounds, group_bounds[1:]):
            buffer = np.frombuffer(b"".join(contents[start:end].to_pylist()), np.uint8)
            hashes = hasher.of_windows(buffer, self.anchor)
            run_arrays.append(
                self._runs_of(
                    hashes,
                    piece_ids[start:end],
                    offsets[start : end + 1] - offsets[start],
                )
            )
        return np.concatenate(run_arrays)

    def _runs_of(
        self, hashes: np.ndarray, names: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        # Pack each position into the low bits of its hash so the minimum also gives the argmin (leftmost on ties).
        position_mask = np.uint64(
            (1 << (BYTES_AT_ONCE + PIECE_WINDOWS + self.window).bit_length()) - 1
        )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered, width = 1, self.window - self.anchor + 1
        while step := min(covered, width - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        window_ends = offsets[1:] - self.window + 1
        is_boundary = np.concatenate(
            ([True], minimizers[1:] != minimizers[:-1], [True])
        )
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_piece = boundaries[:-1] < window_ends[piece_idx]
        starts = boundaries[:-1][in_piece]
        ends = boundaries[1:][in_piece]
        piece_idx = piece_idx[in_piece]
        anchors = hashes[minimizers[starts] & position_mask].view(np.int64)

        # Periodic text yields many consecutive runs with the same anchor. Two are enough to detect the repeat.
        is_repeat = np.append(
            False, (anchors[1:] == anchors[:-1]) & (piece_idx[1:] == piece_idx[:-1])
        )
        keep_idx = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
        runs = np.empty(len(keep_idx), _RUN)
        runs["target"], runs["piece"] = anchors[keep_idx], names[piece_idx[keep_idx]]
        runs["first"] = starts[keep_idx] - offsets[piece_idx[keep_idx]]
        runs["last"] = (
            ends[np.append(keep_idx[1:], len(ends)) - 1]
            - 1
            - offsets[piece_idx[keep_idx]]
        )
        return runs


def find_candidate_spans(pieces: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return one row per candidate span: its ``piece``, partition key (``home``), ``first`` byte and ``length``.

    ``pieces`` has a hash ID ``piece`` and ``bytes`` containing 1 to ``PIECE_WINDOWS`` windows. All occurrences of
    a repeated window fall in spans with the same partition key.

    Serialized runs are shuffled twice: by anchor to assign partition keys, then by piece to merge them into spans.
    To avoid skew, hot anchors found by sampling get their partition keys up front, so their runs need not go to
    a single task. Sampling only affects load balancing, not which repeats are found.
    """
    spark = pieces.sparkSession

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in map(config.runs, batches):
            yield pa.record_batch(
                {"anchor": runs["target"].copy(), "piece": runs["piece"].copy()}
            )

    sample = pieces.filter(col("piece") % SAMPLED_PIECES == 0).select("piece", "bytes")
    sample = sample.mapInArrow(extract_anchors, "anchor bigint, piece bigint").groupBy(
        "anchor"
    )
    counts = materialise(
        sample.agg(F.min("piece").alias("home"), count("*").alias("count"))
    )
    hot_keys = (
        counts.filter(col("count") >= HOT_IN_SAMPLE)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    hot_keys = hot_keys.toArrow().sort_by("anchor")
    get_hot_keys = broadcast_model(
        spark, (hot_keys["anchor"].to_numpy(), hot_keys["home"].to_numpy())
    )
    estimated_runs = SAMPLED_PIECES * (counts.agg(F.sum("count")).first()[0] or 0)
    num_buckets = max(
        2 * num_shuffle_partitions(spark), math.ceil(estimated_runs / RUNS_PER_SLICE)
    )

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_anchors, _ = get_hot_keys()
        for runs in map(config.runs, batches):
            is_hot, _ = find_sorted(hot_anchors, runs["target"])
            yield _serialize_runs(
                runs, np.where(is_hot, runs["piece"], runs["target"]), num_buckets
            )

    def bucket_by_piece(packed: pa.Table) -> pa.Table:
        runs = _assign_run_partitions(
            _deserialize_runs(packed), *get_hot_keys(), config
        )
        return pa.table(_serialize_runs(runs, runs["piece"], num_buckets))

    def merge_runs(packed: pa.Table) -> pa.Table:
        return _merge_runs_into_spans(_deserialize_runs(packed), config)

    packed_df = pieces.select("piece", "bytes").mapInArrow(bucket_by_anchor, _PARCELS)
    packed_df = packed_df.groupBy("slice").applyInArrow(bucket_by_piece, _PARCELS)
    return packed_df.groupBy("slice").applyInArrow(
        merge_runs, "piece bigint, home bigint, first int, length int"
    )


def _assign_run_partitions(
    runs: np.ndarray,
    hot_anchors: np.ndarray,
    hot_partition_keys: np.ndarray,
    config: AnchorConfig,
) -> np.ndarray:
    """Keep the runs whose anchor occurs more than once and set their target to the anchor's partition key."""
    runs = runs[np.argsort(runs["target"])]
    group_bounds = run_bounds(runs["target"])
    anchors = runs["target"][group_bounds[:-1]]
    counts = np.diff(group_bounds)
    is_hot, hot_idx = find_sorted(hot_anchors, anchors)
    if not config.is_finest:
        partition_keys = np.minimum.reduceat(runs["piece"], group_bounds[:-1])
        partition_keys[is_hot] = hot_partition_keys[hot_idx]
        runs["target"] = np.repeat(partition_keys, counts)
    return runs[np.repeat(is_hot | (counts > 1), counts)]


def _merge_runs_into_spans(runs: np.ndarray, config: AnchorConfig) -> pa.Table:
    """Merge runs whose bytes touch or overlap, per piece and partition key. Extra windows in between are harmless."""
    runs = runs[np.lexsort((runs["first"], runs["target"], runs["piece"]))]
    first = runs["first"].astype(np.int32)
    last = runs["last"].astype(np.int32)
    is_start = np.append(
        True, first[1:] > last[:-1] + (1 if config.is_finest else config.window)
    )
    is_start[run_bounds(runs["piece"], runs["target"])[:-1]] = True
    starts = np.flatnonzero(is_start)
    length = np.maximum.reduceat(last, starts) - first[starts] + config.window
    return pa.table(
        {
            "piece": runs["piece"][starts],
            "home": runs["target"][starts],
            "first": first[starts],
            "length": length,
        }
    )


def _serialize_runs(
    runs: np.ndarray, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    buckets = (mix(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(buckets, kind="stable")
    runs, buckets = runs[order], buckets[order]
    bounds = run_bounds(buckets)
    buffers = [
        None,
        pa.py_buffer((bounds * _RUN.itemsize).astype(np.int32)),
        pa.py_buffer(runs.view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch(
        {"slice": buckets[bounds[:-1]].astype(np.int64), "runs": packed}
    )


def _deserialize_runs(packed: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(packed["runs"].to_pylist()), _RUN)
