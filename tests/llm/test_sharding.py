from collections import Counter

import pyarrow.parquet as pq
import pytest

from fraudlens.llm.sharding import assign_shards, write_shards
from tests.support import as_tuples, assert_same_rows, create_df, get_physical_plan

ROW_SCHEMA = "doc_id bigint, source string"
SOURCE_SIZES = {"hot": 400, "middle": 101, None: 57, "rare": 9, "single": 1}
ROWS = list(
    enumerate(source for source, size in SOURCE_SIZES.items() for _ in range(size))
)


def collect_in_shard_order(sharded_df) -> list[tuple]:
    return as_tuples(sharded_df.orderBy("shard", "slot"))


def test_shards_are_balanced_contiguous_and_stratified_by_source(spark, either_scale):
    rows = collect_in_shard_order(assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 7))
    assert_same_rows([row[:2] for row in rows], ROWS)
    for shard in range(7):
        shard_rows = [row for row in rows if row[2] == shard]
        assert [slot for *_, slot in shard_rows] == list(range(len(shard_rows)))
        assert abs(len(shard_rows) - len(ROWS) / 7) < 1
        source_counts = Counter(source for _, source, *_ in shard_rows)
        assert all(
            abs(source_counts[source] - size / 7) < 2
            for source, size in SOURCE_SIZES.items()
        )

    ranks, fractional_ranks = Counter(), []
    for _, source, *_ in rows:
        ranks[source] += 1
        fractional_ranks.append((ranks[source] - 0.5) / SOURCE_SIZES[source])
    assert fractional_ranks == sorted(fractional_ranks)


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = collect_in_shard_order(
        assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 4)
    )
    assert (
        collect_in_shard_order(
            assign_shards(create_df(spark, ROWS[::-1], ROW_SCHEMA).repartition(3), 4)
        )
        == baseline
    )
    assert (
        collect_in_shard_order(
            assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 4, seed=1)
        )
        != baseline
    )


def test_duplicate_rows_are_distributed_across_shards(spark, either_scale):
    rows = [(None, "a")] * 60 + [(n, "a") for n in range(120)]
    sharded_rows = collect_in_shard_order(
        assign_shards(create_df(spark, rows, ROW_SCHEMA), 3)
    )
    assert [row[2:] for row in sharded_rows] == [
        (shard, slot) for shard in range(3) for slot in range(60)
    ]
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert all(
        10 < count < 30
        for count in Counter(row[2] for row in sharded_rows if row[0] is None).values()
    )


def test_joining_rows_to_shard_assignments_shuffles_each_side_once(spark, at_scale):
    assert (
        get_physical_plan(assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 4)).count(
            "Exchange"
        )
        == 2
    )


def test_fewer_rows_than_shards(spark):
    sharded_rows = collect_in_shard_order(
        assign_shards(create_df(spark, ROWS[:3], ROW_SCHEMA), 16)
    )
    assert [row[2:] for row in sharded_rows] == [(0, 0), (5, 0), (10, 0)]
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(create_df(spark, ROWS, ROW_SCHEMA), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for doc_id, *_ in collect_in_shard_order(sharded_df)]
