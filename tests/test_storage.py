from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from fraudlens.session import default_settings
from fraudlens.sources import filesystem, incremental
from fraudlens.sources.incremental import IncrementalTable, sum_by_key, upsert_by_key
from fraudlens.sources.workspace import materialise, get_shared_folder
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "key string, value bigint, deleted boolean"
COUNTER_SCHEMA = "key string, value bigint"


def test_later_batches_upsert_and_delete_rows(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ITEM_SCHEMA, upsert_by_key(["key"]))
    assert table.read().isEmpty()
    table.append(create_df(spark, [("a", 1, False), ("b", 2, False)], ITEM_SCHEMA))
    snapshot_df = table.read()
    table.append(
        create_df(
            spark, [("a", None, False), ("b", None, True), ("c", 3, False)], ITEM_SCHEMA
        )
    )
    assert_same_rows(table.read(), [("a", None, False), ("c", 3, False)])
    assert_same_rows(snapshot_df, [("a", 1, False), ("b", 2, False)])


def test_append_is_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_SEGMENTS", 2)
    table = IncrementalTable(
        spark, str(tmp_path), COUNTER_SCHEMA, sum_by_key(["key"], ["value"])
    )
    for batch_id in ("1", "2", "3", "a/b 4"):
        assert table.append(create_df(spark, [("a", 1)], COUNTER_SCHEMA), batch_id)
        assert not table.append(create_df(spark, [("a", 1)], COUNTER_SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", 4)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_bounds_storage_without_rewriting_large_base_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_SEGMENTS", 4)
    monkeypatch.setattr(incremental, "GRACE_SECONDS", 0)
    table = IncrementalTable(spark, str(tmp_path), ITEM_SCHEMA, upsert_by_key(["key"]))
    table.append(
        spark.range(50_000).selectExpr(
            "string(id) AS key", "xxhash64(id) AS value", "false AS deleted"
        )
    )
    base_files = set(tmp_path.rglob("part-*"))
    for i in range(12):
        table.append(
            create_df(spark, [(str(i), None, True), ("new", i, False)], ITEM_SCHEMA)
        )
        files = set(tmp_path.rglob("part-*"))
        assert base_files < files and len(list(tmp_path.iterdir())) <= 4
        assert sum(file.stat().st_size for file in files) < 1.1 * sum(
            file.stat().st_size for file in base_files
        )
    assert table.read().count() == 50_000 - 12 + 1
    assert_same_rows(table.read().filter("key IN ('0', 'new')"), [("new", 11, False)])


def test_cleanup_respects_grace_period_and_keeps_segments_from_earlier_runs(
    spark, tmp_path, monkeypatch
):
    table = IncrementalTable(spark, str(tmp_path), COUNTER_SCHEMA)
    table.append(create_df(spark, [("earlier run", 1)], COUNTER_SCHEMA))
    monkeypatch.setattr(filesystem, "_made_in_this_run", set())
    table.append(create_df(spark, [("this run", 2)], COUNTER_SCHEMA))
    snapshot_df = table.read()
    table.replace(create_df(spark, [("a", 3)], COUNTER_SCHEMA))
    assert snapshot_df.count() == len(table.superseded()) == 2

    monkeypatch.setattr(incremental, "GRACE_SECONDS", 0)
    table.append(create_df(spark, [("b", 4)], COUNTER_SCHEMA))
    assert_same_rows(
        spark.read.parquet(*table.superseded()).select("key"), [("earlier run",)]
    )
    assert_same_rows(table.read(), [("a", 3), ("b", 4)])


@pytest.mark.parametrize("write", [IncrementalTable.append, IncrementalTable.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = IncrementalTable(
        spark, str(tmp_path), COUNTER_SCHEMA, upsert_by_key(["key"])
    )
    table.append(create_df(spark, [("a", 1)], COUNTER_SCHEMA), "first")
    failing = when(col("id") == 7, raise_error("stopped")).otherwise(col("id"))
    with pytest.raises(Exception, match="stopped"):
        write(
            table,
            spark.range(8).select(
                col("id").cast("string").alias("key"), failing.alias("value")
            ),
            "second",
        )
    assert_same_rows(table.read(), [("a", 1)])

    write(table, create_df(spark, [("a", 2)], COUNTER_SCHEMA), "second")
    assert_same_rows(table.read(), [("a", 2)])


def test_materialise_writes_to_shared_folder(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {set_key: "99", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("4", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("4", None)
