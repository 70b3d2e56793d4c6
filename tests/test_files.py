import gzip
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudlens.jobs import ingest
from fraudlens.jobs.cleaning import clean_table
from fraudlens.jobs.ingest import (
    land_files,
    mirror_and_land,
    prepare_table,
    quarantine_lines,
    read_landed,
)
from fraudlens.jobs.mirror import copy_to_mirror, read_mirror, sync_mirror
from fraudlens.session import default_settings
from fraudlens.sources import filesystem, folders, raw_csv
from fraudlens.sources.archive import unpack, with_archived_paths
from fraudlens.sources.folders import TextFolder
from fraudlens.sources.tables import write_csv
from fraudlens.streaming.loaders import load_new_files
from tests.support import (
    CSV_HEADER,
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
    transaction,
    write_table,
)

EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 3, 9)


def line(**overrides) -> str:
    return ",".join(map(str, transaction(**overrides)))


def make_csv_export(*steps: int) -> str:
    return "\n".join([CSV_HEADER, *(line(step=step) for step in steps)])


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write the files with their modification time set to ``EARLY`` and return the folder path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
        os.utime(folder / name, (EARLY.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(folder)


def read_stored_contents(mirror_dir: Path) -> set[str]:
    """Return the distinct ``content`` values across all of the mirror's Parquet files on disk."""
    return {
        text
        for file in mirror_dir.rglob("part-*")
        for text in pq.ParquetFile(file).read()["content"].to_pylist()
    }


def test_fields_are_parsed_by_position_and_invalid_values_become_null(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    lines = [
        "",
        "any,header",
        "1,PAYMENT,1e1,C1,100,90.,M1,0,.0,0,0,extra",
        "  ",
        '17.0," A,B",NaN,"",12d',
    ]
    folder = tmp_path / "raw" / "branch 1+"
    folder.mkdir(parents=True)
    (folder / "2024-03-05.txt").write_text("\r\n".join(lines))
    (folder / "2024-02-30.txt").write_text(f"{CSV_HEADER}\n2")
    path_and_day = ("branch 1+/2024-03-05.txt", date(2024, 3, 5))
    expected = [
        (*path_and_day, *transaction()),
        (*path_and_day, None, " A,B", NAN, *[None] * 8),
        ("branch 1+/2024-02-30.txt", None, 2, *[None] * 10),
    ]
    for _ in range(2):
        assert_same_rows(
            land_files(spark, str(tmp_path / "raw"), str(tmp_path / "landed")), expected
        )


@pytest.mark.parametrize(
    "whole_file_bytes",
    [raw_csv.WHOLE_FILE_BYTES, 0],
    ids=["read whole", "split among tasks"],
)
def test_batch_and_streaming_handle_long_lines_carriage_returns_and_tabs(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(raw_csv, "WHOLE_FILE_BYTES", whole_file_bytes)
    # Synthetic lines, intentionally malformed.
    lines = [
        line(step=1) + "," * 21_000,
        line(step=2, nameorig="C\r1"),
        "\t",
        f'3,"{"ab" * 20_000}""",1',
        '4,"A,1',
    ]
    special_path = f"{'ж' * 100}/{{a,b}} [1].txt"
    tab_path = "tabbed.txt"
    raw_dir = write_files(
        tmp_path / "raw",
        {
            special_path: "\r\n".join([" ", CSV_HEADER, *lines]),
            tab_path: f"\t\n{line(step=5)}\n",
        },
    )
    expected = [
        (special_path, None, *transaction(step=1)),
        (special_path, None, *transaction(step=2, nameorig="C\r1")),
        (special_path, *[None] * 12),
        (special_path, None, 3, "ab" * 20_000 + '"', 1.0, *[None] * 8),
        (special_path, None, 4, "A,1", *[None] * 9),
        (tab_path, None, *transaction(step=5)),
    ]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert_same_rows(land_files(spark, raw_dir, str(tmp_path / "landed")), expected)
        assert_same_rows(
            load_new_files(
                spark, raw_dir, str(tmp_path / "followed"), str(tmp_path / "state")
            ),
            expected,
        )


def test_small_uncompressed_files_use_one_scan_and_can_be_mixed_with_gzip(
    spark, tmp_path
):
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "a.txt": make_csv_export(1),
            "b/c.CSV": make_csv_export(2),
            "d.e/f": make_csv_export(3),
            "g.txt": "",
        },
    )
    expected = [
        ("a.txt", line(step=1)),
        ("b/c.CSV", line(step=2)),
        ("d.e/f", line(step=3)),
    ]
    lines_df = raw_csv.read_folder_lines(TextFolder(spark, raw_dir))
    assert get_physical_plan(lines_df).count("FileScan") == 1
    assert_same_rows(lines_df, expected)

    Path(raw_dir, "h.txt.gz").write_bytes(gzip.compress(make_csv_export(4).encode()))
    assert_same_rows(
        raw_csv.read_folder_lines(TextFolder(spark, raw_dir)),
        [*expected, ("h.txt.gz", line(step=4))],
    )


def test_hidden_data_files_are_not_silently_skipped(spark, tmp_path, monkeypatch):
    names = ["y.txt", "_x.txt", "_b/2024-03-20.txt", "a/b/.c/_d.txt"]
    system_files = dict.fromkeys(
        ["_SUCCESS", "_temporary/0/part-0", "a/.DS_Store"], make_csv_export(9)
    )
    raw_dir = write_files(
        tmp_path / "raw",
        {name: make_csv_export(step) for step, name in enumerate(names)} | system_files,
    )
    assert_same_rows(
        land_files(spark, raw_dir, str(tmp_path / "landed")).select("step", "path"),
        enumerate(names),
    )
    assert clean_table(spark, raw_dir, str(tmp_path / "cleaned")).count() == len(names)
    with pytest.raises(
        ValueError, match="loaded: _b/2024-03-20.txt, _x.txt, a/b/.c/_d.txt$"
    ):
        load_new_files(
            spark, raw_dir, str(tmp_path / "followed"), str(tmp_path / "state")
        )
    monkeypatch.setattr(folders, "MAX_HIDDEN_FILES", 2)
    with pytest.raises(
        ValueError, match="over 2 hidden files, such as _b/2024-03-20.txt"
    ):
        land_files(spark, raw_dir, str(tmp_path / "landed"))


def test_corrupt_lines_are_quarantined_verbatim_with_first_error(spark, tmp_path):
    errors_by_line = {
        "1.5,PAYMENT": ("too_few_fields", "step"),
        line(type='"open'): ("too_few_fields", ""),
        line() + ",": ("too_many_fields", ""),
        line(amount="ten", isfraud=" 1"): ("unparsable_field", "amount,isfraud"),
    }
    valid_lines = [line(amount='""', step=""), line(amount=-1, type='"A,B"'), "  "]
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.txt": "\r\n".join(["header", *errors_by_line, *valid_lines])},
    )
    expected = [("a.txt", text, *error) for text, error in errors_by_line.items()]
    assert_same_rows(
        quarantine_lines(spark, raw_dir, str(tmp_path / "corrupt")), expected
    )


def test_unpack_prevents_path_traversal_and_preserves_archived_paths(spark, tmp_path):
    paths = [
        "top.txt",
        "../../escape.txt",
        "/a//b",
        "a/_hidden",
        "a/.dot",
        "x:y/50% é*~+.txt",
        "file=0/",
        "ж" * 5000,
    ]
    archive_df = create_df(spark, [(path, EARLY, path) for path in paths], "raw_files")
    unpack(archive_df, str(tmp_path / "files"))
    lines_df = TextFolder(spark, str(tmp_path / "files")).scan().select("path", "value")
    assert_same_rows(with_archived_paths(lines_df, archive_df), zip(paths, paths))


def test_unpack_to_mounted_folder_writes_plain_files_and_keeps_duplicate_paths(
    spark, tmp_path
):
    files = [("a", "é\n", 1), ("a", "again", 1), ("b", None, 1), ("c", "", 2)]
    archive_df = create_df(
        spark, files * 5, "path string, content string, delivery int"
    )
    target_dir = tmp_path / "a b"
    unpack(archive_df, str(target_dir), ["delivery"])
    assert sorted(entry.name for entry in target_dir.rglob("*") if entry.is_dir()) == [
        "delivery=1",
        "delivery=2",
    ]
    written_files = [
        (file.parent.name, file.read_bytes().decode())
        for file in target_dir.glob("*/*")
    ]
    assert_same_rows(
        written_files,
        [
            (f"delivery={delivery}", f"{content or ''}\r\n")
            for _, content, delivery in files * 5
        ],
    )
    with pytest.raises(FileExistsError):
        unpack(archive_df, str(target_dir))


def test_unpack_supports_hadoop_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.unpacking.link./store", tmp_path.as_uri()
    )
    archive_df = create_df(spark, [(path, EARLY, path) for path in "ab"], "raw_files")
    unpack(archive_df, "viewfs://unpacking/store/files")
    lines_df = (
        TextFolder(spark, "viewfs://unpacking/store/files")
        .scan()
        .select("path", "value")
    )
    assert_same_rows(with_archived_paths(lines_df, archive_df), zip("ab", "ab"))


def test_mirror_and_land_rewrites_only_changed_day_partitions(spark, tmp_path):
    unchanged, updated, deleted_with_sibling, deleted_only_file = (
        f"a/2024-03-0{day}.txt" for day in range(1, 5)
    )
    old_files = {
        unchanged: make_csv_export(1),
        updated: make_csv_export(2),
        deleted_with_sibling: make_csv_export(3),
        "b/2024-03-03.txt": make_csv_export(4),
        deleted_only_file: make_csv_export(5),
    }
    new_files = {
        unchanged: make_csv_export(1),
        updated: make_csv_export(6),
        "b/2024-03-03.txt": make_csv_export(4),
        "_new": make_csv_export(7, 7),
    }
    new_files |= {"empty 1%.txt": "", ".empty": ""}
    mirror_dir = tmp_path / "mirror"
    target_dir = tmp_path / "landed"

    def list_unchanged_partition_files() -> set[Path]:
        return {
            *mirror_dir.glob("*/*=2024-03-01/part-*"),
            *target_dir.glob("day=2024-03-01/part-*"),
        }

    mirror_and_land(
        spark,
        write_files(tmp_path / "first", old_files),
        str(mirror_dir),
        str(target_dir),
    )
    initial_part_files = list_unchanged_partition_files()
    for _ in range(2):
        report_df = mirror_and_land(
            spark,
            write_files(tmp_path / "second", new_files),
            str(mirror_dir),
            str(target_dir),
        )
        assert_same_rows(
            read_mirror(spark, str(mirror_dir)),
            [(path, EARLY, text) for path, text in new_files.items()],
        )
        assert_same_rows(
            read_landed(spark, str(target_dir)).select("step"),
            [(1,), (6,), (4,), (7,), (7,)],
        )
    assert {row.sync_action for row in report_df.collect()} == {"keep"}
    assert (
        list_unchanged_partition_files() == initial_part_files
        and len(initial_part_files) == 2
    )
    assert read_stored_contents(mirror_dir).isdisjoint(
        [old_files[deleted_with_sibling], old_files[deleted_only_file]]
    )
    assert (
        clean_table(
            spark, str(target_dir), str(tmp_path / "cleaned"), "parquet"
        ).count()
        == 4
    )


def test_stale_mirror_folders_from_earlier_run_are_logged_but_not_deleted(
    spark, tmp_path, monkeypatch, job_log
):
    mirror_dir = tmp_path / "mirror"
    sync_mirror(spark, write_files(tmp_path / "first", {"old": "x"}), str(mirror_dir))
    monkeypatch.setattr(filesystem, "_made_in_this_run", set())
    for name in ("new", "newer"):
        sync_mirror(spark, write_files(tmp_path / name, {name: "y"}), str(mirror_dir))
        assert_same_rows(read_mirror(spark, str(mirror_dir)), [(name, EARLY, "y")])
    assert (
        "x" in read_stored_contents(mirror_dir)
        and "00000000-00000000-/_bucket=undated" in job_log.text
    )


def test_failed_sync_aborts_load_and_rerun_completes_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    def run_job(source_dir: str):
        return mirror_and_land(
            spark, source_dir, str(tmp_path / "mirror"), str(tmp_path / "landed")
        )

    with pytest.raises(FileNotFoundError):
        run_job(str(tmp_path / "absent"))
    assert not (tmp_path / "landed").exists()
    run_job(write_files(tmp_path / "first", {"2024-03-01.txt": make_csv_export(1)}))
    new_source_dir = write_files(
        tmp_path / "second", {"2024-03-02.txt": make_csv_export(2)}
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "write_parquet", raise_interrupt)
        run_job(new_source_dir)
    run_job(new_source_dir)
    assert_same_rows(
        read_landed(spark, str(tmp_path / "landed")).select("step"), [(2,)]
    )


def test_mirror_matches_source_after_sync(spark, tmp_path):
    files = [
        ("new", LATE, "é"),
        ("changed", LATE, "ab"),
        ("same", LATE, "x"),
        ("empty", LATE, ""),
    ]
    source_path = write_table(tmp_path, "raw_files", files)
    mirror_dir = str(tmp_path / "mirror")
    existing_files = [
        ("changed", LATE, "ba"),
        ("same", EARLY, "x"),
        ("left over", EARLY, ""),
    ]
    copy_to_mirror(create_df(spark, existing_files, "raw_files"), mirror_dir)

    assert_same_rows(
        sync_mirror(spark, source_path, mirror_dir),
        [
            ("new", "add", 2, None),
            ("empty", "add", 0, None),
            ("changed", "update", 2, 2),
            ("same", "keep", 1, 1),
            ("left over", "delete", None, 0),
        ],
    )
    assert_same_rows(
        read_mirror(spark, mirror_dir), [*files[:2], ("same", EARLY, "x"), files[3]]
    )
    assert (
        as_tuples(sync_mirror(spark, source_path, mirror_dir).select("sync_action"))
        == [("keep",)] * 4
    )


def test_prepare_table_infers_schema_and_drops_incomplete_rows(
    spark, tmp_path, job_log
):
    (tmp_path / "in.csv").write_text(
        "id,x,note\n1,0.5,a\n2,,b\n3,NaN,c\n4,2,\n5,1e3,e\n"
    )
    prepared_df = prepare_table(spark, str(tmp_path / "in.csv"), str(tmp_path / "once"))
    assert prepared_df.dtypes == [("id", "int"), ("x", "double"), ("note", "string")]
    assert_same_rows(prepared_df, [(1, 0.5, "a"), (5, 1000.0, "e")])
    assert_same_rows(
        prepare_table(spark, str(tmp_path / "once"), str(tmp_path / "twice")),
        prepared_df,
    )
    assert "wrote 2 rows of 3 columns" in job_log.text


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = list(
        enumerate(
            [" padded ", 'a "quote", a comma', "two\nlines", "", "back\\slash", "é"]
        )
    )
    assert_same_rows(
        write_csv(create_df(spark, rows, "n int, text string"), str(tmp_path / "out")),
        rows,
    )
