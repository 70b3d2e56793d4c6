import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fraudlens.llm.queries import document_shards
from fraudlens.sources.workspace import materialise
from tests.llm.corpus import DOCUMENT_SCHEMA, apply_random_edits, generate_text, words
from tests.support import create_arrow_table, as_tuples, assert_same_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(90)}
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_TEXTS = {n: "### ".join(words(n, 80)) for n in range(100, 145)} | {
    150: None,
    151: "",
}
DUPLICATE_TEXTS = {200: CLEAN_TEXTS[1], 201: apply_random_edits(CLEAN_TEXTS[2], 1, 1)}
CONTAMINATED_TEXTS = {
    300: f"{generate_text(300, 50)} {BENCHMARK_ITEM} {generate_text(301, 50)}"
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [
                (doc_id, text, "xx", ("a", "b", None)[doc_id % 3])
                for doc_id, text in TEXTS.items()
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in range(30, 140)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(create_arrow_table(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialise(stage(spark, dfs[-1], folder)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row[0] for row in as_tuples(df)) for df in dfs
    )

    assert filtered == Counter([*CLEAN_TEXTS, *DUPLICATE_TEXTS, *CONTAMINATED_TEXTS])
    assert deduplicated == Counter([*CLEAN_TEXTS, *CONTAMINATED_TEXTS])
    assert decontaminated == Counter([*CLEAN_TEXTS])
    assert Counter(doc_id % 3 for doc_id in mixed.elements()) == {0: 60, 1: 50, 2: 25}
    assert sharded == mixed
    assert set(Counter(row.shard for row in dfs[-1].collect()).values()) == {8, 9}
    assert_same_rows(corpus_pipeline.run(spark, folder), dfs[-1])


def test_document_shards_reports_size_and_checksum_of_every_text(spark, folder):
    encoded = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in encoded.items()
    ]
    assert_same_rows(document_shards(spark, folder).drop("shard", "slot"), expected)
