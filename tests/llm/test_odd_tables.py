"""Test that every operator and stage handles empty tables, null rows, duplicates and conflicting column names."""

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from fraudlens.llm.chat import format_conversations, text_parts
from fraudlens.llm.decontamination import find_benchmark_items
from fraudlens.llm.embedding_duplicates import link_embeddings
from fraudlens.llm.language import fit_language_model, identify_language
from fraudlens.llm.mixing import plan_mix, prose_quality, word_count
from fraudlens.llm.near_duplicates import near_duplicate_classes
from fraudlens.llm.quality import fit_quality_model, score_quality
from fraudlens.llm.queries import URL_RULES, training_mixture
from fraudlens.llm.repeated_text import remove_repeats
from fraudlens.llm.sharding import assign_shards
from fraudlens.llm.url_filter import apply_url_rules, url_rules
from fraudlens.sources.workspace import materialise
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import get_data_folder, create_df

ROW_SCHEMA = f"{DOCUMENT_SCHEMA}, good int, url string, embedding array<float>, item_id bigint, turn int, role string"
FULL = (
    1,
    generate_text(1, 40),
    "xx",
    "web",
    1,
    "http://example.net/",
    [1.0, 2.0],
    1,
    0,
    "user",
)
ROWS = [FULL, FULL, (2, *FULL[1:]), (3, "", *FULL[2:]), (None,) * len(FULL)]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Predicted",
    "lang_pred",
    "kept",
    "class_id",
    "shard",
    "SLOT",
    "host",
    "rule",
    "matches",
    "removed",
    "size",
    "target",
    "copies",
    "n_links",
    "row",
    "copy",
    "key",
    "id",
    "node",
    "digest",
    "count",
    "_range",
    "a.b c",
)

OPERATORS = {
    "language": lambda df: identify_language(df, fit_language_model(df)),
    "near duplicates": near_duplicate_classes,
    "sharding": lambda df: assign_shards(df, 2),
    "embeddings": lambda df: link_embeddings(df, key="doc_id"),
    "urls": lambda df: apply_url_rules(df, url_rules(df.sparkSession, URL_RULES)),
    "decontamination": lambda df: find_benchmark_items(df, df),
    "repeated text": remove_repeats,
    "quality": lambda df: score_quality(df, fit_quality_model(df, df, label="good")),
    "mixing": lambda df: plan_mix(df, training_mixture(word_count(), prose_quality())),
}
parametrize_operators = pytest.mark.parametrize(
    "operator", OPERATORS.values(), ids=OPERATORS.keys()
)
parametrize_stages = pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values()
)


@pytest.fixture(scope="module")
def awkward(spark):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")) | {
        "tags": create_map(lit("a"), lit(1))
    }
    return materialise(create_df(spark, ROWS, ROW_SCHEMA).withColumns(extra_columns))


def assert_extra_columns_survive(result_df, input_df) -> None:
    columns = [name.lower() for name in result_df.columns]
    assert columns[: len(input_df.columns)] == [
        name.lower() for name in input_df.columns
    ]
    assert len(set(columns)) == len(columns) and not [
        name for name in columns if name.startswith("_work")
    ]
    for row in result_df.collect():
        assert [row[name] for name in CONFLICTING_COLUMNS[-9:]] == [
            "mine"
        ] * 9 and row.tags == {"a": 1}


@parametrize_operators
def test_operator_preserves_row_count_and_extra_columns(awkward, operator):
    result_df = operator(awkward)
    assert result_df.count() == len(ROWS)
    assert_extra_columns_survive(result_df, awkward)


@parametrize_operators
def test_operator_handles_empty_table(spark, operator):
    assert operator(create_df(spark, [], ROW_SCHEMA)).collect() == []


@parametrize_stages
def test_stage_preserves_extra_columns(spark, awkward, stage):
    result_df = stage(spark, awkward, get_data_folder("sf0.001"))
    assert_extra_columns_survive(result_df, awkward)
    assert result_df.dtypes == awkward.dtypes or stage is corpus_pipeline.shard


@parametrize_stages
def test_stage_handles_empty_table(spark, stage):
    assert (
        stage(
            spark, create_df(spark, [], DOCUMENT_SCHEMA), get_data_folder("sf0.001")
        ).collect()
        == []
    )


def test_format_conversations_ignores_extra_columns(awkward):
    options = {"conversation": "doc_id", "parts": text_parts("text")}
    assert sorted(
        row.n_turns for row in format_conversations(awkward, **options).collect()
    ) == [1, 1, 1, 2]
    assert format_conversations(awkward.limit(0), **options).collect() == []
