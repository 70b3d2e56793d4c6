import numpy as np
import pytest

from fraudlens.llm import quality
from fraudlens.llm.quality import drop_low_quality, fit_quality_model, score_quality
from fraudlens.llm.queries import document_quality, read_table
from tests.llm.corpus import documents, generate_text, words
from tests.support import as_tuples, create_df, pairwise_auc

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(words(seed, num_words)).upper()


TEXTS = [
    generate_low_quality_text(n) if n % 3 == 0 else generate_text(n, 60)
    for n in range(60)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TEXTS), create_df(spark, LABELS, LABEL_SCHEMA), dimensions=8
    )


def score_texts(spark, model, texts, **options) -> list[float]:
    scored_rows = (
        score_quality(documents(spark, texts), model, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    return [row.score for row in scored_rows]


def test_scores_match_full_svd_and_brute_force_knn(spark, model, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_BLOCK", 7)
    mixed_texts = [
        f"{generate_text(n, n)} {generate_low_quality_text(n, 60 - n)}"
        for n in range(20, 50, 3)
    ]
    (examples, _), (queries, _) = model.vocabulary.weigh([TEXTS, mixed_texts])
    basis = np.linalg.svd(examples.astype(float))[2][:8].T
    example_vecs, query_vecs = (
        x @ basis / np.linalg.norm(x @ basis, axis=1)[:, None]
        for x in (examples, queries)
    )
    expected = []
    for similarities in query_vecs @ example_vecs.T:
        nearest = np.argsort(-similarities)[:25]
        expected.append(
            np.average([LABELS[n][1] for n in nearest], weights=similarities[nearest])
        )
    assert score_texts(spark, model, mixed_texts, neighbours=25) == pytest.approx(
        expected, abs=1e-6
    )
    assert min(expected) < 0.5 < max(expected)


def test_texts_without_words_score_zero_and_long_texts_are_not_truncated(spark, model):
    long_text = f"{generate_text(1, 25_000)} {generate_low_quality_text(2, 200_000)}"
    assert score_texts(
        spark, model, [None, "", "?!", long_text, generate_text(99, 50)]
    ) == [0, 0, 0, 0, 1]


def test_drop_low_quality_keeps_rows_predicted_high_quality(spark, model):
    filtered_df = drop_low_quality(
        documents(spark, [generate_low_quality_text(70), generate_text(71, 40), None]),
        model,
    )
    assert as_tuples(filtered_df) == [(1, generate_text(71, 40))]


def test_vote_includes_all_examples_tied_with_kth_neighbour(spark):
    labels = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    tied_model = fit_quality_model(
        documents(spark, ["ka lo mi"] * 6), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_texts(spark, tied_model, ["ka lo mi"], neighbours=1) == [0.75]


def test_model_without_labels_rejects_only_texts_without_words(spark):
    empty_model = fit_quality_model(
        documents(spark, TEXTS), create_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, empty_model, ["ka", ""]) == [0.5, 0]


def test_training_examples_are_capped_and_independent_of_duplicates_and_partitioning(
    spark,
):
    docs_df = documents(spark, TEXTS)
    labels_df = create_df(spark, LABELS, LABEL_SCHEMA)
    model_a, model_b = (
        fit_quality_model(df, labels_df, max_examples=10)
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    )
    assert len(model_a.labels) == 10
    assert (model_a.vectors == model_b.vectors).all()


def test_predicts_labels_of_held_out_sample_documents(spark, data_dir):
    result_df = document_quality(spark, data_dir)
    assert result_df.count() == read_table(spark, data_dir, "documents").count()
    held_out_pdf = (
        result_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.95
    assert (held_out_pdf.quality == held_out_pdf.predicted).mean() > 0.95
