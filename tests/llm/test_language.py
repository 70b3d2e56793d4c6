import math
import re
import zlib
from collections import Counter

import pytest

from fraudlens.llm import language
from fraudlens.llm.language import fit_language_model, identify_language
from fraudlens.llm.queries import document_languages, read_table
from tests.llm.corpus import documents, generate_text
from tests.support import as_tuples, assert_same_rows, create_df

# Two synthetic languages that share some syllables.
NORTH = ("ka", "lo", "ßi", "ny")
SOUTH = ("ka", "lo", "ré", "su")
EXAMPLES = [
    (generate_text(1, 30, NORTH), "north"),
    (generate_text(2, 20, NORTH), "north"),
    (generate_text(3, 40, SOUTH), "south"),
]
EXAMPLE_SCHEMA = "text string, lang string"


def extract_ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[n : n + size]
        for word in padded_words
        for size in range(1, 5)
        for n in range(len(word) - size + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def plain_bayes(text: str) -> tuple[str, float]:
    counts_by_label = {
        label: Counter(
            g for x, lang in EXAMPLES if lang == label for g in extract_ngrams(x)
        )
        for _, label in EXAMPLES
    }
    vocabulary = set().union(*counts_by_label.values())
    scores = {
        label: sum(lang == label for _, lang in EXAMPLES)
        * math.prod(
            (counts[g] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
            for g in extract_ngrams(text)
            if g in vocabulary
        )
        for label, counts in counts_by_label.items()
    }
    best_label = max(scores, key=scores.get)
    return best_label, scores[best_label] / sum(scores.values())


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(
            spark, [*EXAMPLES, (None, "west"), ("ré ré ré", None)], EXAMPLE_SCHEMA
        )
    )


def predict_languages(spark, model, texts):
    return as_tuples(
        identify_language(documents(spark, texts), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )


def test_posteriors_match_unhashed_naive_bayes(spark, model):
    texts = ["ka", "Lo, 12 KA!", "kalo loka", "su", "nyka", "q"]
    for actual, (label, posterior) in zip(
        predict_languages(spark, model, texts), map(plain_bayes, texts)
    ):
        assert actual == (label, pytest.approx(posterior, abs=1e-4))


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 ?! ", "\u0301"])
        == [("und", 0.0)] * 4
    )


def test_long_text_is_not_truncated(spark, model):
    assert predict_languages(
        spark,
        model,
        [f"{generate_text(4, 40_000, NORTH)} {generate_text(5, 90_000, SOUTH)}"],
    ) == [("south", 1.0)]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, [("ka", "b"), ("ka", "a")], EXAMPLE_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["ka"]) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(
        spark, fit_language_model(create_df(spark, [], EXAMPLE_SCHEMA)), ["ka"]
    ) == [("und", 0.0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(create_df(spark, EXAMPLES, EXAMPLE_SCHEMA))


def test_flushing_partial_counts_early_gives_same_model(spark, model, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES_PER_TALLY", 1)
    refitted_model = fit_language_model(
        create_df(spark, EXAMPLES, EXAMPLE_SCHEMA).coalesce(1)
    )
    assert (refitted_model.log_probabilities == model.log_probabilities).all()


def test_predicts_language_of_held_out_sample_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    result_df = document_languages(spark, data_dir)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for (doc_id,) in as_tuples(docs_df.select("doc_id"))
    ]
    assert_same_rows(result_df.select("doc_id", "held_out"), expected_split)
    held_out = result_df.where("held_out").join(docs_df, "doc_id").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.95
