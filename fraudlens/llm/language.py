"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudlens.llm.arrays import run_bounds
from fraudlens.llm.frames import broadcast_model
from fraudlens.llm.text import (
    GAP,
    Alphabet,
    Sequences,
    iter_code_points,
    case_folding_alphabet,
    apply_text_udf,
    iter_text_batches,
    utf8,
)
from fraudlens.operators.lookups import with_struct_fields

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256
LANGUAGES_PER_TALLY = 32
# Knuth's multiplier for hashing 32-bit numbers.
_MULTIPLIER = 2654435761


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a (languages, buckets) matrix of n-gram log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a naive Bayes model on n-gram counts from the full text of every example.

    Counts are pre-aggregated within each task, so the shuffle has at most one row per task, language and bucket
    regardless of label skew. Rows with a null label or text are ignored; duplicate rows count each time.
    To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raises ``ValueError``.
    """
    labelled = examples.filter(col(label).isNotNull() & col(text).isNotNull())
    labelled = labelled.select(
        col(label).cast("string").alias("label"), utf8(text).alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {label} holds more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)

    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, languages), "cell int, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Give n-grams unseen in training zero weight, or smoothing would favour the language with the least data.
    seen = counts.any(axis=0)
    for row in counts:
        row[seen] = np.log(
            (row[seen] + smoothing) / (row.sum(dtype=float) + smoothing * seen.sum())
        )
    class_counts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(class_counts / class_counts.sum()), counts)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior probability.

    Rows are scored independently, without a shuffle. A text that is null or has no letters gets ``und`` and 0,
    as does every text if the model has no languages. Ties go to the first language in code point order.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def predict(batches: Iterator[list[str]]):
        task_model = get_model()
        alphabet = case_folding_alphabet("LM")
        labels = np.array([*task_model.languages, UNDETERMINED], object)
        for batch in batches:
            predictions = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            has_letters = np.array([any(map(str.isalpha, doc)) for doc in batch])
            if task_model.languages:
                log_likelihoods = sum(
                    _log_likelihoods(task_model, chunk, alphabet)
                    for chunk in iter_code_points(batch)
                )
                log_joint = log_likelihoods[has_letters] + task_model.log_priors
                predictions[has_letters] = log_joint.argmax(axis=1)
                scores[has_letters] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield labels[predictions], scores

    return with_struct_fields(
        docs, apply_text_udf(text, "lang_pred string, score double", predict)
    )


def _ngram_cells(chunk: Sequences, alphabet: Alphabet) -> np.ndarray:
    """Encode each word's n-grams, boundaries included, as a text index (high bits) and a hash bucket (low bits)."""
    symbols = alphabet(chunk.values)
    row_bits = chunk.owners << BUCKET_BITS
    is_letter = symbols != GAP
    hashes = symbols * _MULTIPLIER
    is_valid = is_letter
    cells = []
    for n in range(1, LONGEST_NGRAM + 1):
        if n > 1:
            hashes = (hashes[:-1] + symbols[n - 1 :]) * _MULTIPLIER
            is_valid = (
                is_letter[:-1] | is_letter[1:]
                if n == 2
                else is_valid[:-1] & is_letter[n - 2 : -1]
            )
        cells.append((row_bits[: len(hashes)] | hashes >> (32 - BUCKET_BITS))[is_valid])
    return np.concatenate(cells)


def _log_likelihoods(
    model: LanguageModel, chunk: Sequences, alphabet: Alphabet
) -> np.ndarray:
    """Multiply the sparse n-gram count matrix by the log probabilities, returning a (texts, languages) matrix."""
    cells = np.sort(_ngram_cells(chunk, alphabet))
    runs = run_bounds(cells)
    cells = cells[runs[:-1]].astype(np.intp)
    counts = np.diff(runs).astype(float)
    rows = cells >> BUCKET_BITS
    buckets = cells & (1 << BUCKET_BITS) - 1
    row_starts = run_bounds(rows)[:-1]
    product = np.zeros((len(chunk.lengths), len(model.languages)))
    for language_idx, weights in enumerate(model.log_probabilities):
        product[rows[row_starts], language_idx] = np.add.reduceat(
            counts * weights.take(buckets), row_starts
        )
    return product


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    alphabet = case_folding_alphabet("LM")
    counts_by_language = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language_idx, counts = counts_by_language.popitem()
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "cell": buckets | language_idx << BUCKET_BITS,
                    "count": counts[buckets],
                }
            )

    for batch in batches:
        labels = batch["label"].dictionary_encode()
        for label_idx, label in enumerate(labels.dictionary.to_pylist()):
            bucket_counts = counts_by_language[languages.index(label)]
            for text_batch in iter_text_batches(
                batch["text"].filter(labels.indices.to_numpy() == label_idx)
            ):
                for chunk in iter_code_points(text_batch):
                    np.add.at(
                        bucket_counts,
                        _ngram_cells(chunk, alphabet) & len(bucket_counts) - 1,
                        1,
                    )
            if len(counts_by_language) >= LANGUAGES_PER_TALLY:
                yield from flush_counts()
    yield from flush_counts()
