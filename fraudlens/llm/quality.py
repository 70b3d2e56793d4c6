"""Quality scoring by k-nearest-neighbour (k-NN) voting over labelled texts in a latent semantic space.

Each word produces three terms: the word, its shape (letter case, length and trailing punctuation), and the
distance to its previous occurrence. Similarity therefore reflects writing style as well as topic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, xxhash64

from fraudlens.llm.arrays import mix
from fraudlens.llm.frames import broadcast_model
from fraudlens.llm.text import (
    Alphabet,
    WordTokenizer,
    iter_code_points,
    apply_text_udf,
    utf8,
)
from fraudlens.operators.lookups import with_struct_fields
from fraudlens.sources.workspace import materialise

TERM_BITS = 22
ECHO_WORDS = 4
EXAMPLES_PER_BLOCK = 2048
# Similarities within this tolerance are tied, so rounding in a matrix product never affects neighbour selection.
TIE = 1e-9


class TermExtractor:
    """Extracts hashed terms from texts."""

    def __init__(self):
        self._words = WordTokenizer()
        self._kind = Alphabet(
            lambda char: 1 if char.isupper() else 2 if char.isdigit() else 3
        )

    def terms(self, batch: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of term hashes and the index of the text each term came from."""
        for chunk in iter_code_points(batch):
            words, starts, ends = self._words.locate(chunk)
            code_points = chunk.values
            text_ids = words.owners.astype(np.intp)
            gap_ends = np.minimum(
                np.append(starts[1:], len(code_points)), chunk.bounds[text_ids + 1]
            )
            shapes = (
                self._kind(code_points[starts])
                + 4 * self._kind(code_points[ends - 1])
                + 16 * (ends - starts > 3)
            )
            lags = np.zeros(len(text_ids), np.uint64)
            for lag in range(ECHO_WORDS, 0, -1):
                lags[lag:][
                    (words.values[lag:] == words.values[:-lag])
                    & (text_ids[lag:] == text_ids[:-lag])
                ] = lag
            gap_hashes = self._words.hasher.of_ranges(code_points, ends, gap_ends)
            for hashes in (
                words.values,
                mix(gap_hashes + shapes.astype(np.uint64)),
                mix(lags),
            ):
                yield (hashes >> 64 - TERM_BITS).astype(np.intp), text_ids


@dataclass(frozen=True)
class Vocabulary:
    """The terms that occur in the most training examples, with their inverse document frequencies."""

    terms: np.ndarray
    rarities: np.ndarray

    def weigh(
        self, batches: Iterator[list[str]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's L2-normalised TF-IDF vectors (square-root TF) and a mask of the texts with words."""
        extractor = TermExtractor()
        width = len(self.terms) + 1
        term_to_column = np.zeros(1 << TERM_BITS, np.min_scalar_type(width))
        term_to_column[self.terms] = np.arange(1, width)
        for batch in batches:
            flat_indices = (
                text_ids * width + term_to_column[terms]
                for terms, text_ids in extractor.terms(batch)
            )
            counts = sum(
                np.bincount(part, minlength=len(batch) * width) for part in flat_indices
            ).reshape(-1, width)
            yield _l2_normalise(np.sqrt(counts[:, 1:]) * self.rarities).astype(
                np.float32
            ), counts.any(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A latent basis (terms by dimensions), with the training examples' projected unit vectors and 0/1 labels."""

    vocabulary: Vocabulary
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, tfidf: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the fraction of each text's nearest neighbours labelled 1, weighted by exact cosine similarity."""
        scores = np.full(len(tfidf), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        latent = _l2_normalise(tfidf @ self.basis)
        similarities = np.empty((len(tfidf), len(self.labels)))
        for start in range(0, len(self.labels), EXAMPLES_PER_BLOCK):
            block = slice(start, start + EXAMPLES_PER_BLOCK)
            np.matmul(latent, self.vectors[block].T, out=similarities[:, block])
        kth = max(0, len(self.labels) - neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - TIE, TIE
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.labels)
        )
        weights = similarities[rows, cols]
        total, positive = (
            np.bincount(rows, votes, len(scores))
            for votes in (weights, weights * self.labels[cols])
        )
        return np.divide(positive, total, out=scores, where=total > 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 10_000,
    vocabulary_size: int = 1024,
    dimensions: int = 64,
    seed: int = 42,
) -> QualityModel:
    """Fit a latent space to the labelled documents using a truncated SVD of their TF-IDF matrix.

    At most ``max_examples`` documents are sampled by a seeded hash of the key. This bounds both the matrix
    (``max_examples`` by ``vocabulary_size``) and the broadcast. Null keys and labels other than 0 and 1 are
    ignored. Duplicate keys resolve to the lowest label and the first text in byte order.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select(col(key).alias("key")).distinct(), "key"
    )
    sampled = matched_labels.orderBy(xxhash64(lit(seed), "key"), "key").limit(
        max_examples
    )
    texts = docs.select(col(key).alias("key"), utf8(text).alias("text")).join(
        broadcast(sampled), "key"
    )
    examples = materialise(
        texts.groupBy("key", "label").agg(F.min("text").alias("text"))
    )
    vocabulary = _build_vocabulary(examples, vocabulary_size)

    def encode(batches: Iterator[list[str]]):
        return (
            [[row.tobytes() for row in tfidf]] for tfidf, _ in vocabulary.weigh(batches)
        )

    matrix = examples.select(
        "key", "label", apply_text_udf("text", "row binary", encode)["row"].alias("row")
    ).toArrow()
    order = pc.sort_indices(matrix["key"]).to_numpy()
    num_terms = len(vocabulary.terms)

    def iter_blocks() -> Iterator[np.ndarray]:
        for rows in np.array_split(order, len(order) // EXAMPLES_PER_BLOCK + 1):
            packed = b"".join(matrix["row"][row].as_py() for row in rows)
            yield np.frombuffer(packed, np.float32).reshape(
                len(rows), num_terms
            ).astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in iter_blocks())
    )
    basis = eigenvectors[:, eigenvalues > TIE][:, -dimensions:].copy()
    vectors = np.vstack([_l2_normalise(block @ basis) for block in iter_blocks()])
    return QualityModel(vocabulary, basis, vectors, matrix["label"].to_numpy()[order])


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", neighbours: int = 15
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), computed on the full text.

    Each row is scored independently against every training example, without a shuffle. The nearest ``neighbours``
    vote, including any ties at the cutoff. A text that is null or has no words scores 0. A text with no similar
    examples gets the mean training label, or 0.5 if the training set is empty.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, text, neighbours))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", neighbours: int = 15
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with their columns unchanged."""
    return docs.filter(
        _prediction_column(docs, model, text, neighbours)["predicted"] == 1
    )


def _prediction_column(
    docs: DataFrame, model: QualityModel, text: str, neighbours: int
) -> Column:
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[list[str]]):
        local_model = get_model()
        for tfidf, has_words in local_model.vocabulary.weigh(batches):
            scores = np.round(local_model.vote(tfidf, neighbours) * has_words, 9)
            yield scores, (scores >= 0.5).astype(np.int32)

    return apply_text_udf(text, "score double, predicted int", score_batches)


def _build_vocabulary(examples: DataFrame, size: int) -> Vocabulary:
    def extract_distinct_terms(batches: Iterator[list[str]]):
        extractor = TermExtractor()
        for batch in batches:
            packed = np.unique(
                np.concatenate(
                    [ids << TERM_BITS | terms for terms, ids in extractor.terms(batch)]
                )
            )
            split_points = np.searchsorted(
                packed >> TERM_BITS, np.arange(1, len(batch))
            )
            yield [np.split(packed & (1 << TERM_BITS) - 1, split_points)]

    doc_terms = with_struct_fields(
        examples, apply_text_udf("text", "terms array<bigint>", extract_distinct_terms)
    )
    doc_frequencies = (
        doc_terms.select(explode("terms").alias("term")).groupBy("term").count()
    )
    top_terms = doc_frequencies.orderBy(desc("count"), "term").limit(size).toArrow()
    idf = 1 + np.log((1 + examples.count()) / (1 + top_terms["count"].to_numpy()))
    return Vocabulary(top_terms["term"].to_numpy(), idf)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > TIE)
