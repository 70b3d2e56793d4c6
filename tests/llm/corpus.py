"""Synthetic text generators and pure-Python reference implementations shared by the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ta", "vo", "ßi", "ny", "ze", "pu", "da")


def words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, num_words, syllables))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for new_word in words(("edit", seed), num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[new_word + "x"], [], [tokens[index], new_word + "x"]]
        )
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def word_shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels
