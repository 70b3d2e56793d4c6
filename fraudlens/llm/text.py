"""Convert full texts to numpy arrays of code points, words and shingles, in cache-sized batches."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.llm.arrays import (
    GOLDEN_RATIO,
    RollingHash,
    lengths_to_offsets,
    mix,
    spread,
)

GROUP_CHARS = 1 << 17
GROUP_TEXTS = 256
GAP = 1


def utf8(text: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(text).cast("binary"), lit(b""))


def apply_text_udf(
    text: str, schema: str, func: Callable[[Iterator[list[str]]], Iterable[Sequence]]
) -> Column:
    """Compute a struct for each text. ``func`` runs once per task, mapping each text batch to one array per field."""
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    @arrow_udf(schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(
            texts for batch in batches for texts in iter_text_batches(batch)
        ):
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on one of its fields.
    return text_udf.asNondeterministic()(utf8(text))


def iter_text_batches(encoded: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 values into batches of bounded size, preserving order. An oversized text gets its own batch."""
    batch, num_chars = [], 0
    for value in encoded:
        text = value.as_py().decode(errors="replace")
        if batch and (num_chars + len(text) > GROUP_CHARS or len(batch) == GROUP_TEXTS):
            yield batch
            batch, num_chars = [], 0
        batch.append(text)
        num_chars += len(text)
    if batch:
        yield batch


@dataclass(frozen=True)
class Sequences:
    """A ragged array with one sequence per text in a batch. Sequence ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Sequences"]) -> "Sequences":
        lengths = np.concatenate([batch.lengths for batch in batches])
        return cls(
            np.concatenate([batch.values for batch in batches]),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.uint32), self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        )


def iter_code_points(batch: list[str]) -> Iterator[Sequences]:
    """Yield the code points of a batch, with each text padded by a line feed on both sides.

    A long text is split into chunks, after whitespace where possible, to bound the memory used by
    character-level processing.
    """
    for texts in (
        [batch] if len(batch) > 1 else ([chunk] for chunk in _iter_chunks(batch[0]))
    ):
        padded = "\n" + "\n\n".join(texts) + "\n"
        yield Sequences(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"),
            lengths_to_offsets([len(text) + 2 for text in texts]),
        )


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while (limit := start + GROUP_CHARS) < len(text):
        end = max(text.rfind(space, start, limit) for space in " \t\n") + 1 or limit
        yield text[start:end]
        start = end
    yield text[start:]


class Alphabet:
    """Maps code points to positive integers using ``to_symbol``, caching the result for each character."""

    def __init__(self, to_symbol: Callable[[str], int]):
        self._symbol = to_symbol
        self._table = np.zeros(0x110000, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._table.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == 0]):
            self._table[code_point] = self._symbol(chr(code_point))
        return self._table.take(code_points)


def case_folding_alphabet(categories: str) -> Alphabet:
    """Return an alphabet that lowercases the given major Unicode categories and maps everything else to ``GAP``."""
    return Alphabet(
        lambda char: (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else GAP
        )
    )


class WordTokenizer:
    """Splits text into case-insensitive words: runs of letters, marks and digits."""

    def __init__(self):
        self._fold = case_folding_alphabet("LMN")
        self.hasher = RollingHash(GROUP_CHARS + 2 * GROUP_TEXTS)

    def locate(self, chunk: Sequences) -> tuple[Sequences, np.ndarray, np.ndarray]:
        """Return the word hashes of one chunk from ``iter_code_points``, with their start and end offsets."""
        symbols = self._fold(chunk.values)
        is_word_char = symbols != GAP
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = mix(self.hasher.of_ranges(symbols, starts, ends))
        return Sequences(hashes, np.searchsorted(starts, chunk.bounds)), starts, ends

    def words(self, batch: list[str]) -> Sequences:
        """Return the word hashes of each text, combined across chunks."""
        parts = [self.locate(chunk)[0] for chunk in iter_code_points(batch)]
        return Sequences(
            np.concatenate([part.values for part in parts]),
            sum(part.bounds for part in parts),
        )


def shingles(words: Sequences, size: int) -> Sequences:
    """Hash every n-gram of ``size`` words. A shorter text has one shingle, or none if it has no words."""
    lengths = words.lengths
    padded_starts = words.bounds[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + size * len(lengths), np.uint64)
    padded[spread(padded_starts, lengths)[0]] = words.values
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return Sequences(
        hashes[spread(padded_starts, counts)[0]], lengths_to_offsets(counts)
    )
