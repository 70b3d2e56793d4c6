import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import text
from fraudlens.llm.text import WordTokenizer, shingles, iter_text_batches
from tests.llm.corpus import generate_text, word_shingles

READER = WordTokenizer()


def get_equality_pattern(values) -> list[int]:
    """Encode values as integers in order of first appearance, so that equal values share a code."""
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé1 .\n_’", max_size=30), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, size):
    hashed = shingles(READER.words(texts), size)
    expected = [word_shingles(doc, size) for doc in texts]
    assert list(hashed.lengths) == list(map(len, expected))
    assert get_equality_pattern(hashed.values) == get_equality_pattern(
        shingle for doc in expected for shingle in doc
    )


def test_long_text_is_tokenized_in_chunks_without_truncation(monkeypatch):
    long_text = generate_text("long", 2000)
    expected = READER.words([long_text])
    monkeypatch.setattr(text, "GROUP_CHARS", 100)
    assert max(len(chunk.values) for chunk in text.iter_code_points([long_text])) <= 102
    assert list(READER.words([long_text]).values) == list(expected.values)
    assert len(READER.words(["x" * 250]).values) == 3


def test_batches_are_size_limited_and_handle_invalid_utf8(monkeypatch):
    monkeypatch.setattr(text, "GROUP_CHARS", 4)
    # The last value is deliberately invalid UTF-8.
    batches = iter_text_batches(
        pa.array([b"ab", b"cd", b"", b"too long", b"", b"\xff"])
    )
    assert list(batches) == [["ab", "cd", ""], ["too long"], ["", "\ufffd"]]
