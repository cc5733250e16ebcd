"""Tests for vectorised word splitting and hashing against a pure Python reference."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from feiralake.llm.words import NON_SPACE, hash_shingles, split_words

BATCHES = st.lists(st.none() | st.text("ab \n\x00é漢😀,", max_size=40), max_size=6)


@pytest.mark.parametrize("characters", [NON_SPACE, r"\p{L}"])
@settings(deadline=None, database=None)
@given(BATCHES)
def test_split_words_matches_regex_reference(characters, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], characters)
    expected = [regex.findall(f"{characters}+", text or "") for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "a" * 17]), max_size=8), max_size=6)
)
def test_shingle_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(map(" ".join, texts), pa.string()))
    hashes, _ = hash_shingles(words.hashes(), words.bounds, 3)
    expected = [
        tuple(doc_words[i : i + 3])
        for doc_words in texts
        if doc_words
        for i in range(max(len(doc_words) - 2, 1))
    ]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
