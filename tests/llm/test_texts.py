"""Tests that vectorized text operations match plain Python implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.texts import (
    Words,
    character_ngrams,
    code_points,
    is_letter,
    collapse_whitespace,
    slices,
    word_hashes,
)
from tests.llm.support import words_of

TEXTS = st.lists(st.text("aAb é漢🙂\n\x00.", max_size=12), min_size=1, max_size=6)


def make_sliced_array(texts):
    return pa.array(["skipped", *texts])[1:]


def assert_one_hash_per_value(hashes, values):
    assert [len(row) for row in hashes] == [len(row) for row in values]
    pairs = {pair for rows in zip(hashes, values) for pair in zip(*rows)}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    assert_one_hash_per_value(
        list(word_hashes(make_sliced_array(texts))), [words_of(text) for text in texts]
    )


@given(TEXTS)
@settings(deadline=None)
def test_stem_and_identical_word_have_same_hash(texts):
    def extract_terms(text):
        words = "".join(char if char.isalpha() else " " for char in text).split()
        return words + [
            word[:size] for word in words for size in (2, 3) if size <= len(word)
        ]

    points = code_points(make_sliced_array(texts))
    words = Words(points, is_letter(points.values))
    assert_one_hash_per_value(
        list(words.hashes().followed_by(words.stems(2, 3))),
        [extract_terms(text) for text in texts],
    )


@given(TEXTS)
@settings(deadline=None)
def test_ngrams_do_not_cross_padded_word_boundaries(texts):
    def extract_ngrams(text):
        padded = " " + "".join(char if char.isalpha() else " " for char in text) + " "
        ngrams = (
            padded[i : i + n]
            for i in range(len(padded))
            for n in (1, 2, 3, 4)
            if i + n <= len(padded)
        )
        return [ngram for ngram in ngrams if ngram.strip() and " " not in ngram[1:-1]]

    points = code_points(make_sliced_array(texts))
    hashes = character_ngrams(points, is_letter(points.values), range(1, 5))
    assert_one_hash_per_value(list(hashes), [extract_ngrams(text) for text in texts])


def test_whitespace_is_collapsed_per_text():
    collapsed, source_offsets = collapse_whitespace(
        code_points(pa.array(["a \n", "", "\t b"]))
    )
    assert ["".join(map(chr, row)) for row in collapsed] == ["a ", "", " b"]
    assert source_offsets.tolist() == [0, 1, 3, 5]


def test_slices_cover_all_texts_without_splitting_any():
    texts = ["a" * size for size in (0, 5_000, 10, 10, 900, 0)]
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts), 1_000)]
    assert len(chunks) > 2 and sum(chunks, []) == texts
