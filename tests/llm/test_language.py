"""Test language identification with rank-order profiles on held-out texts in synthetic languages."""

import pytest

from tallyline.llm.language import (
    fit_profiles,
    filter_identified_languages,
    with_language,
)
from tests.llm.support import corpus_table, prose
from tests.support import rows

ALPHABETS = {"aa": "aaaeeiklmnrst", "bb": "aeiiikkllmnrt", "cc": "абвгдеж"}


def test_identifies_held_out_texts_and_handles_edge_cases(spark):
    langs = list(ALPHABETS)
    records = [
        (seed, prose(seed, 150, ALPHABETS[langs[seed % 3]]), langs[seed % 3])
        for seed in range(120)
    ]
    noise = [
        (500, None, "aa"),
        (501, "123", "digits"),
        (502, prose(0, 9_000, "xyz"), None),
    ]
    profiles = fit_profiles(corpus_table(spark, records[:60] + noise, "lang string"))
    assert profiles.languages == ("aa", "bb", "cc")

    mostly_cc = f"{records[0][1]} {prose(1, 60_000, ALPHABETS['cc']).upper()}"
    identified = [
        (None, *records[0][1:]),
        *records[60:],
        records[-1],
        (200, mostly_cc, "cc"),
    ]
    rejected = [
        (300, None, "und"),
        (301, "", "und"),
        (302, "12 ?! 🙂", "und"),
        (303, "漢字", "aa"),
    ]
    docs = corpus_table(
        spark,
        [(doc_id, text, "bb") for doc_id, text, _ in identified + rejected],
        "lang string",
    )
    actual = rows(with_language(docs, profiles), "doc_id", "lang_pred", "score")
    assert [row[:2] for row in actual] == [
        (doc_id, lang) for doc_id, _, lang in identified + rejected
    ]
    assert all(0.3 < score <= 1 for *_, score in actual[:-4]) and all(
        score == 0 for *_, score in actual[-4:]
    )

    filtered_df = filter_identified_languages(docs, profiles)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "own") for doc_id, *_ in identified
    ]


def test_score_is_one_minus_normalized_distance_and_ties_break_by_name(spark):
    training = [(1, "aaaa bbb cc d", "y"), (2, "aaaa bbb cc d", "x")]
    profiles = fit_profiles(
        corpus_table(spark, training, "lang string"), size=3, longest=1
    )
    # In the second text, c is off by two ranks, a by one, and z is not in the profile, which costs three.
    result_df = with_language(
        corpus_table(spark, [(1, "aaa bb c"), (2, "cccc aaa zz b")]), profiles
    )
    assert rows(result_df, "doc_id", "lang_pred", "score") == [
        (1, "x", 1.0),
        (2, "x", pytest.approx(1 - 6 / 9)),
    ]


def test_language_is_undetermined_without_profiles(spark):
    empty_df = corpus_table(spark, [], "lang string")
    profiles = fit_profiles(empty_df)
    assert rows(
        with_language(corpus_table(spark, [(1, "text")]), profiles),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert rows(with_language(empty_df, profiles)) == []


def test_filter_with_no_profiles_drops_only_texts_without_letters(spark):
    docs = corpus_table(
        spark,
        [(1, "text", None), (2, "漢字", None), (3, "12 🙂", None), (4, None, None)],
        "lang string",
    )
    assert rows(filter_identified_languages(docs, fit_profiles(docs)), "doc_id") == [
        (1,),
        (2,),
    ]
