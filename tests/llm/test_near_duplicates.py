"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm.minhash import MinHash
from tallyline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyline.llm.overlap_bound import prune_unmatchable_members
from tallyline.plans.lineage import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, prose, words_of
from tests.support import rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(texts, threshold_pct):
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def apply_word_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["uno", "due"])
    return " ".join(words)


@pytest.mark.parametrize("block_size", [1_000, 8])
def test_matches_brute_force_on_large_clusters_chains_and_edge_cases(
    spark, many_partitions, block_size
):
    base = prose(1, 120)
    long_text = prose(2, 60_000)
    chain = prose(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_word_edits(base, 1 + seed % 3, seed) for seed in range(90)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{base[:400]} {prose(seed, 12)}" for seed in range(10, 40)),
        *[prose(4, 30)] * 50,
        *(
            long_text,
            apply_word_edits(long_text, 500, 0),
            long_text[: len(long_text) // 2],
        ),
        *("One two", "one\n TWO ", "one two three", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    groups = near_duplicate_groups(
        corpus_table(spark, enumerate(texts)), MinHash(0.85), block_size
    )
    assert rows(groups, *COLUMNS) == brute_force_near_duplicates(texts, 85)


def test_prunes_bucket_of_templated_documents_below_threshold(spark):
    template = prose(1, 200)
    texts = [f"{template} {prose(seed, 22)}" for seed in range(10, 60)] + [
        template[:300],
        f"{template} one",
        template,
    ]
    docs = corpus_table(
        spark,
        ((i, text, len(shingles(text))) for i, text in enumerate(texts)),
        "n_shingles bigint",
    )
    members = docs.selectExpr(
        "doc_id", "doc_id AS component", "n_shingles", "explode(array(0, 1)) AS bucket"
    )
    with ScratchSpace(spark) as scratch:
        members = members.where("bucket = 1 OR doc_id < 50")
        candidates = rows(
            prune_unmatchable_members(members, docs, MinHash(0.85), scratch), "bucket"
        )
    # Filled templates have 82% Jaccard similarity with each other, but 90% with the bare template.
    assert candidates == [(1,)] * 53


def test_similarity_threshold_is_inclusive(spark):
    first = prose(1, 104).split()
    second = prose(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:89], second, second[:88])]
    groups = near_duplicate_groups(corpus_table(spark, enumerate(texts)), MinHash(0.85))
    assert rows(groups, *COLUMNS) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_keeps_one_full_row_per_group(spark):
    text = prose(1, 50)
    docs = corpus_table(
        spark,
        [
            (-5, text),
            (-5, text),
            (1, text),
            (None, "no id"),
            (2, None),
            (3, None),
            (4, "a"),
            (4, "b"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id", "version") == [
        (-5, "own"),
        (2, "own"),
        (3, "own"),
        (4, "own"),
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert rows(near_duplicate_groups(corpus_table(spark, []))) == []


def test_signatures_prune_only_dissimilar_candidates():
    minhash, base = MinHash(0.8), prose(1, 400)
    texts = [
        base,
        *(
            apply_word_edits(base, num_edits, seed)
            for num_edits in (8, 30)
            for seed in range(200)
        ),
    ]
    shingle_sets = [shingles(text) for text in texts]
    similarities = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    signatures = minhash.unpack(pa.array(minhash.sketch(pa.array(texts))[2]))
    candidates = minhash.survivors(signatures, 0, np.arange(len(texts)), band=0)
    assert set(np.flatnonzero(similarities >= 0.8)) <= set(candidates)
    assert (
        (similarities < 0.55).sum() > 150 > 10 > (similarities[candidates] < 0.55).sum()
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 0.01}, {"miss_probability": 0}]
)
def test_rejects_infeasible_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
