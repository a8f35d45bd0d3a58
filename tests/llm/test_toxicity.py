"""Tests that block-max search is exact and neighbour voting classifies held-out texts. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm.block_max import BlockMaxIndex
from tallyline.llm.documents import SampleLimits
from tallyline.llm.ragged import Ragged
from tallyline.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, label_table, prose
from tests.support import rows

INSULTS = ["zorgul", "quabbix", "vrénnok", "jixtwap", "klompuz", "wuzzmok"]


def make_toxic_text(seed, num_words=60):
    return f"{prose(seed, num_words, 'abcdef')} {', '.join(random.Random(seed).sample(INSULTS, 2)).upper()}!"


def build_block_max_index(matrix, block_rows):
    terms = Ragged.of_rows([np.flatnonzero(row) for row in matrix])
    return BlockMaxIndex(terms, matrix[matrix > 0], matrix.shape[1], block_rows)


@pytest.mark.parametrize("optional", [0, 1])
@pytest.mark.parametrize("block_rows", [1, 7, 1_000])
def test_search_matches_brute_force_including_ties(block_rows, optional):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (350, 20)) * (rng.random((350, 20)) < 0.15) / 4
    index = build_block_max_index(matrix[:300], block_rows)
    for query in matrix[300:]:
        terms, dot_products = np.flatnonzero(query), matrix[:300] @ query
        is_candidate = matrix[:300, terms[: len(terms) - optional]].any(axis=1)
        expected = [
            row for row in np.argsort(-dot_products, kind="stable") if is_candidate[row]
        ][:5]
        actual, scores = index.search(terms, query[terms], 5, optional)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_skips_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_block_max_index(np.arange(1.0, 1_001)[:, None], 10)
    blocks_read = []
    original_read = index._read
    monkeypatch.setattr(
        index,
        "_read",
        lambda *args: blocks_read.extend(args[-1]) or original_read(*args),
    )
    assert index.search(np.array([0]), np.ones(1), 3)[0].tolist() == [999, 998, 997]
    assert blocks_read == [99]


def test_classifies_held_out_texts_with_evidence(spark):
    texts = [
        make_toxic_text(seed) if seed % 6 == 0 else prose(seed, 60, "abcdef")
        for seed in range(900)
    ]
    duplicates = [(doc_id, texts[0]) for doc_id in range(1_000, 1_030)]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 2_000), (2_000, None), (None, "no id")]
    docs = corpus_table(
        spark,
        [
            *enumerate(texts),
            *duplicates,
            *edge_cases,
            (3_000, make_toxic_text(1, 60_000)),
        ],
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = fit_toxicity(
        docs,
        label_table(
            spark, [*labels, (0, 0), (1, None), (None, 1), (2_000, 0), (9_999, 1)]
        ),
    )

    scored = with_toxicity(docs, model).select("doc_id", "score", "evidence").collect()
    assert len(scored) == docs.count()
    for doc_id, score, evidence in scored:
        if doc_id == 3_000 or doc_id in range(600, 900, 6):
            assert (
                score > 0.9
                and len(evidence) == 7
                and all((hit.example_id, 1) in labels for hit in evidence)
            )
            assert evidence == sorted(
                evidence, key=lambda hit: (-hit.similarity, hit.example_id)
            )
        elif doc_id is None or doc_id >= 2_000 or doc_id in range(600, 900):
            assert 0 < score < 0.1


def test_score_for_ambiguous_word_depends_on_text_length(spark):
    def make_text(seed, num_words):
        return f"{prose(seed, num_words, 'abcdef')} grumbik"

    examples = [(make_text(seed, 4), 1) for seed in range(80)] + [
        (make_text(seed, 2_000), 0) for seed in range(15)
    ]
    examples += [(make_toxic_text(seed), 1) for seed in range(80)] + [
        (prose(seed, 40, "abcdef"), 0) for seed in range(900)
    ]
    docs = corpus_table(spark, enumerate(text for text, _ in examples))
    model = fit_toxicity(
        docs, label_table(spark, enumerate(label for _, label in examples))
    )

    held_out = [
        make_text(1_000, 5),
        make_text(1_001, 1_500),
        f"{prose(1_002, 20_000, 'abcdef')} {INSULTS[0]}",
    ]
    scores = rows(
        with_toxicity(corpus_table(spark, enumerate(held_out)), model),
        "doc_id",
        "score",
    )
    assert [score > 0.7 for _, score in scores] == [True, False, True]


def test_learns_every_insult_in_large_vocabulary(spark):
    # Each synthetic insult has four random words, giving over 20,000 terms in total including stems.
    rng = random.Random(0)
    insults = [
        " ".join("".join(rng.choices("ghijklmnopqrstuvwxyz", k=8)) for _ in range(4))
        for _ in range(2_000)
    ]
    examples = [(insult, 1) for insult in insults] * 6 + [("a bad cafe", 0)] * 48_000
    docs = corpus_table(spark, enumerate(text for text, _ in examples))
    labels = label_table(spark, enumerate(label for _, label in examples))
    model = fit_toxicity(
        docs, labels, bound=SampleLimits(rows=100_000, text_bytes=2**27)
    )

    scores, evidence = model.judge(pa.array(insults))
    assert all(evidence) and scores.min() > 0.9
    assert len(model.vocabulary.terms) > 5_000


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = corpus_table(spark, [(1, "some words"), (2, "more words")])
    model = fit_toxicity(docs if labels else docs.limit(0), label_table(spark, labels))
    assert rows(with_toxicity(docs, model), "score") == [pytest.approx((expected,))] * 2
    assert rows(with_toxicity(docs.limit(0), model)) == []
