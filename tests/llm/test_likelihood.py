"""Test both language models against reference implementations of their textbook definitions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyline.llm.likelihood import score_likelihood
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, prose, words_of
from tests.support import rows


def binary_decisions(text, depth):
    """Yield (preceding bits in the byte, preceding context bytes, bit value) for each bit of the normalized text."""
    data = b"\xff" * depth + " ".join(words_of(text)).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index])


def weighted_probability(seen):
    """Return the context tree weighting (CTW) probability of a sequence of (context, outcome) pairs."""
    estimate = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, outcome in seen:
        estimate *= (counts[outcome] + 0.5) / (sum(counts) + 1)
        counts[outcome] += 1
        if context:
            children[context[0]].append((context[1:], outcome))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


def context_tree_score(text, train_texts, depth):
    trees = defaultdict(list)
    for bit_prefix, *observation in (
        decision for doc in train_texts for decision in binary_decisions(doc, depth)
    ):
        trees[bit_prefix].append(observation)
    return sum(
        math.log10(
            weighted_probability([*trees[bit_prefix], observation])
            / weighted_probability(trees[bit_prefix])
        )
        for bit_prefix, *observation in binary_decisions(text, depth)
    )


def word_scores(text, train_texts):
    counts = Counter(token for doc in train_texts for token in [*words_of(doc), None])
    tokens = [*words_of(text), None]
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, base_score


@pytest.mark.parametrize("depth, most_shared_keys", [(2, 0), (3, 20), (4, 10_000)])
def test_scores_match_reference_implementations(spark, depth, most_shared_keys):
    texts = [
        *EDGE_CASE_TEXTS,
        "abab abab  ABAB abc",
        "the cat the\nhat",
        "the cat sat",
        "abab zq",
        "the hat",
    ]
    records = [(None, "the bat"), *enumerate(texts), (10, "the hat")]
    training = [
        text for doc_id, text in records if doc_id is not None and doc_id % 3 != 2
    ]
    scores = score_likelihood(
        corpus_table(spark, records), col("doc_id") % 3 != 2, depth, most_shared_keys
    )
    actual = rows(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for row, (doc_id, text) in zip(actual, records, strict=True):
        assert row == pytest.approx(
            (
                doc_id,
                *word_scores(text, training),
                context_tree_score(text, training, depth),
            )
        )


def test_long_texts_are_not_truncated_and_in_domain_text_costs_fewer_bits(spark):
    texts = [prose(0, 80_000, "abcd"), prose(1, 500, "abcd"), prose(2, 500)]
    scores = score_likelihood(corpus_table(spark, enumerate(texts)), col("doc_id") == 0)
    long_doc, in_domain, out_of_domain = rows(
        scores, "doc_id", "n_tokens", "n_bytes", "bits_per_byte"
    )
    assert long_doc[1:3] == (80_001, len(texts[0]) + 1)
    assert in_domain[3] < math.log2(5) < 8 < out_of_domain[3]


@pytest.mark.parametrize(
    "records, expected", [([], []), ([(1, "a b")], [(3, 0, 0, 0.0, 8.0)])]
)
def test_untrained_model_scores_eight_bits_per_byte(spark, records, expected):
    scores = score_likelihood(corpus_table(spark, records), lit(False))
    assert (
        rows(
            scores,
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            F.round("bits_per_byte", 9),
        )
        == expected
    )


def test_rejects_depth_with_unbounded_subtrees(spark):
    with pytest.raises(ValueError, match="depth"):
        score_likelihood(corpus_table(spark, []), lit(True), depth=5)
