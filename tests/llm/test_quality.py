"""Tests that the subword classifier separates held-out synthetic prose from corrupted, low-quality text."""

import numpy as np

from tallyline.llm.documents import SampleLimits, sample_labelled_documents
from tallyline.llm.quality import fit_quality, with_quality
from tallyline.plans.lineage import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, label_table, prose
from tests.support import rows

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 40,
]


def sample_text(seed):
    text = prose(seed, 40, "aeinrst")
    return text if seed % 2 else CORRUPTIONS[seed % 3](text)


def test_held_out_accuracy_and_edge_cases(spark):
    corrupted_with_clean_prefix = sample_text(1) + prose(0, 60_000, "aeinrst").upper()
    edge_cases = [
        *enumerate([corrupted_with_clean_prefix, *EDGE_CASE_TEXTS], 1_000),
        (1_001, None),
        (None, "no id"),
    ]
    docs = corpus_table(
        spark, [*((seed, sample_text(seed)) for seed in range(600)), *edge_cases]
    )
    labels = label_table(
        spark,
        [
            *((seed, seed % 2) for seed in range(400)),
            (1, 0),
            (2, None),
            (None, 1),
            (1_001, 0),
        ],
    )
    model = fit_quality(docs, labels)

    scored = rows(with_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean([(scores[seed] >= 0.7) == seed % 2 for seed in range(400, 600)]) > 0.97
    )
    assert scores[1_000] < 0.1 and scores[1_001] == scores[1_002]
    assert np.array_equal(
        fit_quality(docs.repartition(5), labels).embeddings, model.embeddings
    )


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality(corpus_table(spark, []), label_table(spark, []))
    assert rows(with_quality(corpus_table(spark, [(1, "text")]), model), "score") == [
        (0.5,)
    ]
    assert rows(with_quality(corpus_table(spark, []), model)) == []


def test_sample_respects_row_and_byte_limits_without_truncating(spark):
    docs = corpus_table(
        spark, [(doc_id, "é" * (5 if doc_id % 4 else 500)) for doc_id in range(100)]
    )
    labels = label_table(spark, [(doc_id, 1) for doc_id in range(100)])
    with ScratchSpace(spark) as scratch:
        assert (
            sample_labelled_documents(
                docs, labels, SampleLimits(20, 10**6), scratch
            ).count()
            == 20
        )
        assert (
            rows(
                sample_labelled_documents(docs, labels, SampleLimits(20, 55), scratch),
                "text",
            )
            == [("ééééé",)] * 5
        )
