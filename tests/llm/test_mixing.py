"""Test that the cube method preserves inclusion probabilities while balancing word and document counts per source."""

import random

import numpy as np
import pytest

from tallyline.llm.mixing import (
    run_flight_phase,
    land,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, words_of
from tests.support import rows


def test_targets_are_capped_at_repeat_limit_and_excess_is_redistributed():
    sizes = {"a": 10, "b": 40, "c": 100, None: 50}
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    assert compute_source_targets(sizes, weights, 1.4375, 2) == {
        "a": 20,
        "b": 80,
        "c": 93.75,
        None: 93.75,
    }
    assert compute_source_targets(sizes, {"a": 1, "b": 0, "absent": 9}, 1, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }
    with pytest.raises(ValueError):
        compute_source_targets(sizes, {"a": -1}, 1, 1)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([900, 50, 7, 7, 7, 3, 0, 0, 0, 1])
    probs = np.linspace(0, 1, 10)
    samples = np.array([run_flight_phase(probs, sizes, rng) for _ in range(2_000)])
    assert ((samples % 1 > 0).sum(axis=1) <= 2).all()
    assert samples @ sizes == pytest.approx(probs @ sizes) and samples.sum(
        axis=1
    ) == pytest.approx(probs.sum())
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_landing_phase_minimizes_word_count_error():
    assert land(np.array([1, 0.3, 0.1]), np.array([5, 100, 30])).tolist() == [1, 0, 1]
    assert land(np.array([1.0, 0.0]), np.array([5, 100])).tolist() == [1, 0]


@pytest.mark.parametrize("block_size", [2_048, 20])
def test_sources_are_balanced_regardless_of_partitioning(spark, block_size):
    rng = random.Random(0)
    records = [
        (doc_id, "w " * rng.randrange(80), rng.choice(["hot", "hot", "b", None]))
        for doc_id in range(900)
    ]
    records += [
        (-i, text, "odd") for i, text in enumerate([*EDGE_CASE_TEXTS, "w\n" * 5_000], 1)
    ]
    records += [(1_000, None, "wordless"), (1_001, "a b", "unweighted")]
    docs = corpus_table(spark, records, "source string")
    weights = {"hot": 2, "b": 3, None: 1, "odd": 50, "wordless": 1}
    plan = plan_mix(docs, weights, 0.9, 2, block_size=block_size)

    assert rows(plan, "doc_id", "size") == sorted(
        (doc_id, len(words_of(text))) for doc_id, text, _ in records
    )
    plan_pdf = plan.toPandas()
    assert plan_pdf.drop_duplicates("source").target.sum() == pytest.approx(
        0.9 * plan_pdf["size"].sum()
    )
    for _, source in plan_pdf.groupby("source", dropna=False):
        rate = source.target.iloc[0] / max(source["size"].sum(), 1)
        assert (source.source_size == source["size"].sum()).all() and (
            (source.copies - rate).abs() < 1
        ).all()
        assert (
            abs(source.copies @ source["size"] - source.target.iloc[0])
            <= source["size"].max() / 2
        )
        assert abs(source.copies.sum() - rate * len(source)) < 2

    assert rows(
        plan_mix(docs.repartition(7), weights, 0.9, 2, block_size=block_size)
    ) == rows(plan)


def test_mix_sources_upsamples_whole_rows(spark):
    docs = corpus_table(
        spark,
        [(1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (None, "c", "x")],
        "source string",
    )
    mixed_df = mix_sources(docs, {"x": 1}, share=1.5, max_repeats=3)
    assert mixed_df.dtypes == docs.dtypes
    assert rows(mixed_df, "doc_id", "text", "copies") == [(1, "a", "own")] * 3
    assert rows(mix_sources(docs.limit(0), {"x": 1})) == []
