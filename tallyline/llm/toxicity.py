"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, so cosine similarity over all words would match on topic instead. Only
terms (whole words and their stems) associated with the toxic label therefore get their own dimension. All other
terms share one dimension, so an isolated term is weighted differently in a long text than in a short one. The
nearest neighbours cast a distance-weighted vote, which Platt scaling converts to a probability. The calibration
is fitted on the examples' leave-one-out votes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, sqrt

from tallyline.llm.block_max import BlockMaxIndex
from tallyline.llm.counting import count_keys
from tallyline.llm.documents import SampleLimits, sample_labelled_documents
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import (
    Words,
    code_points,
    is_letter,
    chunk_texts,
    with_text_columns,
)
from tallyline.plans.lineage import workspace

_EVIDENCE_TYPE = "array<struct<example_id: bigint, label: int, similarity: double>>"

_STEM_LENGTHS = (4, 7)
# The IDF of a term that appears in every document.
_OTHER_TERMS_IDF = 1.0
_CONFIDENCE_Z = 2.0
_MIN_ODDS_RATIO = 4
_TERMS_PER_TOXIC_EXAMPLE = 3
# Neighbour weight is 1 / (distance + offset), so an exact match does not dominate the vote.
_DISTANCE_OFFSET = 0.25
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the selected terms and their inverse document frequencies."""

    terms: pd.Index
    idf: np.ndarray

    def vectors(
        self, occurrences: Ragged, lengths: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct terms and their L2-normalized ``(1 + ln tf) * idf`` weights.

        ``lengths`` is the total term count per text. Out-of-vocabulary terms share one extra, final dimension.
        """
        terms, counts = occurrences.tally()
        oov_counts = Ragged(
            np.maximum(lengths - occurrences.lengths(), 1), np.arange(len(lengths) + 1)
        )
        counts = terms.with_values(counts).followed_by(oov_counts).values
        terms = terms.padded(len(self.terms), 0, 1)
        weights = (1 + np.log(counts)) * np.append(self.idf, _OTHER_TERMS_IDF)[
            terms.values
        ]
        return (
            terms,
            weights / np.sqrt(terms.with_values(weights**2).sums())[terms.owners()],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of the examples that contain a vocabulary term, ordered by id, with Platt scaling parameters."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return row indices and cosine similarities of the top ``k`` examples sharing a vocabulary term with the query."""
        return self.index.search(terms, weights, k, optional=1)

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours. Missing neighbours count as non-toxic with similarity 0."""
        weights = 1 / (1 - similarities + _DISTANCE_OFFSET)
        return (
            weights
            @ self.labels[rows]
            / (weights.sum() + (self.neighbours - len(rows)) / (1 + _DISTANCE_OFFSET))
        )

    def judge(self, texts: pa.Array) -> list:
        """Return the toxicity score and evidence for each text."""
        occurrences, lengths = _term_occurrences(texts, self.vocabulary.terms)
        terms, weights = self.vocabulary.vectors(occurrences, lengths)
        votes = np.zeros(len(texts))
        evidence = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(occurrences.lengths()):
            rows, similarities = self.nearest(
                terms[i], terms.with_values(weights)[i], self.neighbours
            )
            votes[i] = self.vote(rows, similarities)
            evidence[i] = list(
                zip(self.example_ids[rows], self.labels[rows], similarities)
            )
        return [_sigmoid(self.slope * votes + self.intercept), evidence]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    bound: SampleLimits = SampleLimits(rows=20_000, text_bytes=128 * 1024 * 1024),
) -> ToxicityModel:
    """Fit a model on a sample, limited by ``bound``, of documents whose ``doc_id`` has a ``label`` (1 toxic, else 0).

    Document frequencies are computed over all rows of ``docs``, labelled or not. Null labels and ids are
    skipped, and an id with both labels is treated as toxic. With no labels, every text scores 0.5. Vocabulary
    size is bounded only by the sample: each toxic example contributes at most three terms.
    """
    with workspace(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(docs, labels, bound, scratch).withColumn(
            "label", expr("int(label = 1)")
        )
        candidates = _rank_toxic_terms(sample)
        examples = _collect_examples(sample, candidates)
        ids = examples["doc_id"].to_numpy()
        is_toxic = examples["label"].to_numpy()
        occurrences = Ragged.from_arrow(examples["terms"].combine_chunks())

        selected = _select_covering_terms(
            occurrences.take(np.flatnonzero(is_toxic)), len(candidates)
        )
        vocabulary = Vocabulary(
            candidates[selected], _compute_idf(docs, candidates[selected])
        )

    occurrences = _lookup_indices(occurrences, pd.Index(selected))
    indexed = np.flatnonzero(occurrences.lengths())
    terms, weights = vocabulary.vectors(
        occurrences.take(indexed), examples["length"].to_numpy()[indexed]
    )
    index = BlockMaxIndex(terms, weights, len(selected) + 1)
    model = ToxicityModel(
        vocabulary, index, ids[indexed], is_toxic[indexed], neighbours
    )

    votes = np.zeros(len(ids))
    for row, vector in enumerate(zip(terms, terms.with_values(weights))):
        rows, similarities = model.nearest(*vector, neighbours + 1)
        others = np.flatnonzero(rows != row)[:neighbours]
        votes[indexed[row]] = model.vote(rows[others], similarities[others])
    slope, intercept = _fit_platt_scaling(votes, is_toxic)
    return replace(model, slope=slope, intercept=intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``evidence`` columns, computed from each row's full ``text``.

    The evidence lists the neighbours that voted, nearest first, with ties broken by id. A text with no vocabulary
    terms, such as a null or empty one, has no evidence and gets the score of a unanimous non-toxic vote.
    """
    return with_text_columns(
        docs, f"score double, evidence {_EVIDENCE_TYPE}", model.judge
    )


def _hash_terms(texts: pa.Array) -> Ragged:
    """Return the hashes of the lowercased words (runs of letters) and the bitwise complements of their stem hashes."""
    points = code_points(pc.utf8_lower(texts))
    words = Words(points, is_letter(points.values))
    stems = words.stems(*_STEM_LENGTHS)
    terms = words.hashes().followed_by(stems.with_values(~stems.values))
    return terms.with_values(terms.values.view(np.int64))


def _lookup_indices(keys: Ragged, known_keys: pd.Index) -> Ragged:
    indices = known_keys.get_indexer(keys.values)
    return keys.with_values(indices).where(indices >= 0)


def _term_occurrences(texts: pa.Array, vocab: pd.Index) -> tuple[Ragged, np.ndarray]:
    """Return the indices of each text's in-vocabulary terms and its total term count."""
    indices, lengths = zip(
        *(
            (_lookup_indices(terms, vocab), terms.lengths())
            for terms in map(_hash_terms, chunk_texts(texts))
        )
    )
    return Ragged.joined(indices), sum(lengths)


def _distinct_terms(texts: pa.Array) -> Ragged:
    return Ragged.joined(
        _hash_terms(chunk).tally()[0] for chunk in chunk_texts(texts)
    ).tally()[0]


def _collect_examples(sample: DataFrame, candidates: pd.Index) -> pa.Table:
    """Collect the sample sorted by id, replacing each text with its candidate ``terms`` and its ``length``."""

    def extract_terms(texts: pa.Array) -> list:
        occurrences, lengths = _term_occurrences(texts, candidates)
        return [occurrences.to_arrow(), lengths]

    examples = with_text_columns(
        sample, "terms array<bigint>, length bigint", extract_terms
    )
    return examples.drop("text").toArrow().sort_by("doc_id")


def _rank_toxic_terms(sample: DataFrame) -> pd.Index:
    """Return terms whose toxic rate, by its Wilson lower bound, is well above the base rate, highest bound first."""
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    partial_counts = count_keys(
        sample, col("label"), lambda texts: [_distinct_terms(texts)]
    )
    toxic = F.sum(col("count") * col("group"))
    total = F.sum("count")
    z = _CONFIDENCE_Z
    lower_bound = (
        toxic + z**2 / 2 - z * sqrt(toxic * (total - toxic) / total + z**2 / 4)
    ) / (total + z**2)
    threshold = (
        _MIN_ODDS_RATIO * base_rate / (_MIN_ODDS_RATIO * base_rate + 1 - base_rate)
    )
    terms = (
        partial_counts.groupBy("key")
        .agg(lower_bound.alias("share"))
        .where(col("share") >= threshold)
    )
    return pd.Index(terms.orderBy(desc("share"), "key").toArrow()["key"].to_numpy())


def _select_covering_terms(toxic_examples: Ragged, n_terms: int) -> np.ndarray:
    """Greedily select terms, skipping any whose toxic examples are all covered by higher-ranked terms.

    This drops redundant terms such as the rare words of duplicate documents.
    """
    distinct, _ = toxic_examples.tally()
    order = np.argsort(distinct.values, kind="stable")
    postings = Ragged.of_lengths(
        distinct.owners()[order], np.bincount(distinct.values, minlength=n_terms)
    )
    coverage = np.zeros(len(distinct), np.int64)
    selected = []
    for term, examples in enumerate(postings):
        if (coverage[examples] < _TERMS_PER_TOXIC_EXAMPLE).any():
            coverage[examples] += 1
            selected.append(term)
    return np.array(selected, np.int64)


def _compute_idf(docs: DataFrame, terms: pd.Index) -> np.ndarray:
    partial_counts = count_keys(
        docs, lit(0), lambda texts: [_term_occurrences(texts, terms)[0].tally()[0]]
    )
    counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    doc_frequencies = np.bincount(
        counts["key"].to_numpy(), counts["count"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(inputs @ coefs)
        coefs += np.linalg.pinv(inputs.T * (fitted * (1 - fitted)) @ inputs, 1e-10) @ (
            inputs.T @ (targets - fitted)
        )
    return coefs
