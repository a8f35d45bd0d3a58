"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the top character n-grams of lowercased letters in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyline.llm.counting import count_keys
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import (
    character_ngrams,
    code_points,
    is_letter,
    chunk_texts,
    text_columns,
    sanitised_text,
)
from tallyline.operators.ranking import top_per_group
from tallyline.plans.lineage import workspace
from tallyline.plans.side_data import collect_side_table

UNDETERMINED = "und"

# Distinct n-grams in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``ngrams[g]`` in ``languages[l]``, or -1. The last row is for unknown n-grams."""

    languages: tuple[str, ...]
    ngrams: pd.Index
    ranks: np.ndarray
    size: int
    longest: int

    def identify(self, texts: pa.Array) -> list:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        top = _get_top_ngrams(iter_letter_ngrams(texts, self.longest), self.size)
        ranks = self.ranks[self.ngrams.get_indexer(top.values)]
        distances = top.with_values(
            np.where(ranks < 0, self.size, np.abs(ranks - top.places()[:, None]))
        ).sums()
        max_distances = top.lengths() * self.size
        nearest = np.where(
            max_distances > 0, distances.argmin(axis=1), len(self.languages)
        )
        scores = (max_distances - distances.min(axis=1)) / np.maximum(max_distances, 1)
        return [pa.array([*self.languages, UNDETERMINED]).take(nearest), scores]


def iter_letter_ngrams(texts: pa.Array, longest: int) -> Iterator[Ragged]:
    """Yield the letter n-grams of each text, one chunk at a time."""
    for chunk in chunk_texts(texts):
        chars = code_points(pc.utf8_lower(chunk))
        yield character_ngrams(chars, is_letter(chars.values), range(1, longest + 1))


def fit_profiles(
    docs: DataFrame, size: int = 300, longest: int = 3
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of up to ``longest`` characters across all ``text`` for each ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. Frequency ties
    are broken by n-gram hash.
    """
    partial_counts = count_keys(
        docs, col("lang"), lambda texts: iter_letter_ngrams(texts, longest)
    )
    counts = partial_counts.groupBy("group", "key").agg(F.sum("count").alias("count"))
    top_ngrams = top_per_group(counts, ["group"], [desc("count"), "key"], size).select(
        "group", "key", "place"
    )
    with workspace(docs.sparkSession) as scratch:
        entries = pd.DataFrame(
            collect_side_table(scratch.materialize(top_ngrams)),
            columns=top_ngrams.columns,
        )

    columns, languages = pd.factorize(entries["group"], sort=True)
    rows, ngrams = pd.factorize(entries["key"].astype(np.uint32), sort=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.int32)
    ranks[rows, columns] = entries["place"] - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size, longest)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, computed from each row's full ``text``.

    The score is 1 if every n-gram's rank matches the language profile, and 0 if none of them is in the profile.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    Ties go to the language that sorts first by code point.
    """
    return docs.withColumns(_language_columns(profiles))


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Keep rows, unchanged, for which ``with_language`` predicts a language with a score of at least ``min_score``.

    If ``profiles`` has no languages to score against, keep every row whose text contains a letter.
    """
    if not profiles.languages:
        return docs.where(sanitised_text().rlike(r"\p{L}"))
    predictions = _language_columns(profiles)
    return docs.where(
        (predictions["lang_pred"] != UNDETERMINED) & (predictions["score"] >= min_score)
    )


def _language_columns(profiles: LanguageProfiles) -> dict[str, Column]:
    return text_columns("lang_pred string, score double", profiles.identify)


def _get_top_ngrams(ngrams: Iterable[Ragged], top_k: int) -> Ragged:
    """Return the ``top_k`` most frequent n-grams of each text, aggregated across its chunks."""
    chunk_counts = (
        [np.unique(row, return_counts=True) for row in chunk] for chunk in ngrams
    )
    totals = reduce(
        lambda acc, counts: list(map(_merge_counts, acc, counts)), chunk_counts
    )
    return Ragged.of_rows(
        [
            distinct[np.argsort(-counts, kind="stable")[:top_k]]
            for distinct, counts in totals
        ]
    )


def _merge_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(one, other))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts)
