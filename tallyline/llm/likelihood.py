"""Score document likelihood with language models trained on a subset of the same corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, log10

from tallyline.llm.context_tree import DEPTHS, iter_byte_grams, with_code_lengths
from tallyline.llm.counting import KeyExtractor, KeyValues, count_keys, sum_values
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import (
    chunk_texts,
    collapse_whitespace,
    utf8_bytes,
    word_hashes,
)
from tallyline.plans.lineage import lasting, workspace


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    max_broadcast_keys: int = 600_000,
) -> DataFrame:
    """Score each row's full ``text`` with models trained on all rows matching ``is_training``.

    Texts are normalised by lowercasing ASCII letters, trimming and collapsing whitespace, and appending an
    end-of-text marker. Null texts are treated as empty. Each input row, including duplicates and rows with a
    null id, produces:

    - ``doc_id``;
    - ``score``: the log10 probability under context-tree weighting with ``depth`` bytes of context, and
      ``bits_per_byte``: the code length divided by ``n_bytes``, including the end marker;
    - ``base_score``: the baseline log10 probability under a unigram model with add-one smoothing. It covers
      ``n_tokens`` words and end markers, of which ``n_known`` occur among the ``train_tokens`` training tokens.

    The models are not updated during scoring. With no training text, every byte costs eight bits. Other columns
    are ignored. ``max_broadcast_keys`` limits how much of each model is sent to every task, not the model size.
    """
    if depth not in DEPTHS:
        raise ValueError(
            f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes, not {depth}"
        )

    def extract_ngrams(texts: pa.Array) -> Iterator[Ragged]:
        chunks = chunk_texts(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
        return iter_byte_grams(
            Ragged.joined(
                collapse_whitespace(utf8_bytes(chunk))[0] for chunk in chunks
            ),
            depth,
        )

    with workspace(docs.sparkSession) as scratch:
        ngrams = scratch.materialize(
            _count_occurrences(docs, is_training, extract_ngrams)
        )
        ngrams = scratch.materialize(with_code_lengths(ngrams, depth)).withColumn(
            "n_bytes", lit(1)
        )

        tokens = scratch.materialize(_count_occurrences(docs, is_training, _tokens))
        train_tokens, vocab_size = tokens.selectExpr(
            "coalesce(sum(training), 0)", "count_if(training > 0)"
        ).first()
        token_values = {
            "n_tokens": lit(1),
            "n_known": (col("training") > 0).cast("int"),
            "base_score": log10(
                (col("training") + 1) / (train_tokens + vocab_size + 1)
            ),
        }
        models = [
            KeyValues(extract_ngrams, ngrams, ["bits", "n_bytes"]),
            KeyValues(_tokens, tokens.withColumns(token_values), list(token_values)),
        ]
        scores = sum_values(docs, models, max_broadcast_keys, scratch).select(
            "doc_id",
            col("n_tokens").cast("bigint"),
            col("n_known").cast("bigint"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            (col("bits") * -math.log10(2)).alias("score"),
            col("n_bytes").cast("bigint"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )
        return lasting(scores)


def _count_occurrences(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count total and training occurrences of every corpus key, so the models can also score held-out texts."""
    partial_counts = count_keys(docs, is_training.eqNullSafe(True), extract_keys)
    agg_exprs = ("sum(count) AS occurrences", "sum(if(group, count, 0)) AS training")
    return partial_counts.groupBy("key").agg(*map(expr, agg_exprs))


def _tokens(texts: pa.Array) -> list[Ragged]:
    """Return each text's word hashes, followed by 0 as the end-of-text marker."""
    return [word_hashes(texts).padded(0, 0, 1)]
