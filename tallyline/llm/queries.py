"""Queries that run the corpus operators with standard settings on the tables in a data directory."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get

from tallyline.llm.decontamination import find_leaks
from tallyline.llm.language import fit_profiles, with_language
from tallyline.llm.likelihood import score_likelihood
from tallyline.llm.minhash import MinHash
from tallyline.llm.mixing import Source, plan_mix
from tallyline.llm.multi_index import nearest_neighbours
from tallyline.llm.near_duplicates import near_duplicate_groups
from tallyline.llm.quality import fit_quality, with_quality
from tallyline.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.tokenizing import Encoding
from tallyline.llm.toxicity import fit_toxicity, with_toxicity
from tallyline.plans.lineage import new_scratch_path
from tallyline.plans.side_data import collect_side_table

# Standard mix settings: size relative to the total word count, maximum copies per document, and source weights.
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2
_MIX_WEIGHTS = (5, 2, 1)

_TOKENIZER_FILE = "word_bpe_49k.json"
_END_ID = 2
_MIN_POSITIVE_SCORE = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% five-word shingle similarity, and keep the first of each group."""
    return near_duplicate_groups(
        DOCUMENTS.read_in(spark, data_dir), MinHash(threshold=0.85)
    ).drop("version")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return a per-document summary of the output."""
    return export_tokens(DOCUMENTS.read_in(spark, data_dir))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context-tree model and a word model trained on six of seven folds."""
    held_out = _in_fold(2, of=7)
    scores = score_likelihood(DOCUMENTS.read_in(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    vectors = EMBEDDINGS.read_in(spark, data_dir)
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a nearest-neighbour model fitted on two thirds of the labels."""
    docs = DOCUMENTS.read_in(spark, data_dir)
    held_out = _in_fold(1, of=3)
    scored = with_toxicity(
        docs,
        fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").where(~held_out)),
    )
    return scored.select(
        *_prediction_columns(held_out),
        get("evidence", 0)["similarity"].alias("nearest_similarity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with subword embeddings learned from three quarters of the labels."""
    docs = DOCUMENTS.read_in(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality(docs, _read_labels(spark, data_dir, "quality").where(~held_out))
    return with_quality(docs, model).select(*_prediction_columns(held_out))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and the size of the overlap."""
    docs = DOCUMENTS.read_in(spark, data_dir)
    # Passages of a long benchmark item overlap, so count each matched character only once per item.
    window = "PARTITION BY doc_id, version, item_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    added_chars = expr(f"greatest(end - greatest(start, max(end) OVER ({window})), 0)")
    agg_exprs = (
        "size(collect_set(item_id)) AS n_items",
        "count(*) AS n_passages",
        "sum(added) AS matched_chars",
    )
    leaks = find_leaks(docs, BENCHMARK.read_in(spark, data_dir)).withColumn(
        "added", added_chars
    )
    leaks = leaks.groupBy("doc_id").agg(*map(expr, agg_exprs))
    report = (
        docs.select("doc_id").join(leaks, "doc_id", "left").fillna(0, leaks.columns[1:])
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *leaks.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix sized at 150% of the total word count, with source weights cycling through 5, 2, 1."""
    docs = DOCUMENTS.read_in(spark, data_dir)
    plan = plan_mix(docs, get_standard_weights(docs), MIX_SHARE, MIX_MAX_REPEATS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents using profiles fitted on four of five folds."""
    docs = DOCUMENTS.read_in(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = with_language(docs, fit_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def get_standard_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign the standard mix weights round-robin to the sources, sorted by code point with null last."""
    sources = [
        row.source for row in collect_side_table(docs.select("source").distinct())
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle(_MIX_WEIGHTS),
        )
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the standard tokenizer, and read back each document's offset, length and checksum.

    ``output_dir`` defaults to a new path in the shared scratch directory. The tokenizer is loaded from
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    write_token_files(
        docs, output_dir, Encoding.from_file(tokenizer_path, _END_ID, by_word=True)
    )
    return (
        read_token_files(spark, output_dir, packed=True)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return LABELS.read_in(spark, data_dir).select(
        "doc_id", col(label_col).alias("label")
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= _MIN_POSITIVE_SCORE).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
