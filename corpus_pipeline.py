"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage reads the full, materialized output of the previous stage. All but the last return rows of
``documents``; source mixing emits one row each time a document is sampled. Every stage processes texts of any length
without truncation and returns empty output for empty input. Extra columns of any name pass through to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.language import fit_profiles, filter_identified_languages
from tallyline.llm.mixing import mix_sources
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.queries import (
    MIX_MAX_REPEATS,
    MIX_SHARE,
    export_tokens,
    get_standard_weights,
)
from tallyline.llm.tables import BENCHMARK, DOCUMENTS
from tallyline.plans.lineage import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in the corpus.

    Null and empty texts are dropped. Fitting ignores null ``lang`` labels; if all are null, any text with a letter
    is kept. Filtering depends only on the text, so duplicate rows and nulls in other columns are preserved.
    """
    return filter_identified_languages(docs, fit_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each group.

    Null and empty texts never match and are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in the data directory.

    Null and empty texts are kept. Filtering depends only on the text, even for duplicate rows and null ids.
    """
    return drop_contaminated(docs, BENCHMARK.read_in(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the standard source weights.

    Null is treated as its own source. Null and empty texts count as zero words and are sampled at their source's rate.
    Rows with a null id are dropped, rows that share an id count as one document, and sampling is deterministic.
    """
    return mix_sources(docs, get_standard_weights(docs), MIX_SHARE, MIX_MAX_REPEATS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each document's location and checksum.

    Null and empty texts encode to just the end token. Rows with a null id are dropped; duplicate rows are all written.
    """
    return export_tokens(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a data directory's documents. Each stage's table is deleted once the next is written."""
    docs = DOCUMENTS.read_in(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in PIPELINE_STAGES:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs
