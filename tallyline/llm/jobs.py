"""CLI jobs that wrap the corpus operators and expose their main settings as options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyline.jobs import job
from tallyline.llm.chat_template import format_chats
from tallyline.llm.decontamination import LeakSearchConfig, drop_contaminated
from tallyline.llm.language import fit_profiles, with_language
from tallyline.llm.likelihood import score_likelihood
from tallyline.llm.minhash import MinHash
from tallyline.llm.mixing import mix_sources
from tallyline.llm.multi_index import SearchSettings, nearest_neighbours
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.quality import fit_quality, with_quality
from tallyline.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from tallyline.llm.token_files import write_token_files
from tallyline.llm.tokenizing import Encoding
from tallyline.llm.toxicity import fit_toxicity, with_toxicity
from tallyline.sources.text import TEXT_FILES


@job(docs=DOCUMENTS)
def identify_languages(docs: DataFrame, *, profile_size: int = 300) -> DataFrame:
    """Predict each document's language using profiles fitted on the documents that have a language label."""
    return with_language(docs, fit_profiles(docs, profile_size))


@job(docs=DOCUMENTS)
def deduplicate(
    docs: DataFrame, *, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs, MinHash(threshold, shingle_words))


@job(docs=DOCUMENTS, benchmark=BENCHMARK)
def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, error_rate: float = 0.1
) -> DataFrame:
    """Drop documents that contain a fuzzy match for a benchmark excerpt."""
    return drop_contaminated(docs, benchmark, LeakSearchConfig(error_rate))


@job(docs=DOCUMENTS, labels=LABELS)
def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the predicted probability that each document is high quality."""
    return with_quality(
        docs, fit_quality(docs, labels.selectExpr("doc_id", "quality AS label"))
    )


@job(docs=DOCUMENTS, labels=LABELS)
def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, neighbours: int = 7
) -> DataFrame:
    """Add each document's toxicity probability and the labelled examples that support the prediction."""
    return with_toxicity(
        docs,
        fit_toxicity(docs, labels.selectExpr("doc_id", "toxic AS label"), neighbours),
    )


@job(docs=DOCUMENTS)
def score_fluency(
    docs: DataFrame, *, learn_from: str = "true", depth: int = 4
) -> DataFrame:
    """Compute each document's code length under a model trained on rows matching the SQL predicate ``learn_from``."""
    return score_likelihood(docs, expr(learn_from), depth)


@job(docs=DOCUMENTS)
def mix_corpus(
    docs: DataFrame,
    weights: Sequence[str],
    *,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample sources to match the target ``weights``, each given as SOURCE=WEIGHT."""
    source_weights = {
        source: float(weight)
        for source, weight in (entry.rsplit("=", 1) for entry in weights)
    }
    return mix_sources(docs, source_weights, share, max_repeats, seed)


@job(docs=DOCUMENTS)
def encode_corpus(
    docs: DataFrame, output: str, tokenizer: str, end_id: int, *, by_word: bool = False
) -> DataFrame:
    """Write the documents as token files in a new directory and return the shard listing."""
    return write_token_files(
        docs, output, Encoding.from_file(tokenizer, end_id, by_word)
    )


@job(vectors=EMBEDDINGS, queries=EMBEDDINGS)
def find_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query vector."""
    return nearest_neighbours(vectors, queries, k, SearchSettings(recall))


@job(files=TEXT_FILES)
def format_chat_files(files: DataFrame) -> DataFrame:
    """Convert JSONL chat records in any supported format into training texts with loss masks."""
    return format_chats(files.withColumnRenamed("line", "record"))
