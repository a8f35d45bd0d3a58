"""Helpers for joining per-document decisions and labels back to their documents by id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from tallyline.llm.sampling import sample_order, drawn
from tallyline.llm.texts import sanitised_text
from tallyline.plans.lineage import ScratchSpace


def text_version() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(sanitised_text())


def with_document(decisions: DataFrame, docs: DataFrame, version: Column) -> DataFrame:
    """Join each decision to its ``docs`` row as a ``document`` struct, deduplicating on ``doc_id`` and ``version``."""
    join_keys = ["doc_id", "version"]
    keyed_docs = docs.select(
        "doc_id", version.alias("version"), struct("*").alias("document")
    )
    return decisions.join(keyed_docs, join_keys).dropDuplicates(join_keys)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total bytes of untruncated text in a labelled training sample."""

    rows: int
    text_bytes: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, scratch: ScratchSpace
) -> DataFrame:
    """Sample labelled documents in id hash order, up to ``limits``, returning ``doc_id``, ``label`` and ``text``.

    Rows with a null id or label are skipped. Ids are deduplicated by taking the maximum label and text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    sampled_labels = drawn(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        limits.rows,
    )
    labelled_docs = docs.select("doc_id", sanitised_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = scratch.materialize(
        labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    sizes = sample.select("doc_id", octet_length("text").alias("size")).where(
        col("size") <= limits.text_bytes
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(*sample_order("doc_id")))
    within_budget = sizes.withColumn(
        "fits", cumulative_bytes <= limits.text_bytes
    ).where("fits")
    return sample.join(broadcast(within_budget), "doc_id", "left_semi")
