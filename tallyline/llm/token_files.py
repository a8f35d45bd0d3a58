"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

A directory contains shards of consecutive documents. Each shard consists of three files of little-endian integers:

- ``NAME.tokens``: the token ids of all its documents, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.offsets``: the start offset of each document, followed by the end offset of the last one, as uint64;
- ``NAME.documents``: the document ids, as int64.

The ``manifest`` Parquet table is written last. It lists the shards, with the prefix sums that convert shard
offsets to corpus-wide offsets. Files missing from the manifest are orphans left by failed tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import slices, sanitised_text
from tallyline.llm.tokenizing import Encoding
from tallyline.plans.lineage import workspace
from tallyline.plans.partitioning import estimate_partitions
from tallyline.storage import Location

_SHARD_SCHEMA = (
    "shard bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)

# Target sizes: compressed input bytes per shard, text bytes per encoding batch, and token ids per read.
_SHARD_INPUT_BYTES = 32 * 1024 * 1024
_ENCODED_BYTES = 4 * 1024 * 1024
_TOKENS_PER_READ = 1024 * 1024


def write_token_files(
    docs: DataFrame, path: str, encoding: Encoding, shards: int | None = None
) -> DataFrame:
    """Tokenize each ``text`` in full, write to a new directory in ``doc_id`` order, and return the manifest.

    Null or empty text produces only the end token. Rows with duplicate ids are all written, ordered by text
    hash, and rows with a null id are dropped. Other columns are ignored, and empty input produces no shards.
    ``path`` must be on a file system that PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    target.make_folder()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(chain([first_batch], batches), uri, encoding)

    df = docs.select("doc_id", sanitised_text()).where("doc_id IS NOT NULL")
    sort_cols = ("doc_id", xxhash64("text"))
    df = df.repartitionByRange(
        shards or estimate_partitions(docs, _SHARD_INPUT_BYTES), *sort_cols
    )
    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        "first_document": F.sum("n_documents").over(cumulative_window)
        - col("n_documents"),
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    with workspace(spark):
        shard_metadata = df.sortWithinPartitions(*sort_cols).mapInArrow(
            write_partition, _SHARD_SCHEMA
        )
        shard_metadata.withColumns(base_offsets).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document, with its ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array column or, if ``packed`` is set, a binary column of little-endian uint32 values.
    """
    uri = Location(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, uri, packed)

    manifest = read_manifest(spark, path)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<bigint>'}"
    return manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    ).mapInArrow(read_partition, schema)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoding: Encoding
) -> pa.RecordBatch:
    task = TaskContext.get()
    encoder = encoding.encoder()
    # Each task attempt writes its own files, so a lost or speculative attempt cannot corrupt another's output.
    name = f"shard-{task.partitionId():06}-{task.taskAttemptId()}"
    filesystem, path = fs.FileSystem.from_uri(uri)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.documents") as documents_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            documents_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents += len(batch)
            for texts in slices(batch["text"], _ENCODED_BYTES):
                ids = encoder.encode(texts)
                tokens_file.write(ids.values)
                offsets_file.write((n_tokens + ids.offsets[1:]).astype("<u8"))
                n_tokens += len(ids.values)
    shard = {
        "shard": task.partitionId(),
        "name": name,
        "id_bytes": encoder.id_type.itemsize,
    }
    return pa.RecordBatch.from_pylist(
        [shard | {"n_documents": n_documents, "n_tokens": n_tokens}]
    )


def _read_shard(shard: dict, uri: str, packed: bool) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    # Memory-map files on locally mounted file systems; use range reads for all other storage.
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    path_prefix = f"{path}/{shard['name']}"
    id_bytes = shard["id_bytes"]
    with open_file(f"{path_prefix}.offsets") as file:
        offsets = np.frombuffer(file.read_buffer(), "<u8").astype(np.int64)
    with open_file(f"{path_prefix}.documents") as file:
        doc_ids = np.frombuffer(file.read_buffer(), "<i8")

    split_points = np.flatnonzero(np.diff(offsets[1:] // _TOKENS_PER_READ)) + 1
    with open_file(f"{path_prefix}.tokens") as tokens_file:
        for start, end in pairwise([0, *split_points, len(doc_ids)]):
            lengths = np.diff(offsets[start : end + 1])
            values = np.frombuffer(
                tokens_file.read_buffer(lengths.sum() * id_bytes), f"<u{id_bytes}"
            )
            ids = Ragged.of_lengths(
                values.astype("<u4" if packed else np.int64), lengths
            )
            ids_col = (
                pa.array([row.tobytes() for row in ids]) if packed else ids.to_arrow()
            )
            doc_starts = shard["first_token"] + offsets[start:end]
            yield pa.record_batch(
                [doc_ids[start:end], doc_starts, lengths, ids_col],
                ["doc_id", "start", "n_tokens", "ids"],
            )
