"""Read and write token ids as flat binary files that a training job can memory-map.

Documents are range-partitioned and sorted by id, and each partition is streamed to one *part*::

    part-00007.tokens    uint16, or uint32 if needed: the token ids of the part's documents
    part-00007.offsets   uint64: the start offset of each document, plus the final end offset
    part-00007.doc_ids   int64: the non-null document ids
    manifest/            one JSON line per part

All numbers are little-endian, and the files have no headers. Offsets count tokens from the start of
their part. The base offsets in the manifest, ``first_token`` and ``first_document``, are prefix
sums of the part sizes, so the token files form one stream when concatenated in part order.

Each task attempt writes to unique temporary files and then renames them. Their content depends only
on the partition's id range, so task retries are idempotent. The manifest is written last, and
readers open only the parts it lists.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64, zeroifnull
from tokenizers import Tokenizer

from touchline.folders import list_child_names, hadoop_path, is_file
from touchline.llm.arrays import to_list_array, to_binary_array, slice_by_size
from touchline.llm.encoder import Encoder
from touchline.llm.frames import null_to_empty, estimate_text_bytes
from touchline.llm.model_files import read_model_file
from touchline.operators.ordered import all_preceding
from touchline.session import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PART_BYTES = 64 * 2**20

_PART_SIZES_SCHEMA = "part long, token_bits long, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_PART_SIZES_SCHEMA}, first_document long, first_token long"
_FILE_KINDS = ("tokens", "offsets", "doc_ids")
_TEXT_BYTES_PER_BATCH = 6 * 2**20
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize the texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Returns the manifest. ``tokenizer_path`` points to a ``tokenizers`` library file and defaults to
    ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``. The tokenizer adds no special tokens and does not
    truncate. Each part holds about ``part_bytes`` of text. ``folder`` must be new or empty, and
    accessible to all executors: a shared mount, HDFS or an object store.

    A null or empty text produces only ``end_id``, and long texts are encoded in full. Every row is
    written, including duplicates. Texts with the same id are ordered by hash, and null ids sort
    last. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 unsigned bits.")
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    tokenizer_json = read_model_file(spark, tokenizer_path, DEFAULT_TOKENIZER)
    max_token_id = max(
        end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()
    )
    token_bits = 16 if max_token_id < 2**16 else 32
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    folder_uri = _resolve_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoded = _encode_batches(
                chain([first_batch], batches),
                Encoder(tokenizer_broadcast.value),
                end_id,
            )
            part_id = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [_write_part(folder_uri, part_id, token_bits, encoded)]
            )

    def exclusive_prefix_sum(column: str) -> Column:
        return zeroifnull(F.sum(column).over(all_preceding(Window.orderBy("part"))))

    n_parts = math.ceil(estimate_text_bytes(documents) / part_bytes)
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    text = null_to_empty("text").cast("binary").alias("text")
    (
        documents.select(col("doc_id").cast("long"), text)
        .repartitionByRange(
            max(n_parts, spark.sparkContext.defaultParallelism), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _PART_SIZES_SCHEMA)
        .withColumns(
            {
                "first_document": exclusive_prefix_sum("n_documents"),
                "first_token": exclusive_prefix_sum("n_tokens"),
            }
        )
        .write.json(f"{folder}/manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each part's ``token_bits``, sizes and base offsets. Raise if the write is incomplete."""
    if not is_file(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete token files.")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``number``, ``start``, ``n_tokens`` and ``ids``.

    ``number`` is the document index and ``start`` its token offset, both across all parts. If
    ``packed`` is true, ``ids`` is a binary column of little-endian uint32 values instead of an
    array. Files on a mounted file system are memory-mapped; others use range reads. File sizes that
    do not match the manifest raise an error.
    """
    manifest = read_manifest(spark, folder)
    folder_uri = _resolve_folder_uri(spark, folder)
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_part(folder_uri, entry, packed)

    ids_type = "binary" if packed else "array<long>"
    schema = f"doc_id long, number long, start long, n_tokens long, ids {ids_type}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark path to a fully qualified URI that Arrow can open."""
    file_system, path = hadoop_path(spark, folder)
    scheme, _, rest = (
        file_system.makeQualified(path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _open_filesystem(folder_uri: str, create: bool = False) -> FileSystem:
    file_system, path = FileSystem.from_uri(folder_uri)
    if isinstance(file_system, LocalFileSystem):
        file_system = LocalFileSystem(use_mmap=True)
    if create:
        file_system.create_dir(path)
    return SubTreeFileSystem(path, file_system)


def _names(part_id: int) -> list[str]:
    return [f"part-{part_id:05}.{kind}" for kind in _FILE_KINDS]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield token ids, document end offsets and document ids in chunks of a few megabytes."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for chunk in slice_by_size(
            [len(text) for text in texts], _TEXT_BYTES_PER_BATCH
        ):
            token_ids, ends = encoder.encode(texts[chunk])
            doc_ids = batch["doc_id"][chunk].drop_null().to_numpy()
            yield np.insert(token_ids, ends, end_id), ends + np.arange(
                1, len(ends) + 1
            ), doc_ids


def _write_part(
    folder_uri: str,
    part_id: int,
    token_bits: int,
    encoded: Iterable[tuple[np.ndarray, ...]],
) -> dict[str, int]:
    """Write one part's files and return its sizes as a ``_PART_SIZES_SCHEMA`` row."""
    file_system = _open_filesystem(folder_uri, create=True)
    temp_prefix = f"_{uuid.uuid4().hex}-"
    sizes = {"part": part_id, "token_bits": token_bits, "n_documents": 0, "n_tokens": 0}
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(file_system.open_output_stream(temp_prefix + name))
            for name in _names(part_id)
        )
        offset_file.write(np.zeros(1, "<u8"))
        for token_ids, ends, doc_ids in encoded:
            token_file.write(token_ids.astype(f"<u{token_bits // 8}"))
            offset_file.write((sizes["n_tokens"] + ends).astype("<u8"))
            doc_id_file.write(doc_ids.astype("<i8"))
            sizes["n_documents"] += len(ends)
            sizes["n_tokens"] += len(token_ids)
    for name in _names(part_id):
        file_system.move(temp_prefix + name, name)
    return sizes


def _read_part(
    folder_uri: str, entry: dict[str, int], packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system = _open_filesystem(folder_uri)
    token_bytes = entry["token_bits"] // 8
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(file_system.open_input_file(name))
            for name in _names(entry["part"])
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        if (token_file.size(), len(offsets)) != (
            entry["n_tokens"] * token_bytes,
            entry["n_documents"] + 1,
        ):
            raise ValueError(
                f"Part {entry['part']} of {folder_uri} disagrees with the manifest."
            )
        non_null_ids = pa.array(np.frombuffer(doc_id_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(entry["n_documents"] - len(non_null_ids), pa.int64()),
            ]
        )
        for chunk in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            token_ids = np.frombuffer(
                token_file.read_buffer(chunk_offsets[-1] * token_bytes),
                f"<u{token_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "number": entry["first_document"]
                    + np.arange(chunk.start, chunk.stop),
                    "start": entry["first_token"] + offsets[chunk],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": _build_token_id_column(token_ids, chunk_offsets, packed),
                }
            )


def _build_token_id_column(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if packed:
        return to_binary_array(token_ids.astype("<u4").tobytes(), 4 * offsets)
    return to_list_array(token_ids.astype(np.int64), offsets)
