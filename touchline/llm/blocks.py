"""Partition documents into blocks of a few megabytes for jobs that need per-word lookups.

Exploding to one row per word would shuffle many times the corpus size and cause skew on frequent
words. Instead, each block looks up its distinct keys once and is then cogrouped with the results.
Block assignment depends only on a document's id and text, so a retried task sees the same block,
and duplicate texts with different ids are distributed evenly.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from touchline.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    flatten_list_array,
    run_start_mask,
)
from touchline.llm.frames import MAX_ID, estimate_text_bytes
from touchline.session import ship_library

BLOCK_BYTES = 6 * 2**20


def compress_text(text: Column) -> Column:
    """Compress text into a Zstandard frame, about 60% of the shuffle size of Spark's codec."""

    def compress(texts: pa.Array) -> pa.Array:
        zstd_compress = zstandard.ZstdCompressor(level=1).compress
        frames = (
            zstd_compress(text.as_buffer()) if text.is_valid else None for text in texts
        )
        return pa.array(frames, pa.binary())

    return arrow_udf(compress, "binary")(text.cast("binary"))


class Block:
    """One block of documents, sorted by id. ``texts`` holds UTF-8 bytes, empty for null text."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("frame", "ascending")])
        decompress = zstandard.ZstdDecompressor().decompress
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.id_order = self.doc_ids.fill_null(MAX_ID).to_numpy()
        self.is_null = rows["frame"].is_null().to_numpy()
        self.texts = [
            decompress(frame) if frame else b"" for frame in rows["frame"].to_pylist()
        ]

    def table(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Build a table from ``columns``, prepending the ``block`` key used to cogroup results."""
        rows = pa.table(columns)
        return rows.add_column(
            0, "block", pa.array(np.full(len(rows), self.number, np.int32))
        )


class Blocks:
    """Documents (``doc_id``, ``text``) hashed into blocks whose count scales with corpus size."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.spark = documents.sparkSession
        parallelism = self.spark.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(estimate_text_bytes(documents) / block_bytes), parallelism
        )
        ship_library(documents.sparkSession)
        self._groups = documents.select(
            pmod(xxhash64("doc_id", "text"), lit(self.count))
            .cast("int")
            .alias("block"),
            col("doc_id").cast("long").alias("doc_id"),
            compress_text(col("text")).alias("frame"),
        ).groupBy("block")

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        return self._groups.applyInArrow(lambda rows: func(Block(rows)), schema)

    def apply_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``lookup_df`` on ``block`` and apply ``func`` to each pair."""
        cogrouped = self._groups.cogroup(lookup_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, lookup: func(Block(rows), lookup), schema
        )

    def apply_with_counts(
        self,
        key_func: Callable[[Block], np.ndarray],
        func: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
        min_count: int = 2,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func``, then apply ``func(block, lookup_counts)``.

        ``lookup_counts`` returns corpus-wide counts for the block's keys, consistent across blocks.
        Keys are identified by a bucket and 32 hash bits. There is one bucket per block, so at any
        corpus size about one count in 4,000 is inflated by a collision. Counts are never
        underestimated, except that those below ``min_count`` are omitted and default to 1.
        """
        num_buckets = self.count

        def count_block_keys(block: Block) -> pa.Table:
            cells, counts = np.unique(
                _cells(key_func(block), num_buckets), return_counts=True
            )
            starts = np.flatnonzero(run_start_mask(cells >> 32))
            offsets = np.append(starts, len(cells))
            return block.table(
                bucket=(cells[starts] >> 32).astype(np.int32),
                keys=to_list_array(cells.astype(np.int32), offsets),
                counts=to_list_array(counts.astype(np.int32), offsets),
            )

        def process_block(block: Block, totals: pa.Table) -> pa.Table:
            totals = totals.sort_by("bucket")
            keys, sizes = flatten_list_array(totals["keys"])
            bucket = np.repeat(totals["bucket"].to_numpy().astype(np.int64), sizes)
            sorted_cells = np.append(bucket << 32 | keys.view(np.uint32), MAX_ID)
            counts = np.append(flatten_list_array(totals["counts"])[0], 1)

            def lookup_counts(hashes: np.ndarray) -> np.ndarray:
                cells = _cells(hashes, num_buckets)
                indices = np.searchsorted(sorted_cells, cells)
                return np.where(sorted_cells[indices] == cells, counts[indices], 1)

            return func(block, lookup_counts)

        counts_schema = "block int, bucket int, keys array<int>, counts array<int>"
        by_bucket = self.apply(count_block_keys, counts_schema).groupBy("bucket")
        totals = by_bucket.applyInArrow(
            lambda rows: _sum_block_counts(rows, min_count), counts_schema
        )
        return self.apply_with(totals, process_block, schema)


def _cells(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * num_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def _sum_block_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum counts by key and return, for each block, its keys' totals of at least ``min_count``."""
    keys, sizes = flatten_list_array(partial_counts["keys"])
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_ids, flatten_list_array(partial_counts["counts"])[0])[
        group_ids
    ]
    is_frequent = totals >= min_count
    offsets = counts_to_offsets(is_frequent)[counts_to_offsets(sizes)]
    counts = np.minimum(totals[is_frequent], np.iinfo(np.int32).max).astype(np.int32)
    result = partial_counts.select(["block", "bucket"])
    result = result.append_column("keys", to_list_array(keys[is_frequent], offsets))
    return result.append_column("counts", to_list_array(counts, offsets)).filter(
        np.diff(offsets) > 0
    )
