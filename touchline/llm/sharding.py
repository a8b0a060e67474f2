"""Shuffle rows uniformly into shards of exact size using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each source partition to each target
follow a multivariate hypergeometric distribution. Sampling that matrix first, permuting each
source, exchanging rows and permuting each target gives the same distribution without a global sort
(Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003).

Targets are slot ranges within shards, so no task holds a whole shard. The full matrix is never
materialized either: each source computes its own row from the seed and the source sizes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from touchline.llm.arrays import counts_to_offsets
from touchline.llm.frames import flatten_row
from touchline.session import ship_library

_MIN_SOURCES = 256
_ROWS_PER_SOURCE = 2**16


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key: tuple[str, ...] = ("doc_id", "text"),
    sources: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (contiguous from 0). Shard row counts differ by at most one.

    The result depends only on the values in the ``key`` columns, the ``seed`` and the number of
    ``sources``, which by default is derived from the row count. It is independent of the session
    and the input partitioning, so task retries are deterministic.

    Every row gets a unique position regardless of nulls, length or duplicates; the order of rows
    with the same ``key`` is unspecified. With fewer rows than shards, the last shards are empty.
    All columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if sources is None:
        sources = max(math.ceil(df.count() / _ROWS_PER_SOURCE), _MIN_SOURCES)
    if shards < 1 or sources < 1 or not 0 <= seed < 2**32:
        raise ValueError(
            "Shards and sources must be positive, and the seed fit 32 unsigned bits."
        )
    ship_library(df.sparkSession)
    digest = xxhash64(*key, *map(isnull, key))
    keyed = df.select(struct("*").alias("row"), digest.alias("digest")).withColumn(
        "source", pmod("digest", lit(sources))
    )
    source_sizes = np.zeros(sources, np.int64)
    for source, size in keyed.groupBy("source").count().collect():
        source_sizes[source] = size

    targets_per_shard = math.ceil(sources / shards)
    shard_sizes = _split_evenly(int(source_sizes.sum()), shards)
    target_sizes = np.stack(
        [_split_evenly(size, targets_per_shard) for size in shard_sizes]
    )
    slot_offsets = (np.cumsum(target_sizes, axis=1) - target_sizes).ravel()
    matrix = CommunicationMatrix(source_sizes, target_sizes.ravel(), seed)

    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_targets = lru_cache(maxsize=1)(matrix.permuted_targets)
        for batch in batches:
            source, rank = (column.to_numpy() for column in batch)
            targets = np.empty(len(rank), np.int32)
            for source_id in np.unique(source).tolist():
                targets[source == source_id] = get_targets(source_id)[
                    rank[source == source_id]
                ]
            yield pa.StructArray.from_arrays(
                [targets, slot_offsets[targets]], ["target", "slot"]
            )

    rank = row_number().over(Window.partitionBy("source").orderBy("digest")) - 1
    routed = keyed.withColumn("rank", rank).withColumn(
        "route", arrow_udf(route, "target int, slot long")("source", "rank")
    )
    target_window = Window.partitionBy("route.target").orderBy(
        xxhash64(lit(seed), "source", "rank"), "source", "rank"
    )
    sharded = routed.select(
        "row",
        expr(f"int(route.target div {targets_per_shard})").alias("shard"),
        (col("route.slot") + row_number().over(target_window) - 1).alias("slot"),
    )
    return flatten_row(sharded, shard=col("shard"), slot=col("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


@dataclass(frozen=True, eq=False)
class CommunicationMatrix:
    """Row counts sent from each source to each target, given the source and target totals."""

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Compute a source's matrix row by bisection. Per-split seeds keep all rows consistent."""
        low = 0
        high = len(self.source_sizes)
        counts = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.RandomState([self.seed, low, high])
            lower_counts = _sample_hypergeometric(
                rng, counts, int(self.source_sizes[low:middle].sum())
            )
            if source < middle:
                high, counts = middle, lower_counts
            else:
                low, counts = middle, counts - lower_counts
        return counts

    def permuted_targets(self, source: int) -> np.ndarray:
        """Randomly assign each row of a source to a target, following the counts in the matrix."""
        targets = np.repeat(
            np.arange(len(self.target_sizes), dtype=np.int32), self.row(source)
        )
        return np.random.RandomState([self.seed, source, source + 1]).permutation(
            targets
        )


def _sample_hypergeometric(
    rng: np.random.RandomState, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample a multivariate hypergeometric by bisection, as NumPy caps the population at 1e9."""
    width = 1 << (len(counts) - 1).bit_length()
    offsets = counts_to_offsets(np.pad(counts, (0, width - len(counts))))
    draws = np.array([sample_size])
    while width := width // 2:
        left, right = np.diff(offsets[::width]).reshape(-1, 2).T
        left_draws = np.zeros_like(draws)
        nonzero = draws > 0
        left_draws[nonzero] = rng.hypergeometric(
            left[nonzero], right[nonzero], draws[nonzero]
        )
        draws = np.column_stack([left_draws, draws - left_draws]).ravel()
    return draws[: len(counts)]


def _split_evenly(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)
