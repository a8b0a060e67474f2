"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The components come from a bidiagonalisation of the centred rows (see ``lanczos``), so no covariance
matrix is formed. Rows are packed into dense blocks (slabs) once and cached. Each iteration is then
one shuffle-free pass in which every task returns one vector, with at most one task per core.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, size, struct, when

from touchline.llm.arrays import to_list_array, flatten_list_array
from touchline.llm.lanczos import leading_singular_pairs
from touchline.session import ship_library

_ENTRIES_PER_TASK = 2**20
_ENTRIES_PER_SLAB = 2**12
_EPSILON = np.finfo(float).eps
_MIN_EXPLAINED_VARIANCE = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """PCA fit of ``count`` vectors. ``components`` has unit-length rows, by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of ``vectors``."""
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: Column, dimensions: int | None = None) -> Column:
    """Check that a vector is non-empty, all finite, and of length ``dimensions`` if given."""
    has_invalid_entry = exists(
        vector, lambda entry: entry.isNull() | ~(F.abs(entry) < float("inf"))
    )
    has_valid_size = (
        size(vector) > 0 if dimensions is None else size(vector) == max(dimensions, 1)
    )
    return vector.isNotNull() & has_valid_size & ~has_invalid_entry


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int = 32
) -> WhiteningModel:
    """Fit up to ``components`` principal components to all valid vectors, with population variance.

    Vectors are excluded if they are null or empty, contain a null, NaN or infinity, or differ from
    the most frequent length (the longer wins a tie). Rows are not deduplicated. Zero-variance
    directions cannot be whitened and are dropped, so fewer than two distinct vectors yield no
    components. For tied variances, any orthogonal basis may be returned. Each component's
    largest-magnitude entry is positive. Other columns are ignored.
    """
    if components < 1:
        raise ValueError("At least one component must be asked for.")
    length_counts = (
        _select_valid_vectors(df, column)
        .groupBy(size("vector").alias("dimensions"))
        .count()
    )
    count, dimensions = length_counts.agg(F.max(struct("count", "dimensions"))).first()[
        0
    ] or (0, 0)
    empty_fit = np.empty((0, dimensions)), np.empty(0), 0.0
    if not count:
        return WhiteningModel(0, np.empty(0), *empty_fit)

    with _Matrix(
        _select_valid_vectors(df, column, dimensions), count, dimensions
    ) as matrix:
        approx_mean = matrix.sum(lambda x: x.sum(axis=0)) / count
        mean = approx_mean + matrix.sum(lambda x: (x - approx_mean).sum(axis=0)) / count
        squared_norm = matrix.sum(lambda x: np.square(x - mean).sum()).item()
        rounding_error = count * np.square(_EPSILON * mean).sum()
        if squared_norm <= rounding_error:
            return WhiteningModel(count, mean, *empty_fit)

        def compute_products(w: np.ndarray) -> tuple[float, np.ndarray]:
            sums = matrix.sum(lambda x: _scatter_vector_product(x - mean, w))
            return sums[0], sums[1:]

        eigenvalues, axes = leading_singular_pairs(
            compute_products, dimensions, squared_norm, components
        )

    has_variance = eigenvalues > max(
        rounding_error, _MIN_EXPLAINED_VARIANCE * squared_norm
    )
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    variances = eigenvalues[has_variance] / count
    return WhiteningModel(
        count, mean, (axes * signs)[has_variance], variances, squared_norm / count
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` array column, keeping all rows and other columns.

    The value is null for vectors that fitting would exclude.
    """
    ship_library(df.sparkSession)
    dimensions = len(model.mean)
    num_components = len(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        entries, lengths = flatten_list_array(vectors)
        whitened = model.project(entries.reshape(np.count_nonzero(lengths), dimensions))
        return to_list_array(
            whitened.ravel(), np.append(0, np.cumsum(lengths > 0)) * num_components
        )

    vector = col(column).cast("array<double>")
    is_valid = is_valid_vector(vector, dimensions)
    whitened = arrow_udf(project, "array<double>")(when(is_valid, vector))
    return df.withColumn("whitened", when(is_valid, whitened))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    All valid rows are used. This measures accuracy on the training data and generalisation on other
    data. Returns 0 if there are no components or no valid rows.
    """
    dimensions = len(model.mean)
    num_components = len(model.variances)
    vectors = _select_valid_vectors(df, column, dimensions)
    if not num_components or not (count := vectors.count()):
        return 0.0

    with _Matrix(vectors, count, dimensions) as matrix:
        mean = matrix.sum(lambda x: model.project(x).sum(axis=0)) / count
        scatter = matrix.sum(lambda x: _scatter_matrix(model.project(x) - mean))
    return float(
        np.abs(
            scatter.reshape(num_components, num_components) / count
            - np.eye(num_components)
        ).max()
    )


def _select_valid_vectors(
    df: DataFrame, column: str, dimensions: int | None = None
) -> DataFrame:
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    return vectors.where(is_valid_vector(col("vector"), dimensions))


def _scatter_vector_product(centred: np.ndarray, w: np.ndarray) -> np.ndarray:
    u = centred @ w
    return np.append(u @ u, u @ centred)


def _scatter_matrix(centred: np.ndarray) -> np.ndarray:
    return centred.T @ centred


class _Matrix:
    """Vectors cached as binary row blocks, which are recomputed from the input on executor loss."""

    def __init__(self, vectors: DataFrame, count: int, dimensions: int):
        ship_library(vectors.sparkSession)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        self._tasks = min(count * dimensions // _ENTRIES_PER_TASK + 1, cores)
        self._dimensions = dimensions
        block_size = max(_ENTRIES_PER_SLAB // dimensions, 1) * dimensions

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _downcast_if_lossless(flatten_list_array(batch["vector"])[0])
                blocks = [
                    entries[i : i + block_size].tobytes()
                    for i in range(0, len(entries), block_size)
                ]
                yield pa.record_batch(
                    {"type": [entries.dtype.str] * len(blocks), "slab": blocks}
                )

        self._slabs = vectors.mapInArrow(pack_blocks, "type string, slab binary")

    def __enter__(self) -> "_Matrix":
        self._slabs.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._slabs.unpersist()

    def sum(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``function`` to each block and return the sum as a flat array."""
        dimensions = self._dimensions

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                np.frombuffer(block.as_buffer(), dtype)
                .astype(float)
                .reshape(-1, dimensions)
                for batch in batches
                for dtype, block in zip(batch["type"].to_pylist(), batch["slab"])
            )
            total = sum(map(function, blocks))
            yield pa.record_batch({"total": [np.asarray(total, float).tobytes()]})

        partial_sums = (
            self._slabs.coalesce(self._tasks)
            .mapInArrow(sum_partition, "total binary")
            .collect()
        )
        return sum(np.frombuffer(row.total) for row in partial_sums)


def _downcast_if_lossless(entries: np.ndarray) -> np.ndarray:
    """Downcast to float32 if no precision is lost, which halves the cost of a pass."""
    with np.errstate(over="ignore"):
        downcast = entries.astype(np.float32)
    return downcast if np.array_equal(downcast, entries) else entries
