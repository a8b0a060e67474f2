"""Sparse ridge regression using conjugate gradients on the normal equations.

The normal matrix would need an entry for every pair of unknowns in an observation, so it is never
built. Instead, observations are partitioned into *blocks*, which stay in place, and unknowns into
*slices*. In each iteration, every slice sends each block the values it needs and receives that
block's partial product. This shuffles one array per block and slice rather than one row per term.
Blocks and slices grow in number with the data, not in size, and only aggregates reach the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id

from touchline.operators.linear_system import conjugate_gradients
from touchline.operators.tasks import task_count
from touchline.scratch import ScratchTable, enable_shuffle_cleanup, materialize
from touchline.session import ship_library

_MESSAGE_SCHEMA = "block long, slice long, data binary"
_STATE_SCHEMA = "slice long, layout binary, vectors binary, norm double, curvature double, squares double"
_SOLUTION_SCHEMA = "id long, observations long, solution double"
# Sentinel slice ID for the message that holds a block's own terms.
_TERMS_SLICE_ID = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


def solve_least_squares(
    observations: DataFrame,
    order_by: Sequence[str],
    penalty: float,
    intercept_id: int,
    max_residual: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit the regression and return each unknown's ``id``, ``observations`` count and ``solution``.

    Args:
        observations: Rows with a ``value``, the distinct ``ids`` of a bounded number of unknowns,
            and their ``weights``. Scanned several times.
        order_by: Columns that uniquely identify an observation. Less data is shuffled if they
            sort observations that share unknowns next to each other.
        penalty: L2 regularisation strength: the weight of each squared unknown in the loss.
        intercept_id: ID of the only unknown that is not penalised.
        max_residual: Convergence tolerance for the L2 norm of the normal equations' residual.
        max_iterations: Iteration limit. The job fails rather than return an unconverged result.
    """
    spark = observations.sparkSession
    ship_library(spark)
    # A term stored in an array uses far less memory than a row.
    num_partitions = task_count(
        spark, (observations.agg(F.sum(size("ids"))).first()[0] or 0) // 2
    )
    blocks = observations.repartitionByRange(num_partitions, *order_by).select(
        spark_partition_id().alias("block"), "ids", "weights", "value"
    )

    def materialize_state(state: DataFrame) -> ScratchTable:
        metrics = {name: F.sum(name) for name in ("norm", "curvature", "squares")}
        return ScratchTable(state, compression="none", **metrics)

    def iterate(state: DataFrame, step: float, momentum: float) -> ScratchTable:
        residuals = state.mapInArrow(
            partial(_send_scaled_residuals, step, momentum), _MESSAGE_SCHEMA
        )
        by_block = residuals.repartition(num_partitions, "block").groupBy("block")
        products = (
            terms.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(_multiply_block, _MESSAGE_SCHEMA)
        )
        by_slice = state.groupBy("slice").cogroup(products.groupBy("slice"))
        return materialize_state(
            by_slice.applyInArrow(
                lambda own, partials: _accumulate_products(
                    step, momentum, own, partials
                ),
                _STATE_SCHEMA,
            )
        )

    block_layouts = blocks.mapInArrow(
        partial(_build_block_layout, num_partitions), _MESSAGE_SCHEMA
    )
    with enable_shuffle_cleanup(spark), ScratchTable(block_layouts) as messages:
        is_terms = col("slice") == _TERMS_SLICE_ID
        slices = (
            messages.where(~is_terms)
            .repartition(num_partitions, "slice")
            .groupBy("slice")
        )
        initial_state = slices.applyInArrow(
            lambda group: _init_slice_state(penalty, intercept_id, group), _STATE_SCHEMA
        )
        terms = messages.where(is_terms).repartition(num_partitions, "block").persist()
        try:
            with materialize_state(initial_state) as state:
                first_state = iterate(state, 0.0, 0.0)
            final_state = conjugate_gradients(
                first_state,
                iterate,
                lambda metrics: metrics["squares"] <= max_residual**2,
                max_iterations,
            )
        finally:
            terms.unpersist()
    with final_state as state:
        return materialize(state.mapInArrow(_extract_solutions, _SOLUTION_SCHEMA))


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_arrays(data: bytes) -> np.lib.npyio.NpzFile:
    return np.load(BytesIO(data))


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_block_layout(slices: int, batches: Batches) -> Batches:
    """Yield a block's terms and its contribution to each slice's normal equations."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(batches)
    sizes = pc.list_value_length(table["ids"]).to_numpy()
    weights = pc.list_flatten(table["weights"]).to_numpy()
    ids, columns = np.unique(
        pc.list_flatten(table["ids"]).to_numpy(), return_inverse=True
    )
    slice_ids = (ids.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    ) % slices
    slice_order = np.argsort(slice_ids, kind="stable")
    columns = np.argsort(slice_order).astype(np.int32)[columns]
    stats = {
        "ids": ids[slice_order],
        "counts": np.bincount(columns),
        "squares": np.bincount(columns, weights.astype(float) ** 2),
        "targets": np.bincount(
            columns, weights * np.repeat(table["value"].to_numpy(), sizes)
        ),
    }
    payloads = {
        _TERMS_SLICE_ID: _serialize_arrays(
            sizes=sizes, columns=columns, weights=weights
        )
    }
    for slice_id, offset, count in zip(
        *np.unique(slice_ids[slice_order], True, return_counts=True)
    ):
        payloads[int(slice_id)] = _serialize_arrays(
            **{name: stats[name][offset : offset + count] for name in stats}
        )
    block_ids = [table["block"][0].as_py()] * len(payloads)
    yield pa.record_batch(
        {"block": block_ids, "slice": list(payloads), "data": list(payloads.values())}
    )


def _init_slice_state(
    penalty: float, intercept_id: int, messages: pa.Table
) -> pa.Table:
    """Initialise a slice with all unknowns at zero. ``layout`` maps blocks to their unknowns."""
    messages = messages.sort_by("block")
    block_stats = [
        dict(_deserialize_arrays(payload)) for payload in messages["data"].to_pylist()
    ]
    ids, indices = np.unique(
        np.concatenate([stats["ids"] for stats in block_stats]), return_inverse=True
    )
    counts, squares, targets = (
        np.bincount(indices, np.concatenate([stats[name] for stats in block_stats]))
        for name in ("counts", "squares", "targets")
    )
    layout = _serialize_arrays(
        ids=ids,
        counts=counts.astype(np.int64),
        blocks=messages["block"].to_numpy(),
        ends=np.cumsum([len(stats["ids"]) for stats in block_stats]),
        places=indices.astype(np.int32),
    )
    vectors = [
        squares + penalty * (ids != intercept_id),
        targets,
        *np.zeros((4, len(ids))),
    ]
    return _build_state_table(messages["slice"][0].as_py(), layout, vectors)


def _build_state_table(
    slice_id: int, layout: bytes, vectors: list[np.ndarray]
) -> pa.Table:
    diagonal, residual, *_, product = vectors
    scaled_residual = residual / diagonal
    return pa.table(
        {
            "slice": [slice_id],
            "layout": [layout],
            "vectors": [np.stack(vectors).tobytes()],
            "norm": [np.sum(scaled_residual * residual)],
            "curvature": [np.sum(scaled_residual * product)],
            "squares": [np.sum(residual * residual)],
        }
    )


def _advance_vectors(state: dict, step: float, momentum: float) -> list[np.ndarray]:
    """Return a slice's vectors after one step, omitting the product, which must be recomputed."""
    vectors = np.frombuffer(state["vectors"]).reshape(6, -1)
    diagonal, residual, solution, direction, direction_product, product = vectors
    direction = residual / diagonal + momentum * direction
    direction_product = product + momentum * direction_product
    residual = residual - step * direction_product
    solution = solution + step * direction
    return [diagonal, residual, solution, direction, direction_product]


def _send_scaled_residuals(step: float, momentum: float, batches: Batches) -> Batches:
    """Yield messages giving each block the scaled residuals of the unknowns it references."""
    for state in _rows(batches):
        layout = _deserialize_arrays(state["layout"])
        diagonal, residual, *_ = _advance_vectors(state, step, momentum)
        chunks = np.split((residual / diagonal)[layout["places"]], layout["ends"][:-1])
        payloads = [chunk.tobytes() for chunk in chunks]
        slice_ids = [state["slice"]] * len(chunks)
        yield pa.record_batch(
            {"block": layout["blocks"], "slice": slice_ids, "data": payloads}
        )


def _multiply_block(own: pa.Table, messages: pa.Table) -> pa.Table:
    """Return the block's partial matrix-vector product for each message, excluding the diagonal."""
    messages = messages.sort_by("slice")
    terms = dict(_deserialize_arrays(own["data"][0].as_py()))
    payloads = messages["data"].to_pylist()
    row_indices = np.repeat(np.arange(len(terms["sizes"])), terms["sizes"])
    weighted_terms = (
        terms["weights"] * np.frombuffer(b"".join(payloads))[terms["columns"]]
    )
    other_term_sums = (
        np.bincount(row_indices, weighted_terms)[row_indices] - weighted_terms
    )
    product = BytesIO(
        np.bincount(terms["columns"], terms["weights"] * other_term_sums).tobytes()
    )
    return messages.set_column(
        2, "data", pa.array([product.read(len(payload)) for payload in payloads])
    )


def _accumulate_products(
    step: float, momentum: float, own: pa.Table, messages: pa.Table
) -> pa.Table:
    [state] = own.to_pylist()
    partials = np.frombuffer(b"".join(messages.sort_by("block")["data"].to_pylist()))
    diagonal, residual, *other_vectors = _advance_vectors(state, step, momentum)
    product = residual + np.bincount(
        _deserialize_arrays(state["layout"])["places"], partials
    )
    return _build_state_table(
        state["slice"], state["layout"], [diagonal, residual, *other_vectors, product]
    )


def _extract_solutions(batches: Batches) -> Batches:
    for state in _rows(batches):
        layout, (_, _, solution, *_) = _deserialize_arrays(
            state["layout"]
        ), _advance_vectors(state, 0.0, 0.0)
        yield pa.record_batch(
            {
                "id": layout["ids"],
                "observations": layout["counts"],
                "solution": solution,
            }
        )
