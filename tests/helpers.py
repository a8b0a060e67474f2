"""Test helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.made_up import SCHEMAS


def create_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` may be DDL or a raw table name."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([float if isinstance(value, float) else value for value in row]),
            floats,
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution (AQE)."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, omitting AQE initial plan sections."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and (skip_depth is None or depth < skip_depth):
            skip_depth = depth
        elif skip_depth is None or depth < skip_depth:
            skip_depth = None
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def track_shuffle_read_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the shuffle read row count of each task in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 2**31 - 1)
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        counts += (
            m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
        )
