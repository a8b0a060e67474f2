"""Post-build checks on the curated tables: column profiling and third normal form analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.parallel import run_concurrently
from touchline.operators.dependencies import find_minimal_dependencies
from touchline.operators.profile import profile_columns
from touchline.operators.unions import union_with_label
from touchline.sources.tables import Tables, read_curated_csv, create_local_dataframe

_REVIEW_SCHEMA = "table_name string, determinant string, dependent string, is_key boolean, breaks_3nf boolean"


def profile_curated(spark: SparkSession, curated_dir: str) -> DataFrame:
    """Profile the type, completeness and distinct count of each column in the curated CSVs."""
    tables = read_curated_csv(spark, curated_dir)
    return union_with_label(
        {name: profile_columns(table) for name, table in tables.items()}, "table_name"
    )


def review_normal_form(spark: SparkSession, tables: Tables) -> DataFrame:
    """List every minimal functional dependency in ``tables`` and whether it violates 3NF."""
    actions = {
        name: partial(find_minimal_dependencies, table)
        for name, table in tables.items()
    }
    rows = [
        (
            name,
            ",".join(dependency.determinant),
            dependency.dependent,
            dependency.is_key,
            dependency.breaks_3nf,
        )
        for name, dependencies in run_concurrently(spark, actions).items()
        for dependency in dependencies
    ]
    return create_local_dataframe(spark, rows, _REVIEW_SCHEMA)
