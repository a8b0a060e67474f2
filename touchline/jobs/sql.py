"""Run user-supplied SQL against named tables."""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from touchline.functions.gaps import quote_identifier
from touchline.sources.tables import Tables, read_curated_csv
from touchline.study import DEFAULT_STUDY_CONFIG

# Temporary views are session-scoped, so only one thread at a time may register and use them.
_VIEW_LOCK = Lock()


def run_scripts(
    spark: SparkSession,
    curated_dir: str,
    scripts: tuple[str, ...],
    seasons: tuple[str, ...] = DEFAULT_STUDY_CONFIG.squad_seasons,
) -> DataFrame:
    """Run single-query SQL files against the stored curated tables and return the last result.

    A query can reference the ``chosen_seasons`` table, and any earlier result by its file stem.
    """
    statements = {
        path.stem: path.read_text(encoding="utf-8") for path in map(Path, scripts)
    }
    tables = with_chosen_seasons(spark, read_curated_csv(spark, curated_dir), seasons)
    return run_statements(spark, tables, statements)[Path(scripts[-1]).stem]


def with_chosen_seasons(
    spark: SparkSession, tables: Tables, seasons: Sequence[str]
) -> Tables:
    """Add a ``chosen_seasons`` table with one row per distinct ``season`` label."""
    labels = lit(list(dict.fromkeys(seasons))).cast("array<string>")
    chosen_seasons = spark.range(1).select(explode(labels).alias("season"))
    return ChainMap({"chosen_seasons": chosen_seasons}, tables)


def run_statements(
    spark: SparkSession, tables: Tables, statements: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Plan named queries in order; each can reference ``tables`` and earlier results by name.

    Evaluation is lazy, so chained queries are optimised as one plan. The names are registered as
    temporary views only during planning; any existing views they shadow are restored afterwards.
    """
    combined_sql = " ".join(statements.values()).lower()
    results = {}
    with _VIEW_LOCK, ExitStack() as view_stack:
        for name in tables:
            if name.lower() in combined_sql:
                view_stack.enter_context(_temporary_view(name, tables[name]))
        for name, query in statements.items():
            results[name] = spark.sql(query)
            view_stack.enter_context(_temporary_view(name, results[name]))
    return results


@contextmanager
def _temporary_view(name: str, table: DataFrame) -> Iterator[None]:
    # Dropping a view uncaches its plan, so add a no-op filter to make it differ from the caller's.
    spark = table.sparkSession
    table = table.where("true")
    try:
        table.createTempView(quote_identifier(name))
        shadowed_view = None
    except AnalysisException:
        shadowed_view = spark.table(quote_identifier(name))
        table.createOrReplaceTempView(quote_identifier(name))
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if shadowed_view is not None:
            shadowed_view.createTempView(quote_identifier(name))
