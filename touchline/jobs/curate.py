"""Curation job that builds six curated tables and two league extracts from five raw tables."""

from collections import ChainMap
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from touchline.jobs.parallel import run_concurrently
from touchline.operators.profile import count_rows_by_table
from touchline.plans.curated import clean_matches, curated_tables
from touchline.schemas import CURATED_SCHEMAS
from touchline.scratch import ScratchTable
from touchline.sources.csv_exports import DEFAULT_FORMAT, ExportFormat
from touchline.sources.csv_files import write_csv
from touchline.sources.tables import LazyTables, Tables, read_raw_csv
from touchline.study import DEFAULT_STUDY_CONFIG

_OUTPUT_SORT_KEYS = {"rosters": ("team_id", "season", "player_id")}


def export_table(tables: Tables, name: str, output_dir: str) -> DataFrame:
    """Overwrite one curated table's CSV output and read back the result."""
    df = tables[name]
    if name in _OUTPUT_SORT_KEYS:
        df = df.orderBy(*map(asc_nulls_last, _OUTPUT_SORT_KEYS[name]))
    return write_csv(df, output_dir, name)


def curate(
    raw: Tables,
    output_dir: str,
    league_id: int,
    table_names: Collection[str] = CURATED_SCHEMAS,
) -> Tables:
    """Write the named outputs (default: all eight) and read back the results.

    Each output is fully overwritten, so an interrupted run can be recovered by rerunning the job.
    """
    # Five outputs depend on the matches, so materialize them once, cleaned and without the XML.
    with ScratchTable(clean_matches(raw["raw_matches"])) as matches:
        tables = curated_tables(ChainMap({"raw_matches": matches}, raw), league_id)
        exports = {
            name: partial(export_table, tables, name, output_dir)
            for name in table_names
        }
        return run_concurrently(matches.sparkSession, exports)


def build_curated_tables(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
    ignored_columns: tuple[str, ...] = (),
    form: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Clean the CSV exports, write the eight curated outputs, and return their row counts.

    Missing values in ``ignored_columns`` do not cause a row to be dropped. These columns must not
    be required by any output.
    """
    exports = read_raw_csv(spark, raw_dir, form)
    raw = LazyTables(exports, lambda name: exports[name].drop(*ignored_columns))
    return count_rows_by_table(curate(raw, output_dir, league_id))
