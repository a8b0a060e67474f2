"""Build the league report, which answers four questions from the stored curated tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.parallel import run_concurrently
from touchline.operators.profile import compare_key_sets, check_key_uniqueness
from touchline.operators.unions import union_with_label
from touchline.plans import players, teams
from touchline.scratch import materialize, scratch_scope
from touchline.sources.csv_files import write_csv
from touchline.sources.tables import Tables, read_curated_csv
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig

log = logging.getLogger(__name__)

INPUT_TABLES = ("league_matches", "league_teams", "players", "ratings", "rosters")


def win_checks(tables: Tables, study: StudyConfig) -> DataFrame:
    """Check the preconditions for summing home and away wins; return ``check, passed`` rows."""
    home_wins = teams.home_wins(tables, study)
    away_wins = teams.away_wins(tables, study)
    results = {
        "home_winners_unique": check_key_uniqueness(home_wins, ["team_id"]).select(
            "is_unique"
        ),
        "away_winners_unique": check_key_uniqueness(away_wins, ["team_id"]).select(
            "is_unique"
        ),
        "winner_sets_equal": compare_key_sets(home_wins, away_wins, ["team_id"]).select(
            "is_equal"
        ),
    }
    return union_with_label(
        {name: result.toDF("passed") for name, result in results.items()}, "check"
    )


def league_report(
    spark: SparkSession,
    curated_dir: str,
    output_dir: str,
    study: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Report on wins, rating variation, mean goals and goals versus attributes.

    Covers the league whose extracts are in ``curated_dir``. Writes ``answers``, ``checks`` and
    the data for the two charts as CSV, and returns the answers as ``answer, entity_id, name, value,
    goals``. A failed check is logged and does not stop the job.
    """
    with scratch_scope():
        return _write_answers(
            spark, _materialize_inputs(spark, curated_dir), output_dir, study
        )


def _materialize_inputs(spark: SparkSession, curated_dir: str) -> Tables:
    """Materialize ``INPUT_TABLES`` in scratch space, aggregating ratings to one row per player."""
    curated_tables = read_curated_csv(spark, curated_dir)
    tables = {name: curated_tables[name] for name in INPUT_TABLES if name != "ratings"}
    tables["rating_summaries"] = players.rating_summaries(curated_tables)
    return run_concurrently(
        spark, {name: partial(materialize, tables[name]) for name in tables}
    )


def _write_answers(
    spark: SparkSession, tables: Tables, output_dir: str, study: StudyConfig
) -> DataFrame:
    def write_output(name: str, table: DataFrame) -> DataFrame:
        return write_csv(table, output_dir, name)

    results = run_concurrently(
        spark,
        {
            "checks": lambda: write_output("checks", win_checks(tables, study)),
            "variation": lambda: materialize(players.cohort_variation(tables, study)),
            "bars": lambda: write_output(
                "mean_season_goals",
                teams.mean_season_goals(tables, study).orderBy("position"),
            ),
            "scatter": lambda: write_output(
                "goals_vs_attributes", teams.join_goals_and_attributes(tables, study)
            ),
        },
    )
    for failure in results["checks"].where("NOT passed").collect():
        log.warning("The check %s failed.", failure.check)

    most_variable, least_variable = (
        players.players_at_extreme(results["variation"], tables["players"], agg_func)
        for agg_func in (F.max, F.min)
    )
    answers = {
        "top_winning_teams": teams.top_winning_teams(tables, study).toDF(
            "entity_id", "value"
        ),
        "most_variable_players": most_variable.toDF("entity_id", "name", "value"),
        "least_variable_players": least_variable.toDF("entity_id", "name", "value"),
        "mean_season_goals": results["bars"]
        .drop("position")
        .toDF("entity_id", "name", "value"),
        "goals_vs_attributes": results["scatter"].toDF("entity_id", "value", "goals"),
    }
    columns = ("answer", "entity_id", "name", "value", "goals")
    return write_output("answers", union_with_label(answers, "answer").select(*columns))
