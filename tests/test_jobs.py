"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import csv
import logging
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    initial_plan,
    read_rows,
    run_sql,
    collect_tuples,
)
from touchline.cli import build_parser, main
from touchline.jobs import report
from touchline.jobs.curate import build_curated_tables
from touchline.jobs.lineup_store import fetch_lineups, store_lineups
from touchline.jobs.sql import run_statements
from touchline.queries import curation, lineups, profiling, quality, reports, teams
from touchline.queries.catalogue import QUERIES, get_equivalent_sql
from touchline.queries.inputs import raw_matches
from touchline.queries.sql_views import IS_COMPLETE_MATCH, with_shared_views
from touchline.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from touchline.sources.tables import read_curated_csv, read_table


def export_as_csv(data_dir, raw_dir: Path) -> str:
    """Write each raw table to a single CSV file in the provider's export format."""
    for name, schema in RAW_SCHEMAS.items():
        with open(raw_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(schema.names)
            for row in read_rows(data_dir, name):
                writer.writerow(
                    "NaN" if value != value else value for value in row.values()
                )
    return str(raw_dir)


def read_output_records(output_dir: Path) -> list[list[str]]:
    records = []
    for part_file in sorted(output_dir.glob("part-*")):
        with open(part_file, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its saved result."""

    def run_command(*args):
        main([*map(str, args), "--save", str(tmp_path / "result")])
        return pq.read_table(tmp_path / "result")

    return run_command


@pytest.fixture(scope="module")
def raw_dir(awkward_dir, tmp_path_factory):
    return export_as_csv(awkward_dir, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def curated_dir(spark, raw_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("curated"))
    main(["curate", raw_dir, output_dir])
    return output_dir


@pytest.mark.parametrize("name", CURATED_SCHEMAS)
def test_curate_writes_expected_table(spark, curated_dir, awkward_dir, name):
    sql = get_equivalent_sql(name if name in QUERIES else f"build_{name}")
    assert_same_table(
        read_curated_csv(spark, curated_dir)[name].toArrow(), run_sql(awkward_dir, sql)
    )


def test_player_names_round_trip_through_standard_csv_reader(curated_dir, awkward_dir):
    actual = [
        record[:2] for record in read_output_records(Path(curated_dir, "players.csv"))
    ]
    expected = run_sql(
        awkward_dir, "SELECT player_api_id::VARCHAR, player_name FROM raw_players"
    )
    assert_same_rows(actual, expected)


def test_rosters_are_written_sorted_with_integer_ids(
    spark, as_if_large, awkward_dir, tmp_path
):
    curation.build_rosters(spark, awkward_dir, str(tmp_path))
    records = read_output_records(tmp_path / "rosters.csv")
    sort_keys = [(int(team), season, int(player)) for player, team, season in records]
    assert sort_keys == sorted(sort_keys)


def test_rerun_overwrites_stale_and_partial_output(spark, empty_dir, tmp_path):
    output_dir = tmp_path / "curated"
    for stale_file in (
        "teams.csv/part-00099.csv",
        "rosters.csv/_temporary/0/task_0/part-0.csv",
    ):
        (output_dir / stale_file).parent.mkdir(parents=True)
        (output_dir / stale_file).write_text("team_id,league_id,team_name\n1,2,Stale\n")

    counts = build_curated_tables(
        spark, export_as_csv(empty_dir, tmp_path), str(output_dir)
    )
    assert_same_rows(counts, [(name, 0) for name in CURATED_SCHEMAS])


def test_nulls_in_ignored_columns_do_not_drop_rows(run, raw_dir, awkward_dir, tmp_path):
    ignore_args = ("--ignored-columns", "goal", "shot_power")
    counts = dict(
        collect_tuples(
            run("curate", raw_dir, tmp_path, "--league-id", 77, *ignore_args)
        )
    )
    expected_counts_sql = f"""
        SELECT count(*), count(*) FILTER (league_id = 77),
            (SELECT count(player_api_id + potential + sprint_speed) FROM raw_player_attributes)
        FROM (SELECT * EXCLUDE (goal) FROM raw_matches) WHERE {IS_COMPLETE_MATCH}
    """
    actual_counts = counts["matches"], counts["league_matches"], counts["ratings"]
    assert [actual_counts] == collect_tuples(run_sql(awkward_dir, expected_counts_sql))


def test_report_writes_chart_data_despite_failed_check(run, tmp_path, caplog):
    tables = made_up.generate_edge_case_tables()
    tables["raw_matches"].append(made_up.match(8, home=55, away=56, score=(1, 0)))
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    with caplog.at_level(logging.WARNING):
        result = run("query", "league_report", data_dir, "--output-dir", tmp_path)

    assert_same_table(result, run_sql(data_dir, reports.LEAGUE_REPORT_SQL))
    assert caplog.messages == ["The check winner_sets_equal failed."]
    assert dict(read_output_records(tmp_path / "report/checks.csv")) == {
        "home_winners_unique": "true",
        "away_winners_unique": "true",
        "winner_sets_equal": "false",
    }
    bar_chart_rows = read_output_records(tmp_path / "report/mean_season_goals.csv")
    assert [int(row[-1]) for row in bar_chart_rows] == list(
        range(1, len(bar_chart_rows) + 1)
    )
    scatter_rows = read_output_records(tmp_path / "report/goals_vs_attributes.csv")
    assert len(scatter_rows) == len(run_sql(data_dir, teams.GOALS_VS_ATTRIBUTES_SQL))


def test_report_accepts_custom_seasons(run, curated_dir, awkward_dir, tmp_path):
    result = run(
        "report", curated_dir, tmp_path, "--goal-seasons", "2010/2011", "1999/2000"
    )
    mean_goals_sql = teams.MEAN_SEASON_GOALS_SQL.replace(
        teams.GOAL_SEASONS, "('2010/2011')"
    )
    assert_same_rows(
        [row[1:4] for row in collect_tuples(result) if row[0] == "mean_season_goals"],
        [row[:3] for row in collect_tuples(run_sql(awkward_dir, mean_goals_sql))],
    )


def test_report_scans_each_input_once(
    spark, configure, curated_dir, tmp_path, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    scan_counts = Counter()

    def create_tracking_writer(df):
        scan_counts.update(re.findall(rf"{curated_dir}/(\w+)\.csv", initial_plan(df)))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(create_tracking_writer))
    report.league_report(spark, curated_dir, str(tmp_path))
    assert scan_counts == dict.fromkeys(report.INPUT_TABLES, 1)


def test_curated_table_profile_matches_sql(run, curated_dir, awkward_dir):
    expected = run_sql(awkward_dir, get_equivalent_sql("profile_curated_tables"))
    assert_same_table(run("profile", curated_dir), expected)


def test_read_csv_infers_schema(run, tmp_path):
    (tmp_path / "any.csv").write_text("id,score,full.name\n1,N/A,Ana\n2,7,None\n")
    table = run("read-csv", tmp_path / "any.csv")
    assert list(map(str, table.schema.types)) == ["int64", "double", "string"]
    assert_same_rows(table, [(1, None, "Ana"), (2, 7.0, None)])


def test_missing_value_markers_are_configurable(spark, run, empty_dir, tmp_path):
    raw_dir = export_as_csv(empty_dir, tmp_path)
    (tmp_path / "raw_countries.csv").write_text("id,name\nN/A,NA\n")
    run("import", raw_dir, tmp_path / "data", "--missing-markers", "N/A")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/data", "raw_countries"), [(None, "NA")]
    )


def test_season_selection(run, raw_dir, awkward_dir):
    nulls_by_column, nulls_by_year, [date_range] = (
        collect_tuples(run_sql(awkward_dir, get_equivalent_sql(name)))
        for name in ("null_counts", "nulls_by_year", "date_coverage")
    )
    best_year, min_null_count = min(nulls_by_year, key=lambda row: (row[1], -row[0]))
    assert_same_rows(
        run("select-seasons", raw_dir, "--years", 1),
        [
            *(
                ("column", f"{table}.{column}", null_count)
                for table, column, null_count in nulls_by_column
            ),
            *(("year", str(year), null_count) for year, null_count in nulls_by_year),
            ("first_date", str(date_range[0]), None),
            ("last_date", str(date_range[1]), None),
            ("chosen_period", f"{best_year}-{best_year}", min_null_count),
        ],
    )


def test_imported_tables_can_be_queried(spark, run, raw_dir, awkward_dir, tmp_path):
    counts = run("import", raw_dir, tmp_path)
    assert_same_rows(
        counts, [(name, len(read_rows(awkward_dir, name))) for name in RAW_SCHEMAS]
    )
    profile_df = profiling.profile_tables(spark, str(tmp_path))
    assert_same_rows(profile_df, run_sql(awkward_dir, profiling.TABLE_PROFILE_SQL))


def test_sql_scripts_can_reference_earlier_results(
    run, curated_dir, awkward_dir, tmp_path
):
    statements = reports.SEASON_SUMMARY_STATEMENTS
    scripts = {tmp_path / f"{name}.sql": sql for name, sql in statements.items()}
    for path, sql in scripts.items():
        path.write_text(sql + ";\n")
    summary = run(
        "sql", curated_dir, *scripts, "--seasons", "2011/2012", "it's", "2011/2012"
    )

    expected = collect_tuples(run_sql(awkward_dir, reports.SQL_SEASON_SUMMARY_SQL))
    assert_same_rows(summary, [min(expected), ("it's", 0, 0, 0, 0)])


def test_run_statements_preserves_existing_views_and_caches(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    statements = {
        "marked": "WITH odd AS (SELECT id FROM NUMBERS WHERE id % 2 = 1) SELECT *, '{x}' FROM odd",
        "sorted": "SELECT * FROM marked SEMI JOIN marked b USING (id) ORDER BY id DESC -- 3, 1",
    }
    numbers_df = spark.range(4).persist()
    results = run_statements(spark, {"numbers": numbers_df}, statements)
    assert numbers_df.storageLevel.useMemory
    numbers_df.unpersist()
    assert collect_tuples(results["sorted"]) == [(3, "{x}"), (1, "{x}")]
    assert spark.table("numbers").count() == 1
    assert spark.catalog.dropTempView("numbers") and not spark.catalog.dropTempView(
        "marked"
    )


def test_fetching_all_teams_returns_each_stored_lineup_once(
    spark, awkward_dir, tmp_path
):
    for season in ("2008/2009", "2012/2013"):
        store_lineups(raw_matches(spark, awkward_dir), season, str(tmp_path))
    sql = lineups.SPLIT_LINEUPS_BY_TEAM_SQL.replace("2015/2016", "2012/2013")
    expected = collect_tuples(
        run_sql(awkward_dir, sql.replace("= 6391", "IS NOT NULL"))
    )

    actual = []
    for team_id in {row[-1] for row in expected} | {123}:
        actual += collect_tuples(fetch_lineups(spark, str(tmp_path), team_id))
    assert_same_rows(actual, expected)


def test_home_lineups_query_does_not_require_lineup_store(run, awkward_dir):
    actual = run(
        "query", "home_lineups", awkward_dir, "--season", "2015/2016", "--team-id", 6391
    )
    expected = run_sql(awkward_dir, lineups.SPLIT_LINEUPS_BY_TEAM_SQL)
    assert_same_rows(actual.select(expected.column_names), expected)


def test_dropped_matches_are_quarantined_with_all_columns(spark, awkward_dir, tmp_path):
    quality.audit_dropped_matches(spark, awkward_dir, str(tmp_path))
    quarantined_df = read_table(spark, str(tmp_path), "incomplete_matches")
    assert quarantined_df.columns == [*RAW_SCHEMAS["raw_matches"].names, "reason"]
    dropped_sql = "SELECT match_api_id, goal FROM (FROM raw_matches EXCEPT ALL FROM clean_matches)"
    assert_same_rows(
        quarantined_df.select("match_api_id", "goal"),
        run_sql(awkward_dir, with_shared_views(dropped_sql)),
    )


def test_every_query_has_a_cli_command():
    parser = build_parser()
    for name, query in QUERIES.items():
        assert parser.parse_args(["query", name, "data"]).function is query
