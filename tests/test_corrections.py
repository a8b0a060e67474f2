"""Test that merging corrections is idempotent and independent of batching and order."""

import pytest

from tests.helpers import assert_same_rows, create_dataframe, run_sql, collect_tuples
from tests.made_up import make_change, match, write_tables
from touchline.jobs.corrections import (
    CuratedMatches,
    StoredRosters,
    batch_by_arrival,
    refresh_rosters,
)
from touchline.queries import curation, updates
from touchline.queries.catalogue import QUERIES, get_equivalent_sql
from touchline.queries.inputs import raw_matches
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_table


def test_merge_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "match_changes")
    for batch_filter in (
        "change_id > 200",
        "change_id BETWEEN 100 AND 300",
        "change_id < 150",
    ):
        table = CuratedMatches(spark, str(tmp_path))
        table.initialise(raw_matches(spark, awkward_dir))
        table.merge(changes.where(batch_filter))
    assert_same_rows(
        table.read(), run_sql(awkward_dir, updates.MERGE_MATCH_CHANGES_SQL)
    )


def test_batch_by_arrival_splits_changes_without_losing_rows(spark, awkward_dir):
    changes = read_table(spark, awkward_dir, "match_changes").select(
        "received_at", "change_id"
    )
    first, second, third = (
        sorted(collect_tuples(batch)) for batch in batch_by_arrival(changes, 3)
    )
    assert first + second + third == sorted(collect_tuples(changes))
    assert min(map(len, (first, second, third))) > changes.count() / 4
    assert [batch.count() for batch in batch_by_arrival(changes, 1)] == [
        changes.count()
    ]


def test_merge_writes_only_its_batch_without_scanning_stored_rows(
    spark, tmp_path, monkeypatch
):
    table = CuratedMatches(spark, str(tmp_path))
    table.initialise(
        create_dataframe(spark, "raw_matches", [match(1), match(2), match(3)])
    )
    batches = [
        [
            make_change(5, "delete", {"match_api_id": 1}),
            make_change(6, "upsert", match(2, goal=None)),
        ],
        [
            make_change(4, "upsert", match(1)),
            make_change(7, "upsert", match(2, score=(0, 3))),
        ],
    ]
    scanned_files = []
    original_write = KeyedTable._write

    def spy_on_write(keyed_table, df, *args):
        scanned_files.extend(df.inputFiles())
        return original_write(keyed_table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", spy_on_write)
    for batch in batches:
        table.merge(create_dataframe(spark, "match_changes", batch))

    assert scanned_files == []
    assert_same_rows(
        table.read().select("match_id", "result"), [(2, "Perdido"), (3, "Ganado")]
    )
    [last_commit] = tmp_path.glob("*2-changes-*")
    assert_same_rows(
        spark.read.parquet(str(last_commit)).select("change_id"), [(4,), (7,)]
    )


def test_merge_fails_on_invalid_date_even_in_incomplete_upsert(spark, tmp_path):
    table = CuratedMatches(spark, str(tmp_path))
    table.initialise(create_dataframe(spark, "raw_matches", [match(1)]))
    invalid_change = make_change(
        1, "upsert", match(1, date="2012-02-30 00:00:00", goal=None)
    )
    with pytest.raises(Exception, match="Unreadable date"):
        table.merge(create_dataframe(spark, "match_changes", [invalid_change]))
    assert table.read().count() == 1


def test_rosters_recover_from_failed_commit_and_recompute_only_new_changes(
    spark, tmp_path, monkeypatch
):
    rosters = StoredRosters(spark, str(tmp_path))
    rosters.initialise(
        create_dataframe(spark, "raw_matches", [match(1), match(2, 3, 4)])
    )
    changes = [make_change(1, "upsert", match(1, home_player_1=7.0))]
    original_commit = KeyedTable.commit

    def fail_roster_commit(table, *args):
        if table.folder.endswith("/rosters"):
            raise OSError("stopped")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "commit", fail_roster_commit)
        rosters.merge(create_dataframe(spark, "match_changes", changes))
    changes.append(make_change(2, "upsert", match(2, 3, 4, away_player_1=8.0)))
    rosters.merge(create_dataframe(spark, "match_changes", changes))

    expected = [(7, "added"), (101, "removed"), (8, "added"), (401, "removed")]
    assert_same_rows(rosters.differences().select("player_id", "change"), expected)
    [last_commit] = tmp_path.glob("rosters/*2-changes-*")
    assert_same_rows(
        spark.read.parquet(str(last_commit)).select("player_id"), [(8,), (401,)]
    )


def test_incremental_roster_refreshes_match_full_rebuild(spark, awkward_dir, tmp_path):
    changes = read_table(spark, awkward_dir, "match_changes")
    for cumulative_changes in (changes.where("change_id < 150"), changes, changes):
        roster_diff = refresh_rosters(
            raw_matches(spark, awkward_dir), cumulative_changes, str(tmp_path)
        )

    expected = collect_tuples(run_sql(awkward_dir, updates.REFRESH_CHANGED_ROSTERS_SQL))
    assert_same_rows(roster_diff, expected)
    original = set(collect_tuples(run_sql(awkward_dir, curation.BUILD_ROSTERS_SQL)))
    stored = StoredRosters(spark, str(tmp_path)).read()
    assert_same_rows(stored, original ^ {row[:3] for row in expected})


def test_roster_row_is_removed_only_when_no_source_match_remains(spark, tmp_path):
    matches = [match(1, home_player_1=7.0), match(2, home_player_1=8.0), match(3, 5, 6)]
    changes = [
        make_change(1, "upsert", match(1, 3, 4)),
        make_change(2, "upsert", match(1, home_player_1=9.0)),
        make_change(3, "DELETE", {"match_api_id": 3}),
    ]
    raw = create_dataframe(spark, "raw_matches", matches)
    for cumulative_changes in (changes[:1], changes):
        roster_diff = refresh_rosters(
            raw,
            create_dataframe(spark, "match_changes", cumulative_changes),
            str(tmp_path),
        )

    assert_same_rows(roster_diff.drop("season"), [(7, 1, "removed"), (9, 1, "added")])
    stored = StoredRosters(spark, str(tmp_path)).read()
    assert_same_rows(
        stored.groupBy("team_id").count(), [(1, 12), (2, 11), (5, 11), (6, 11)]
    )


@pytest.mark.parametrize("name", ["stream_team_totals", "refresh_changed_rosters"])
def test_team_spanning_multiple_files_is_fully_updated(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.files.maxRecordsPerFile": 3})
    matches = [match(i, season=f"{2008 + i // 2}/{2009 + i // 2}") for i in range(10)]
    changes = [make_change(1, "delete", {"match_api_id": 0})]
    data_dir = write_tables(
        tmp_path, {"raw_matches": matches, "match_changes": changes}
    )
    updated = QUERIES[name](spark, data_dir, f"{tmp_path}/output")
    assert_same_rows(updated, run_sql(data_dir, get_equivalent_sql(name)))
