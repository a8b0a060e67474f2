"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, read_rows, run_sql
from tests.made_up import make_change, match, write_part
from touchline.queries import streams
from touchline.queries.catalogue import QUERIES, get_equivalent_sql
from touchline.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.matches import keep_curated_matches, keep_rosters
from touchline.streaming.ratings import stream_weekly_null_counts
from touchline.streaming.runner import read_parquet_stream

STREAM_SOURCES = {
    "stream_curated_matches": "raw_matches",
    "stream_rosters": "raw_matches",
    "stream_team_totals": "match_changes",
    "stream_latest_ratings": "raw_player_attributes",
    "stream_gap_monitor": "raw_player_attributes",
}


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    if STREAM_SOURCES[name] == "match_changes":
        write_part(input_dir, "raw_matches", read_rows(awkward_dir, "raw_matches"))
    rows = read_rows(awkward_dir, STREAM_SOURCES[name])
    for batch_index in range(3):
        if batch_index == 2:
            # Simulate a crash between the sink write and checkpoint commit to force a batch replay.
            for commit_file in ("1", ".1.crc"):
                (output_dir / "checkpoint" / "commits" / commit_file).unlink()
        write_part(input_dir, STREAM_SOURCES[name], rows[batch_index::3])
        result = QUERIES[name](spark, str(input_dir), str(output_dir))
    assert_same_rows(result, run_sql(awkward_dir, get_equivalent_sql(name)))


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_table_rejects_stream_after_checkpoint_loss(spark, awkward_dir, tmp_path, name):
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    (tmp_path / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(ValueError, match="written by another stream"):
        QUERIES[name](spark, awkward_dir, str(tmp_path))


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, tmp_path):
    name = "raw_player_attributes"
    stream_df = read_parquet_stream(
        spark, f"{awkward_dir}/{name}.parquet", RAW_SCHEMAS[name], bytes_per_batch=1
    )
    weekly_counts = stream_weekly_null_counts(stream_df, str(tmp_path))
    assert_same_rows(
        weekly_counts, run_sql(awkward_dir, streams.STREAM_GAP_MONITOR_SQL)
    )
    assert KeyedTable(spark, f"{tmp_path}/table", ["week_start"]).last_commit() == 1


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    write_part(tmp_path, "raw_matches", [match(1)])
    streams.stream_curated_matches(spark, str(tmp_path), f"{tmp_path}/output")
    os.utime(write_part(tmp_path, "raw_matches", [match(1), match(2)]), (10**9, 10**9))
    result = streams.stream_curated_matches(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(result.select("match_id"), [(1,), (2,)])


def test_stream_with_trigger_interval_stays_active_and_readable(spark, tmp_path):
    write_part(tmp_path, "raw_matches", [match(1)])
    table = KeyedTable(
        spark, f"{tmp_path}/output/table", CURATED_SCHEMAS["rosters"].names
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_rosters,
            spark,
            str(tmp_path),
            f"{tmp_path}/output",
            "1 second",
        )
        while not (table.exists() or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            staged_file = write_part(
                tmp_path / "upload", "raw_matches", [match(1), match(2)]
            )
            staged_file.rename(tmp_path / "raw_matches.parquet" / "late.parquet")
            while table.last_commit() == 0 and query.isActive:
                time.sleep(0.1)
            assert_same_rows(table.read().select("starts"), [(2,)] * 22)
        finally:
            query.stop()


@pytest.mark.parametrize("keep", [keep_curated_matches, keep_rosters])
def test_empty_source_produces_empty_result(spark, tmp_path, keep):
    (tmp_path / "inbox").mkdir()
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/inbox", RAW_SCHEMAS["raw_matches"]
    )
    assert keep(stream_df, f"{tmp_path}/output").count() == 0


def test_team_totals_recover_from_failure_between_commits(spark, tmp_path, monkeypatch):
    write_part(
        tmp_path, "raw_matches", [match(1, 1, 2, (2, 0)), match(2, 1, 3, (1, 1))]
    )
    updated_match = match(1, 4, 1, (0, 5), season="2012/2013")
    write_part(tmp_path, "match_changes", [make_change(1, "upsert", updated_match)])
    original_commit = KeyedTable.commit

    def fail_on_totals_commit(table, rows, remove_if=None, number=None):
        if number == 1 and table.folder.endswith("/table"):
            raise OSError("stopped")
        original_commit(table, rows, remove_if, number)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "commit", fail_on_totals_commit)
        streams.stream_team_totals(spark, str(tmp_path), f"{tmp_path}/output")

    totals = streams.stream_team_totals(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(
        totals.drop("league_id"),
        [
            ("2011/2012", 1, 1, 0, 1),
            ("2011/2012", 3, 1, 0, 1),
            ("2012/2013", 1, 1, 1, 5),
            ("2012/2013", 4, 1, 0, 0),
        ],
    )
