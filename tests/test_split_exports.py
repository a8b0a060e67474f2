"""Tests that multi-part CSV exports produce the same report as their source tables."""

from tests.helpers import assert_same_rows
from touchline.jobs.season_selection import season_selection_report, select_seasons
from touchline.sources import csv_files
from touchline.sources.tables import read_raw_parquet


def test_missing_values_are_counted_across_part_files(
    spark, awkward_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(csv_files, "FIELDS_PER_FILE", 3000)
    raw = read_raw_parquet(spark, awkward_dir)
    export_dir = str(tmp_path)
    exports = {
        name: csv_files.write_csv(df, export_dir, name) for name, df in raw.items()
    }
    assert len(exports["raw_matches"].inputFiles()) >= 10
    assert_same_rows(season_selection_report(spark, export_dir), select_seasons(raw, 4))
