"""Tests for CSV I/O, scratch storage and keyed table commits."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.helpers import assert_same_rows, create_dataframe
from tests.made_up import EDGE_CASE_NAMES
from touchline.folders import new_scratch_path, get_shared_folder
from touchline.jobs.parallel import run_concurrently
from touchline.schemas import RAW_SCHEMAS
from touchline.scratch import ScratchTable, materialize, scratch_scope
from touchline.sources import csv_files
from touchline.sources.csv_exports import read_export
from touchline.sources.csv_files import write_csv
from touchline.sources.keyed_table import KeyedTable

TEXTS = st.text(
    st.sampled_from('a ,"\\\r\n\t#\ufeff\0') | st.characters(codec="utf-8"), min_size=1
)
TIMES = st.datetimes().map(lambda timestamp: timestamp.replace(microsecond=0))
IDS = st.integers(-(2**63), 2**63 - 1)
ROWS = st.tuples(st.none() | TEXTS, IDS, st.floats(allow_nan=False), TIMES)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=40))
@example([(name, 1, 1.0, None) for name in [*EDGE_CASE_NAMES, "NA", "null"]])
def test_csv_round_trip_preserves_values(spark, rows):
    df = create_dataframe(
        spark, "name string, id long, height double, time timestamp_ntz", rows
    )
    assert_same_rows(
        write_csv(df, new_scratch_path(spark, "csv"), "rows"), rows, tolerance=0
    )


@pytest.fixture
def players_export(spark, configure, tmp_path):
    """Return a helper that writes each string to a CSV part file and reads them as one export."""
    configure({"spark.sql.files.maxPartitionBytes": 300})

    def write_and_read(*contents, **options):
        for index, content in enumerate(contents):
            (tmp_path / f"part-{index}.csv").write_bytes(content.encode())
        return read_export(spark, str(tmp_path), RAW_SCHEMAS["raw_players"], **options)

    return write_and_read


@pytest.mark.parametrize(
    ("before", "after", "name"),
    [
        ("", '\r\n1,2,3,"A\r\nB"\r\n', "A\r\nB"),
        ("", "\n1,2,3,Al\r\n", "Al"),
        ("", "\r\n1,2,3,Al\n", "Al"),
        ("", '\n1,2,3,"A\rB"\n', "A\rB"),
        ("", '\n1,2,3,Al 5" X\n', 'Al 5" X'),
        ("\n", '\n1,2,3,"A\nB"\n', "A\nB"),
        ("", "\n   \n1,2,3, Al \n", " Al "),
        ("", "\r\n1,2,3,\r\n\r\n", None),
    ],
)
def test_read_export_handles_line_endings_and_quotes(
    players_export, before, after, name
):
    content = f"{before}player_api_id,height,weight,player_name{after}"
    for single_line in {False, "\n" not in (name or "")}:
        assert_same_rows(
            players_export(content, single_line=single_line), [(1, name, 2.0, 3)]
        )


@pytest.mark.parametrize("option", ["single_line", "spread"])
def test_single_file_is_read_into_multiple_partitions(players_export, option):
    rows = [(player_id, "N/A", 1.5, None) for player_id in range(100)]
    lines = [
        ",".join(RAW_SCHEMAS["raw_players"].names),
        *(f"{row[0]},N/A,1.5,-" for row in rows),
    ]
    df = players_export("\r\n".join(lines), missing_markers=("-",), **{option: True})
    assert_same_rows(df, rows)
    assert df.select(spark_partition_id()).distinct().count() > 4


def test_read_export_maps_columns_by_header_name(players_export):
    df = players_export(
        "\ufeffweight,born.in,height,player_name,player_api_id\r\n"
        '150.0,NA,1.8E2," Two\nLines, ""quoted""",9007199254740993.0\r\n'
        "\r\n"
        "NaN,Sur,null,,7"
    )
    assert df.columns == [*RAW_SCHEMAS["raw_players"].names, "born.in"]
    assert_same_rows(
        df,
        [
            (2**53 + 1, ' Two\nLines, "quoted"', 180.0, 150, None),
            (7, None, None, None, "Sur"),
        ],
    )


def test_multiline_field_is_not_split_into_records(players_export):
    names = [*EDGE_CASE_NAMES, "\n1,Not a record,2.0,3\n" * 60, '"\n"', "Last"] * 2
    rows = [(player_id, name, 1.5, 2) for player_id, name in enumerate(names)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [RAW_SCHEMAS["raw_players"].names, *rows]
    )
    assert_same_rows(players_export(buffer.getvalue(), buffer.getvalue()), rows * 2)


@pytest.mark.parametrize("name", ["Ana", '"A\nna"'])
def test_malformed_export_raises(players_export, name):
    # These files are intentionally malformed.
    header = ",".join(RAW_SCHEMAS["raw_players"].names)
    valid_csv = f"{header}\n1,{name},180,150\n"
    with pytest.raises(ValueError, match="lacks the columns height, weight"):
        players_export("player_api_id,player_name\n")
    with pytest.raises(SparkRuntimeException, match="Unreadable weight: 1.5E7"):
        players_export(valid_csv.replace("150", "1.5E7")).collect()
    for ragged_csv in (
        valid_csv.replace("150", "150,Sur"),
        valid_csv.replace(",150\n", ""),
    ):
        with pytest.raises(Exception, match="Malformed CSV record"):
            players_export(ragged_csv).collect()
    with pytest.raises(
        Exception, match="player_name, ?(weight, ?height|height, ?weight)"
    ):
        players_export(
            valid_csv, valid_csv.replace("height,weight", "weight,height")
        ).collect()


def make_stub_session(master, checkpoint_dir=None):
    """Build a stub session, since a test cannot change the real session's master."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, setCheckpointDir=dirs.append, getCheckpointDir=lambda: dirs[-1]
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))
    local_session = make_stub_session("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_scratch_table_uses_shared_folder_and_cleans_up_on_exit(spark):
    with ScratchTable(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert all(
            file.is_relative_to(get_shared_folder(spark)) and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_scratch_scope_cleans_up_tables_from_all_threads(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope():
        with scratch_scope() as inner_scope:
            [df] = run_concurrently(
                spark, {"one": lambda: materialize(spark.range(1))}
            ).values()
            inner_scope.keep(retained := ScratchTable(spark.range(1)))
        assert exists(retained.rows) and not exists(df)
    assert not exists(retained.rows)


def test_small_batches_prune_files_and_do_not_rewrite_snapshot(
    spark, as_if_large, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["id"], ranged_by="id").commit(
        spark.range(50_000).withColumn("value", col("id"))
    )
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ranged_by="id", compact_every=2, keep_commits=1
    )
    for row in [(7, -1), (8, None), (7, -3), (9, -4)]:
        table.commit(
            create_dataframe(spark, "id long, value long", [row]), isnull("value")
        )

    result = table.lookup(
        create_dataframe(spark, "id long", [(-5,), (6,), (7,), (8,), (9,), (10**6,)])
    )
    assert_same_rows(result, [(6, 6), (7, -3), (9, -4)])
    assert sum("snapshot" in file for file in result.inputFiles()) == 1
    assert sum("snapshot" in file for file in table.read().inputFiles()) == 8
    assert_same_rows(table.read(as_of=3).where("id BETWEEN 7 AND 9"), [(7, -3), (9, 9)])
    folders = sorted(folder.name[9:-33] for folder in tmp_path.iterdir())
    assert folders == ["0-snapshot", "3-merged", "4-changes", "4-merged"]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"], compact_every=3)


def test_commits_insert_update_and_delete_across_compaction(spark, table):
    commits = [
        {1: 1, 2: 1, 3: 1},
        {2: 2, 4: 2},
        {1: None, 4: None, 9: None},
        {1: 3},
        {3: None},
    ]
    states = [{}]
    for changes in commits:
        table.commit(
            create_dataframe(spark, "key long, value long", changes.items()),
            isnull("value"),
        )
        states.append(
            {key: value for key, value in (states[-1] | changes).items() if value}
        )

    for commit_number, state in enumerate(states[1:]):
        assert_same_rows(table.read(as_of=commit_number), state.items())
    folders = {Path(file).parent.name[:-33] for file in table.read().inputFiles()}
    assert folders == {"0000000003-snapshot", "0000000004-changes"}
    with pytest.raises(ValueError, match="at commit 4 and cannot go back to 0"):
        table.commit(table.read(), number=0)


def test_commits_are_atomic_and_idempotent(spark, table):
    df = spark.range(4).select(col("id").alias("key"), lit("old").alias("value"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(df, number=0)
    table.commit(df.withColumn("value", lit("again")), number=0)
    failing_expr = when(col("key") < 3, "new").otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.commit(df.withColumn("value", failing_expr))

    assert table.last_commit() == 0
    assert_same_rows(table.read(), df)


def test_updated_table_can_be_joined_twice_without_broadcast(spark, as_if_large, table):
    for num_keys in (100, 10):
        table.commit(
            spark.range(num_keys).selectExpr("id AS key", f"{num_keys} AS value")
        )
    df = spark.range(100).selectExpr("id AS key")
    for name in ("own", "mirrored"):
        df = df.join(table.read(), "key", "left").withColumnRenamed("value", name)
        df = df.withColumn("key", 99 - col("key"))
    assert df.selectExpr("sum(own + mirrored)").first()[0] == 2 * (90 * 100 + 10 * 10)


@pytest.mark.parametrize("width, files", [(2, 1), (20, 10)])
def test_csv_file_count_scales_with_column_count(spark, monkeypatch, width, files):
    monkeypatch.setattr(csv_files, "FIELDS_PER_FILE", 200)
    columns = (concat("id", lit("\n.")).alias(f"c{index}") for index in range(width))
    df = spark.range(100, numPartitions=1).select(*columns)
    written_df = write_csv(df, new_scratch_path(spark, "csv"), "rows")
    assert len(written_df.inputFiles()) == files
    assert_same_rows(written_df, df)
