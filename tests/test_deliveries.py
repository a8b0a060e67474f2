"""Test the CSV ingestion jobs against a row-by-row Python reference implementation."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime

import pytest

from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    track_shuffle_read_rows,
)
from touchline.functions.parsing import COMMON_MISSING_MARKERS
from touchline.jobs import ingest
from touchline.jobs.untyped_load import load_without_schema
from touchline.queries import updates
from touchline.schemas import RATING_SCORES, RAW_SCHEMAS
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_table

NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TEXT_COLUMNS = ("season", "date", "goal")


def parse_delivery(delivery, missing_markers=("", "NA", "NaN", "null")):
    buffer = io.StringIO(delivery["body"].removeprefix("\ufeff"), newline="")
    header, *records = (record for record in csv.reader(buffer) if record)
    return header, [
        [None if field in missing_markers else field for field in r] for r in records
    ]


def read_subject_records(data_dir, subject):
    """Yield ``(file_id, record)`` in arrival order; ``record`` is ``None`` on a field count mismatch."""
    deliveries = sorted(
        read_rows(data_dir, "csv_drops"), key=lambda d: (d["received_at"], d["file_id"])
    )
    for delivery in (
        delivery for delivery in deliveries if delivery["subject"] == subject
    ):
        header, records = parse_delivery(delivery)
        for record in records:
            yield delivery["file_id"], (
                dict(zip(header, record)) if len(record) == len(header) else None
            )


def parse_integer(text):
    if text is not None and not NUMBER_PATTERN.fullmatch(text):
        raise ValueError("bad_number")
    return text and int(text.partition(".")[0])


def time(text):
    if text is not None and not re.fullmatch(
        r"[0-9]{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text
    ):
        raise ValueError("bad_date")
    try:
        return text and datetime.fromisoformat(text)
    except ValueError:
        raise ValueError("bad_date") from None


def test_matches_are_accepted_or_quarantined(spark, data_dir, tmp_path):
    accepted, rejected = [], []
    for file_id, record in read_subject_records(data_dir, "matches"):
        try:
            if record is None:
                raise ValueError("field_count")
            values = [
                (
                    record.get(name)
                    if name in TEXT_COLUMNS
                    else parse_integer(record.get(name))
                )
                for name in RAW_SCHEMAS["raw_matches"].names
            ]
            accepted.append((file_id, *values))
        except ValueError as error:
            rejected.append((file_id, str(error)))

    assert_same_rows(
        updates.ingest_csv_matches(spark, data_dir, str(tmp_path)), accepted
    )
    quarantine = read_table(spark, str(tmp_path), "quarantined_matches")
    assert_same_rows(quarantine.select("file_id", "reason"), rejected)


def test_every_rating_record_gets_a_validation_status(spark, data_dir):
    expected = []
    for file_id, record in read_subject_records(data_dir, "ratings"):
        try:
            if record is None:
                raise ValueError("field_count")
            player_id, *scores = (
                parse_integer(record.get(n)) for n in ("player_api_id", *RATING_SCORES)
            )
            values = (player_id, time(record.get("date")), *scores)
            expected.append(
                (file_id, "incomplete" if None in values else "ok", *values)
            )
        except ValueError as error:
            expected.append((file_id, str(error), *[None] * 5))

    assert_same_rows(updates.ingest_csv_ratings(spark, data_dir), expected)


def parse_player(record):
    player_id, name, height, weight = map(
        (record or {}).get, RAW_SCHEMAS["raw_players"].names
    )
    if name and all(
        NUMBER_PATTERN.fullmatch(text or "") for text in (player_id, height, weight)
    ):
        return parse_integer(player_id), name, float(height), parse_integer(weight)
    return None


def reference_player_upsert(data_dir):
    players = {
        r["player_api_id"]: (*r.values(), None)
        for r in read_rows(data_dir, "raw_players")
    }
    for file_id, record in read_subject_records(data_dir, "players"):
        if player := parse_player(record):
            players[player[0]] = (*player, file_id)
    return players.values()


def test_upsert_keeps_latest_record_per_player(spark, data_dir):
    assert_same_rows(
        updates.upsert_csv_players(spark, data_dir), reference_player_upsert(data_dir)
    )


def test_player_upsert_handles_duplicate_and_out_of_order_files(
    spark, awkward_dir, tmp_path
):
    players, deliveries = (
        read_table(spark, awkward_dir, name) for name in ("raw_players", "csv_drops")
    )
    for batch_filter in ("day(received_at) > 15", "day(received_at) < 17"):
        stored = ingest.upsert_players(
            players, deliveries.where(batch_filter), str(tmp_path)
        )
    assert_same_rows(stored, reference_player_upsert(awkward_dir))
    quarantine = KeyedTable(
        spark, f"{tmp_path}/quarantined_players", ["file_id", "record_no"]
    )
    rejected = [
        (file_id,)
        for file_id, r in read_subject_records(awkward_dir, "players")
        if not parse_player(r)
    ]
    assert_same_rows(quarantine.read().select("file_id"), rejected)


def test_types_are_inferred_per_file(spark, data_dir):
    expected = []
    for delivery in read_rows(data_dir, "csv_drops"):
        header, records = parse_delivery(delivery)
        for index, name in enumerate(header):
            fields = [record[index] for record in records if len(record) == len(header)]
            data_type = "string"
            if fields and all(
                field is None or NUMBER_PATTERN.fullmatch(field) for field in fields
            ):
                data_type = (
                    "bigint" if all(f and "." not in f for f in fields) else "double"
                )
            expected.append(
                (delivery["file_id"], index + 1, name, data_type, fields.count(None))
            )

    assert_same_rows(updates.infer_csv_types(spark, data_dir), expected)


def make_delivery(spark, subject, body):
    return create_dataframe(
        spark, "csv_drops", [(1, subject, datetime(2016, 10, 1), body)]
    )


def test_extra_columns_and_rejected_text_are_preserved(spark, tmp_path):
    # Synthetic input: a very long field with embedded quotes, then a record with an invalid id.
    remark = 'a "b",\r\n' * 20_000
    escaped = remark.replace('"', '""')
    body = f'remark,match_api_id\n"{escaped}",9007199254740993.0\nlate,x1\n'
    ingest.ingest_matches(make_delivery(spark, "matches", body), str(tmp_path))

    stored = read_table(spark, str(tmp_path), "delivered_matches").first()
    assert (stored.match_api_id, stored.extra) == (2**53 + 1, {"remark": remark})
    quarantine = read_table(spark, str(tmp_path), "quarantined_matches")
    assert_same_rows(quarantine.drop("received_at"), [(1, 2, "bad_number", "late,x1")])


@pytest.mark.parametrize("ansi", [True, False])
def test_only_valid_dates_and_plain_decimals_are_parsed(
    spark, configure, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    bad_dates = ["2015-02-29", "2016-1-01", "2016", "0000-01-01", "2016-01-01T00:00:00"]
    bad_dates += ["2016-01-01 24:00:00", "2016-01-01 23:59:60", "2016-01-01 "]
    bad_numbers = ["9223372036854775808", "1e2", ".5", "--1", "0x10", "Infinity"]
    records = [f"1,{date}" for date in bad_dates] + [
        f"{text},junk" for text in bad_numbers
    ]
    body = "\n".join(["player_api_id,date", *records, "-0.9,1582-10-10"])

    statuses = ingest.ingest_ratings(
        make_delivery(spark, "ratings", body), str(tmp_path)
    )
    assert_same_rows(
        statuses.selectExpr("status", "player_id", "CAST(rated_at AS STRING)"),
        [("bad_date", None, None)] * len(bad_dates)
        + [("bad_number", None, None)] * len(bad_numbers)
        + [("incomplete", 0, "1582-10-10 00:00:00")],
    )


def reference_typed_cells(deliveries):
    columns = defaultdict(set)
    accepted = defaultdict(dict)
    for delivery in deliveries:
        header, records = parse_delivery(delivery, COMMON_MISSING_MARKERS)
        columns[delivery["subject"]].update(header)
        for record_no, record in enumerate(records, 1):
            if len(record) == len(header):
                accepted[delivery["subject"]][delivery["file_id"], record_no] = dict(
                    zip(header, record)
                )
    for subject, name in (
        (subject, name) for subject in columns for name in columns[subject]
    ):
        cells = {
            record_key: record.get(name)
            for record_key, record in accepted[subject].items()
        }
        data_type = (
            "double"
            if all(NUMBER_PATTERN.fullmatch(c) for c in cells.values() if c)
            else "string"
        )
        fits_bigint = (
            c and "." not in c and abs(int(c)) < 2**63 for c in cells.values()
        )
        if data_type == "double" and all(fits_bigint):
            data_type = "bigint"
        parsers = {"bigint": int, "double": float, "string": str}
        for record_key, cell in cells.items():
            values = (
                parse(cell) if cell and type_name == data_type else None
                for type_name, parse in parsers.items()
            )
            yield subject, *record_key, name, data_type, *values


def test_files_load_without_a_schema(spark, data_dir):
    expected = reference_typed_cells(read_rows(data_dir, "csv_drops"))
    assert_same_rows(
        updates.load_csv_without_schema(spark, data_dir), expected, tolerance=0
    )


def test_subjects_and_column_names_are_case_sensitive(spark, tmp_path):
    bodies = [
        ("a/b", f"x,X,file_id,big,a.b\n1,N/A,7,{2**63},None\nragged\n2,3,8,1, t\n"),
        ("a/b", "only_named\n"),
        ("A B", "x\nword\n"),
        ("", "x\n1,2\n"),
    ]
    deliveries = [
        {"file_id": n, "subject": s, "body": body} for n, (s, body) in enumerate(bodies)
    ]
    cells = load_without_schema(
        create_dataframe(spark, "csv_drops", deliveries), str(tmp_path)
    )
    assert_same_rows(cells, reference_typed_cells(deliveries))
    assert_same_rows(
        read_table(spark, str(tmp_path), "quarantine"),
        [("a/b", 0, 2, "field_count", "ragged"), ("", 3, 1, "field_count", "1,2")],
    )


def test_subject_cells_are_not_shuffled_to_a_single_task(spark, as_if_large, tmp_path):
    rows = [
        (n, "scores", datetime(2016, 1, 1), "a,b\n" + "1,2\n" * 50 + "3,\n")
        for n in range(10)
    ]
    deliveries = create_dataframe(spark, "csv_drops", rows)
    with track_shuffle_read_rows(spark) as rows_per_task:
        cells = load_without_schema(deliveries, str(tmp_path))
    assert max(rows_per_task) < 100
    counts = cells.groupBy("column_name", "data_type").count()
    assert_same_rows(counts, [("a", "bigint", 510), ("b", "double", 510)])
