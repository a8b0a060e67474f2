"""Tests for deduplicated WARC archives: binary format, lossless round trips and corrupt files."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.support import edge_case_rows, to_multiset, with_conflicting_columns
from touchline.llm import warc
from touchline.llm.queries import archived_pages

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic payloads that mimic WARC record framing.
EDGE_CASE_PAYLOADS = [
    "\r\n",
    "\r\n" * 2,
    "a\r",
    "a\r\n\r",
    "WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n",
]


def iter_gzip_members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def round_trip_warc(spark, rows, output_dir, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(pages_df), **options),
        str(output_dir),
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(output_dir)))


def test_stores_each_payload_under_lowest_page_id(spark, tmp_path, as_if_skewed):
    texts = [None, "", "café", *EDGE_CASE_PAYLOADS, *["hot"] * 20] * 3
    rows = [(100 - i, f"http://example.com/{i}", text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page_id, _, text in sorted(rows):
        payload = (text or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    assert to_multiset(archived_pages(spark, str(tmp_path)).collect()) == to_multiset(
        expected
    )


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    round_trip_warc(
        spark,
        [(2, "http://b/ \r\n", "<p>x"), (1, "http://a/", "<p>x")],
        tmp_path / "out",
    )
    records = {}
    for member in (
        m
        for path in (tmp_path / "out").glob("*.warc.gz")
        for m in iter_gzip_members(path)
    ):
        header, _, block = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (b"<p>x" in block) == (fields["WARC-Type"] == "response")
        records[fields["WARC-Type"]] = fields
    revisit = records["revisit"]
    assert revisit["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert revisit["WARC-Refers-To"] != revisit["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a/"
    assert revisit["WARC-Target-URI"] == "http://b/%20%0D%0A"
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


def test_small_payloads_skip_deduplication_and_large_payloads_round_trip(
    spark, tmp_path
):
    rows = [(i, None, "x" * size) for i, size in enumerate([2, 2, 3, 3, 2**24])]
    records_df = round_trip_warc(spark, rows, tmp_path / "out", min_payload_bytes=3)
    actual = records_df.selectExpr("page_id", "refers_to", "length(payload)").collect()
    assert sorted(actual) == [
        (0, None, 2),
        (1, None, 2),
        (2, None, 3),
        (3, 2, 3),
        (4, None, 2**24),
    ]


def test_merging_crawls_points_all_revisits_at_one_response(spark, tmp_path):
    round_trip_warc(spark, [(5, None, "same"), (6, None, "same")], tmp_path / "a")
    round_trip_warc(spark, [(1, None, "same"), (2, None, "other")], tmp_path / "b")
    warc.rewrite_archives(
        spark, [f"{tmp_path}/a", f"{tmp_path}/b"], f"{tmp_path}/merged"
    )
    merged_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/merged"))
    actual = sorted(
        (r.page_id, r.refers_to, bytes(r.payload)) for r in merged_df.collect()
    )
    assert actual == [
        (1, None, b"same"),
        (2, None, b"other"),
        (5, 1, b"same"),
        (6, 1, b"same"),
    ]


def test_truncated_record_raises(spark, tmp_path):
    # Deliberately corrupted for the test.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\ntoo short\r\n\r\n"
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(PythonException, match="Content-Length"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_edge_cases_round_trip(spark, tmp_path, rows):
    records_df = round_trip_warc(
        spark, [(i, None, text) for i, text in rows], tmp_path / "out"
    )
    actual = to_multiset(
        (row.page_id, bytes(row.payload)) for row in records_df.collect()
    )
    assert actual == to_multiset((i, (text or "").encode()) for i, text in rows)
