"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

Records are rows that follow ``RECORD_SCHEMA``. Only their headers are shuffled by payload digest,
so a page crawled millions of times is a hot key with just a few bytes per row, and is partially
aggregated before the shuffle. I/O goes through Spark's text source, so any file system is
supported, failed tasks leave no partial output, and no archive is ever fully loaded into memory.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, takewhile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    min_by,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.folders import list_child_names, hadoop_path
from touchline.llm.frames import id_order, let, null_to_empty, materialize, flatten_row
from touchline.operators.skew import skew_join
from touchline.operators.unions import union_all
from touchline.session import ship_library

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "original_url": pa.string(),
        "original_date": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

# Maps each column to its WARC header field. All fields are standard except Page-ID.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_RESPONSE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_CONTROL_OR_SPACE = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 256


def build_response_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one response record per page, captured at ``date``, with its UTF-8 HTML as payload.

    A null ``html`` becomes an empty payload, and a null id or URL omits that header field. Record
    ids are derived from the row, so duplicate rows share an id. Long payloads are never truncated
    or split across records. Empty input produces no records. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    headers = concat(lit(_HTML_RESPONSE), length(payload).cast("string"))
    records = pages.select(
        lit("response").alias("record_type"),
        lit(date).alias("date"),
        "url",
        col("page_id").cast("long").alias("page_id"),
        concat(lit("sha1:"), _base32(unhex(sha1(payload)))).alias("payload_digest"),
        headers.cast("binary").alias("http_headers"),
        payload.alias("payload"),
    )
    record_id = _record_id("page_id", "url", "date", "payload_digest")
    return records.withColumns(
        {"record_id": record_id, **_null_original_columns()}
    ).select(*RECORD_SCHEMA.names)


def deduplicate(responses: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep the first response per payload and convert the rest to revisits with new record ids.

    Responses are ordered by ``page_id`` (nulls last), date and record id. Exact duplicates of the
    first record remain responses, as do records with payloads under ``min_payload_bytes``. For
    archives that already contain revisits, see ``rewrite_archives``.
    """
    headers = materialize(
        responses.where(length("payload") >= min_payload_bytes).select(
            "payload_digest",
            id_order("page_id").alias("page_id"),
            "date",
            "record_id",
            "url",
        )
    ).rows
    originals = headers.groupBy("payload_digest").agg(
        F.min(struct("page_id", "date", "record_id", "url")).alias("original")
    )
    revisits = (
        skew_join(headers, originals, ["payload_digest"], "inner")
        .where(col("record_id") != col("original.record_id"))
        .select("record_id", "payload_digest", "original")
        .distinct()
    )
    is_revisit = col("original").isNotNull()
    revisit_columns = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "original"),
        "original_id": col("original.record_id"),
        "original_url": col("original.url"),
        "original_date": col("original.date"),
        "payload": lit(None),
    }
    joined = skew_join(responses, revisits, ["record_id", "payload_digest"], "left")
    return joined.withColumns(
        {
            name: when(is_revisit, value).otherwise(col(name))
            for name, value in revisit_columns.items()
        }
    ).select(*RECORD_SCHEMA.names)


def resolve_revisits(
    records: DataFrame, inherited: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns from the response with the same payload digest.

    Adds ``refers_to``, the page id of that response. If several responses match, the first is used.
    Unmatched revisits are kept, with nulls. Other records are unchanged. ``records`` is scanned
    three times, so materialize it first, dropping the payload unless it is inherited.
    """
    inherited = list(inherited)
    is_revisit = col("record_type").eqNullSafe("revisit")
    sort_key = struct(id_order("page_id"), "date", "record_id")
    originals = (
        records.where(col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(min_by(struct("page_id", *inherited), sort_key).alias("original"))
    )
    revisits = records.where(is_revisit).select(
        struct("*").alias("row"), "payload_digest"
    )
    resolved = flatten_row(
        skew_join(revisits, originals, ["payload_digest"], "left"),
        refers_to=col("original.page_id"),
        **{name: col("original")[name] for name in inherited},
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return union_all(non_revisits, resolved)


def rewrite_archives(
    spark: SparkSession, folders: Iterable[str], output_folder: str
) -> None:
    """Merge the archives in ``folders`` into ``output_folder``, deduplicating their payloads.

    Revisits with no matching response in any input archive are written unchanged.
    """
    with materialize(
        union_all(*(read_archives(spark, folder) for folder in folders))
    ) as records:
        resolved = materialize(resolve_revisits(records).select(*RECORD_SCHEMA.names))
    with resolved as records:
        responses = records.where(col("payload").isNotNull()).withColumns(
            {"record_type": lit("response"), **_null_original_columns()}
        )
        unmatched_revisits = records.where(col("payload").isNull())
        write_archives(
            union_all(deduplicate(responses), unmatched_revisits), output_folder
        )


def write_archives(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write a new ``folder`` with a ``.warc.gz`` file per partition and a gzip member per record.

    Spaces and control characters in header values are percent-encoded.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                chunk = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                values = [
                    _gzip_line(_serialize(record), compression_level)
                    for record in chunk
                ]
                yield pa.record_batch({"value": pa.array(values, pa.binary())})

    spark = records.sparkSession
    ship_library(spark)
    lines = records.select(*RECORD_SCHEMA.names).mapInArrow(
        compress_records, "value binary"
    )
    lines.select(col("value").cast("string")).write.text(folder, "none", lineSep="\0")
    for name in list_child_names(spark, folder):
        if name.endswith(".txt"):
            file_system, text_path = hadoop_path(spark, f"{folder}/{name}")
            _, archive_path = hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(text_path, archive_path):
                raise OSError(f"Could not give {folder}/{name} its extension.")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from ``.warc.gz`` files in ``folder``, one task per file.

    Revisits have a null payload. A response's digest is computed from its payload. Truncated
    records and block digest mismatches raise an error.
    """

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.as_py() for batch in batches for line in batch["value"])
        for chunk in batched(_parse(lines), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), RECORD_SCHEMA)

    ship_library(spark)
    lines = spark.read.text(
        folder, lineSep=_LINE_END.decode(), pathGlobFilter="*.warc.gz"
    )
    binary_lines = lines.select(col("value").cast("binary").alias("value"))
    return binary_lines.mapInArrow(parse_records, from_arrow_schema(RECORD_SCHEMA))


def _null_original_columns() -> dict[str, Column]:
    return {
        f"original_{name}": lit(None).cast("string") for name in ("id", "url", "date")
    }


def _base32(digest: Column) -> Column:
    """Encode a 20-byte digest as Base32.

    ``conv`` handles five bytes at a time and uses the base32hex alphabet, which must be translated.
    """

    def to_base32hex(value: Column) -> Column:
        hex_chunks = (F.hex(substring(value, start, 5)) for start in range(1, 20, 5))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))

    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(let(digest, to_base32hex), *alphabets)


def _record_id(*columns: str) -> Column:
    """Build a version 8 UUID from a hash of the columns, so task retries produce the same ids."""
    digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize(record: dict) -> bytes:
    block = record["payload"] or b""
    fields = {
        field: _CONTROL_OR_SPACE.sub(lambda match: quote(match[0]), str(record[column]))
        for column, field in _HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if record["http_headers"] is not None:
        fields["Content-Type"] = "application/http; msgtype=response"
        block = record["http_headers"] + _BLANK_LINE + block
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return _BLANK_LINE.join([header.encode(), block, b""])


def _gzip_line(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark writes as the line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty gzip member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _parse(lines: Iterator[bytes]) -> Iterator[dict]:
    """Parse records from archive data split at every CRLF, including those inside payloads."""
    for version in filter(None, lines):
        pairs = (
            line.decode(errors="replace").partition(":")
            for line in takewhile(bool, lines)
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"Expected a WARC header, found {version[:60]!r}.")
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        block = _read_content_block(lines, int(fields["content-length"]))
        expected = fields.get("warc-block-digest", "")
        actual = _digest(block)
        if (
            expected.startswith("sha1:")
            and len(expected) == len(actual)
            and expected != actual
        ):
            raise ValueError(
                f"The WARC record {record['record_id']} contradicts its digest."
            )
        if record["record_type"] not in ("response", "revisit"):
            continue
        if fields.get("content-type", "").startswith("application/http"):
            record["http_headers"], _, block = block.partition(_BLANK_LINE)
        if record["record_type"] == "response":
            record |= {"payload": block, "payload_digest": _digest(block)}
        yield record | {"page_id": record["page_id"] and int(record["page_id"])}


def _read_content_block(lines: Iterator[bytes], content_length: int) -> bytes:
    block_lines, bytes_read = [], -len(_LINE_END)
    for line in lines:
        block_lines.append(line)
        bytes_read += len(_LINE_END) + len(line)
        if bytes_read >= content_length:
            break
    if bytes_read != content_length:
        raise ValueError("A WARC record does not end where its Content-Length says.")
    return _LINE_END.join(block_lines)
