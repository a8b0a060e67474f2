"""Split CSV file contents stored in a string column into records and fields.

``from_csv`` parses a single record with a fixed column order, whereas each delivered file has many
records and its own header. The dialect allows an optional byte order mark and LF or CRLF record
separators. Empty lines are skipped. Fields containing a comma, line break or quote are quoted, with
embedded quotes escaped by doubling. Spaces and backslashes are treated literally.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_records(text: Column) -> Column:
    """Split CSV text into an array of record strings, starting with the header."""
    return regexp_extract_all(
        regexp_replace(text, r"\A\uFEFF", ""), lit(_RECORD_PATTERN), 0
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted_fields = transform(fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))
