"""Strict parsing of a column of XML documents.

Spark's ``from_xml`` ignores the root tag, the case of names and anything after the root, and its
``xpath`` functions fail the job on malformed XML. Documents therefore go through the standard
library's parser in Arrow batches. It only parses; casting, aggregation and joins are left to Spark.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITE_SPACE = " \t\r\n"

_ELEMENT_FIELDS = [
    ("element_no", pa.int64()),
    ("parent_no", pa.int64()),
    ("path", pa.string()),
    ("attributes", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("tail", pa.string()),
    ("occurrence", pa.int64()),
    ("has_children", pa.bool_()),
]


def read_records(
    documents: DataFrame,
    column: str,
    root_tag: str,
    record_tag: str,
    fields: Sequence[str],
) -> DataFrame:
    """Replace ``column`` with an array of structs, one per ``record_tag`` child of the root.

    Each field is the trimmed text of the record's first child with that name, or null if there is
    none. Text in nested elements is excluded. The array is null if the document is malformed or
    its root is not ``root_tag``.
    """

    def extract_records(root: Element) -> list[tuple] | None:
        if root.tag != root_tag:
            return None
        children = root.findall(record_tag)
        return [
            tuple(_get_direct_text(child.find(name)) for name in fields)
            for child in children
        ]

    return _parse_column(
        documents, column, extract_records, [(name, pa.string()) for name in fields]
    )


def count_paths(documents: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an array of ``path, elements`` counts, or null if malformed."""

    def extract_path_counts(root: Element) -> list[tuple]:
        return list(Counter(path for _, path, _ in _walk(root)).items())

    return _parse_column(
        documents,
        column,
        extract_path_counts,
        [("path", pa.string()), ("elements", pa.int64())],
    )


def read_elements(documents: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an array of all its XML elements, or null if malformed.

    Elements are numbered from 1 in document order, and by ``occurrence`` among siblings with the
    same tag. ``text`` is the text before an element's first child and ``tail`` is the text after
    its end tag. Both are trimmed.
    """

    def extract_elements(root: Element) -> list[tuple]:
        rows, occurrences = [], Counter()
        for element_no, (parent_no, path, element) in enumerate(_walk(root), start=1):
            occurrences[parent_no, path] += 1
            content = (
                element.items(),
                _trim_to_none(element.text),
                _trim_to_none(element.tail),
            )
            rows.append(
                (
                    element_no,
                    parent_no,
                    path,
                    *content,
                    occurrences[parent_no, path],
                    len(element) > 0,
                )
            )
        return rows

    return _parse_column(documents, column, extract_elements, _ELEMENT_FIELDS)


def _parse_column(
    documents: DataFrame,
    column: str,
    extract: Callable[[Element], list[tuple] | None],
    fields: list[tuple[str, pa.DataType]],
) -> DataFrame:
    parsed_type = pa.list_(pa.struct(fields))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = map(_parse, batch[column].to_pylist())
            parsed = pa.array(
                [None if root is None else extract(root) for root in roots], parsed_type
            )
            yield batch.drop_columns(column).append_column(column, parsed)

    passthrough_fields = [field for field in documents.schema if field.name != column]
    schema = StructType(
        [*passthrough_fields, StructField(column, from_arrow_type(parsed_type))]
    )
    return documents.mapInArrow(parse_batches, schema)


def _parse(text: str | None) -> Element | None:
    """Return the root element, or None if null or malformed. Namespace prefixes are not resolved."""
    if text is None:
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _walk(root: Element) -> Iterator[tuple[int | None, str, Element]]:
    """Yield ``(parent_no, path, element)`` for each element in document order."""
    stack = [(None, f"/{root.tag}", root)]
    element_no = 0
    while stack:
        parent_no, path, element = stack.pop()
        element_no += 1
        yield parent_no, path, element
        stack.extend(
            (element_no, f"{path}/{child.tag}", child) for child in reversed(element)
        )


def _get_direct_text(element: Element | None) -> str | None:
    if element is None:
        return None
    return _trim_to_none(
        "".join([element.text or "", *[child.tail or "" for child in element]])
    )


def _trim_to_none(text: str | None) -> str | None:
    return (text or "").strip(_WHITE_SPACE) or None
