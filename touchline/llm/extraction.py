"""Extract the main text of web pages by removing boilerplate shared with their URL neighbours.

Pages with adjacent paths on the same host share a template. Their lines are aligned (see
``differencing``), and lines that a page shares with its neighbours are removed (see ``content``).

Neighbours are found by numbering all pages in URL order using range partitioning, so a host is
never collected into a single task. Only outlines are paired; the full pages are shuffled once.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    first,
    lit,
    lower,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.blocks import compress_text
from touchline.llm.content import select_main_lines
from touchline.llm.differencing import (
    EVIDENCE,
    OUTLINE,
    compare_outlines,
    build_outline,
)
from touchline.llm.frames import id_order, null_to_empty, materialize
from touchline.llm.markup import parse_page_lines
from touchline.operators.ranking import with_position
from touchline.operators.skew import skew_join
from touchline.session import ship_library

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
_NEIGHBOURS = 2
_WITNESSES = 3
_PAGES_PER_BATCH = 512
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_shared_lines`` for each input row.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are
    separated by newlines. The text is empty if the page has none, e.g. when ``html`` is null. Pages
    are not truncated. ``n_shared_lines`` counts the lines removed as shared with neighbours.

    A page's neighbours are the two pages before and the two after it; one is excluded if its
    directory is more distant than those of the other three. Pages on a host with identical lines
    are deduplicated for comparison, so duplicates and mirrors do not remove each other's content. A
    page with no host or no neighbours is cleaned using markup alone. Ids may be null or duplicated.
    Empty input produces no rows. Other columns are ignored.
    """
    ship_library(pages.sparkSession)
    key = struct(
        id_order("page_id").alias("id"), xxhash64("url", "html").alias("digest")
    )
    keyed = pages.select(
        key.alias("page"),
        col("page_id").cast("long").alias("page_id"),
        "url",
        null_to_empty("html").alias("html"),
    )
    compressed = keyed.withColumn("html", compress_text(col("html")))
    joined = compressed.join(_compute_line_evidence(keyed), "page", "left").drop("page")
    return joined.mapInArrow(_extract_batches, from_arrow_schema(_RESULT_SCHEMA))


def _compute_line_evidence(pages: DataFrame) -> DataFrame:
    """Compute serialized per-line ``evidence`` for each ``page`` that has a host."""
    outlined = pages.select(
        "page",
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        arrow_udf(_build_outlines, "binary")("html").alias("lines"),
    ).where("host != ''")
    with materialize(outlined.withColumn("layout", xxhash64("lines"))) as outlines:
        deduped = outlines.where("length(lines) > 0").groupBy("host", "layout")
        deduped = deduped.agg(
            F.min("path").alias("path"), first("lines").alias("lines")
        )
        numbered = with_position(deduped, *map(col, ("host", "path", "layout")))
        step = explode(sequence(lit(-_NEIGHBOURS), lit(_NEIGHBOURS))).alias("step")
        aligned = (
            numbered.select("*", step)
            .groupBy("host", col("position") - col("step"))
            .agg(
                F.max(when(col("step") == 0, col("layout"))).alias("layout"),
                collect_list(struct("step", "path", "lines")).alias("around"),
            )
            .where(col("layout").isNotNull())
            .select(
                "host",
                "layout",
                arrow_udf(_align_neighbourhoods, "binary")("around").alias("evidence"),
            )
        )
        with materialize(aligned) as layout_evidence:
            page_layouts = outlines.select("page", "host", "layout").distinct()
            page_evidence = skew_join(
                page_layouts, layout_evidence, ["host", "layout"], "inner"
            )
            return materialize(page_evidence.select("page", "evidence")).rows


def _build_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [build_outline(parse_page_lines(html.as_py())).tobytes() for html in pages],
        pa.binary(),
    )


def _align_neighbourhoods(neighbourhoods: pa.Array) -> pa.Array:
    def compute_evidence(group: list[dict]) -> bytes:
        target, *others = sorted(
            group, key=lambda page: (abs(page["step"]), page["step"])
        )
        target_dirs = target["path"].split("/")[:-1]
        depths = [
            len(commonprefix([target_dirs, page["path"].split("/")[:-1]]))
            for page in others
        ]
        min_depth = min(sorted(depths)[-_WITNESSES:], default=0)
        nearest = (page for page, depth in zip(others, depths) if depth >= min_depth)
        outline, *neighbours = (
            np.frombuffer(page["lines"], OUTLINE) for page in (target, *nearest)
        )
        return compare_outlines(outline, neighbours).tobytes()

    return pa.array(
        [compute_evidence(group.as_py()) for group in neighbourhoods], pa.binary()
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH).to_pylist()
            for page in pages:
                lines, serialized = (
                    parse_page_lines(decompress(page["html"]).decode()),
                    page["evidence"],
                )
                evidence = np.frombuffer(
                    serialized or compare_outlines(build_outline(lines), []), EVIDENCE
                )
                main_indices = select_main_lines(lines, evidence)
                page["text"] = "\n".join(lines[i].text for i in main_indices)
                page["n_shared_lines"] = np.delete(
                    ~evidence["in_new_place"], main_indices
                ).sum()
            yield pa.RecordBatch.from_pylist(pages, _RESULT_SCHEMA)
