"""Remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo a
period. For any two occurrences of a passage, some offset smaller than the period puts both on a
cover position. It is therefore enough to hash an *anchor* of ``window - period + 1`` words at each
cover position (6 of every 31 by default): identical windows share an anchor at the same offset.

Anchors shared by several documents are then extended to full windows, by up to ``period - 1`` words
to the left and the rest to the right. Pairwise extension would be quadratic for a frequent passage,
and extending against a single representative would miss longer matches between two later
documents. The extensions are therefore compared by grouping on their 96-bit fingerprints.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.llm.arrays import (
    Words,
    combine_hashes,
    span_mask,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from touchline.llm.blocks import BLOCK_BYTES, Block, Blocks

_LONGEST_SEARCHED_PERIOD = 31
_EXTENSION_SCHEMA = (
    "block int, key long, check int, doc_id long, start int, repeats boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    period: int = 31,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the input's ``n_words``,
    ``n_removed``, and ``removed``, the spans of word indices (zero-based, end exclusive). Words are
    split on ASCII whitespace and compared verbatim, always against the original input. Whitespace
    following a removed word is also removed; all other whitespace is preserved.

    Null texts stay null and have no words. Texts shorter than a window, and passages that repeat
    only within a document, are unchanged. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Texts are never truncated. Empty input returns no rows. Other
    columns are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window length.")
    search = _RepeatedPassageSearch(window, period, difference_cover(period))
    blocks = Blocks(documents, block_bytes)
    extensions = blocks.apply_with_counts(
        search.anchors_per_document, search.extend, _EXTENSION_SCHEMA
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("key", "check"))
    flagged = extensions.withColumn(
        "repeats", col("repeats") | (col("doc_id") > min_doc_id)
    )
    return blocks.apply_with(
        flagged.where("repeats").select("block", "start"), search.cut, _RESULT_SCHEMA
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimal difference cover, or one of size about 2 * sqrt(period) for long periods."""
    if period > _LONGEST_SEARCHED_PERIOD:
        step = isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(step * k % period for k in range(step + 1))})
        )
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        cover[:period]
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """Per-block anchor, extension and removal steps. Positions are word indices in the block."""

    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        n_positions = np.maximum(words.counts - anchor_length + 1, 0)
        offsets = concat_ranges(0, n_positions)
        in_cover = np.isin(np.arange(self.period), self.cover)[offsets % self.period]
        starts = (np.repeat(words.first[:-1], n_positions) + offsets)[in_cover]
        return starts, window_hashes(words.hashes, starts, anchor_length)

    def anchors_per_document(self, block: Block) -> np.ndarray:
        words = Words(block.texts)
        starts, keys = self.anchors(words)
        doc_indices = words.text_numbers[starts].astype(np.uint64)
        return keys[np.unique(combine_hashes(keys, doc_indices), return_index=True)[1]]

    def extend(self, block: Block, get_counts) -> pa.Table:
        words = Words(block.texts)
        anchors, keys = self.anchors(words)
        shared_anchors = anchors[get_counts(keys) > 1]
        doc_indices = words.text_numbers[shared_anchors]
        leftmost = np.maximum(
            shared_anchors - self.period + 1, words.first[doc_indices]
        )
        rightmost = np.minimum(
            shared_anchors, words.first[doc_indices + 1] - self.window
        )
        in_bounds = leftmost <= rightmost
        starts = np.flatnonzero(
            span_mask(leftmost[in_bounds], rightmost[in_bounds] + 1, len(words.starts))
        )

        keys = window_hashes(words.hashes, starts, self.window)
        checksums = window_hashes(mix64(words.hashes), starts, self.window).astype(
            np.int32
        )
        order = np.argsort(keys, kind="stable")
        starts = starts[order]
        keys = keys[order]
        checksums = checksums[order]
        doc_ids = block.id_order[words.text_numbers[starts]]
        is_first = run_start_mask(keys, checksums)
        is_duplicate = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
        # For each window, only the block's earliest document can hold the first occurrence. The
        # rest are known duplicates, so salt their keys to avoid skew from frequent passages.
        keys[is_duplicate] = mix64(
            (starts[is_duplicate] + (block.number << 32)).view(np.uint64)
        )
        return block.table(
            key=keys.view(np.int64),
            check=checksums,
            doc_id=doc_ids,
            start=starts.astype(np.int32),
            repeats=is_duplicate,
        )

    def cut(self, block: Block, duplicates: pa.Table) -> pa.Table:
        words = Words(block.texts)
        starts = duplicates["start"].to_numpy()
        is_removed = span_mask(starts, starts + self.window, len(words.starts))
        texts = list(block.texts)
        spans = [[] for _ in block.texts]
        for doc_index in np.unique(words.text_numbers[starts]):
            doc_slice = slice(words.first[doc_index], words.first[doc_index + 1])
            boundaries = np.flatnonzero(
                np.diff(is_removed[doc_slice], prepend=False, append=False)
            )
            text = texts[doc_index]
            offsets = np.append(
                words.starts[doc_slice] - words.text_starts[doc_index], len(text)
            )
            retained_bounds = [0, *offsets[boundaries], len(text)]
            texts[doc_index] = b"".join(
                text[a:b] for a, b in zip(retained_bounds[::2], retained_bounds[1::2])
            )
            spans[doc_index] = list(
                zip(boundaries[::2].tolist(), boundaries[1::2].tolist())
            )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "text": pa.array(texts, pa.string(), mask=block.is_null),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.text_numbers[is_removed], minlength=len(texts)
                ),
                "removed": pa.array(spans, pa.list_(span_type)),
            }
        )
