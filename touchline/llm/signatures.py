"""Build shingle sets and their token-combination prefix signatures, one block at a time.

All sets use the same global order, rarest shingle first, so two sets with enough overlap must share
an element in their prefixes. Rare shingles are indexed individually. Frequent ones would create
huge buckets, so they are indexed as pairs, and the most frequent as triples, drawn from one small
hash partition (*cell*) of their frequency class (Wang et al., "Local similarity search for
unstructured text", 2016).

A set that shares no k-combination of a cell contains at most k - 1 of that cell's shingles. Each
shingle that completes a combination therefore raises the lower bound on missing shingles by one,
and the prefix is extended until that bound exceeds what the threshold allows.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from touchline.llm.arrays import (
    Words,
    counts_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from touchline.llm.blocks import Block

SKETCH_WORDS = 8

_PREFIX_COLUMNS = ("shared", "sketch", "signatures", "reaches")
SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, " + ", ".join(
    f"{name} array<long>" for name in _PREFIX_COLUMNS
)


def are_sizes_compatible(left: Column, right: Column) -> Column:
    """Check that, for a shared signature, each ``size`` is within the other's limit (``reach``)."""
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


@dataclass(frozen=True)
class Similarity:
    """Matches sets of ``shingle_words``-word shingles with Jaccard similarity >= ``percent``.

    Shingles with a document frequency above the first of ``class_limits`` are indexed in pairs, and
    above the second in triples. The limits affect performance only, never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (64, 4096)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )

    def shingle_sets(self, block: Block) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each document."""
        words = Words([text.lower() for text in block.texts])
        counts = np.maximum(words.counts - self.shingle_words + 1, 0)
        hashes = window_hashes(
            words.hashes, concat_ranges(words.first[:-1], counts), self.shingle_words
        )
        sets = np.split(hashes, counts_to_offsets(counts)[1:-1])
        for short_doc in np.flatnonzero((counts == 0) & (words.counts > 0)):
            sets[short_doc] = window_hashes(
                words.hashes, words.first[[short_doc]], words.counts[short_doc]
            )
        return [
            sorted_set[run_start_mask(sorted_set)] for sorted_set in map(np.sort, sets)
        ]

    def all_shingles(self, block: Block) -> np.ndarray:
        """Return all shingle hashes in the block, deduplicated within each document."""
        return np.concatenate(self.shingle_sets(block))

    def describe(
        self, block: Block, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        """Return one ``SHINGLE_SET_SCHEMA`` row per document.

        Only the id and size are set for documents with too many unique shingles to match.
        ``shared`` holds the shingles that also occur in other documents, and ``sketch`` their
        parity per hash bucket. The Hamming distance between two sketches is a lower bound on the
        size of the sets' symmetric difference.
        """
        sets = self.shingle_sets(block)
        sizes = [len(shingles) for shingles in sets]
        doc_freqs = np.split(
            get_counts(np.concatenate(sets)), counts_to_offsets(sizes)[1:-1]
        )
        rows = [self._prefix_row(*pair) for pair in zip(sets, doc_freqs)]
        types = {"fingerprint": pa.binary()} | dict.fromkeys(
            _PREFIX_COLUMNS, pa.list_(pa.int64())
        )
        columns = {
            name: pa.array([row.get(name) for row in rows], types[name])
            for name in types
        }
        return pa.table({"doc_id": block.doc_ids, "n_shingles": sizes, **columns})

    def _prefix_row(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> dict:
        size = len(shingles)
        shared = shingles[doc_freqs > 1]
        if not size or len(shared) < self._least_overlap(size):
            return {}
        order = np.argsort(doc_freqs, kind="stable")[size - len(shared) :]
        arities = 1 + np.searchsorted(self.class_limits, doc_freqs[order])
        # A pair uses the cell count of the smaller set's size class, so emit every possible class.
        size_classes = range(
            self._least_overlap(size).bit_length() - 1, size.bit_length()
        )
        prefixes = [
            self._prefix(shingles[order], arities, size, n_cells)
            for n_cells in {self._cells(1 << size_class) for size_class in size_classes}
        ]
        signatures, min_missing = map(np.concatenate, zip(*prefixes))
        order = np.lexsort([min_missing, signatures])
        order = order[run_start_mask(signatures[order])]
        n_bits = 64 * SKETCH_WORDS
        parities = np.bincount((shared % n_bits).view(np.int64), minlength=n_bits) & 1
        return {
            "fingerprint": hashlib.blake2b(shingles, digest_size=16).digest(),
            "shared": shared.view(np.int64),
            "sketch": np.packbits(parities).view(np.int64),
            "signatures": signatures[order].view(np.int64),
            # Maximum size of a matching set, if this is the first shared signature.
            "reaches": (size - min_missing[order])
            * (100 + self.percent)
            // self.percent
            - size,
        }

    def may_differ(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        return total_sizes * (100 - self.percent) // (100 + self.percent)

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _cells(self, size: int) -> int:
        """Return a cell count per class small enough that the prefix fits in a set of this size."""
        overhead_per_cell = sum(range(len(self.class_limits) + 1))
        return (self._least_overlap(size) - 1) // max(2 * overhead_per_cell, 1)

    def _prefix(
        self, shared: np.ndarray, arities: np.ndarray, size: int, n_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and, for each, the minimum shingles missing if none earlier matches."""
        n_unique = size - len(shared)
        max_missing = size - self._least_overlap(size)
        if not n_cells or arities[max_missing - n_unique] == 1:
            return shared[: max_missing - n_unique + 1], np.arange(
                n_unique, max_missing + 1
            )

        cell_ids = arities * n_cells + (shared % n_cells).view(np.int64)
        cell_order = np.argsort(cell_ids, kind="stable")
        ranks = np.argsort(cell_order)
        cell_start = np.searchsorted(cell_ids[cell_order], cell_ids)
        completes_combination = ranks - cell_start >= arities - 1
        min_missing = n_unique + np.cumsum(completes_combination) - 1
        shingles_by_cell = shared[cell_order]

        signatures, missing_bounds = [], []
        for arity in range(1, len(self.class_limits) + 2):
            last_indices = np.flatnonzero(
                completes_combination
                & (min_missing <= max_missing)
                & (arities == arity)
            )
            hashes = shared[last_indices]
            min_ranks = ranks[last_indices]
            for _ in range(arity - 1):
                n_choices = min_ranks - cell_start[last_indices]
                min_ranks = concat_ranges(cell_start[last_indices], n_choices)
                last_indices = np.repeat(last_indices, n_choices)
                hashes = combine_hashes(
                    np.repeat(hashes, n_choices), mix64(shingles_by_cell[min_ranks])
                )
            signatures.append(hashes)
            missing_bounds.append(min_missing[last_indices])
        return np.concatenate(signatures), np.concatenate(missing_bounds)
