"""Vectorised helpers for the work inside a task: ragged arrays, words and their hashes."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[list(b" \t\n\v\f\r")] = False

# Odd 64-bit multipliers: the two of the SplitMix64 finaliser, and the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one hash followed by another."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` consecutive ``hashes`` from each of ``starts``."""
    total = np.full(len(starts), length, dtype=np.uint64)
    for step in range(length):
        total *= _GOLDEN_RATIO_64
        total += hashes[step:].take(starts)
    return mix64(total)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of ``counts`` elements begin, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` elements, for one start after another."""
    edges = counts_to_offsets(counts)
    return np.repeat(starts - edges[:-1], counts) + np.arange(edges[-1])


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def to_list_array(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    """An Arrow list column that cuts ``values`` at ``edges``."""
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column and the length of each list, 0 for null."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lists.value_lengths().fill_null(0).to_numpy()


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, limit: int = 2**20
) -> Iterator[slice]:
    """Cut rows into slices of about ``limit`` in total size, to keep working arrays small."""
    cuts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (slice(*pair) for pair in pairwise([*cuts.tolist(), len(sizes)]))


class Words:
    """The words of several UTF-8 texts, numbered through.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to
    ``first[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        inside = self.word_bytes(np.frombuffer(self.data, np.uint8))
        changes = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = changes[::2]
        self.ends = changes[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def word_bytes(self, data: np.ndarray) -> np.ndarray:
        """Which bytes belong to a word: all but ASCII white space."""
        return IS_WORD_BYTE[data]

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for part in slice_by_size(self.ends - self.starts, 2**18):
            starts, ends = self.starts[part], self.ends[part]
            counts = (ends - starts + 7) >> 3
            offsets = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
            left = (np.repeat(ends, counts) - offsets).view(np.uint64)
            chunks = eights[offsets] << (64 - 8 * np.minimum(left, 8))
            hashes[part] = np.add.reduceat(
                combine_hashes(mix64(chunks), left), counts_to_offsets(counts)[:-1]
            )
        return hashes

    def strings(self, numbers: np.ndarray) -> pa.Array:
        """The words with these ``numbers``, as an Arrow binary array."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(self.data, edges)
        return words_and_gaps.take(2 * numbers)


def to_binary_array(data: bytes, edges: np.ndarray) -> pa.Array:
    """An Arrow binary array that cuts ``data`` at ``edges``, without copying it."""
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)
