"""A double-array trie of symbol sequences, with construction and traversal vectorized per level.

The edge with label c leads from state s to ``base[s] + c``, and exists if ``check`` at that index
is s (Aoe, 1989). Symbols are split into hexadecimal digits, so a state has at most 16 edges. Each
branching state is allocated its own span and single edges fill the gaps, which bounds the array
size to 16 cells per sequence plus one per digit.
"""

import numpy as np

from touchline.llm.arrays import counts_to_offsets, run_start_mask

DEAD, ROOT = 0, 1

_DIGIT_BITS = 4
_LABELS = 2**_DIGIT_BITS
_FREE = -1


class DoubleArrayTrie:
    """A trie of the sequences concatenated in ``symbols``, with sizes given by ``lengths``.

    Symbols must be below ``alphabet_size``. ``accepting[i]`` is the final state of sequence ``i``.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, alphabet_size: int):
        self._shifts = range(0, max(alphabet_size - 1, 1).bit_length(), _DIGIT_BITS)[
            ::-1
        ]
        # Reserve the first cells: no edge targets them, which keeps every base non-negative.
        self.base = np.zeros(2 * _LABELS, np.int32)
        self.check = np.full(2 * _LABELS, _FREE, np.int32)
        states = np.full(len(lengths), ROOT, np.int32)
        offsets = counts_to_offsets(lengths)[:-1]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            for shift in self._shifts:
                digits = symbols[offsets[active] + depth] >> shift & _LABELS - 1
                states[active] = self._add_edges(states[active], digits)
        self.accepting = states

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, or ``DEAD`` if no transition exists."""
        for shift in self._shifts:
            targets = self.base.take(states) + (symbols >> shift & _LABELS - 1)
            states = targets * (self.check.take(targets) == states)
        return states

    def _add_edges(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Add edges labelled ``digits`` to the leaf ``states`` and return the child states."""
        edges, edge_indices = np.unique(
            states.astype(np.int64) * _LABELS + digits, return_inverse=True
        )
        parents, labels = np.divmod(edges, _LABELS)
        first_edges = np.flatnonzero(run_start_mask(parents))
        fan_outs = np.diff(first_edges, append=len(edges))
        spans = np.where(
            fan_outs > 1,
            labels[first_edges + fan_outs - 1] - labels[first_edges] + 1,
            0,
        )
        cells = (
            np.repeat(counts_to_offsets(spans)[:-1] - labels[first_edges], fan_outs)
            + labels
        )
        is_single = np.repeat(fan_outs == 1, fan_outs)
        is_free = np.ones(max(spans.sum(), len(edges)), bool)
        is_free[cells[~is_single]] = False
        cells[is_single] = np.flatnonzero(is_free)[: is_single.sum()]

        # Keep free cells at the end of the arrays so that lookups of missing edges stay in bounds.
        cells += len(self.base) - _LABELS
        self.base = np.pad(self.base, (0, len(is_free)))
        self.check = np.pad(self.check, (0, len(is_free)), constant_values=_FREE)
        self.base[parents], self.check[cells] = cells - labels, parents
        return cells[edge_indices]
