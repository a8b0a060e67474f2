"""Tiled similarity join over signature buckets that span multiple connected components.

Sets that share one signature usually share many, so joining bucket by bucket would compare the same
pair repeatedly. Instead, the sets are sorted to co-locate similar ones and partitioned into blocks
of bounded size (*strips*). A pair of strips forms a *tile*. Each pair of sets belongs to exactly
one tile, so it is compared at most once. A set is routed to a tile only if the other strip contains
one of its signatures with a different label and passes the size filter.

Within a tile, a set's candidates are the union of its signature buckets, stored as bitsets.
Candidates from other components are filtered by sketch and then verified exactly. A tile returns
only the edges that merge two components, so it has fewer edges than sets.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    struct,
    when,
)

from touchline.llm.arrays import counts_to_offsets, flatten_list_array, concat_ranges
from touchline.llm.frames import materialize
from touchline.llm.signatures import SKETCH_WORDS, Similarity, are_sizes_compatible
from touchline.operators.ranking import with_position
from touchline.operators.skew import skew_join

SETS_PER_STRIP = 2**12
_SHINGLE_BITS_PER_STRIP = 20
_SIZE_CLASSES = 64
_CROWD_BASE = 64.0


def find_label_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    pivots: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return edges ``(a, b)`` sufficient to connect all labels that have similar bucket members.

    ``members`` has columns ``signature``, ``doc_id``, ``entry`` and ``label``. The ``tried`` column
    of ``pivots`` lists the sets already compared with each ``doc_id``; those pairs are skipped.
    """
    unresolved = materialize(_filter_multi_label_buckets(members))
    if not unresolved.count:
        return unresolved.rows.select("doc_id", "label").toDF("a", "b")
    strips = _assign_strips(unresolved.rows, shingle_sets)
    set_features = shingle_sets.select("doc_id", "n_shingles", "shared", "sketch")
    tile_assignments = materialize(
        _route_to_tiles(unresolved.rows.join(strips, "doc_id"))
    ).rows
    return (
        tile_assignments.join(set_features.hint("merge"), "doc_id")
        .join(pivots, "doc_id", "left")
        .groupBy("tile")
        .applyInArrow(lambda rows: Tile(rows, similarity).links(), "a long, b long")
    )


def _filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that have more than one label.

    Adds ``crowd``: the label's member count if it is the bucket's most frequent label, otherwise 1.
    """
    multi_label_buckets = (
        members.groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "label")).alias("largest"), count("*").alias("labels")
        )
        .where("labels > 1")
    )
    group_size = when(
        col("label") == col("largest.label"), col("largest.count")
    ).otherwise(1)
    joined = skew_join(members, multi_label_buckets, ["signature"], "inner")
    return joined.select(*members.columns, group_size.alias("crowd"))


def _assign_strips(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` to a ``strip`` of one size class. Larger sets get shorter strips.

    Sorting by the smallest shingles co-locates similar sets. Large components are kept separate
    from the other members of their buckets, so their strips need not be compared with each other.
    """
    ranked = with_position(
        members.groupBy("doc_id")
        .agg(floor(log(_CROWD_BASE, F.max("crowd"))).alias("crowd"))
        .join(
            shingle_sets.select(
                "doc_id", "n_shingles", F.slice("shared", 1, 3).alias("least")
            ),
            "doc_id",
        )
        .groupBy("doc_id", "crowd")
        .agg(
            length(F.bin(F.sum("n_shingles"))).alias("bits"),
            F.min("least").alias("least"),
        ),
        *map(col, ("bits", "crowd", "least", "doc_id")),
    )
    capacity = ceil(F.pow(lit(2), _SHINGLE_BITS_PER_STRIP - col("bits")))
    strip_index = floor(col("position") / least(capacity, lit(SETS_PER_STRIP)))
    return ranked.select(
        "doc_id", (strip_index * _SIZE_CLASSES + col("bits")).alias("strip")
    )


def _route_to_tiles(members: DataFrame) -> DataFrame:
    """Return each ``tile`` where a member may have a match, with the matching ``signatures``."""
    size_bounds = struct(
        F.min("entry.size").alias("size"), F.max("entry.reach").alias("reach")
    )
    strip_stats = members.groupBy("signature", col("strip").alias("other")).agg(
        size_bounds.alias("loosest"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    tile_key = concat_ws("x", least("strip", "other"), greatest("strip", "other"))
    return (
        skew_join(members, strip_stats, ["signature"], "inner")
        .where("label != lowest or label != highest")
        .where(are_sizes_compatible(col("entry"), col("loosest")))
        .groupBy(
            "doc_id",
            "label",
            "strip",
            tile_key.alias("tile"),
            expr("strip = other AS within"),
        )
        .agg(collect_set("signature").alias("signatures"))
    )


class Tile:
    """A local similarity join of two strips, or a self-join of one strip if ``within`` is true."""

    def __init__(self, rows: pa.Table, similarity: Similarity):
        self._rows = rows.sort_by([("strip", "ascending"), ("doc_id", "ascending")])
        self._similarity = similarity
        self._sizes = self._rows["n_shingles"].to_numpy()
        sketches = flatten_list_array(self._rows["sketch"])[0]
        self._sketches = sketches.view(np.uint64).reshape(-1, SKETCH_WORDS)
        shared_shingles = self._rows["shared"].combine_chunks()
        encoded_shingles = shared_shingles.flatten().dictionary_encode()
        self._shingles = encoded_shingles.indices.to_numpy()
        self._counts = shared_shingles.value_lengths().to_numpy()
        self._firsts = counts_to_offsets(self._counts)
        self._is_held = np.zeros(len(encoded_shingles.dictionary), bool)

    def links(self) -> pa.Table:
        """Return the edges ``(a, b)`` of a spanning forest over the labels of matching sets."""
        labels, doc_ids = (self._rows[name].to_numpy() for name in ("label", "doc_id"))
        components = labels.copy()
        compared = defaultdict(list)
        edges = []
        for doc_id, pivots in zip(doc_ids.tolist(), self._rows["tried"].to_pylist()):
            for pivot in pivots or ():
                compared[doc_id].append(pivot)
                compared[pivot].append(doc_id)
        for row_index, candidates in self._candidates():
            candidates = candidates[components[candidates] != components[row_index]]
            candidates = candidates[
                ~np.isin(doc_ids[candidates], compared[doc_ids[row_index]])
            ]
            if len(candidates) and len(
                matched_labels := np.unique(
                    components[self.linked(row_index, candidates)]
                )
            ):
                edges += ((components[row_index], label) for label in matched_labels)
                components[np.isin(components, matched_labels)] = components[row_index]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    def linked(self, one: int, candidates: np.ndarray) -> np.ndarray:
        """Return the row indices in ``candidates`` that are similar enough to row ``one``."""
        pair_sizes = self._sizes[candidates] + self._sizes[one]
        unshared_counts = pair_sizes - self._counts[candidates] - self._counts[one]
        differing_bits = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[one]
        )
        may_match = unshared_counts + differing_bits.sum(
            axis=1, dtype=int
        ) <= self._similarity.may_differ(pair_sizes)
        candidates = candidates[may_match]
        pair_sizes = pair_sizes[may_match]

        probe_shingles = self._shingles[self._firsts[one] : self._firsts[one + 1]]
        self._is_held[probe_shingles] = True
        in_probe = self._is_held[
            self._shingles[
                concat_ranges(self._firsts[candidates], self._counts[candidates])
            ]
        ]
        self._is_held[probe_shingles] = False
        overlaps = np.add.reduceat(
            in_probe, counts_to_offsets(self._counts[candidates])[:-1], dtype=int
        )
        return candidates[
            pair_sizes - 2 * overlaps <= self._similarity.may_differ(pair_sizes)
        ]

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the earlier rows of the paired strip that share a signature."""
        strips = self._rows["strip"].to_numpy()
        is_self_join = self._rows["within"][0].as_py()
        buckets: dict[int, int] = {}
        for row_index, signatures in enumerate(self._rows["signatures"]):
            is_first_strip = strips[row_index] == strips[0]
            candidate_bitset = 0
            for signature in signatures.values.to_numpy().tolist():
                candidate_bitset |= (bucket := buckets.get(signature, 0))
                if is_first_strip:
                    buckets[signature] = bucket | 1 << row_index
            if candidate_bitset and (is_self_join or not is_first_strip):
                bits = np.frombuffer(
                    candidate_bitset.to_bytes(row_index // 8 + 1, "little"), np.uint8
                )
                yield row_index, np.flatnonzero(np.unpackbits(bits, bitorder="little"))
