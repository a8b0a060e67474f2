"""Index a benchmark as deduplicated *passages*, using their rarest token windows as *seeds*.

Benchmark items share question stems and entire templates. Joining documents to items on every
window would produce a cross product of all documents and items that share a stem. Instead, windows
are bucketed into frequency tiers by the number of items that contain them. Every alignment has a
rarest window and lies within the surrounding run of windows that are at least as frequent. That
span of the item is a passage, and its windows in the rarest tier are its seeds. Searching every
passage from its seeds therefore finds all alignments, while:

- passages too short to match, such as a ten-word stem, are skipped entirely, and
- passages that many items share with the same slot structure are searched for only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    map_from_entries,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from touchline.llm.frames import null_to_empty, materialize, estimate_text_bytes
from touchline.llm.leak_rules import LeakRules
from touchline.llm.templates import LITERAL, Tokens, tokenize_variants
from touchline.operators.skew import skew_join
from touchline.scratch import limit_partitions

_GAP = -1
_MAX_FILTER_WORDS = 2**22
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {"passage": pa.int64(), "window": pa.int32(), "needed": pa.int32()}
        | {"kinds": pa.list_(pa.int8())}
        | dict.fromkeys(("values", "hashes", "seeds"), pa.list_(pa.int64()))
        | dict.fromkeys(("sizes", "seed_starts"), pa.list_(pa.int32()))
    )
)


class WindowBloomFilter:
    """A blocked Bloom filter over ``count`` hashes, each setting a few bits in one 64-bit word.

    The size is capped at 32 MiB. A benchmark that exceeds this only raises the false positive rate.
    """

    def __init__(self, hashes: DataFrame, count: int):
        n_words = min(1 << (4 * count).bit_length(), _MAX_FILTER_WORDS)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))"
            for n in _FILTER_BIT_SHIFTS
        )
        by_word = hashes.groupBy(col("hash").bitwiseAND(n_words - 1))
        words = limit_partitions(
            by_word.agg(bit_or(expr(" | ".join(bit_exprs)))), count
        )
        indices, values = words.toArrow().columns
        self._words = np.zeros(n_words, np.uint64)
        self._words[indices.to_numpy()] = values.to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        words = self._words.take(hashes.view(np.int64) & (len(self._words) - 1))
        indices = np.flatnonzero(words)
        for shift in _FILTER_BIT_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


class LeakIndex:
    """A benchmark's materialized ``passages``, their ``window_lengths`` and a ``window_filter``.

    Each passage takes its values from the first item that contains it (``item_id``). ``shared_by``
    is the number of items that share the passage.
    """

    def __init__(self, benchmark: DataFrame, rules: LeakRules):
        materialized = materialize(
            _distinct_passages(benchmark, rules),
            lengths=collect_set("window"),
            windows=F.sum(size("hashes")),
        )
        self.passages = materialized.rows
        self.window_lengths = sorted(materialized.metrics["lengths"])
        hashes = self.passages.select(explode("hashes").alias("hash"))
        self.window_filter = WindowBloomFilter(
            hashes, materialized.metrics["windows"] or 0
        )

    def seeds(self) -> DataFrame:
        """Return each seed's ``hash`` and ``start``, with its ``passage`` and passage ``length``."""
        seed = inline(arrays_zip("seeds", "seed_starts")).alias("hash", "start")
        with_length = self.passages.withColumn("length", size("kinds"))
        return with_length.select("passage", "length", seed)


def _distinct_passages(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Extract and deduplicate the benchmark's passages.

    The session's partition count is tuned for the corpus, so it is capped by benchmark size here.
    """
    max_windows = estimate_text_bytes(benchmark)

    def cap_partitions(df: DataFrame) -> DataFrame:
        return limit_partitions(df, max_windows)

    def hash_distinct_windows(texts: pa.Array) -> pa.Array:
        hashes = (
            {
                h
                for _, _, window_hashes in _item_windows(text, rules)
                for h in window_hashes.tolist()
            }
            for text in texts.to_pylist()
        )
        return pa.array(map(list, hashes), pa.list_(pa.int64()))

    def extract_batch_passages(texts: pa.Array, counts: pa.Array) -> pa.Array:
        items = zip(texts.to_pylist(), counts.to_pylist())
        return pa.array(
            [
                [*_extract_passages(text, dict(entries), rules)]
                for text, entries in items
            ],
            _PASSAGES_TYPE,
        )

    item_key = struct("item_id", xxhash64("text").alias("digest")).alias("item")
    items = cap_partitions(
        benchmark.select(item_key, null_to_empty("text").alias("text")).distinct()
    )
    hashes = arrow_udf(hash_distinct_windows, "array<long>")("text")
    windows = items.select("item", explode(hashes).alias("hash"))
    counts = (
        cap_partitions(
            skew_join(
                windows,
                cap_partitions(windows.groupBy("hash").count()),
                ["hash"],
                "inner",
            )
        )
        .groupBy("item")
        .agg(map_from_entries(collect_list(struct("hash", "count"))).alias("counts"))
    )
    passage = explode(
        arrow_udf(extract_batch_passages, from_arrow_type(_PASSAGES_TYPE))(
            "text", "counts"
        )
    )
    sort_key = struct(isnull("item.item_id").alias("is_last"), "item", "own")
    return cap_partitions(
        cap_partitions(items.join(counts, "item"))
        .select("item", passage.alias("own"))
        .groupBy("own.passage")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("shared_by"))
        .select("first.item.item_id", "shared_by", "first.own.*")
    )


def _item_windows(
    text: str, rules: LeakRules
) -> Iterator[tuple[Tokens, int, np.ndarray]]:
    """Yield tokens, window length and window hashes for each non-empty tokenization of an item."""
    for tokens in tokenize_variants([text]):
        if window := min(rules.window, len(tokens.kinds)):
            yield tokens, window, tokens.windows(window)[1].view(np.int64)


def _extract_passages(
    text: str, counts: dict[int, int], rules: LeakRules
) -> Iterator[dict]:
    """Yield an item's passages, given the number of items that contain each window hash."""
    for tokens, window, hashes in _item_windows(text, rules):
        n_required = rules.needed(len(tokens.kinds))
        tiers = np.array([counts[h].bit_length() for h in hashes.tolist()])
        for tier in np.unique(tiers):
            frequent = np.flatnonzero(tiers >= tier)
            for positions in rules.alignments(frequent, window):
                starts = frequent[
                    slice(*np.searchsorted(frequent, [positions[0], positions[-1] + 1]))
                ]
                seeds = starts[tiers[starts] == tier]
                if (
                    len(seeds)
                    and len(positions) >= n_required
                    and LITERAL in tokens.kinds[positions]
                ):
                    yield _build_passage(tokens, positions, n_required) | {
                        "window": window,
                        "hashes": hashes[starts],
                        "seeds": hashes[seeds],
                        "seed_starts": (seeds - positions[0]).astype(np.int32),
                    }


def _build_passage(tokens: Tokens, positions: np.ndarray, n_required: int) -> dict:
    """Build a passage from the tokens at ``positions``.

    Its key hashes everything that determines a match: the template, gaps and repeated values.
    """
    span = slice(positions[0], positions[-1] + 1)
    offsets = positions - positions[0]
    kinds = np.full(offsets[-1] + 1, _GAP, np.int8)
    kinds[offsets] = tokens.kinds[positions]
    _, first_indices, inverse = np.unique(
        tokens.values[positions], return_index=True, return_inverse=True
    )
    signature = np.concatenate(
        [tokens.template[positions].view(np.int64), offsets, first_indices[inverse]]
    )
    return {
        "passage": xxhash.xxh3_64_intdigest(signature, seed=n_required) - 2**63,
        "needed": n_required,
        "kinds": kinds,
        "values": tokens.values[span].view(np.int64),
        "sizes": tokens.sizes[span],
    }
