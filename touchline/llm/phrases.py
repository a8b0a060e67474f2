"""Compute exact counts of frequent phrases (n-grams) per language using candidate tries.

1. Count phrases by short hashes to get upper bounds. A phrase is a *candidate* if its bound meets
   the threshold and, by the Apriori property, both subphrases that are one word shorter are
   candidates. There are no false negatives, and the many rare phrases are never built as strings.
2. Build a double-array trie of the candidates and broadcast it. Each task starts a state at every
   word, advances all states together one word per level, and bincounts the visited states.
3. Each task produces a dense vector of accepting-state counts. Sum these vectors slice by slice.

The broadcast trie has a fixed capacity and holds the most frequent candidates. Overflow candidates
are sent only to the document blocks that contain them and are counted with a per-block trie.

Within tasks, the language is encoded as a *tag* word prepended to each text and phrase.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, lit, split, substr, unhex

from touchline.llm.arrays import (
    Words,
    to_list_array,
    combine_hashes,
    slice_by_size,
    run_start_mask,
)
from touchline.llm.blocks import BLOCK_BYTES, Block, Blocks
from touchline.llm.frames import null_to_empty, materialize
from touchline.llm.trie import DEAD, ROOT, DoubleArrayTrie
from touchline.operators.unions import union_all

TRIE_BYTES = 16 * 2**20
NO_LANGUAGE = "und"

_SPACE, _LETTER, _STOP = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(b" \t")] = _SPACE
_BYTE_CLASSES[list(b".,;:!?\n\v\f\r")] = _STOP

_BUNDLE_SCHEMA = "block int, bucket int, tagged array<binary>, tier array<int>"
_COUNT_SCHEMA = "tagged binary, count long"
_TIERS_PER_DOUBLING = 8
_COUNTS_PER_SLICE = 1024
_TEXT_BYTES_PER_BATCH = 4 * 2**20


def count_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    trie_bytes: int = TRIE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``min_count`` times.

    Phrases have up to ``max_words`` words, are ASCII-lowercased, and never span a line break or any
    of ``.,;:!?``. The empty phrase holds the total word count. ``trie_bytes`` caps the total size
    of candidate text in the broadcast trie; neither it nor ``block_bytes`` affects the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("The least count and the number of words must be positive.")
    language_hex = F.hex(coalesce("lang", lit(NO_LANGUAGE)))
    tagged_text = concat(
        lit("="), language_hex, lit("\n"), null_to_empty("text")
    ).alias("text")
    tagged_df = documents.select("doc_id", tagged_text)
    blocks = Blocks(tagged_df, block_bytes)
    num_buckets = blocks.count

    def hash_ngrams(block: Block) -> np.ndarray:
        return np.concatenate(
            [hashes for _, hashes in _SegmentedWords(block.texts).grams(max_words)]
        )

    def generate_candidates(
        block: Block, get_upper_bounds: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        candidates = _candidates(
            _SegmentedWords(block.texts), get_upper_bounds, min_count, max_words
        )
        return block.table(**_bundle_candidates(candidates, num_buckets))

    def count_overflow(block: Block, bundles: pa.Table) -> pa.Table:
        overflow = _unbundle_candidates(bundles).filter(pc.field("tier") <= cutoff_tier)
        trie = PhraseTrie(overflow["tagged"])
        return trie.labelled(trie.count([block.texts]))

    with materialize(
        blocks.apply_with_counts(
            hash_ngrams, generate_candidates, _BUNDLE_SCHEMA, min_count
        )
    ) as bundles_df:
        distinct_df = bundles_df.groupBy("bucket").applyInArrow(
            _unbundle_candidates, "tagged binary, tier int"
        )
        with materialize(distinct_df) as candidates_df:
            cutoff_tier = _find_cutoff_tier(candidates_df, trie_bytes)
            top_candidates = (
                candidates_df.where(col("tier") > cutoff_tier)
                .select("tagged")
                .toArrow()
            )
        counts_df = _count_trie_phrases(tagged_df, PhraseTrie(top_candidates["tagged"]))
        if cutoff_tier >= 0:
            counts_df = union_all(
                counts_df, blocks.apply_with(bundles_df, count_overflow, _COUNT_SCHEMA)
            )
        totals_df = counts_df.groupBy("tagged").agg(F.sum("count").alias("count"))
        tag_and_phrase = split(col("tagged").cast("string"), " ", 2)
        return materialize(
            totals_df.where(col("count") >= min_count).select(
                unhex(substr(tag_and_phrase[0], lit(2))).cast("string").alias("lang"),
                coalesce(get(tag_and_phrase, 1), lit("")).alias("phrase"),
                "count",
            )
        ).rows


class _SegmentedWords(Words):
    """Tokenized, language-tagged texts. ``continues`` is true unless a word ends its segment."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__([text.lower() for text in texts])
        self.tags = self.first[:-1]
        self.positions = np.delete(np.arange(len(self.starts)), self.tags)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(self.data.translate(_BYTE_CLASSES), np.uint8) == _STOP
        )
        self.continues = np.ones(len(self.starts), bool)
        self.continues[np.searchsorted(self.starts, delimiter_offsets) - 1] = False
        self.continues[self.first[1:] - 1] = False

    def word_bytes(self, data: np.ndarray) -> np.ndarray:
        return _BYTE_CLASSES[data] == _LETTER

    def grams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram start indices and hashes (language included) for n = 0 to ``max_words``."""
        starts = self.positions
        hashes = self.hashes[self.tags][self.text_numbers[starts]]
        yield starts, hashes
        for offset in range(max_words):
            hashes = combine_hashes(hashes, self.hashes[starts + offset])
            yield starts, hashes
            can_extend = self.continues[starts + offset]
            starts = starts[can_extend]
            hashes = hashes[can_extend]

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Build the ``length``-word phrases at ``starts``, each prefixed with its language tag."""
        tag_indices = self.tags[self.text_numbers[starts]]
        word_indices = starts[:, None] + np.arange(length)
        words = self.strings(np.column_stack([tag_indices, word_indices]).ravel())
        return pc.binary_join(
            to_list_array(words, np.arange(len(starts) + 1) * (length + 1)), b" "
        )


def _candidates(
    words: _SegmentedWords,
    get_upper_bounds: Callable[[np.ndarray], np.ndarray],
    min_count: int,
    max_words: int,
) -> pa.Table:
    """Return ``tagged``, ``hash`` and ``tier`` (log-scaled count upper bound) per candidate."""
    is_candidate = np.ones(len(words.starts), bool)
    tables = []
    for length, (starts, hashes) in enumerate(words.grams(max_words)):
        candidate_indices = np.flatnonzero(
            is_candidate[starts] & is_candidate[starts + (length > 1)]
        )
        candidate_indices = candidate_indices[
            get_upper_bounds(hashes[candidate_indices]) >= min_count
        ]
        is_candidate[:] = False
        is_candidate[starts[candidate_indices]] = True
        phrases = words.spell(starts[candidate_indices], length).dictionary_encode()
        phrase_hashes = np.empty(len(phrases.dictionary), np.uint64)
        phrase_hashes[phrases.indices.to_numpy()] = hashes[candidate_indices]
        mantissas, exponents = np.frexp(get_upper_bounds(phrase_hashes))
        tiers = ((exponents + 2 * mantissas) * _TIERS_PER_DOUBLING).astype(np.int32)
        tables.append(
            pa.table(
                {"tagged": phrases.dictionary, "hash": phrase_hashes, "tier": tiers}
            )
        )
    return pa.concat_tables(tables)


def _bundle_candidates(
    candidates: pa.Table, num_buckets: int
) -> dict[str, np.ndarray | pa.Array]:
    """Pack candidates into one row per hash ``bucket``, since most blocks emit the same ones."""
    bucket_ids = (candidates["hash"].to_numpy() % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    return {"bucket": bucket_ids[order[bucket_starts]]} | {
        name: to_list_array(candidates[name].combine_chunks().take(order), offsets)
        for name in ("tagged", "tier")
    }


def _unbundle_candidates(bundles: pa.Table) -> pa.Table:
    """Flatten candidate bundles into deduplicated (``tagged``, ``tier``) rows."""
    flattened = pa.table(
        {name: pc.list_flatten(bundles[name]) for name in ("tagged", "tier")}
    )
    return flattened.group_by(flattened.column_names, use_threads=False).aggregate([])


def _find_cutoff_tier(candidates_df: DataFrame, capacity: int) -> int:
    """Return the tier above which all candidates fit in ``capacity`` bytes, or -1 if all tiers fit.

    There are only a few hundred tiers, so their sizes are safe to collect on the driver.
    """
    tier_sizes = candidates_df.groupBy("tier").agg(F.sum(F.length("tagged"))).collect()
    for tier, size in sorted(tier_sizes, reverse=True):
        if (capacity := capacity - size) < 0:
            return tier
    return -1


class PhraseTrie:
    """A trie of distinct language-tagged phrases, keyed by word id."""

    def __init__(self, phrases: pa.ChunkedArray):
        self._phrases = phrases.combine_chunks()
        word_lists = pc.split_pattern(self._phrases, " ")
        words = word_lists.flatten().dictionary_encode()
        self._vocabulary = words.dictionary
        lengths = word_lists.value_lengths().to_numpy()
        alphabet_size = len(self._vocabulary) + 1
        self._trie = DoubleArrayTrie(words.indices.to_numpy(), lengths, alphabet_size)

    def count(self, text_batches: Iterable[Sequence[bytes]]) -> np.ndarray:
        """Count the occurrences of each phrase in batches of language-tagged texts."""
        visit_counts = np.zeros(len(self._trie.base), np.int64)
        for texts in text_batches:
            states = np.concatenate(list(self._walk(_SegmentedWords(texts))))
            visit_counts += np.bincount(states, minlength=len(visit_counts))
        return visit_counts[self._trie.accepting]

    def labelled(self, counts: np.ndarray) -> pa.Table:
        """Return ``tagged`` and ``count`` for phrases with a non-zero count."""
        return pa.table({"tagged": self._phrases, "count": counts}).filter(counts > 0)

    def _walk(self, words: _SegmentedWords) -> Iterator[np.ndarray]:
        """Yield the trie states at each depth for all positions that may still match a phrase."""
        word_ids = pc.index_in(
            words.strings(np.arange(len(words.starts))), self._vocabulary
        )
        symbols = word_ids.fill_null(len(self._vocabulary)).to_numpy()
        language_states = self._trie.advance(
            np.full(len(words.tags), ROOT), symbols[words.tags]
        )
        positions = words.positions
        states = language_states[words.text_numbers[positions]]
        yield states
        while len(positions):
            states = self._trie.advance(states, symbols[positions])
            yield states
            is_active = (states != DEAD) & words.continues[positions]
            states = states[is_active]
            positions = positions[is_active] + 1


def _count_trie_phrases(tagged_df: DataFrame, trie: PhraseTrie) -> DataFrame:
    broadcast_trie = tagged_df.sparkSession.sparkContext.broadcast(trie)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = (
            batch["text"][row_slice].to_pylist()
            for batch in batches
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            )
        )
        counts = broadcast_trie.value.count(text_batches)
        slice_starts = np.arange(0, len(counts), _COUNTS_PER_SLICE)
        slices = to_list_array(counts, np.append(slice_starts, len(counts)))
        yield pa.record_batch({"first": slice_starts, "counts": slices})

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = broadcast_trie.value.count([])
        for batch in batches:
            for start, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                totals[start : start + len(counts)] += counts.values.to_numpy()
        yield from broadcast_trie.value.labelled(totals).to_batches()

    texts_df = tagged_df.select(col("text").cast("binary"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "first long, counts array<long>"
    )
    return partial_counts_df.repartition("first").mapInArrow(
        sum_partial_counts, _COUNT_SCHEMA
    )
