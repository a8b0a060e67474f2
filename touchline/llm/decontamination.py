"""Detect benchmark items in documents, even when their numbers, names and units have changed.

1. Items and documents are tokenized into templates (see ``templates``).
2. A Bloom filter of the benchmark's token windows reduces each document to a few *excerpts*.
3. The excerpts' windows are joined to the benchmark's seeds by hash (see ``leak_index``).
4. Each hit is extended over its whole passage, and the alignment's length and slots are validated
   (see ``leak_rules``).

The texts are not shuffled, and the join does not grow with the number of items that share a stem.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from touchline.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
    run_start_mask,
)
from touchline.llm.frames import null_to_empty, row_key, materialize, anti_join
from touchline.llm.leak_index import LeakIndex, WindowBloomFilter
from touchline.llm.leak_rules import LeakRules, Match, AlignedTokens
from touchline.llm.templates import Tokens, tokenize_variants
from touchline.operators.skew import skew_join
from touchline.session import ship_library

_EXCERPTS_SCHEMA = """first_token long, found_kinds array<byte>, found_values array<long>,
    hashes array<long>, starts array<int>, reading int"""
_EXCERPT_KEY = ["document", "reading", "first_token"]
_MATCH_TYPE = pa.struct(zip(Match._fields, (pa.bool_(), pa.int64(), pa.int64())))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``leaks`` and ``weak_matches`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``; every item with at least one word is searched for.
    Weak matches may be common phrases and do not mark a document as contaminated. Both arrays are
    sorted by ``item_id`` and hold the ``n_tokens`` and ``n_changed_slots`` of the longest match. A
    passage ``shared_by`` several items is evaluated independently and reported once, under the
    smallest item id.

    Null and empty texts on either side never match. An empty benchmark leaves all documents clean,
    and empty ``documents`` produces no rows. Texts are not truncated. Duplicate rows get the same
    result, and null or duplicate ids do not conflate different texts. Other columns are ignored.
    """

    def collect_matches(condition: Column) -> Column:
        match = struct("item_id", "n_tokens", "n_changed_slots", "shared_by")
        return sort_array(collect_list(when(condition, match)))

    is_leak = col("is_distinctive")
    rank_key = struct(is_leak, "n_tokens", -col("n_changed_slots"), -col("shared_by"))
    matches = (
        _matches(documents, benchmark, rules)
        .repartition("document")
        .groupBy("document", "item_id")
        .agg(max_by(struct(*Match._fields, "shared_by"), rank_key).alias("best"))
        .select("document", "item_id", "best.*")
        .groupBy("document")
        .agg(
            collect_matches(is_leak).alias("leaks"),
            collect_matches(~is_leak).alias("weak_matches"),
        )
    )
    all_documents = documents.select("doc_id", row_key("text").alias("document"))
    leaks, weak = (
        coalesce(name, array()).alias(name) for name in ("leaks", "weak_matches")
    )
    contaminated = (size(leaks) > 0).alias("contaminated")
    return all_documents.join(matches, "document", "left").select(
        "doc_id", contaminated, leaks, weak
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` marks as contaminated, preserving all columns."""
    leaks = _matches(documents, benchmark, rules).where("is_distinctive")
    return anti_join(
        documents, row_key("text"), materialize(leaks.select("document")).rows
    )


def _matches(documents: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return ``document``, ``item_id``, ``shared_by`` and the ``Match`` fields per verified hit."""

    def verify_hits(
        pairs: pa.Array, windows: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        aligned = (
            AlignedTokens(*(field.values.to_numpy() for field in pair.values()))
            for pair in pairs
        )
        matches = map(
            rules.best_match, aligned, windows.to_pylist(), thresholds.to_pylist()
        )
        return pa.array(
            [[match] if match else [] for match in matches], pa.list_(_MATCH_TYPE)
        )

    ship_library(documents.sparkSession)
    index = LeakIndex(benchmark, rules)
    excerpts = materialize(
        _find_candidate_excerpts(documents, index, rules.max_gap)
    ).rows
    doc_offset, passage_offset = (
        greatest(sign * col("offset"), lit(0)) for sign in (1, -1)
    )
    doc_slices = {
        name: F.slice(name, doc_offset + 1, col("length") - passage_offset)
        for name in ("found_kinds", "found_values")
    }
    passage_slices = {
        name: F.slice(name, passage_offset + 1, size("found_kinds"))
        for name in ("kinds", "values", "sizes")
    }
    hits = _find_seed_hits(excerpts, index).repartition(*_EXCERPT_KEY).distinct()
    extended = (
        hits.join(excerpts.hint("merge"), _EXCERPT_KEY)
        .withColumns(doc_slices)
        .drop("hashes")
    )
    pairs = skew_join(extended, index.passages, ["passage"], "inner").withColumns(
        passage_slices
    )
    verify_udf = arrow_udf(verify_hits, from_arrow_type(pa.list_(_MATCH_TYPE)))
    verified = verify_udf(struct(*AlignedTokens._fields), "window", "needed")
    return pairs.select("document", "item_id", "shared_by", inline(verified))


def _find_seed_hits(excerpts: DataFrame, index: LeakIndex) -> DataFrame:
    """Join windows to seeds by hash and return each passage's start ``offset`` in the excerpt."""
    window = inline(arrays_zip("hashes", "starts")).alias("hash", "found_at")
    hits = skew_join(
        excerpts.select(*_EXCERPT_KEY, window), index.seeds(), ["hash"], "inner"
    )
    offset = (col("found_at") - col("start")).alias("offset")
    return hits.select(*_EXCERPT_KEY, "passage", "length", offset)


def _find_candidate_excerpts(
    documents: DataFrame, index: LeakIndex, max_gap: int
) -> DataFrame:
    """Return the excerpts whose windows pass the Bloom filter, for both tokenization variants."""
    texts = documents.select(
        row_key("text").alias("document"), null_to_empty("text").alias("text")
    )
    filter_bc = documents.sparkSession.sparkContext.broadcast(index.window_filter)
    lengths = index.window_lengths

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy() + 1):
                for variant, tokens in enumerate(
                    tokenize_variants(batch["text"][chunk].to_pylist())
                ):
                    text_indices, columns = _split_excerpts(
                        tokens, lengths, filter_bc.value, max_gap
                    )
                    columns["reading"] = np.full(len(text_indices), variant, np.int32)
                    columns["document"] = batch["document"][chunk].take(text_indices)
                    yield pa.record_batch(columns)

    schema = StructType.fromDDL(_EXCERPTS_SCHEMA).add(texts.schema[0])
    return texts.where(lit(bool(lengths))).mapInArrow(scan_batches, schema)


def _split_excerpts(
    tokens: Tokens,
    lengths: Sequence[int],
    window_filter: WindowBloomFilter,
    max_gap: int,
) -> tuple[np.ndarray, dict]:
    """Return each excerpt's text index and columns, merging windows that may share an alignment."""
    candidates = []
    for length in lengths:
        starts, hashes = tokens.windows(length)
        hits = window_filter.passing(hashes)
        candidates.append(
            [starts[hits], starts[hits] + length, hashes[hits].view(np.int64)]
        )
    windows = np.hstack(candidates)
    starts, ends, hashes = windows[:, np.argsort(windows[0], kind="stable")]
    exceeds_gap = starts - np.roll(np.maximum.accumulate(ends), 1) > max_gap
    first_windows = np.flatnonzero(run_start_mask(tokens.texts[starts]) | exceeds_gap)
    span_starts = starts[first_windows]
    offsets = np.append(first_windows, len(starts))
    sizes = np.maximum.reduceat(ends, first_windows) - span_starts
    text_indices = tokens.texts[span_starts]
    positions = concat_ranges(span_starts, sizes)
    return text_indices, {
        "first_token": span_starts - np.searchsorted(tokens.texts, text_indices),
        "found_kinds": to_list_array(tokens.kinds[positions], counts_to_offsets(sizes)),
        "found_values": to_list_array(
            tokens.values[positions].view(np.int64), counts_to_offsets(sizes)
        ),
        "hashes": to_list_array(hashes, offsets),
        "starts": to_list_array(
            (starts - np.repeat(span_starts, np.diff(offsets))).astype(np.int32),
            offsets,
        ),
    }
