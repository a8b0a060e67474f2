"""Detect near-duplicates that line deduplication would hide. Runs no Python on executors.

Line deduplication keeps only the edited lines of a near-duplicate, and the remainder is no longer
similar enough to the original to be detected. Each document's original text is therefore compared
with that of its primary source (``donor``): the document containing the first occurrence of the
largest share of its removed lines. This takes one comparison per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    explode,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.frames import WORD_PATTERN, let, materialize
from touchline.operators.skew import skew_join
from touchline.scratch import scratch_scope

_SHINGLE_WORDS = 5
_MIN_LOSS_FRACTION = 0.02
_SIZE_RATIO = 2


def find_near_duplicate_remnants(
    texts: DataFrame, removed_lines: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return each ``document`` whose Jaccard similarity to its primary source meets the threshold.

    ``texts`` has columns ``document`` and ``text``. ``removed_lines`` has one row per removed line:
    ``document``, its source ``donor``, their ``size`` and ``donor_size``, and ``lost`` (bytes
    removed). Shingles are five lowercase words. A source qualifies if it is half to twice the
    document's size and accounts for at least 2% of it; removing less than that does not make a
    near-duplicate harder to detect.

    The result is materialized eagerly and intermediate tables are deleted to free disk space.
    """
    with scratch_scope() as scope:
        pairs = materialize(_find_primary_sources(removed_lines)).rows
        is_similar = _is_similar(col("text"), col("donor_text"), threshold_percent)
        near_duplicates = materialize(
            _join_pair_texts(pairs, texts).where(is_similar).select("document")
        )
        scope.keep(near_duplicates)
    return near_duplicates.rows


def _find_primary_sources(removed_lines: DataFrame) -> DataFrame:
    """Pair each ``document`` with the qualifying source that accounts for most removed bytes."""
    is_comparable_size = (col("size") / col("donor_size")).between(
        1 / _SIZE_RATIO, _SIZE_RATIO
    )
    is_exact_duplicate = col("document.digest") == col("donor.digest")
    return (
        removed_lines.where(is_comparable_size & ~is_exact_duplicate)
        .repartition("document")
        .groupBy("document", "donor", "size")
        .agg(F.sum("lost").alias("lost"))
        .where(col("lost") >= _MIN_LOSS_FRACTION * col("size"))
        .groupBy("document")
        .agg(F.max(struct("lost", "donor")).donor.alias("donor"))
    )


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` and ``donor_text`` to each pair; texts are smaller than their shingle sets."""
    document_keys = pairs.select(
        explode(array("document", "donor")).alias("document")
    ).distinct()
    # Unlike a semi join, an inner join is not pushed down, so dropDuplicates reuses its shuffle.
    joined = texts.join(document_keys.hint("shuffle_hash"), "document")
    candidate_texts = materialize(
        joined.dropDuplicates(["document"]).select("document", "text")
    ).rows
    source_texts = candidate_texts.toDF("donor", "donor_text").hint("merge")
    return skew_join(
        pairs.join(candidate_texts.hint("merge"), "document"),
        source_texts,
        ["donor"],
        "inner",
    )


def _is_similar(left: Column, right: Column, threshold_percent: int) -> Column:
    """Check whether the Jaccard similarity of two texts' shingle sets meets the threshold."""

    def meets_threshold(sets: Column) -> Column:
        overlap = size(array_intersect(sets[0], sets[1])).cast("long")
        total_size = size(sets[0]).cast("long") + size(sets[1])
        return overlap * (100 + threshold_percent) >= total_size * threshold_percent

    return let(transform(array(left, right), _shingles), meets_threshold)


def _shingles(text: Column) -> Column:
    """Return a text's distinct shingle hashes. A text shorter than a shingle yields one hash."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - _SHINGLE_WORDS, lit(0)))
        offsets = range(_SHINGLE_WORDS)
        return transform(
            starts, lambda i: xxhash64(*(get(words, i + k) for k in offsets))
        )

    return array_distinct(
        let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_shingles)
    )
