"""Filter out documents that are statistical outliers for their language and source.

Two base rules reject texts that are too short or too repetitive to score. Each remaining document
is converted to a feature vector and rejected if its Mahalanobis distance from its group's minimum
covariance determinant (MCD) estimate is too large. The estimate is robust as long as outliers make
up less than half of the group's distinct texts. Each group has its own estimate, which is shrunk
towards the language-level and corpus-level estimates. No Python code runs on the executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    get,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from touchline.llm.frames import (
    WORD_PATTERN,
    let,
    null_to_empty,
    materialize,
    flatten_row,
)
from touchline.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_distance,
)
from touchline.operators.skew import skew_join

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# SQL templates for the features. ``more`` adds that many letters, symbols, lines or windows to the
# underlying counts. Proportions use the arcsine square root transform to stabilise their variance.
FEATURES = (
    "ln((word_chars + {more}) / n_words)",
    "asin(sqrt((n_symbols + {more}) / (word_chars + {more})))",
    "asin(sqrt((n_capitals + {more}) / (word_chars + {more})))",
    "asin(sqrt((n_marks + {more}) / (word_chars + {more})))",
    "asin(sqrt((n_dup_lines + {more}) / (n_lines + {more})))",
    "asin(sqrt((n_repeat_words + 8 * {more}) / (n_words + 8 * {more})))",
    "asin(sqrt((n_doubled + {more}) / (n_words + {more})))",
)

_FEATURE_SCALE = 2000
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings.

    ``coverage`` is the fraction of normally distributed vectors expected to pass. For a group with
    ``half_weight_size`` distinct texts, its own estimate and its parent groups' have equal weight.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.5
    coverage: float = 0.99999
    half_weight_size: int = 50


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    ``distance`` is the squared Mahalanobis distance, or null if the text fails the base rules. It
    is scaled down for short texts: at a tenth of the group's typical length, sampling variance is
    ten times higher, so the distance is divided by ten. A distance equal to the threshold passes.

    Null text is treated as empty and fails the base rules. A null ``lang`` or ``source`` forms a
    regular group. Texts are never truncated. Duplicate rows get identical results. Duplicates and
    most near-duplicates count once when fitting, so they cannot dominate an estimate, and tied
    vectors are weighted equally. Empty input produces no rows. Other columns are ignored.
    """
    features_df = materialize(
        _compute_quality_features(documents, col("doc_id"), rules)
    ).rows
    return _apply_quality_checks(features_df, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns.

    Each row is materialized with its feature vector and joined only to the estimate for its
    language and source. A table of rejected documents would grow with the corpus, and joining
    against it would shuffle every text.
    """
    features_df = _compute_quality_features(
        documents, struct("*").alias("row"), rules
    ).where("not base_failed")
    return flatten_row(
        _apply_quality_checks(materialize(features_df).rows, rules).where("kept")
    )


def _compute_quality_features(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Compute the text statistics and feature vector of each row.

    Returns ``passthrough_col``, ``origin``, the counts, ``base_failed``, ``point`` (the feature
    vector) and ``grain`` (the change in each feature from one additional occurrence).
    """

    def build_vector(expressions: Iterable[str]) -> Column:
        return when(
            ~base_failed,
            array(
                *(
                    F.expr(f"int(rint({_FEATURE_SCALE} * ({expr})))")
                    for expr in expressions
                )
            ),
        )

    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    feature_exprs = [template.format(more=0) for template in FEATURES]
    step_exprs = (
        f"{template.format(more=1)} - {expr}"
        for template, expr in zip(FEATURES, feature_exprs)
    )
    return documents.select(
        passthrough_col,
        struct("lang", "source").alias("origin"),
        inline(array(text_statistics(null_to_empty("text")))),
    ).withColumns(
        {
            "base_failed": base_failed,
            "point": build_vector(feature_exprs),
            "grain": build_vector(step_exprs),
        }
    )


def _apply_quality_checks(features_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``distance`` and ``kept`` columns to the materialized ``features_df``."""
    representative = F.min(struct("point", "grain", "n_words")).alias("own")
    deduplicated_df = (
        features_df.where("not base_failed")
        .groupBy("origin", "min_hash")
        .agg(representative)
    )
    with materialize(deduplicated_df.select("origin", "own.*")) as vectors_df:
        points_df = vectors_df.select(
            "*", posexplode(_groups()).alias("level", "group")
        )
        estimates_df = fit_mcd(
            points_df, len(FEATURES), min_spread=1, support=rules.support
        )
        levels_df = points_df.groupBy("origin", "level", "group").agg(
            F.round(exp(avg(log("n_words")))).alias("usual_words")
        )
        estimates_by_level = sort_array(
            collect_list(struct("level", "size", "centre", "covariance"))
        )
        shrunk_estimate = shrink_estimates(
            col("nested"), len(FEATURES), rules.half_weight_size
        )
        baselines_df = materialize(
            skew_join(levels_df, estimates_df, ["group"], "inner")
            .groupBy("origin")
            .agg(
                estimates_by_level.alias("nested"),
                F.max("usual_words").alias("usual_words"),
            )
            .select("origin", "usual_words", inline(array(shrunk_estimate)))
        ).rows

    length_weight = least(col("n_words") / col("usual_words"), lit(1.0))
    distance = squared_distance(len(FEATURES)) * length_weight
    is_inlier = zeroifnull(distance) <= chi_square_quantile(
        rules.coverage, len(FEATURES)
    )
    return skew_join(features_df, baselines_df, ["origin"], "left").withColumns(
        {"kept": ~col("base_failed") & is_inlier, "distance": distance}
    )


def _groups() -> Column:
    """Return the corpus-, language- and source-level group keys for an ``origin``."""
    origin = col("origin")
    return array(
        lit("corpus"),
        concat(lit("language"), to_json(origin.dropFields("source"))),
        concat(lit("source"), to_json(origin)),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` and the other counts used by ``FEATURES``.

    Also includes ``min_hash``, the minimum word 4-gram hash, which near-duplicates usually share.
    """

    def build_stats_struct(
        words: Column, lines: Column, fourgram_hashes: Column
    ) -> Column:
        # Most texts have no duplicate window hashes and can skip the sort.
        num_distinct_hashes = size(
            array_distinct(_double_window_hashes(fourgram_hashes, 4))
        )
        may_repeat = (size(words) > _REPEAT_WINDOW) & (
            num_distinct_hashes < size(words)
        )
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(may_repeat, _count_repeated_words(words)).otherwise(
                0
            ),
            "n_lines": size(lines),
            "n_doubled": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_marks": regexp_count(text, lit(r"[\p{P}\p{S}]")),
            "min_hash": array_min(fourgram_hashes),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    def compute_stats(words: Column) -> Column:
        lines_with_words = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        fourgram_hashes = _double_window_hashes(_double_window_hashes(words, 1), 2)
        return let(
            lines_with_words,
            lambda lines: let(
                fourgram_hashes, lambda hashes: build_stats_struct(words, lines, hashes)
            ),
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_stats)


def _double_window_hashes(windows: Column, width: int) -> Column:
    """Combine sliding windows of ``width`` words into hashes of windows twice as wide."""

    def hash_pairs(values: Column) -> Column:
        return zip_with(
            values,
            F.slice(values, width + 1, size(values)),
            lambda a, b: xxhash64(a, b),
        )

    return let(windows, hash_pairs)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return window.text.eqNullSafe(prev_window.text) | window.text.eqNullSafe(
                next_window.text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(_REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), build_window)
    return let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
