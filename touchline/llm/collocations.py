"""Mine collocations: phrases whose parts co-occur more often than expected by chance.

A phrase with count a is split into two parts with counts l and r. In a language with n words in
total, the split scores floor(1000 a n / (l r)): 1000 times the ratio of observed to expected count.
A phrase's score is the minimum over its splits. Every subphrase of a frequent phrase is also
frequent, so scores are computed by self-joining the frequent phrase table (see ``phrases``).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from touchline.llm.phrases import count_phrases
from touchline.operators.ranking import top_n_per_group
from touchline.operators.skew import skew_join

_FREQUENCY_LEVELS = 256


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    dropped if a longer one containing it accounts for at least ``absorbed_percent`` of its
    occurrences. The ``top`` highest-ranked phrases are returned for each language.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    top: int = 2000


def mine_collocations(
    documents: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return the top-ranked collocations for each language.

    Columns are ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``, ``n`` and ``score``.

    Text is tokenized on spaces and tabs, with A to Z lowercased. Phrases do not cross line breaks
    or ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. If splits tie on
    score, the earliest is used. Phrases are ranked by score, then count, then byte order.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, and long texts are not
    truncated. Ids may be null or duplicated. Empty input and languages without candidates produce
    no rows. Other columns are ignored.
    """
    return rank_collocations(
        count_phrases(documents, rules.min_count, rules.max_words), rules
    )


def rank_collocations(counts: DataFrame, rules: CollocationRules) -> DataFrame:
    """Score and rank the output of ``count_phrases``. See ``mine_collocations`` for details."""
    n_words = size(split("phrase", " "))
    candidates = counts.where(n_words > 1).select(
        "lang", "phrase", n_words.alias("n_words"), col("count").alias("a")
    )
    splits = _drop_subsumed_phrases(candidates, rules.absorbed_percent).withColumn(
        "k", explode(sequence(lit(1), col("n_words") - 1))
    )
    parts = {"l": _take_words(col("k")), "r": _take_words(col("k") - col("n_words"))}
    for name, part in parts.items():
        lookup = counts.toDF("lang", "part", name)
        splits = skew_join(
            splits.withColumn("part", part), lookup, ["lang", "part"], "inner"
        )
    totals = counts.where("phrase = ''").select("lang", col("count").alias("n"))
    score = expr(
        "1000 * cast(a AS decimal(19)) * n div (cast(l AS decimal(19)) * r) AS score"
    )
    scored = (
        skew_join(splits, totals, ["lang"], "inner")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )

    # Salt the first top-N pass so that a large language is not sorted in a single task.
    order = [desc("score"), desc("a"), asc("phrase")]
    salted = scored.withColumn("heat", pmod(xxhash64("phrase"), lit(_FREQUENCY_LEVELS)))
    top_per_salt = top_n_per_group(salted, ["lang", "heat"], order, rules.top, "rank")
    ranked = top_n_per_group(top_per_salt, ["lang"], order, rules.top, "rank")
    return ranked.select("lang", "rank", *scored.columns[1:])


def _take_words(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ones if ``count`` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _drop_subsumed_phrases(candidates: DataFrame, absorbed_percent: int) -> DataFrame:
    """Drop phrases with at least ``absorbed_percent`` of their occurrences in one longer phrase.

    A phrase is never more frequent than its subphrases, so only those one word longer are checked.
    """
    subphrases = array(_take_words(col("n_words") - 1), _take_words(1 - col("n_words")))
    longer_counts = (
        candidates.where("n_words > 2")
        .select("lang", explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(longer_counts, ["lang", "phrase"], "left")
    return joined.where(100 * zeroifnull("longer") < absorbed_percent * col("a"))
