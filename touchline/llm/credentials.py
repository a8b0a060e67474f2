"""Finding secrets, and telling live ones from copied examples by who holds them. All in SQL.

A key from a tutorial turns up under many owners; a leaked key turns up under one. So every
candidate is hashed, and the distinct repositories and owners of each hash are counted over the
whole corpus. The base patterns are always reported. Wider ones, which alone would raise many false
alarms, add a span only where the value looks random and belongs to few. Only hashes and offsets
leave the scan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from touchline.llm.frames import let, null_to_empty, row_key, materialize
from touchline.operators.skew import skew_join


@dataclass(frozen=True)
class Detector:
    """A kind of secret: the text of ``group``, which must end the match, if it is long enough."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", "[0-9a-f]{16,}", base=True),
    # The published prefixes of access tokens of code hosts, chat, payment and cloud services.
    Detector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s*+([\w+/=\s]+)", 32, 1
    ),
    Detector("random", r"(?<![\w+/-])[\w+/-]{24,}+={0,2}"),
)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{4}|0{8}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 8
_CHARACTERS_PER_SWITCH = 6


@dataclass(frozen=True)
class OwnershipRules:
    """The columns that say who holds a document, and from how many on a value is common knowledge.

    A value is an ``example`` if it has ``example_owners`` owners, or several owners and
    ``example_repositories`` repositories. Many repositories of one owner do not make an example.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 20


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    whole_matches: bool = False,
) -> DataFrame:
    """A row per input row: ``doc_id`` and its ``findings``, by start and then as in ``DETECTORS``.

    A finding has ``kind``, ``start`` and ``end`` (code points from 0, end exclusive), ``base``,
    ``n_repositories``, ``n_owners`` and a ``verdict``: ``example`` if widely held, else ``live`` if
    it looks random, else ``placeholder``. Matches of one kind are leftmost and do not overlap. A
    span of the wider kinds is left out if it lies within another finding. A span is the secret
    itself; with ``whole_matches``, a base span is all of its match, as from the name in ``token=``.

    Null and empty texts have no findings, and long ones are scanned whole. A null owner or
    repository counts as one holder. Repeated rows get the same findings and count once. An empty
    table gives no rows. Other columns are ignored.
    """
    key = row_key("text").alias("document")
    holders = col(ownership.owner).alias("owner"), col(ownership.repository).alias(
        "repository"
    )
    texts = documents.select(key, *holders, null_to_empty("text").alias("text"))
    candidates = materialize(_candidates(texts, whole_matches))
    spread = (
        candidates.rows.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
        .groupBy("hash")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    widely_held = (col("n_owners") >= ownership.example_owners) | (
        (col("n_owners") > 1)
        & (col("n_repositories") >= ownership.example_repositories)
    )
    verdict = (
        when(widely_held, "example")
        .when(col("random"), "live")
        .otherwise("placeholder")
    )
    wider_first = Window.partitionBy("document").orderBy(
        "start", desc("end"), "detector"
    )
    reach = F.max("end").over(wider_first.rowsBetween(Window.unboundedPreceding, -1))
    finding = struct(
        "start",
        "detector",
        "kind",
        "end",
        "base",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    findings = (
        skew_join(candidates.rows, spread, ["hash"], "inner")
        .withColumns(
            {
                "kind": lit([detector.kind for detector in DETECTORS])[col("detector")],
                "base": lit([detector.base for detector in DETECTORS])[col("detector")],
                "verdict": verdict,
            }
        )
        .where(col("base") | (col("verdict") == "live"))
        .withColumn("is_new", col("end") > zeroifnull(reach))
        .where("base or is_new")
        .groupBy("document")
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    listed = transform(
        coalesce("findings", array()), lambda one: one.dropFields("detector")
    )
    everyone = documents.select("doc_id", key).join(findings, "document", "left")
    return everyone.select("doc_id", listed.alias("findings"))


def _candidates(texts: DataFrame, whole_matches: bool) -> DataFrame:
    """A row per match. It ends where the lengths of the gaps and matches up to it add up to."""
    text = col("text")

    def matches(number: int, detector: Detector) -> Column:
        def span_length(value: Column, whole: Column) -> Column:
            span = whole if whole_matches and detector.base else value
            return when(length(value) >= detector.min_length, length(span))

        def described(wholes: Column, gaps: Column) -> Column:
            return transform(
                regexp_extract_all(text, lit(detector.pattern), detector.group),
                lambda value, at: struct(
                    lit(number).alias("detector"),
                    at.alias("number"),
                    (length(gaps[at]) + length(wholes[at])).alias("advance"),
                    span_length(value, wholes[at]).alias("length"),
                    unhex(sha2(value, 256)).alias("hash"),
                    _looks_random(value).alias("random"),
                ),
            )

        def if_any(wholes: Column) -> Column:
            found = let(
                split(text, detector.pattern), lambda gaps: described(wholes, gaps)
            )
            return when(size(wholes) > 0, found).otherwise(array())

        return let(regexp_extract_all(text, lit(detector.pattern), 0), if_any)

    found = concat(*(matches(*entry) for entry in enumerate(DETECTORS)))
    holder = "document", "owner", "repository"
    return (
        texts.select(*holder, inline(found))
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*holder, "detector").orderBy("number")
            ),
        )
        .where(col("length").isNotNull())
        .select(
            *holder, "detector", "hash", "random", expr("end - length as start"), "end"
        )
    )


def _looks_random(value: Column) -> Column:
    """Whether a value is varied, often switches to digits or capitals, and is no placeholder."""
    switches = regexp_count(
        value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")
    )
    return (
        (size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS)
        & (switches * _CHARACTERS_PER_SWITCH >= length(value))
        & value.rlike("[0-9]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
