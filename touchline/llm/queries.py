"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``embeddings``. The queries
return counts and digests for auditing a run; the operators themselves return the texts, spans and
files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    exists,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    substring_index,
    transform,
    try_add,
    try_multiply,
    when,
    zeroifnull,
    zip_with,
)

from touchline.folders import new_scratch_path
from touchline.llm import pieces, warc, whitening
from touchline.llm.collocations import mine_collocations
from touchline.llm.credentials import DETECTORS, scan_secrets
from touchline.llm.decontamination import find_leaks
from touchline.llm.extraction import extract_main_text
from touchline.llm.frames import WORD_PATTERN, null_to_empty, materialize
from touchline.llm.jaccard import near_duplicate_groups
from touchline.llm.lines import remove_duplicate_lines
from touchline.llm.piece_model import load_model
from touchline.llm.quality import assess_quality
from touchline.llm.sharding import shuffle_into_shards
from touchline.llm.substrings import remove_repeated_passages
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.sources.tables import read_table

_ID_BYTES = 8
_GRID_STEPS, _GRID_ORIGIN = 64, 1_000_000


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = array_join(
        regexp_extract_all(null_to_empty("text"), lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read back each record's metadata."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    responses = warc.build_response_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(responses), output_path)
    headers = materialize(
        warc.read_archives(spark, output_path)
        .withColumn("payload_bytes", length("payload").cast("long"))
        .drop("payload", "http_headers")
    ).rows
    return warc.resolve_revisits(headers, inherited=["payload_bytes"]).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row count."""
    text_bytes = null_to_empty("text").cast("binary")
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, seed
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with numbers and names changed."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(*tables).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.n_tokens")).alias("n_matched_tokens"),
        exists("leaks", lambda leak: leak.n_changed_slots > 0).alias("reparameterised"),
        *(
            array_join(col(f"{matches}.item_id").cast("array<string>"), ",").alias(name)
            for matches, name in (
                ("leaks", "items"),
                ("weak_matches", "weakly_matched_items"),
            )
        ),
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode_and_verify(documents, load_model(spark, model_path))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(documents).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts of likely live secrets and copied examples."""

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def binary_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as flat files of token ids, then read back a summary per document."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, end_id, tokenizer_path
    )
    tokens = read_token_files(spark, output_path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Quantize each embedding to an integer grid and return its whitened coordinates.

    ``deviation`` is the exact squared distance from the mean times n squared, or null on 64-bit
    overflow. Vectors with an element outside the 64-bit grid are dropped, like infinite ones.
    """

    def quantize(value: Column) -> Column:
        scaled = _GRID_STEPS * value.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + _GRID_ORIGIN)

    quantized = transform("embedding", quantize).alias("x")
    points = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    model = whitening.fit_whitening(points, "x", components)
    points = points.where(whitening.is_valid_vector(col("x"), len(model.mean)))
    explained_ratios = lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.whiten(points, model, "x")
        .select(
            "vec_id",
            _scaled_squared_deviation(points, model.count).alias("deviation"),
            "whitened",
        )
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (col("index") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(explained_ratios, "index").alias("explained"),
            lit(whitening.identity_error(points, model, "x")).alias("identity_error"),
        )
    )


def _scaled_squared_deviation(points: DataFrame, count: int) -> Column:
    """Sum (n * x - S) squared over the dimensions of ``x``, where S is the sum of all points."""
    elements = points.select(posexplode(col("x").cast("array<decimal(28)>")))
    sums = [
        str(total) for _, total in sorted(elements.groupBy("pos").sum("col").collect())
    ]
    deviations = zip_with(
        "x",
        lit(sums).cast("array<decimal(38)>"),
        lambda value, total: (value.cast("decimal(19)") * count - total).try_cast(
            "long"
        ),
    )
    squares = transform(
        deviations, lambda deviation: try_multiply(deviation, deviation)
    )
    return aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases with 100 or more occurrences."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang
), grams AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM worded)
), frequent AS (
    SELECT lang, words, count(*) AS a FROM grams GROUP BY ALL HAVING a >= 100
), inner_parts AS (
    SELECT lang, a,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM (SELECT *, unnest(range(2, len(words))) AS size FROM frequent)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent f
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_parts p WHERE p.lang = f.lang AND p.words = f.words AND p.a >= f.a)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, x.a AS l, y.a AS r, n,
        (1000::HUGEINT * c.a * n // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c
    JOIN frequent x ON x.lang = c.lang AND x.words = c.words[1:k]
    JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    JOIN totals t ON t.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
