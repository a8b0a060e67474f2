"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except tokenization preserves the input columns, including extra columns with any name. All
stages process long texts without truncation and accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.frames import materialize
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.lines import strip_duplicate_lines
from touchline.llm.piece_model import load_model
from touchline.llm.pieces import encode_and_verify
from touchline.llm.quality import filter_by_quality
from touchline.scratch import scratch_scope
from touchline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows
    are kept or dropped together, and a document exactly at a threshold is kept.
    """
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents with no remaining lines.

    A near-duplicate document that loses lines to its original is dropped entirely, because the next
    stage could not match the remainder. Null and empty texts are kept. Each line is retained in the
    document with the lowest id (nulls last). Rows with the same id and text get the same result.
    """
    return strip_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    The similarity threshold is inclusive. Rows with a null id or a null or empty text are kept.
    Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows are filtered on text only, so ids may be null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with the default SentencePiece model and verify the round trip.

    Returns one row per input row, including duplicates and null ids. Null and empty texts produce
    no token ids and pass the round-trip check. Tie-breaking between pieces matches SentencePiece.
    """
    return encode_and_verify(docs, load_model(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet.

    A stage's scratch tables and input are released once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            result = materialize(stage(spark, docs, sf_dir))
            scope.keep(result)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs
