"""Tests for encoding and decoding against the SentencePiece library."""

import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import edge_case_rows, to_multiset, with_conflicting_columns
from touchline.llm.piece_model import load_model, parse_model
from touchline.llm.pieces import decode, encode
from touchline.llm.queries import token_ids


@pytest.fixture(scope="module")
def model(spark):
    return load_model(spark)


def generate_piece_texts(model, count):
    """Concatenate random pieces into texts with competing merges across piece boundaries."""
    rng = random.Random(count)
    pieces = model.edges["text"].to_pylist()
    edge_cases = [
        " " * 15,
        " " * 35,
        "\n",
        "▁",
        "\U0001fae0\U0001fae0",
        "=" * 19,
        "aaaaa",
        "-" * 41,
    ]
    pools = [
        pieces,
        [piece for piece in pieces if " " not in piece and piece.isascii()],
        edge_cases,
    ]
    return [
        "".join(rng.choice(rng.choice(pools)) for _ in range(6)) for _ in range(count)
    ]


def assert_encoding_matches_library(df, rows, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    actual = to_multiset(
        (row.doc_id, row.text, *row.ids) for row in encode(df, model).collect()
    )
    assert actual == to_multiset(
        (i, text, *processor.encode(text or "")) for i, text in rows
    )


def test_sample_matches_sentencepiece_and_round_trips(
    spark, sample_dir, sample_texts, model
):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    encoded = token_ids(spark, sample_dir).toArrow().to_pylist()
    expected = {doc_id: processor.encode(text) for doc_id, text in sample_texts}
    assert {row["doc_id"]: row["ids"] for row in encoded} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in encoded
    )


def test_encodes_competing_merges_and_full_vocabulary(documents, model):
    rows = list(
        enumerate(generate_piece_texts(model, 20_000) + model.edges["text"].to_pylist())
    )
    assert_encoding_matches_library(documents(rows), rows, model)


def test_unigram_model_without_byte_fallback(documents, model):
    # Reuse the vocabulary with synthetic integer scores so that many segmentations tie.
    proto = ModelProto.FromString(model.serialized)
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = False
    proto.normalizer_spec.remove_extra_whitespaces = True
    del proto.pieces[model.byte_ids[0] : model.byte_ids[-1] + 1]
    for piece in proto.pieces:
        piece.score = -rng.randint(2, 9)
    rows = list(enumerate([*generate_piece_texts(model, 2000), "", None]))
    assert_encoding_matches_library(
        documents(rows), rows, parse_model(proto.SerializeToString())
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    rng = random.Random(2)
    sequences = [
        [rng.randrange(259, 32000) for _ in range(size % 5)] for size in range(300)
    ]
    sequences += [
        [1, *processor.encode(" two"), 2],
        [0, 261],
        [model.byte_ids[0xFF], 261],
    ]
    df = spark.createDataFrame([(ids,) for ids in [*sequences, None]], "ids array<int>")
    decoded = df.select(decode(spark, col("ids"), model)).collect()
    assert [row[0] for row in decoded] == [
        *(processor.decode(ids) or "" for ids in sequences),
        None,
    ]


def test_load_model_reads_via_spark_and_rejects_unsupported_type(
    spark, model, tmp_path
):
    proto = ModelProto.FromString(model.serialized)
    proto.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "words.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="unigram and BPE"):
        load_model(spark, f"file://{tmp_path}/words.model")


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, model, rows):
    assert_encoding_matches_library(
        with_conflicting_columns(documents(rows)), rows, model
    )
