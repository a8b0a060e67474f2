"""End-to-end pipeline tests with injected bad records and edge cases, plus a CLI test."""

import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from touchline.llm.__main__ import main
from touchline.llm.piece_model import load_model


@pytest.fixture
def run(spark, documents, tmp_path, monkeypatch):
    """Provide a runner that returns the pipeline output and each stage's input IDs and texts."""

    def run_pipeline(rows, benchmark_texts):
        df = with_conflicting_columns(documents(rows))
        stage_inputs = {}
        df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            list(enumerate(benchmark_texts)), "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

        def instrument_stage(name, stage):
            def wrapper(session, docs_df, data_dir):
                assert docs_df.dtypes == df.dtypes
                stage_inputs[name] = [
                    tuple(row) for row in docs_df.select("doc_id", "text").collect()
                ]
                return stage(session, docs_df, data_dir)

            return name, wrapper

        stages = [instrument_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    return run_pipeline


def test_each_stage_drops_only_expected_records(spark, run):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(80)]
    benchmark_text = " ".join(generate_text(rng, 30).split())
    bad_rows = [
        (100, " | ".join(split_words(generate_text(rng, 200)))),
        (101, clean_texts[0]),
        (102, " ".join(split_words(clean_texts[1])[3:])),
        (103, f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 100)}"),
        (105, clean_texts[3].replace("\n", " indeed\n", 3)),
    ]
    unique_text = generate_text(rng, 200)
    quoting_row = 104, f"{clean_texts[2].splitlines()[0]}!\n{unique_text}"
    result, stage_inputs = run(
        [*enumerate(clean_texts), *bad_rows, quoting_row, *edge_case_rows()],
        [benchmark_text],
    )

    ids = [{row[0] for row in rows} for rows in [*stage_inputs.values(), result]]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    # The edge-case row with a null ID duplicates a row with a non-null ID.
    assert dropped_ids == [
        {100, *range(9000, 9006)},
        {101, 105, None},
        {102},
        {103},
        set(),
    ]
    processor = SentencePieceProcessor(model_proto=load_model(spark).serialized)
    decoded_texts = {row.doc_id: processor.decode(row.ids) for row in result}
    assert [decoded_texts[doc_id] for doc_id in [*range(80), 104]] == [
        *clean_texts,
        unique_text,
    ]
    assert len(result) == len(stage_inputs["sentencepiece"]) and all(
        row.round_trip for row in result
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {0, 1, 2, 3, 4, 5, 11}),
        ("line_dedup", {10}),
        ("jaccard_join", set()),
        ("decontamination", set()),
        ("sentencepiece", set()),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, documents, sample_dir, name, dropped
):
    rows = edge_case_rows()
    df = with_conflicting_columns(documents(rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, df, sample_dir)
    expected = [row for i, row in enumerate(rows) if i not in dropped]
    if name == "sentencepiece":
        actual = (
            (row.doc_id, bool(row.ids), row.round_trip) for row in result_df.collect()
        )
        assert to_multiset(actual) == to_multiset(
            (doc_id, bool(text), True) for doc_id, text in expected
        )
    else:
        assert result_df.dtypes == df.dtypes
        actual = (
            (row.doc_id, row.text and row.text[:20]) for row in result_df.collect()
        )
        assert to_multiset(actual) == to_multiset(
            (doc_id, text and text[:20]) for doc_id, text in expected
        )


def test_runs_all_stages_on_empty_input(run):
    result, stage_inputs = run([], [])
    assert result == [] and len(stage_inputs) == 5


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(
        ["shuffled_shards", sample_dir, "--shards", "3", "--save", f"{tmp_path}/result"]
    )
    assert set(pq.read_table(f"{tmp_path}/result")["shard"].to_pylist()) == {0, 1, 2}
