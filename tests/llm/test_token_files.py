"""Tests for token files, read via Spark and memory maps, against the tokenizers library."""

import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm.queries import binary_tokens
from touchline.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)

CHARACTERS = (
    "aZé漢1 \n\t\r.,'<\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\U0001f600"
)
FRAGMENTS = [*CHARACTERS, "'s", " the", "<|endoftext|>"]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_texts, library):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts):
        ids = np.array([*library(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(binary_tokens(spark, sample_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("end_id, kind", [(2, "<u2"), (2**32 - 1, "<u4")])
def test_memory_mapped_parts_form_contiguous_token_stream(
    documents, library, tmp_path, end_id, kind
):
    rng = random.Random(2)
    output_dir = tmp_path / "tokens é"
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40)))
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    manifest = sorted(
        write_token_files(
            documents(rows), str(output_dir), end_id, None, 4000
        ).collect()
    )
    tokens, offsets, doc_ids = [], [], []
    for part in manifest:
        assert (part.first_document, part.first_token) == (len(doc_ids), len(tokens))
        prefix = f"{output_dir}/part-{part.part:05}"
        tokens += np.memmap(f"{prefix}.tokens", kind, "r").tolist()
        offsets += (
            np.memmap(f"{prefix}.offsets", "<u8", "r")[:-1] + part.first_token
        ).tolist()
        doc_ids += np.memmap(f"{prefix}.doc_ids", "<i8", "r").tolist()
    stored = [
        (i, tokens[start:end])
        for i, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert stored == [
        (doc_id, [*library(text), end_id]) for doc_id, text in sorted(rows)
    ]
    assert len(manifest) > 10 and len(os.listdir(output_dir)) == 3 * len(manifest) + 1


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(spark, documents, library, tmp_path, rows):
    write_token_files(
        with_conflicting_columns(documents(rows)), str(tmp_path), end_id=7
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("number").collect()
    expected = [(doc_id, *library(text), 7) for doc_id, text in rows]
    assert to_multiset((row.doc_id, *row.ids) for row in stored) == to_multiset(
        expected
    )
    assert [row.number for row in stored] == list(range(len(rows)))
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in stored]
    assert sort_keys == sorted(sort_keys)


def test_rejects_overwrites_and_incomplete_or_corrupt_output(
    spark, documents, tmp_path
):
    df = documents([(1, "a few words")])
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    write_token_files(df, output_dir, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(df, output_dir, end_id=2)
    # Deliberately truncate the file to simulate corruption.
    os.truncate(next(tmp_path.glob("*.tokens")), 2)
    with pytest.raises(PythonException, match="disagrees with the manifest"):
        read_token_files(spark, output_dir).collect()
