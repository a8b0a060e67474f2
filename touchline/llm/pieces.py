"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Each text is normalised and split into *words* at boundaries that no piece can span: before spaces,
and around digits, most punctuation and most ideographs. Each distinct word in the corpus is
segmented once using a relational lattice, and its token ids are joined back to the document blocks
that contain it.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    to_binary_array,
    flatten_list_array,
    slice_by_size,
    run_start_mask,
)
from touchline.llm.blocks import Block, Blocks
from touchline.llm.frames import null_to_empty, materialize
from touchline.llm.lattice import UNKNOWN, compute_backpointers
from touchline.llm.piece_model import SPACE_MARKER, PieceModel
from touchline.scratch import ScratchTable

_BLOCK_BYTES = 12 * 2**20
_CHARACTERS_PER_TASK = 400_000
_TOKENS_PER_BATCH = 2**16
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    documents: DataFrame, model: PieceModel, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``text`` and ``ids`` without BOS or EOS tokens.

    Null and empty texts produce no tokens. Out-of-vocabulary characters use byte fallback if the
    model supports it, and the unknown id otherwise. Ties between paths are broken in favour of the
    longer last piece. Texts and words are never truncated. Document ids may be null or duplicated.
    Empty input produces no rows. Other columns are ignored.
    """

    def build_output(block: Block, ids: pa.ChunkedArray, _: PieceModel) -> pa.Table:
        texts = pa.array(block.texts, pa.string(), mask=block.is_null)
        return pa.table({"doc_id": block.doc_ids, "text": texts, "ids": ids})

    schema = "doc_id long, text string, ids array<int>"
    return _encode(Blocks(documents, block_bytes), model, build_output, schema)


def decode(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """Decode arrays of token ids to text, preserving nulls. Out-of-range ids raise an error.

    Invalid UTF-8 bytes become replacement characters. A space marker in the original text decodes
    to a space, as does anything else the model normalises to one.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        )
        raw_texts = (
            text
            for row_slice in slices
            for text in _decode_token_ids(id_lists[row_slice], broadcast_model.value)
        )
        decoded = [text.decode(errors="replace") for text in raw_texts]
        return pa.array(decoded, pa.string(), mask=id_lists.is_null().to_numpy(False))

    return arrow_udf(decode_batch, "string")(ids)


def encode_and_verify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents and check whether the ids decode back to the original text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``. Rows are handled as in ``encode``.
    Null text is treated as empty, so it passes the round-trip check.
    """

    def verify_round_trip(
        block: Block, ids: pa.ChunkedArray, model: PieceModel
    ) -> pa.Table:
        decoded = (
            text for chunk in ids.chunks for text in _decode_token_ids(chunk, model)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "ids": ids,
                "round_trip": [
                    text == original for text, original in zip(decoded, block.texts)
                ],
            }
        )

    schema = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    return _encode(Blocks(documents, _BLOCK_BYTES), model, verify_round_trip, schema)


def _encode(
    blocks: Blocks,
    model: PieceModel,
    build_output: Callable[[Block, pa.ChunkedArray, PieceModel], pa.Table],
    schema: str,
) -> DataFrame:
    """Tokenize each block and apply ``build_output`` to the block and its documents' token ids."""
    broadcast_model = blocks.spark.sparkContext.broadcast(model)

    def extract_vocabulary(block: Block) -> pa.Table:
        vocabulary = _words(block, broadcast_model.value)[0].dictionary.cast(
            pa.string()
        )
        return block.table(
            slot=np.arange(len(vocabulary), dtype=np.int32), word=vocabulary
        )

    def encode_block(block: Block, answers: pa.Table) -> pa.Table:
        return build_output(
            block,
            _assemble_document_tokens(block, answers, broadcast_model.value),
            broadcast_model.value,
        )

    with materialize(
        blocks.apply(extract_vocabulary, "block int, slot int, word string")
    ) as block_words_df:
        with _build_lexicon(
            block_words_df.select("word").distinct(), broadcast_model
        ) as lexicon_df:
            lookup_table = materialize(
                block_words_df.join(lexicon_df, "word").drop("word")
            )
    with lookup_table as lookup_df:
        compressed_table = materialize(
            lookup_df.groupBy("block").applyInArrow(
                _compress_lookup_results, "block int, lexicon binary"
            )
        )
    return blocks.apply_with(compressed_table.rows, encode_block, schema)


def _compress_lookup_results(answers: pa.Table) -> pa.Table:
    """Compress a block's lookup results into one value to save space alongside its texts."""
    stream = pa.BufferOutputStream()
    lexicon = answers.sort_by("slot").select(["ids"])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, lexicon.schema, options=options) as writer:
        writer.write_table(lexicon)
    return pa.table(
        {"block": answers["block"][:1], "lexicon": [stream.getvalue().to_pybytes()]}
    )


def _build_lexicon(words_df: DataFrame, broadcast_model: Broadcast) -> ScratchTable:
    """Compute the ``ids`` of each ``word``. Tasks are sized to group lattice edges in memory."""

    def backtrack_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _backtrack_token_ids(
                batch["word"], batch["endings"], broadcast_model.value
            )
            yield pa.record_batch({"word": batch["word"], "ids": ids})

    words_table = materialize(words_df, characters=F.sum(length("word")))
    num_tasks = (words_table.metrics["characters"] or 0) // _CHARACTERS_PER_TASK
    num_tasks += words_df.sparkSession.sparkContext.defaultParallelism
    with words_table as materialized_df:
        backpointers_df = compute_backpointers(
            materialized_df, broadcast_model.value, num_tasks
        )
        return materialize(
            backpointers_df.mapInArrow(
                backtrack_partition, "word string, ids array<int>"
            )
        )


@lru_cache(maxsize=1)
def _load_normalizer(serialized: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)


def _words(block: Block, model: PieceModel) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalise and split a block's texts, returning the words and each text's word offset."""
    normalize = _load_normalizer(model.serialized).normalize
    space_marker = SPACE_MARKER.encode()
    texts = [
        normalize(text).replace(space_marker, b" ") if text else b""
        for text in block.texts
    ]
    text_offsets = counts_to_offsets([len(text) for text in texts])
    data = b"".join(texts)
    del texts
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    for start in range(0, len(data), 2**18):
        chunk = byte_values[start : start + 2**18 + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(chunk)] = ~model.joinable.take(
            chunk[:-1] << 8 | chunk[1:]
        )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _backtrack_token_ids(
    words: pa.Array, backpointers: pa.Array, model: PieceModel
) -> pa.Array:
    piece_numbers, counts = flatten_list_array(backpointers)
    piece_numbers = piece_numbers.tolist()
    piece_lengths = pc.utf8_length(model.edges["text"]).to_numpy().tolist()
    id_lists = []
    for row, (start, end) in enumerate(pairwise(counts_to_offsets(counts).tolist())):
        reversed_ids = []
        while end > start:
            if (number := piece_numbers[end - 1]) != UNKNOWN:
                reversed_ids.append(model.ids[number])
                end -= piece_lengths[number]
                continue
            end -= 1
            if model.byte_ids:
                char_bytes = words[row].as_py()[end - start].encode()
                reversed_ids += (model.byte_ids[byte] for byte in reversed(char_bytes))
            else:
                reversed_ids.append(model.unknown_id)
        id_lists.append(reversed_ids[::-1])
    return pa.array(id_lists, _TOKEN_IDS_TYPE)


def _assemble_document_tokens(
    block: Block, answers: pa.Table, model: PieceModel
) -> pa.ChunkedArray:
    words, word_offsets = _words(block, model)
    streams = map(pa.ipc.open_stream, answers["lexicon"].to_pylist())
    lexicon_chunks = [
        batch["ids"].cast(_TOKEN_IDS_TYPE) for stream in streams for batch in stream
    ]
    lexicon = pa.chunked_array(lexicon_chunks, _TOKEN_IDS_TYPE).combine_chunks()
    chunks = []
    for row_slice in slice_by_size(np.diff(word_offsets), _TOKENS_PER_BATCH):
        batch_offsets = word_offsets[row_slice.start : row_slice.stop + 1]
        ids, counts = flatten_list_array(
            lexicon.take(words.indices[batch_offsets[0] : batch_offsets[-1]])
        )
        token_offsets = counts_to_offsets(counts)[batch_offsets - batch_offsets[0]]
        if not model.byte_ids:
            # Collapse consecutive unknown characters into a single unknown token.
            keep_mask = np.append((ids != model.unknown_id) | run_start_mask(ids), True)
            keep_mask[token_offsets] = True
            ids = ids[keep_mask[:-1]]
            token_offsets = counts_to_offsets(keep_mask)[token_offsets]
        chunks.append(to_list_array(ids, token_offsets))
    return pa.chunked_array(chunks)


def _decode_token_ids(id_lists: pa.Array, model: PieceModel) -> list[bytes]:
    """Decode each list of ids to bytes, stripping the leading space added by normalisation."""
    ids, counts = flatten_list_array(id_lists)
    surfaces = model.surfaces.take(ids)
    surface_offsets = counts_to_offsets(pc.binary_length(surfaces).to_numpy())
    text_offsets = surface_offsets[counts_to_offsets(counts)]
    starts = text_offsets[:-1].copy()
    is_nonempty = np.diff(text_offsets) > 0
    leading_ids = ids[
        np.searchsorted(surface_offsets, starts[is_nonempty], side="right") - 1
    ]
    starts[is_nonempty] += model.has_dummy_prefix[leading_ids]
    data = bytes(surfaces.buffers()[2] or b"")
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), text_offsets[1:].tolist())
    ]
