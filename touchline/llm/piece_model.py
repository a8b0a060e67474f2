"""A SentencePiece model file as a table of lattice edges, for unigram and BPE models alike.

A unigram piece has a log-probability and may follow anything. The scores of a BPE model are merge
ranks, and the path with the best sum of ranks is not what BPE produces. There, every piece costs
nothing but may follow only certain others. Piece ``left + right`` forms at the end of a prefix
exactly if the shorter prefix before ``right`` ends in ``left`` when that merge has its turn: if its
last piece is ``left``, or grew out of ``left`` by a later merge. Numbering the pieces along the
tree of their right halves makes these predecessors one interval. The longest piece that forms is
last.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from touchline.llm.model_files import read_model_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"
MAX_PIECES = 2**20

_UNKNOWN_PENALTY = 10.0
_PieceType = ModelProto.SentencePiece
_EDGE_SCHEMA = pa.schema(
    {"text": pa.string(), "number": pa.int32(), "score": pa.float64()}
    | dict.fromkeys(("back", "low", "high"), pa.int32())
)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Model data needed by Spark tasks. Piece text uses a plain space for the space marker.

    ``edges`` has one row per usable piece, with its ``text``, ``number`` and ``score``. ``low`` and
    ``high`` bound the piece number allowed on the best path ``back`` characters before the piece's
    end. If one piece is a suffix of another, the longer has the lower number. ``ids`` maps piece
    numbers to token ids. ``joinable`` flags the byte pairs that are adjacent in any piece.
    ``byte_ids`` is empty without byte fallback. ``surfaces`` holds the decoded bytes of each id.
    """

    serialized: bytes
    edges: pa.Table
    ids: list[int]
    longest_piece: int
    unknown_id: int
    unknown_score: float
    byte_ids: list[int]
    joinable: np.ndarray
    surfaces: pa.Array
    has_dummy_prefix: np.ndarray


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any file system, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    return parse_model(read_model_file(spark, path, DEFAULT_MODEL))


@lru_cache(maxsize=2)
def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized unigram or BPE model.

    Raises ``ValueError`` for models with user-defined or unused pieces, or trailing space markers.
    """
    proto = ModelProto.FromString(serialized)
    spec = proto.trainer_spec
    pieces = list(proto.pieces)
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
        or any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in pieces
        )
        or len(pieces) > MAX_PIECES
    ):
        raise ValueError(
            "Only plain unigram and BPE models of up to 2^20 pieces are supported."
        )

    normal_piece_ids = {
        piece.piece.replace(SPACE_MARKER, " "): piece_id
        for piece_id, piece in enumerate(pieces)
        if piece.type == _PieceType.NORMAL
    }
    scores = {
        text: pieces[piece_id].score for text, piece_id in normal_piece_ids.items()
    }
    edges = (
        _build_bpe_edges(scores)
        if spec.model_type == TrainerSpec.BPE
        else _build_unigram_edges(scores)
    )

    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    vocab_bytes = np.frombuffer(
        b"\xff".join(text.encode() for text in normal_piece_ids), np.uint8
    )
    joinable[vocab_bytes[:-1], vocab_bytes[1:]] = True

    byte_pieces = sorted(
        (p.piece, i) for i, p in enumerate(pieces) if p.type == _PieceType.BYTE
    )
    normalizer = proto.normalizer_spec
    strip_leading_space = (
        normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    )
    return PieceModel(
        serialized=serialized,
        edges=pa.Table.from_pylist(edges, _EDGE_SCHEMA),
        ids=[normal_piece_ids[edge["text"]] for edge in edges],
        longest_piece=max(map(len, normal_piece_ids)),
        unknown_id=next(
            i for i, piece in enumerate(pieces) if piece.type == _PieceType.UNKNOWN
        ),
        unknown_score=min(edge["score"] for edge in edges) - _UNKNOWN_PENALTY,
        byte_ids=[piece_id for _, piece_id in byte_pieces],
        joinable=joinable.ravel(),
        surfaces=pa.array(
            [_decode_piece(piece, spec.unk_surface) for piece in pieces], pa.binary()
        ),
        has_dummy_prefix=np.array(
            [strip_leading_space and p.piece.startswith(SPACE_MARKER) for p in pieces]
        ),
    )


def _decode_piece(piece: _PieceType, unk_surface: str) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    special_surfaces = {_PieceType.UNKNOWN: unk_surface, _PieceType.CONTROL: ""}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARKER, " ")
    ).encode()


def _build_unconstrained_edge(text: str, number: int, score: float) -> dict:
    return dict(
        zip(_EDGE_SCHEMA.names, (text, number, score, len(text), 0, MAX_PIECES))
    )


def _build_unigram_edges(scores: dict[str, float]) -> list[dict]:
    longest_first = sorted(scores, key=len, reverse=True)
    return [
        _build_unconstrained_edge(text, number, scores[text])
        for number, text in enumerate(longest_first)
    ]


def _build_bpe_edges(scores: dict[str, float]) -> list[dict]:
    merges = {text: _find_last_merge(text, scores) for text in scores if len(text) > 1}
    children = defaultdict(list)
    for text in sorted(filter(merges.get, merges), key=scores.get, reverse=True):
        children[merges[text][1]].append(text)

    subtree_starts, piece_numbers = {}, {}

    def number_subtree(text: str) -> None:
        subtree_starts[text] = len(piece_numbers)
        for child in children[text]:
            number_subtree(child)
        piece_numbers[text] = len(piece_numbers)

    for character in (text for text in scores if len(text) == 1):
        number_subtree(character)

    edges = [
        _build_unconstrained_edge(text, number, 0.0)
        for text, number in piece_numbers.items()
    ]
    for edge in (edge for edge in edges if len(edge["text"]) > 1):
        left, right = merges[edge["text"]]
        later_merge_starts = (
            subtree_starts[text]
            for text in children[left]
            if scores[text] < scores[edge["text"]]
        )
        edge |= {
            "back": len(right),
            "low": next(later_merge_starts, piece_numbers[left]),
            "high": piece_numbers[left],
        }
    return edges


def _find_last_merge(text: str, scores: dict[str, float]) -> list[str] | None:
    """Return the symbol pair that BPE merges into a piece, or ``None`` if it is unreachable."""
    symbols = list(text)
    if not all(symbol in scores for symbol in symbols):
        raise ValueError(f"The piece {text!r} has a character that is no piece itself.")
    while len(symbols) > 2:
        pairs = enumerate(map("".join, pairwise(symbols)))
        candidates = [
            (-scores[pair], index, pair) for index, pair in pairs if pair in scores
        ]
        if not candidates:
            return None
        _, index, pair = min(candidates)
        symbols[index : index + 2] = [pair]
    return symbols
