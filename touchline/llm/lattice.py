"""Segmenting words on a relational lattice: explode, join, group, and fold Viterbi. All in SQL."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import let
from touchline.llm.piece_model import MAX_PIECES, PieceModel

UNKNOWN = MAX_PIECES

_EDGES_PER_CHUNK = 512
_INDEX_BITS = 28


def compute_backpointers(words: DataFrame, model: PieceModel, tasks: int) -> DataFrame:
    """For distinct, non-empty ``word`` values: the last piece of the best path to each position.

    ``endings`` has a piece number per character, or ``UNKNOWN`` for a character that is no piece.
    Following them back from the last gives the word's pieces. The words are dealt out to so many
    ``tasks``, which their edges never leave.
    """
    word = col("word")
    end = col("end")
    length = col("length")
    longest = model.longest_piece
    # Finding an offset in a string means scanning it, so each end takes its last characters along.
    padded = concat(lit(" " * (longest - 1)), word)
    tails = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{longest}}}))."), 1)
    # Edges name their word by a 128-bit hash, and only the first carries it, however long it is.
    key = {"hash": xxhash64(word), "check": xxhash64(lit(1), word)}
    substrings = (
        words.withColumns(key)
        .repartition(tasks, *key)
        .select(*key, tails.alias("tail"), array(word).alias("word"))
        .select(
            *key, posexplode(arrays_zip("tail", "word")).alias("before", "character")
        )
        .select(*key, "character.*", (col("before") + 1).alias("end"))
        .withColumn("length", explode(sequence(lit(1), least(end, lit(longest)))))
        .withColumn("text", substr("tail", longest + 1 - length))
    )
    # The model's size was checked when it was loaded.
    pieces = broadcast(words.sparkSession.createDataFrame(model.edges))
    fallback = _single_char_edge(end, lit(UNKNOWN), lit(model.unknown_score))
    edge = when(isnull("number"), fallback).otherwise(
        struct(end, "number", "score", "back", "low", "high")
    )
    turn = end.cast("long") * longest - length
    return (
        substrings.join(pieces, "text", "left")
        .where(col("number").isNotNull() | (length == 1))
        .select(*key, word, edge.alias("edge"), turn.alias("turn"))
        .groupBy(*key)
        .agg(
            collect_list(word)[0].alias("word"),
            collect_list("edge").alias("edges"),
            collect_list("turn").alias("turns"),
        )
        .select(
            word,
            let(_sort_edges(), lambda edges: _viterbi(edges, longest)).alias("endings"),
        )
    )


def _sort_edges() -> Column:
    """``edges`` in the order of their ``turns``. Numbers sort many times faster than structs."""
    keys = transform("turns", lambda turn, at: shiftleft(turn, _INDEX_BITS) + at)
    places = transform(sort_array(keys), lambda key: key % 2**_INDEX_BITS)
    return let(col("edges"), lambda edges: transform(places, lambda at: edges[at]))


def _single_char_edge(end: Column, number: Column, score: Column) -> Column:
    """An edge of one character that may follow anything."""
    free = {"back": 1, "low": 0, "high": MAX_PIECES}
    return struct(
        end.alias("end"),
        number.alias("number"),
        score.alias("score"),
        *(lit(value).alias(name) for name, value in free.items()),
    )


def _backpointer(end: Column, number: Column, score: Column) -> Column:
    return struct(end.alias("end"), number.alias("number"), score.alias("score"))


def _relax(best: Column, edge: Column) -> Column:
    """Offer an edge to ``best``, which holds the last piece and path score of each position.

    Edges come by end and then longest first, and the first of equal scores stays.
    """
    last = element_at(best, -1)

    def offered(before: Column, to_beat: Column, earlier: Column) -> Column:
        total = before.score + edge.score
        wins = (total > to_beat) & before.number.between(edge.low, edge.high)
        taken = array_append(earlier, _backpointer(edge.end, edge.number, total))
        return when(wins, taken).otherwise(best)

    first = offered(element_at(best, -edge.back), lit(-math.inf), best)
    rival = offered(
        element_at(best, -1 - edge.back), last.score, F.slice(best, 1, size(best) - 1)
    )
    return when(last.end < edge.end, first).otherwise(rival)


def _viterbi(edges: Column, longest: int) -> Column:
    """Fold the edges stretch by stretch, so a huge word does not copy its whole state per edge."""

    def state(settled: Column, best: Column) -> Column:
        return struct(settled.alias("settled"), best.alias("best"))

    def fold_stretch(so_far: Column, start: Column) -> Column:
        passed = greatest(size(so_far.best) - longest - 1, lit(0))
        recent = F.slice(so_far.best, passed + 1, longest + 1)
        return state(
            concat(so_far.settled, F.slice(so_far.best.number, 1, passed)),
            aggregate(F.slice(edges, start, _EDGES_PER_CHUNK), recent, _relax),
        )

    def numbers(last: Column) -> Column:
        everything = concat(last.settled, last.best.number)
        return F.slice(everything, 2, size(edges))

    starts = sequence(lit(1), size(edges), lit(_EDGES_PER_CHUNK))
    origin = array(_backpointer(lit(0), lit(UNKNOWN), lit(0.0)))
    return aggregate(
        starts, state(array().cast("array<int>"), origin), fold_stretch, numbers
    )
