"""Line-level deduplication, exact or within edit distance 1, without Python UDFs.

Two lines are one edit apart only if deleting at most one character from each makes them equal. Each
distinct line therefore emits its deletion variants as hashed keys. Lines are grouped by variant,
the edit distance is verified, and the later line is removed.

A line has one variant per character and almost none of them match, so they are pruned by segment.
Each line is split into at most ten overlapping *segments*. Two lines that are one edit apart have
the same *context* (prefix and suffix) for at least one segment. Segments whose context also occurs
in another line are refined into segments of a few characters and pruned again, and only the
remaining ones emit variants. No match is missed, and each character is hashed a constant number of
times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.frames import (
    WORD_PATTERN,
    let,
    null_to_empty,
    row_key,
    materialize,
    flatten_row,
)
from touchline.llm.remnants import find_near_duplicate_remnants
from touchline.operators.skew import skew_join
from touchline.operators.unions import union_all
from touchline.scratch import ScratchTable, limit_partitions

_STEPS_PER_LINE = 3
_FINE_STEP = 8


def remove_duplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within edit distance ``max_edits`` (0 or 1) of an earlier line.

    Text is split on line feeds, and lines are ordered by ``doc_id``, then by line number. Lines are
    compared against the original input, so a removed line still counts as an earlier occurrence.
    The same threshold applies to lines of any length, and lines are never truncated.

    Returns every row with its new ``text``, ``n_lines`` and ``n_removed_lines``. These overwrite
    existing columns of the same name, and other columns are preserved. Lines with no words are
    neither counted nor removed, so null and empty texts are unchanged. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash. Empty input returns no rows.
    """
    deduplicated = _deduplicate_lines(documents, max_edits, near_copy_percent=None)
    return flatten_row(
        deduplicated,
        **{name: col(name) for name in ("text", "n_lines", "n_removed_lines")},
    )


def strip_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, near_copy_percent: int | None = 75
) -> DataFrame:
    """Like ``remove_duplicate_lines``, but keep the input schema and update ``n_chars`` if present.

    Documents that had lines and lost all of them are dropped. So are documents that were at least
    ``near_copy_percent`` similar to the main source of their duplicate lines (see ``remnants``),
    because no downstream step could recognise the remaining text as a near-duplicate.
    """
    deduplicated = _deduplicate_lines(documents, max_edits, near_copy_percent)
    updated_cols = {"text": col("text")}
    if "n_chars" in documents.columns:
        updated_cols["n_chars"] = F.length("text").cast(
            documents.schema["n_chars"].dataType
        )
    return flatten_row(
        deduplicated.where("kept is not null or n_lines = 0"), **updated_cols
    )


def _deduplicate_lines(
    documents: DataFrame, max_edits: int, near_copy_percent: int | None
) -> DataFrame:
    """Return each input ``row`` with its new ``text``, ``n_lines`` and ``n_removed_lines``."""
    if max_edits not in (0, 1):
        raise ValueError("The edit bound must be 0 or 1.")
    keyed = documents.select(
        struct("*").alias("row"), row_key("text").alias("document")
    )
    texts = keyed.select("document", null_to_empty("row.text").alias("text"))
    distinct_lines = materialize(
        _first_occurrences(texts), stretches=F.sum(size("surroundings"))
    )
    positions = distinct_lines.rows.select("place.*", lit(False).alias("is_edited"))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            _lines_with_shared_context(texts, distinct_lines)
        )
        positions = union_all(
            positions, near_duplicates.select("place.*", lit(True).alias("is_edited"))
        )
    line_numbers = _retained_line_numbers(positions)
    if near_copy_percent is not None:
        remnants = find_near_duplicate_remnants(
            texts,
            _attribute_removed_lines(texts, distinct_lines.rows),
            near_copy_percent,
        )
        line_numbers = line_numbers.join(
            _hint_hash_join(remnants), "document", "left_anti"
        )
    return _rebuild_text(keyed.join(_hint_hash_join(line_numbers), "document", "left"))


def _retained_line_numbers(positions: DataFrame) -> DataFrame:
    """Return the retained line numbers as ``kept`` for each ``document`` that has any."""
    near_duplicates = collect_list(when(col("is_edited"), col("number")))
    retained = array_except(collect_list("number"), near_duplicates)
    return (
        positions.groupBy("document")
        .agg(retained.alias("kept"))
        .where(size("kept") > 0)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each ``line`` containing a word, with its ``key``, ``number`` and document size."""
    with_size = texts.withColumn("size", octet_length("text"))
    lines = with_size.select("document", "size", posexplode(split("text", "\n")))
    non_blank = lines.toDF("document", "size", "number", "line").where(
        col("line").rlike(WORD_PATTERN)
    )
    return non_blank.withColumn("key", xxhash64("line"))


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first position, occurrence count and segment context hashes."""
    line = col("line")
    hashed = _explode_lines(texts).select(
        "key",
        xxhash64(lit(1), line).alias("check"),
        struct(struct("document", "number").alias("place"), "size").alias("at"),
        transform(
            _segment_spans(line), lambda segment: _context_hash(line, segment)
        ).alias("hashes"),
    )
    distinct_lines = hashed.groupBy("key", "check").agg(
        F.min("at").alias("at"),
        count("*").alias("count"),
        F.first("hashes").alias("surroundings"),
    )
    return distinct_lines.select("key", "at.*", "count", "surroundings")


def _attribute_removed_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return one row per line removed from a ``document`` because it first occurs in ``donor``."""
    sources = distinct_lines.where("count > 1").select("key", "place.document", "size")
    occurrences = _explode_lines(texts).select(
        "key", "document", "size", octet_length("line").alias("lost")
    )
    joined = skew_join(
        occurrences, sources.toDF("key", "donor", "donor_size"), ["key"], "inner"
    )
    return joined.where("document != donor")


def _segment_spans(line: Column) -> Column:
    """Return the zero-based ``start`` and the ``length`` of each segment of a line.

    A segment's prefix and suffix lengths are multiples of the step size. Two lines must be compared
    using the shorter one's layout, so each line also gets the layout of a line one character
    shorter.
    """

    def compute_layout(length: Column, shorter_len: Column) -> Column:
        log2_step = F.length(F.bin(floor(shorter_len / _STEPS_PER_LINE))) - 1
        return let(
            F.pow(lit(2), log2_step).cast("int"),
            lambda step: struct(
                step.alias("step"),
                (length - shorter_len + shorter_len % step + step).alias("width"),
            ),
        )

    def generate_spans(length: Column, step: Column, width: Column) -> Column:
        starts = sequence(lit(0), length - width, step)
        return transform(
            starts, lambda start: struct(start.alias("start"), width.alias("length"))
        )

    def get_spans_for_length(length: Column) -> Column:
        base_lengths = F.filter(array(length - 1, length), lambda n: n > 0)
        layouts = array_distinct(
            transform(base_lengths, lambda n: compute_layout(length, n))
        )
        return flatten(
            transform(
                layouts,
                lambda layout: generate_spans(length, layout.step, layout.width),
            )
        )

    return array_distinct(let(F.length(line), get_spans_for_length))


def _context_hash(line: Column, segment: Column) -> Column:
    suffix = substr(line, segment["start"] + segment["length"] + 1)
    return xxhash64(segment["start"], substr(line, lit(1), segment["start"]), suffix)


def _lines_with_shared_context(
    texts: DataFrame, distinct_lines: ScratchTable
) -> ScratchTable:
    """Return ``place``, ``line`` and ``shared`` segment indices for lines with a shared context.

    A single shuffle by document is reused by both aggregations and the join with the texts.
    """
    hashes = posexplode("surroundings").alias("stretch", "hash")
    per_document = (
        _filter_shared_hashes(
            distinct_lines.rows.select("place.*", hashes),
            distinct_lines.metrics["stretches"],
        )
        .repartition("document")
        .groupBy("document", "number")
        .agg(collect_set("stretch").alias("shared"))
        .groupBy("document")
        .agg(collect_list(struct("number", "shared")).alias("wanted"))
    )
    with_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.number])
        ),
    )
    return materialize(
        texts.join(_hint_hash_join(per_document), "document")
        .select("document", inline(with_lines))
        .select(struct("document", "number").alias("place"), "shared", "line"),
        fine_stretches=F.sum(ceil(F.length("line") / _FINE_STEP) * size("shared")),
    )


def _hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the other side.

    The lookup grows with the corpus, but is small enough to be the build side.
    """
    return lookup.hint("shuffle_hash")


def _shared_segments(lines: DataFrame) -> DataFrame:
    """Return the ``place``, ``start``, ``text`` and context ``hash`` of each shared segment."""
    line = col("line")
    shared_spans = F.filter(
        _segment_spans(line), lambda _, i: array_contains("shared", i)
    )
    segments = transform(
        shared_spans,
        lambda segment: struct(
            _context_hash(line, segment).alias("hash"),
            segment["start"].alias("start"),
            substr(line, segment["start"] + 1, segment["length"]).alias("text"),
        ),
    )
    return lines.select("place", inline(segments))


def _refine_segments(segments: DataFrame) -> DataFrame:
    """Split each segment into overlapping fine segments of a few characters.

    A fine segment's prefix consists of whole steps counted from the left, and its suffix of whole
    steps counted from the right. Each step is hashed once with its index, and prefix and suffix
    hashes are derived from these with a cumulative XOR.
    """

    def split_into_chunks(offset: Column) -> Column:
        suffix = substr("text", offset + 1)
        return regexp_extract_all(suffix, lit(f"(?s).{{1,{_FINE_STEP}}}"), 0)

    def add_context_hashes(chunks: Column) -> Column:
        left_hashes = transform(
            chunks, lambda chunk, step: xxhash64(step, chunk["left"])
        )
        right_hashes = transform(
            chunks, lambda chunk, step: xxhash64(step, chunk["right"])
        )
        initial_hash = aggregate(right_hashes, lit(0).cast("long"), _xor)
        deltas = F.slice(zip_with(left_hashes, right_hashes, _xor), 1, size(chunks) - 1)
        hashes = _running_xor(array_prepend(deltas, initial_hash))
        return zip_with(
            chunks, hashes, lambda chunk, h: chunk.withField("surroundings", h)
        )

    step_count_exprs = (
        f"greatest((length(text) - {delta}) div {_FINE_STEP} - 1, 0)"
        for delta in (0, 1)
    )
    offsets = {"left": lit(0), "next": lit(_FINE_STEP), "right": col("width")}
    chunks = arrays_zip(
        *(split_into_chunks(offset).alias(name) for name, offset in offsets.items())
    )
    fine_segments = let(
        F.slice(chunks, 1, col("steps").cast("int") + 1), add_context_hashes
    )
    return (
        segments.withColumn(
            "steps", explode(array_distinct(array(*map(expr, step_count_exprs))))
        )
        .withColumn("width", (F.length("text") - col("steps") * _FINE_STEP).cast("int"))
        .select(
            "hash",
            "place",
            "width",
            "start",
            posexplode(fine_segments).alias("step", "part"),
        )
        .select(
            "place",
            xxhash64("hash", "step", "part.surroundings").alias("hash"),
            (col("start") + col("step") * _FINE_STEP).alias("start"),
            left(concat_ws("", "part.left", "part.next"), "width").alias("text"),
        )
    )


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)


def _running_xor(values: Column) -> Column:
    """Compute the inclusive prefix XOR of an array, doubling the stride on each pass."""

    def apply_scan_pass(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i >= stride, _xor(x, acc[i - stride])).otherwise(x)
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(size(initial))) - 1),
            initial,
            apply_scan_pass,
        )

    return let(values, scan)


def _filter_shared_hashes(segments: DataFrame, estimated_rows: int | None) -> DataFrame:
    """Keep segments whose ``hash`` occurs more than once.

    ``estimated_rows`` is used to limit the number of partitions for the count aggregation.
    """
    duplicate_hashes = (
        segments.groupBy("hash").count().where("count > 1").select("hash")
    )
    materialized = materialize(limit_partitions(duplicate_hashes, estimated_rows or 0))
    return segments.join(_hint_hash_join(materialized.rows), "hash", "left_semi")


def _deletion_variants(segments: DataFrame) -> DataFrame:
    """Hash each segment unchanged (``deleted`` is 0) and with each single character deleted."""
    text = col("text")
    deleted_pos = col("deleted")
    variant_text = concat(
        substr(text, lit(1), deleted_pos - 1), substr(text, deleted_pos + 1)
    )
    exploded = segments.withColumn("deleted", explode(sequence(lit(0), F.length(text))))
    return exploded.select(
        xxhash64("hash", variant_text).alias("variant"), "deleted", "place", "start"
    )


def _find_near_duplicate_lines(candidate_lines: ScratchTable) -> DataFrame:
    """Return the ``place`` of each distinct candidate line that is one edit from an earlier one.

    Among lines that share a variant, those with the same deleted position differ by a substitution,
    and the line with no deletion differs from all others by an insertion. Each line therefore only
    needs to be compared with the earliest of these. Because the lines are distinct, the number per
    variant is bounded by the segment length and alphabet size, regardless of how often they repeat
    in the corpus.
    """
    lines = candidate_lines.rows
    position = col("place")
    is_unchanged = col("deleted") == 0
    fine_segments = _refine_segments(_shared_segments(lines))
    variant_window = Window.partitionBy("variant")
    earliest_match = when(is_unchanged, F.min(position).over(variant_window)).otherwise(
        least(
            F.min(when(is_unchanged, position)).over(variant_window),
            F.min(position).over(Window.partitionBy("variant", "deleted")),
        )
    )
    candidates = (
        _deletion_variants(
            _filter_shared_hashes(
                fine_segments, candidate_lines.metrics["fine_stretches"]
            )
        )
        .select(position, "start", earliest_match.alias("earlier"))
        .where(col("earlier") < position)
        .repartition(position)
        .groupBy(position, "earlier")
        .agg(F.min("start").alias("start"))
    )
    earlier_lines = lines.select(
        position.alias("earlier"), col("line").alias("earlier_line")
    )
    pairs = skew_join(
        candidates.join(lines, "place"), earlier_lines, ["earlier"], "inner"
    )
    return pairs.where(_is_one_edit_apart("line", "earlier_line", col("start"))).select(
        "place"
    )


def _is_one_edit_apart(first: str, second: str, start: Column) -> Column:
    """Check in linear time that two lines differ by at most one edit, shortly after ``start``."""
    suffix_len = greatest(
        least(*map(F.length, (first, second))) - start - 2 * _FINE_STEP, lit(0)
    )
    edit_regions = (
        substr(line, start + 1, F.length(line) - start - suffix_len)
        for line in (first, second)
    )
    return (
        (left(first, start) == left(second, start))
        & (right(first, suffix_len) == right(second, suffix_len))
        & (levenshtein(*edit_regions) <= 1)
    )


def _rebuild_text(df: DataFrame) -> DataFrame:
    retained_indices = coalesce("kept", array().cast("array<int>"))

    def build_result(lines: Column, blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        return struct(
            array_join(output_lines, "\n").alias("text"),
            (size(lines) - size(blank_indices)).cast("long").alias("n_lines"),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
        )
        return let(blank_indices, lambda indices: build_result(lines, indices))

    rebuilt = explode(
        array(let(split(null_to_empty("row.text"), "\n"), rebuild_from_lines))
    )
    return df.withColumn("new", rebuilt).select(
        "row",
        "kept",
        when(col("row.text").isNotNull(), col("new.text")).alias("text"),
        "new.n_lines",
        (col("new.n_lines") - size(retained_indices)).alias("n_removed_lines"),
    )
