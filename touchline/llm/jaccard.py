"""Exact Jaccard similarity join on word shingles, and clustering of the resulting near-duplicates.

Candidate pairs are shingle sets that share a prefix signature (see ``signatures``). Candidates are
verified against the full sets, without ever expanding a bucket into all of its pairs:

1. Identical sets are linked to one representative, which is the only one processed further.
2. Each set is verified against its *pivots*, the most representative sets in its buckets. This
   alone connects almost all members of a near-duplicate cluster.
3. Buckets that still span several components are joined in bounded-size tiles (see ``tiles``),
   where each pair is compared once regardless of how many signatures it shares.

A pair is skipped only if it cannot match or is already connected, so the clusters are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    size,
    sort_array,
    struct,
)

from touchline.llm.blocks import BLOCK_BYTES, Blocks
from touchline.llm.frames import materialize, anti_join
from touchline.llm.signatures import (
    SHINGLE_SET_SCHEMA,
    Similarity,
    are_sizes_compatible,
)
from touchline.llm.tiles import find_label_edges
from touchline.operators.components import connected_components
from touchline.operators.skew import skew_join
from touchline.operators.unions import union_all

_PIVOTS_PER_SET = 3


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Text is
    split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. The
    similarity threshold is inclusive.

    A text shorter than a shingle yields one shingle. Null and empty texts yield none and never
    match. Long texts are not truncated. Rows with the same id are treated as one document with
    several texts, and rows with a null id are never matched and get a null component. Empty input
    returns no rows. Other columns are ignored.
    """
    blocks = Blocks(documents, block_bytes)
    shingle_sets = materialize(
        blocks.apply_with_counts(
            similarity.all_shingles, similarity.describe, SHINGLE_SET_SCHEMA
        )
    ).rows
    valid_sets = shingle_sets.dropna(subset=["doc_id", "fingerprint"])
    canonical_ids = valid_sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("label")
    )
    duplicates = materialize(
        skew_join(
            valid_sets.select("fingerprint", "doc_id"),
            canonical_ids,
            ["fingerprint"],
            "inner",
        )
        .where("doc_id != label")
        .select("doc_id", "fingerprint", "label")
    ).rows

    with materialize(_get_bucket_members(valid_sets, duplicates)) as members:
        pivots = materialize(_select_pivots(members)).rows
        edges = _verify_pairs(
            pivots.select("doc_id", explode("tried")), valid_sets, similarity
        )
        labels = _find_connected_components(
            union_all(edges, duplicates.select("doc_id", "label").toDF("a", "b"))
        )
        singletons = members.drop("pivot").withColumn("label", col("doc_id"))
        labelled = _relabel(singletons, "label", labels)
        merged_labels = _find_connected_components(
            find_label_edges(labelled, valid_sets, pivots, similarity)
        )

    all_docs = shingle_sets.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    return _relabel(
        _relabel(all_docs, "component_id", labels), "component_id", merged_labels
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows of the lowest-id document in each cluster, preserving all columns."""
    clusters = near_duplicate_groups(documents, similarity)
    duplicate_ids = materialize(
        clusters.where("doc_id != component_id").select("doc_id")
    ).rows
    return anti_join(documents, col("doc_id").cast("long"), duplicate_ids)


def _get_bucket_members(shingle_sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``signature``, ``doc_id``, ``entry`` and bucket ``pivot`` for each viable member."""
    unique_fraction = 1 - size("shared") / col("n_shingles")
    entry = struct(
        col("unique_share"), "doc_id", col("n_shingles").alias("size"), col("reach")
    )
    prefixes = (
        shingle_sets.withColumn("unique_share", unique_fraction.cast("float"))
        .drop("shared", "sketch")
        .join(duplicates, ["doc_id", "fingerprint"], "left_anti")
    )
    postings = prefixes.select(
        "*", inline(arrays_zip("signatures", "reaches")).alias("signature", "reach")
    ).select("signature", "doc_id", entry.alias("entry"))
    buckets = (
        postings.groupBy("signature")
        .agg(
            F.min("entry").alias("pivot"),
            struct(
                F.min("entry.size").alias("size"), F.max("entry.reach").alias("reach")
            ).alias("loosest"),
            count("*").alias("count"),
        )
        .where("count > 1")
    )
    return (
        skew_join(postings, buckets, ["signature"], "inner")
        .where(are_sizes_compatible(col("entry"), col("loosest")))
        .select("signature", "doc_id", "entry", "pivot")
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """For each ``doc_id``, return the most frequent pivots across its buckets as ``tried``."""
    is_not_pivot = col("doc_id") != col("pivot.doc_id")
    ranked_pivots = sort_array(collect_list(struct("count", "pivot")), asc=False)
    return (
        members.where(is_not_pivot & are_sizes_compatible(col("entry"), col("pivot")))
        .select("doc_id", col("pivot.doc_id").alias("pivot"))
        .repartition("doc_id")
        .groupBy("doc_id", "pivot")
        .count()
        .groupBy("doc_id")
        .agg(F.slice(ranked_pivots["pivot"], 1, _PIVOTS_PER_SET).alias("tried"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the id pairs that meet the similarity threshold, as columns ``a`` and ``b``."""
    pairs = pairs.toDF("a", "b")
    for side in ("b", "a"):
        side_set = struct("n_shingles", "shared").alias(f"{side}_set")
        pairs = skew_join(
            pairs,
            shingle_sets.select(col("doc_id").alias(side), side_set),
            [side],
            "inner",
        )
    overlap = size(array_intersect("a_set.shared", "b_set.shared")).cast("long")
    total_size = col("a_set.n_shingles") + col("b_set.n_shingles")
    meets_threshold = (
        overlap * (100 + similarity.percent) >= total_size * similarity.percent
    )
    return pairs.where(meets_threshold).select("a", "b")


def _find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each edge endpoint as ``node``, with the smallest id in its component as ``label``.

    Edges are mostly many-to-one from ``a`` to ``b``. Contracting each ``a`` into a ``b`` first
    leaves a much smaller graph for the iterative algorithm.
    """
    with materialize(pairs.where("a != b").distinct()) as edges:
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("label"))
        components = connected_components(
            _relabel(_relabel(edges, "a", parents), "b", parents)
        )
        nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
        nodes = _relabel(nodes.withColumn("label", col("node")), "label", parents)
        labelled_nodes = materialize(
            _relabel(nodes, "label", components.toDF("node", "label"))
        )
    with labelled_nodes as nodes:
        min_ids = nodes.groupBy("label").agg(F.min("node")).toDF("node", "label")
        return materialize(_relabel(nodes, "label", min_ids)).rows


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their labels, leaving unlabelled ids unchanged."""
    joined = skew_join(df, labels.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)
