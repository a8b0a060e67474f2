"""Tests for text statistics against plain Python, and outlier detection against labels and known mixtures."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from touchline.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from touchline.llm.queries import quality_outliers
from touchline.llm.robust import chi_square_quantile, fit_mcd


def reference_statistics(doc_id, text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def assert_statistics(assessed, rows):
    actual = to_multiset(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS), row.base_failed)
        for row in assessed
    )
    assert actual == to_multiset(reference_statistics(*row) for row in rows)
    assert not any(row.kept and row.base_failed for row in assessed)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1e6, 8e5, 0], [8e5, 1e6, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([0, 5000, 7], covariance, 2000)
    outliers = rng.normal([4000, 1000, 7], [100, 100, 0], (1000, 3))
    groups = {
        "clean": inliers,
        "mixed": np.vstack([inliers, outliers]),
        "single": inliers[:1],
    }
    rows = [
        (name, point)
        for name, points in groups.items()
        for point in points.astype(int).tolist()
    ]
    points_df = spark.createDataFrame(rows, "group string, point array<int>")
    fits = {row.group: row for row in fit_mcd(points_df, 3, min_spread=1).collect()}
    assert {name: fit.size for name, fit in fits.items()} == {
        k: len(v) for k, v in groups.items()
    }
    for name in ("clean", "mixed"):
        assert fits[name].centre == pytest.approx([0, 5000, 7], abs=100)
        fitted_covariance = np.linalg.inv(np.reshape(fits[name].precision, (3, 3)))
        assert fitted_covariance == pytest.approx(covariance, rel=0.15, abs=10)


def test_mcd_matches_exhaustive_search_on_small_groups(spark):
    def covariance_determinant(subset):
        return np.linalg.det(np.cov(np.transpose(subset), bias=True) + np.eye(2))

    rng, groups = np.random.default_rng(2), {}
    for name in map(str, range(20)):
        inliers = rng.normal(size=(7, 2)) @ rng.normal(0, 300, (2, 2))
        groups[name] = (
            np.vstack([inliers, rng.normal(0, 30_000, (5, 2))]).astype(int).tolist()
        )
    rows = [(name, point) for name, points in groups.items() for point in points]
    points_df = spark.createDataFrame(rows, "group string, point array<int>")
    fits = fit_mcd(points_df, 2, min_spread=1, tolerance=1e-9, refit=False).collect()
    best_subsets = {
        name: min(combinations(points, 7), key=covariance_determinant)
        for name, points in groups.items()
    }
    # Concentration steps (C-steps) can converge to a local minimum.
    assert (
        sum(
            np.allclose(fit.centre, np.mean(best_subsets[fit.group], axis=0))
            for fit in fits
        )
        >= 18
    )


def test_rejects_correlation_outliers_regardless_of_group_size(documents):
    rng = random.Random(3)

    def make_text(n_capitals, n_commas):
        words = enumerate(generate_words(rng, 400))
        return " ".join(
            (w.title() if i < n_capitals else w) + "," * (i < n_commas)
            for i, w in words
        )

    rows, outlier_ids = [], set()
    for size in (1, 49, 50, 150):
        for count in (rng.randrange(60, 340) for _ in range(size - 1)):
            rows.append((len(rows), make_text(count, count), "en", str(size)))
        outlier_ids.add(len(rows))
        rows.append((len(rows), make_text(150, 250), "en", str(size)))
    assessed = assess_quality(documents(rows)).collect()
    assert {row.doc_id for row in assessed if not row.kept} == outlier_ids


def test_sample_matches_reference_statistics_and_labels(
    spark, sample_dir, sample_texts
):
    assessed = quality_outliers(spark, sample_dir).collect()
    assert_statistics(assessed, sample_texts)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    confusion_matrix = Counter(
        (quality_by_id.get(r.doc_id), r.kept) for r in assessed if not r.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_baseline_is_per_source_and_not_biased_by_duplicates(documents):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 150), "en", "news") for i in range(80)]
    rows += [(i, generate_text(rng, 150).upper(), None, None) for i in range(100, 160)]
    expected_ids = {row[0] for row in rows} | {200}
    uppercase_text = generate_text(rng, 150).upper()
    rows += [(i, uppercase_text, "en", "news") for i in range(300, 500)]
    rows += [
        (i, f"{uppercase_text} {generate_text(rng, 3)}", "en", "news")
        for i in range(500, 700)
    ]
    rows += [
        (200, generate_text(rng, 150), "en", "tiny"),
        (201, generate_text(rng, 150).upper(), "en", "tiny"),
    ]
    df = with_conflicting_columns(documents(rows))
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert {row.doc_id for row in filtered_df.collect()} == expected_ids


@pytest.mark.parametrize("count", [25, 0], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, count):
    rng = random.Random(2)
    fragments = ["a ", "b ", "#\n"]
    repetitive_texts = (
        "".join(rng.choices(fragments, [9, 5, 1], k=3 * i)) for i in range(count)
    )
    rows = [*enumerate(repetitive_texts), *edge_case_rows()[:count]]
    assessed = assess_quality(with_conflicting_columns(documents(rows))).collect()
    assert_statistics(assessed, rows)
    assert all(
        row.kept != row.base_failed == (row.distance is None) for row in assessed
    )


def test_filter_preserves_edge_case_rows_without_shuffling_text(documents, configure):
    rows = [*edge_case_rows(), *((i, f"too short {i}") for i in range(5000))]
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    filtered_df = filter_by_quality(documents(rows)).select("doc_id", "text")
    assert to_multiset(filtered_df.collect()) == to_multiset(
        row for row in rows if not reference_statistics(*row)[-1]
    )
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
