"""Tests for whitening against a direct eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from touchline.llm.lanczos import leading_singular_pairs
from touchline.llm.queries import whitened_embeddings
from touchline.llm.whitening import fit_whitening, identity_error, whiten

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0, None, 2.0],
    [math.nan, 1.0, 2.0],
    [1.0, 2.0, -math.inf],
]
SPECTRA = {
    "close": np.linspace(1.01, 1, 48),
    "steep": np.logspace(0, -9, 48),
    "repeated": np.repeat([3.0, 2.0, 1.0], 16),
    "repeated among many": np.append([9.0] * 3, 0.7 ** np.arange(197)),
    "low rank": np.append(np.linspace(2, 1, 40), np.zeros(24)),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_bidiagonalisation_finds_leading_singular_pairs(name):
    rng = np.random.default_rng(1)
    spectrum = SPECTRA[name]
    passes = []
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(spectrum))))[0]
        for n in (300, len(spectrum))
    )
    matrix = left * spectrum @ right.T

    def compute_products(w):
        passes.append(u := matrix @ w)
        return u @ u, u @ matrix

    eigenvalues, eigenvectors = leading_singular_pairs(
        compute_products, len(spectrum), spectrum @ spectrum, 20
    )
    assert eigenvalues == pytest.approx(spectrum[:20] ** 2, rel=1e-12, abs=1e-13)
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(20), abs=1e-13)
    assert eigenvectors @ matrix.T @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=1e-12
    )
    assert len(passes) <= 100


def test_sample_matches_eigendecomposition(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    n, scaled = len(x), len(x) * x - x.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(scaled.T / n, bias=True))
    expected = (scaled / n @ eigenvectors / np.sqrt(variances))[:, :-33:-1]

    result = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(n, 32) for name in result.column_names
    }
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == np.square(scaled).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-9
    assert np.allclose(
        actual["explained"], variances[:-33:-1] / variances.sum(), 1e-12, 0
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    coplanar_points = (
        np.random.default_rng(2).normal(size=(60, 2)) @ [[1.0, 2, 3], [0, 1, 1]] + 1e6
    )
    vectors = [*coplanar_points.tolist(), *[coplanar_points[0].tolist()] * 30]
    rows = [
        (None if i % 7 else 1, vector)
        for i, vector in enumerate(vectors + INVALID_EMBEDDINGS)
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    df = df.withColumns({name: df.row for name in ("vector", "whitened")})
    model = fit_whitening(df)
    assert model.count == 90
    expected = np.linalg.eigvalsh(np.cov(np.transpose(vectors), bias=True))[:0:-1]
    assert model.variances == pytest.approx(expected)
    result_df = whiten(df, model)
    assert result_df.columns == df.columns
    whitened = [row.whitened for row in result_df.collect()]
    assert whitened[90:] == [None] * len(INVALID_EMBEDDINGS)
    assert np.cov(np.transpose(whitened[:90]), bias=True) == pytest.approx(
        np.eye(2), abs=1e-9
    )
    assert identity_error(df, model) < 1e-9 < 0.1 < identity_error(df.limit(1), model)


@pytest.mark.parametrize(
    "vectors, deviations",
    [
        ([], []),
        ([None, []], []),
        ([[0.1, 0.2]] * 3, []),
        ([[0.0], [1.0], [1e300], [math.nan], None], [64**2] * 2),
        ([[0.0], [1e15]], [None] * 2),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [256**2] * 8),
    ],
    ids=["empty", "unusable", "equal", "odd", "huge", "tied"],
)
def test_handles_edge_cases(spark, tmp_path, vectors, deviations):
    df = spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA).coalesce(1)
    with_conflicting_columns(df).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whitened_embeddings(spark, str(tmp_path)).collect()
    assert [row.deviation for row in result] == deviations
    assert all(row.identity_error < 1e-12 for row in result)
