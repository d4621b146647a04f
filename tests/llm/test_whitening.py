"""Tests for embedding whitening and its eigensolver against dense linear algebra references."""

import numpy as np
import pytest

from seqlytics.llm import queries
from seqlytics.llm.jacobi_davidson import SolverSettings, leading_eigenpairs, minres
from seqlytics.llm.tables import SCHEMAS
from seqlytics.llm.whitening import WhiteningModel, fit_whitening, whiten
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import assert_rows, data_dir, rows, query_to_pandas

SPECTRA = {
    "flat": 1 + 0.5 * np.linspace(1, 0, 400),
    "falling": 1 / np.arange(1, 401),
    "tied": np.array([5, 5, 5, 2, 2] + [1] * 395, float),
    "dominated": np.append(1e12, np.linspace(2, 1, 399)),
    "tiny": 1e-30 / np.arange(1, 401),
}


def test_minres_solves_separate_indefinite_system_per_column():
    rng = np.random.default_rng(0)
    matrix = np.cov(rng.standard_normal((9, 30)))
    rhs = rng.standard_normal((9, 3))
    shifts = np.array([0.0, 1, 7])
    rhs[:, 2] = 0

    def matmul(columns):
        return matrix @ columns - shifts * columns

    residual_norms = [
        np.linalg.norm(matmul(minres(matmul, rhs, steps)) - rhs, axis=0)
        for steps in range(13)
    ]
    assert (np.diff(residual_norms, axis=0) < 1e-12).all() and residual_norms[
        -1
    ].max() < 1e-10


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision_in_small_subspace(name):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((400, 400))).Q
    factor = basis * np.sqrt(SPECTRA[name])
    block_widths = []

    def matmul(columns):
        block_widths.append(columns.shape[1])
        return factor @ (factor.T @ columns)

    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        matmul, 400, 4, SolverSettings(guards=4, max_blocks=6)
    )
    assert max(block_widths) <= 48
    np.testing.assert_allclose(eigenvalues, SPECTRA[name][:4], rtol=1e-9)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-14)
    assert (
        np.linalg.norm(matmul(eigenvectors) - eigenvectors * eigenvalues, axis=0).max()
        < 1e-13 * eigenvalues[0]
    )


@pytest.mark.parametrize("size, rank", [(1, 1), (3, 3), (50, 0), (50, 2)])
def test_eigenpairs_exclude_zero_variance_directions(size, rank):
    factor = np.random.default_rng(2).standard_normal((size, rank))
    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        lambda columns: factor @ (factor.T @ columns), size, 4
    )
    assert eigenvectors.shape == (size, rank)
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(factor.T @ factor)[::-1])


def assert_whitened(result_df, vectors: dict[int, list[float]]) -> None:
    quantized = {
        vec_id: np.floor(256 * np.array(vector, np.float32).astype(float))
        for vec_id, vector in vectors.items()
    }
    unique_points = np.unique(list(quantized.values()), axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    actual = result_df.orderBy("vec_id", "component").toPandas()
    points = np.array([quantized[vec_id] for vec_id in sorted(quantized)])
    assert actual["vec_id"].tolist() == np.repeat(sorted(quantized), 4).tolist()
    assert actual["component"].tolist() == [1, 2, 3, 4] * len(points) and set(
        actual["n"]
    ) == {len(unique_points)}
    scaled_deviations = (
        len(unique_points) * points.astype(int) - unique_points.astype(int).sum(axis=0)
    ).astype(object)
    assert (
        actual["deviation"][::4].tolist() == (scaled_deviations**2).sum(axis=1).tolist()
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ eigenvectors[:, :4]
        / np.sqrt(variances[:4])
    )
    whitened = actual["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual["explained"],
        np.tile(variances[:4] / variances.sum(), len(points)),
        rtol=1e-11,
    )
    assert (
        actual["identity_error"].nunique() == 1 and actual["identity_error"][0] < 1e-11
    )


def test_query_matches_dense_eigendecomposition(spark):
    embeddings_pdf = query_to_pandas("FROM embeddings", data_dir("sf0.01"))
    assert_whitened(
        queries.whitened_embeddings(spark, data_dir("sf0.01")),
        dict(zip(embeddings_pdf.vec_id, embeddings_pdf.embedding)),
    )


def test_query_fits_on_distinct_vectors_and_drops_invalid_rows_with_large_mean(
    spark, tmp_path
):
    points = (30_000 + np.random.default_rng(3).standard_normal((40, 6))).tolist()
    valid_vectors = dict(enumerate([*points, *[points[0]] * 30]))
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([value, *points[0][1:]] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    records = [
        (vec_id, vector, None)
        for vec_id, vector in (*valid_vectors.items(), *enumerate(invalid_vectors, 100))
    ]
    create_small_dataframe(spark, records, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_whitened(queries.whitened_embeddings(spark, str(tmp_path)), valid_vectors)


def test_whiten_preserves_all_rows_and_columns(spark):
    records = [
        (1, [0.5, 0.25], 0),
        (1, [0.5, 0.25], 0),
        (None, [0.5, -0.25], None),
        (3, None, 0),
        (4, [1.0], 0),
    ]
    df = add_conflicting_columns(
        create_small_dataframe(spark, records, SCHEMAS["embeddings"]),
        "vector",
        "whitened",
        "rows",
    )
    model = fit_whitening(df, 2)
    assert model.explained.tolist() == pytest.approx([1])
    expected = [(1, [1.0]), (1, [1.0]), (None, [-1.0]), (3, None), (4, None)]
    assert_rows(whiten(df, model).select("vec_id", "whitened"), expected)
    assert_conflicting_columns_preserved(whiten(df, model))


@pytest.mark.parametrize(
    "records", [[], [(1, None, 0)], [(1, [0.1, 0.2], 0), (2, [0.1, 0.2], 0)]]
)
def test_query_returns_no_components_for_zero_variance_input(spark, tmp_path, records):
    create_small_dataframe(spark, records, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


@pytest.mark.parametrize("size, components", [(5, 2), (0, 0)])
def test_loaded_model_matches_original_on_new_vectors(
    spark, tmp_path, size, components
):
    rng = np.random.default_rng(4)
    model = WhiteningModel(
        size,
        rng.random(size),
        rng.random((size, components)),
        rng.random(components),
        3.0,
        1e-15,
    )
    model.save(spark, f"{tmp_path}/model")
    loaded_model = WhiteningModel.load(spark, f"{tmp_path}/model")
    for name, value in vars(model).items():
        np.testing.assert_array_equal(getattr(loaded_model, name), value, strict=True)
    new_df = create_small_dataframe(spark, [(1, [1.0] * 5, 0)], SCHEMAS["embeddings"])
    expected = model.transform(np.ones(size)).tolist() if size else None
    assert_rows(whiten(new_df, loaded_model).select("whitened"), [(expected,)])
