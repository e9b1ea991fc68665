"""Whitening against a dense eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from tickcast.llm import queries
from tickcast.llm.whitening import Spectrum, with_whitened

SCHEMA = "vec_id long, embedding array<float>, n long, components string, sums double"
BAD = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0]]


def made(rng, n, size):
    return (rng.standard_normal((n, size)) * np.linspace(0.2, 2, size)) @ np.linalg.qr(rng.standard_normal((size, size)))[0]


def table(spark, vectors, parts=40):
    return spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def dense(x, k):
    """Whitened components and explained shares of the rows of ``x``."""
    x = x - x.mean(0)
    values, basis = np.linalg.eigh(x.T @ x / len(x))
    return x @ basis[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1][:k] / values.sum()


def same_but_for_signs(found, expected):
    signs = np.sign((found * expected).sum(0))
    return np.allclose(found * signs, expected, atol=1e-6)


@pytest.mark.parametrize("shape", [(60, 7), (5, 12), (1, 3), (300, 1)])
def test_spectra_follow_and_merge_scatter_matrices(shape):
    x = np.round(made(np.random.default_rng(3), *shape) * 50) + 1000
    x = np.vstack([x, x[:2], x[:1]])
    first, second = Spectrum(shape[1]), Spectrum(shape[1])
    for row in x[::2]:
        first.add(row)
    for row in x[1::2]:
        second.add(row)
    first.merge(second)
    centred = x - x.mean(0)
    np.testing.assert_allclose(first.basis * first.values @ first.basis.T, centred.T @ centred, atol=1e-9 * len(x) * 1e4)
    np.testing.assert_allclose(first.basis.T @ first.basis, np.eye(shape[1]), atol=1e-12)
    assert first.n == len(x) and (first.sums == x.sum(0)).all()


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(8)
    three, two = made(rng, 200, 3).astype(np.float32), made(rng, 50, 2).astype(np.float32)
    three = np.vstack([three, three[:5]])
    found = with_whitened(table(spark, [*three.tolist(), *two.tolist(), *BAD]), "embedding", components=2, into="w")
    assert found.columns == ["vec_id", "embedding", "n", "components", "sums", "w"]
    rows = sorted(found.collect())
    assert [r["vec_id"] for r in rows] == list(range(len(three) + len(two)))
    for x, part in ((three, rows[: len(three)]), (two, rows[len(three) :])):
        expected, explained = dense(x.astype(float), 2)
        assert same_but_for_signs(np.array([r["w"]["components"] for r in part]), expected)
        np.testing.assert_allclose(part[0]["w"]["explained"], explained, rtol=1e-9)
        assert part[0]["w"]["n"] == len(x) and part[0]["w"]["identity_error"] < 1e-9


def test_equal_vectors_have_no_components_and_no_vectors_no_rows(spark):
    (only,) = {(tuple(r["w"]["components"]), r["w"]["identity_error"]) for r in with_whitened(table(spark, [[1.0, 2.0]] * 5), "embedding", into="w").collect()}
    assert only == ((), None)
    assert with_whitened(table(spark, BAD), "embedding", into="w").count() == 0
    assert with_whitened(table(spark, []), "embedding").columns[-1] == "whitened"


def test_embedding_job_counts_steps_exactly(spark, tmp_path):
    vectors = made(np.random.default_rng(4), 90, 10).astype(np.float32)
    table(spark, [*vectors.tolist(), *BAD], 6).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert list(rows.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    steps = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    expected, explained = dense(steps.astype(float), 8)
    assert same_but_for_signs(rows.whitened.to_numpy().reshape(90, 8), expected)
    np.testing.assert_allclose(rows.explained.to_numpy().reshape(90, 8), np.tile(explained, (90, 1)), rtol=1e-9)
    deviations = [sum((90 * int(c) - int(t)) ** 2 for c, t in zip(row, steps.sum(0))) for row in steps]
    assert rows.deviation[rows.component == 1].tolist() == deviations
    assert set(rows.n) == {90} and rows.identity_error.max() < 1e-9
    assert [str(t) for t in rows.dtypes[1:4]] == ["int32", "int64", "int64"]
