"""Whitened components against dense linear algebra, and the small solver on awkward matrices."""

import numpy as np
import pytest

from gridspan.llm import whitening
from gridspan.llm.singular import right_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors, parts=5):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "old") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def written(spark, folder, vectors):
    table(spark, vectors).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, folder).toPandas()


def test_equals_dense_algebra(spark, scratch_dir):
    draw = np.random.default_rng(3)
    vectors = list((draw.standard_normal((700, 12)) @ draw.standard_normal((12, 12)) + 5).astype(np.float32))
    # Made up: rows that take no part, a repeated one and one of zeros, which do.
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 3, []]
    used = [*vectors, vectors[0], np.zeros(12)]
    out = written(spark, scratch_dir, [*used, *odd])
    grid = np.floor(1024 * np.array(used, dtype=np.float64)).astype(np.int64) + 100_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert set(out.vec_id) == set(range(n)) and set(out.n) == {n}
    assert out.identity_error.max() < 1e-9
    wide = out.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    expected = centred @ directions[:, :8] / np.sqrt(values[:8])
    signs = np.sign((wide * expected).sum(axis=0))
    assert np.allclose(wide * signs, expected, atol=1e-8)
    assert np.allclose(out.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-10)
    exact = [sum(int(x) ** 2 for x in n * row - sums) for row in grid]
    assert out.groupby("vec_id").deviation.first().tolist() == exact


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_is_nothing_to_return(spark, scratch_dir, vectors):
    assert written(spark, scratch_dir, vectors).empty


def test_fewer_components_than_asked_for(spark, scratch_dir):
    out = written(spark, scratch_dir, [[i, 2 * i, 7] for i in range(20)])
    assert set(out.component) == {1} and np.allclose(out.explained, 1)


def hard_matrices():
    draw = np.random.default_rng(1)
    left, right = (np.linalg.qr(draw.standard_normal((30, 30)))[0] for _ in range(2))
    spread = {
        "graded": 10.0 ** -np.arange(0, 6, 0.2),
        "repeated": np.repeat([5.0, 3.0, 1.0], 10),
        "rank ten": np.repeat([2.0, 0.0], [10, 20]),
        "close": 1 + 1e-9 * np.arange(30),
    }
    found = {name: left @ np.diag(s) @ right for name, s in spread.items()}
    plain = draw.standard_normal((30, 30))
    plain[:, 4] = 0
    return found | {"constant column": plain, "identity": np.eye(7), "zero": np.zeros((4, 4)), "one": np.array([[-3.0]])}


@pytest.mark.parametrize("name", hard_matrices())
def test_solver_on_awkward_matrices(name):
    matrix = hard_matrices()[name]
    squares, vectors = right_vectors(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(squares) == np.linalg.matrix_rank(matrix)
    assert np.allclose(squares, expected[: len(squares)], rtol=1e-6)
    assert np.allclose(vectors @ vectors.T, np.eye(len(squares)), atol=1e-8)
    assert np.allclose(matrix.T @ (matrix @ vectors.T), squares * vectors.T, atol=1e-9 * expected[0])
