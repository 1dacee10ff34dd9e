import numpy as np
import pytest

from scenelake.llm.eigen_interval import count_above, largest_eigenpairs
from scenelake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


@pytest.mark.parametrize("values", [[9, 4, 2, 1, 0.5, 0], [3, 3, 3, 3, 3, 3], [5, 1, 1, 1, 1, 1, 1, 1], [1, 0, 0], [7], [1, 1 - 1e-9, 0.5, 0.5 - 1e-7, 0.5 - 2e-7, 0.1], range(1, 80)])
def test_eigenpairs_equal_those_the_matrix_is_built_from(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    middle = values.mean() * 1.01
    assert count_above(matrix, middle) == (values > middle).sum()
    found, axes = largest_eigenpairs(matrix, 4)
    want = values[values > 0]
    assert len(found) >= min(4, len(want)) and np.allclose(found, want[:len(found)], rtol=1e-12, atol=1e-13)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * values.max() and np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)


def test_whitened_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    rows = [(i, x.tolist(), 1, "a") for i, x in enumerate(data)] + [(1000 + i, data[0].tolist(), 1, "a") for i in range(200)]
    odd = [(2000, None, 1, "a"), (2001, [], 1, "a"), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "a"), (2003, [float("nan")] * 6, 1, "a"), (2004, [float("-inf")] * 6, 1, "a"), (2005, [1.0] * 5, 1, "a")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas().sort_values(["id", "component"])
    assert got["id"].tolist() == [i for i, *_ in rows for _ in range(4)] and (got["n"] == 300).all()

    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - fit.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign(whitened[0] * want[0]), want, atol=1e-9)
    assert got["deviation"].to_numpy()[::4].tolist() == ((300 * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"].to_numpy()[:4], values[::-1][:4] / values.sum()) and got["identity_error"].max() < 1e-9


def test_vectors_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "a")] * 3, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "a"), (2, [2.0, 2.0], 1, "a")], SCHEMA)).collect()
    assert sorted((r.id, r.component, abs(r.whitened)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
