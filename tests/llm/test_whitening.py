"""Whitened embeddings against the full eigendecomposition of small made-up tables."""

import numpy as np

from quotelake.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, deviation string").repartition(3)


def check(spark, good, odd=(), components=8, same=1e-6):
    df = table(spark, [v.tolist() for v in good] + list(odd))
    model = whitening.fit(df.select("embedding"), components)
    found = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    x = np.floor(1024 * good).astype(np.int64) + 100000
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    k = len(model.variances)
    assert np.allclose(model.variances, values[:k], rtol=1e-9)
    expected = (x - x.mean(axis=0)) @ directions[:, :k] / np.sqrt(values[:k])
    white = np.array([found[i]["whitened"] for i in range(len(good))])
    assert np.allclose(np.abs(white), np.abs(expected), atol=same)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(k), atol=1e-9) and model.identity_error < 1e-9
    off = [[len(x) * int(v) - int(s) for v, s in zip(row, x.sum(axis=0))] for row in x]
    assert [found[i]["deviation"] for i in range(len(good))] == [sum(o * o for o in row) for row in off]
    assert len(found) == len(good)
    return model


def test_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(2)
    good = rng.standard_normal((300, 20)) * np.linspace(2, 0.5, 20)
    odd = [None, [], [1.0, 2.0], [None] + [0.0] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    assert len(check(spark, good, odd).variances) == 8


def test_more_dimensions_than_the_block_holds(spark):
    rng = np.random.default_rng(3)
    model = check(spark, rng.standard_normal((2000, 90)) * np.linspace(1.5, 1, 90), components=3)
    assert model.components.shape == (90, 3)


def test_vectors_on_a_line_have_one_component(spark):
    good = np.outer(np.arange(30.0), [1, 2, 0, 0])
    assert len(check(spark, good).variances) == 1


def test_no_variance_and_no_vectors(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(same.select("embedding"))
    assert model.n == 3 and [list(r["whitened"]) for r in whitening.whiten(same, model).collect()] == [[]] * 3
    assert whitening.fit(same.limit(0).select("embedding")) is None
    assert whitening.fit(table(spark, [None, [float("nan")]]).select("embedding")) is None
