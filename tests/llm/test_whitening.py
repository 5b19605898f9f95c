"""Whitened embeddings against numpy's eigenvectors of the whole covariance."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomlens.llm import queries, whitening


def embeddings(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")


def by_row(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_components_equal_those_of_the_whole_covariance(spark, scratch):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 60)) * np.linspace(1, 0.2, 60)) @ rng.standard_normal((60, 60)) / 8
    odd = [None, [None] * 60, [math.nan] + [0.0] * 59, [math.inf] * 60]
    embeddings(spark, [*vectors, *odd, vectors[0]]).write.parquet(scratch + "/embeddings.parquet")
    got = by_row(queries.whitened_embeddings(spark, scratch))
    x = np.floor(np.array([*vectors, vectors[0]], dtype=np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert set(got) == {*range(700), 704}
    white = np.array([[got[i][k].whitened for k in range(1, 9)] for i in sorted(got)])
    want = (x - sums / n) @ directions / np.sqrt(values)
    want *= np.sign((white * want).sum(axis=0))
    assert np.abs(white - want).max() < 1e-8
    first = got[0][1]
    assert first.n == n and first.identity_error < 1e-9
    assert first.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[0], sums))
    explained = [got[0][k].explained for k in range(1, 9)]
    assert np.allclose(explained, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)


@pytest.mark.parametrize("n, kept", [(1, 0), (2, 1), (4, 3)])
def test_few_vectors_have_few_components(spark, n, kept):
    vectors = np.random.default_rng(n).standard_normal((n, 40))
    model = whitening.fit(embeddings(spark, vectors).select("embedding"), components=8)
    assert (model.n, len(model.eigenvalues)) == (n, kept)


def test_equal_eigenvalues_and_a_dominant_direction(spark):
    vectors = np.concatenate([np.eye(70), -np.eye(70), 1e4 * np.eye(70)[:1], -1e4 * np.eye(70)[:1]])
    df = embeddings(spark, vectors).select("embedding")
    model = whitening.fit(df, components=3)
    assert np.allclose(model.eigenvalues * len(vectors), [2e8 + 2, 2, 2])
    assert whitening.identity_error(df, model) < 1e-8


def test_unusable_vectors_and_other_columns(spark):
    df = embeddings(spark, [[1, 2], [3, 1], None, [1, None], [1, 2, 3], []])
    model = whitening.fit(df.select("embedding"))
    rows = df.withColumn("white", whitening.whitened(F.col("embedding"), model)).orderBy("vec_id").collect()
    assert [r.white is None for r in rows] == [False, False, True, True, True, True]
    assert [r.component for r in rows] == [1] * 6
    assert whitening.fit(df.select("embedding").where("false")) is None


def test_no_embeddings(spark, scratch):
    embeddings(spark, [None]).write.parquet(scratch + "/embeddings.parquet")
    assert queries.whitened_embeddings(spark, scratch).count() == 0
