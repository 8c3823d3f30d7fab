"""Vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.llm import vector_search
from clinlake.llm.vector_search import block_top_k, nearest_embeddings, top_k


def brute(rows, queries, k):
    out = set()
    for i, q in queries:
        scored = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i and len(v) == len(q))
        out |= {(i, n, j, -s) for n, (s, j) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [1, 3, 300, 10**6])
def test_block_is_exact(spread):
    rng = np.random.default_rng(spread)
    v = rng.integers(-spread, spread + 1, (700, 12))
    v[100:300] = v[0]
    found = block_top_k(v[:40], np.arange(40), v, np.arange(700), 5)
    rows = list(enumerate(v))
    assert {(q, i, s) for q, i, s in found} == {(q, i, s) for q, _, i, s in brute(rows, rows[:40], 5)}


def test_blocks_and_sizes(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 9, 3 + i % 2).tolist()) for i in range(150)] + [(150, [1] * 9)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k(df, F.col("vec_id") % 5 == 0, 4).collect()}
    assert got == brute(rows, [r for r in rows if r[0] % 5 == 0], 4)
    assert top_k(df.limit(0), F.col("vec_id") % 5 == 0, 4).count() == 0


def test_embeddings_table(spark, tmp_path):
    # Made-up vectors: null, empty, with null or non-finite components, and equal ones.
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=4).astype("f4").tolist()) for i in range(120)] + [(i, [0.5, -0.5, 0.25, 0.1]) for i in range(120, 140)]
    bad = [(150, None), (200, []), (250, [1.0, None, 0.0, 0.0]), (300, [float("nan")] * 4), (350, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4)]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = [(i, np.floor(np.array(v, "f4").astype("f8") * 256).astype(int)) for i, v in good]
    assert {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()} == brute(rows, [r for r in rows if r[0] % 50 == 0], 5)
