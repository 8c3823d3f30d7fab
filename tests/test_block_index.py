"""Search over the packed index against the scores of all documents."""

from __future__ import annotations

import random

import pytest

from clinlake.operators import block_index, retrieval as r
from clinlake.operators.block_index import pack_index, query_blocks, search_index


@pytest.mark.parametrize("documents, queries", [(2048, 1024), (40, 7)])
def test_ranks_equal_brute_force(spark, monkeypatch, documents, queries):
    monkeypatch.setattr(block_index, "DOCUMENTS", documents)
    monkeypatch.setattr(block_index, "QUERIES", queries)
    rng = random.Random(5)
    words = ["ward", "urgent", "home", "été", "x1", "transfer", "elective", "zz"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(300)]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "document_id string, text string")
    asked = [(i, " ".join(rng.choices([*words, "unknown"], k=rng.randint(0, 4))), rng.choice([1, 5, 200])) for i in range(60)]
    asked = spark.createDataFrame(asked, "query_id long, query_text string, depth int")

    postings, vocab, n = r.tfidf_index(docs)
    vectors = r.query_vectors(asked, vocab)
    packed = query_blocks(asked.select("query_id", "depth"), vectors, asked.count())
    got = {(h.query_id, h.rank, h.document_id) for h in search_index(pack_index(postings, docs, n), packed, r.MAX_DEPTH).collect()}

    weights: dict[str, dict[str, float]] = {}
    for p in postings.collect():
        weights.setdefault(p.term, {})[p.document_id] = p.weight
    wanted: dict[int, list[tuple[str, float]]] = {}
    for v in vectors.collect():
        wanted.setdefault(v.query_id, []).append((v.term, v.wq))
    expected = set()
    for q in asked.collect():
        scores = {f"d{i}": 0.0 for i in range(len(texts))}
        for term, wq in wanted.get(q.query_id, []):
            for d, w in weights[term].items():
                scores[d] += w * wq
        best = sorted(scores, key=lambda d: (-round(scores[d], 6), d))[: q.depth]
        expected |= {(q.query_id, rank, d) for rank, d in enumerate(best, 1)}
    assert got == expected


def test_blocks_are_skipped():
    import pyarrow as pa

    postings = pa.table({"block": pa.array([0, 0], pa.int32()), "document_id": ["a", "b"], "term": ["t", "u"], "weight": [0.5, 0.25]})
    block = block_index._Block(block_index._pack(postings).to_batches()[0])
    assert block.best(["t"], [1.0], 1, 600_000) is None
    assert block.best(["t", "u"], [1.0, 1.0], 1, 0)[2].tolist() == [500_000]


def test_a_task_returns_only_the_best_of_all_its_blocks():
    import pyarrow as pa

    def row(block, weights):
        postings = {"block": pa.array([block] * len(weights), pa.int32()), "document_id": [f"{block}-{i}" for i in range(len(weights))]}
        packed = block_index._pack(pa.table(postings | {"term": ["t"] * len(weights), "weight": weights}))
        asked = [[{"query_id": 1, "depth": 2, "terms": ["t"], "weights": [1.0]}]]
        return packed.append_column("query_block", pa.array([0])).append_column("queries", pa.array(asked)).combine_chunks().to_batches()[0]

    found = pa.Table.from_batches(block_index._search(iter([row(0, [0.5, 0.1, 0.3]), row(1, [0.2, 0.4]), row(2, [0.4])])))
    assert found["document_id"].to_pylist() == ["0-0", "1-1"]


def test_index_tasks_follow_the_text_and_share_common_terms(spark, monkeypatch):
    monkeypatch.setattr(r, "TASK_CHARACTERS", 100)
    docs = spark.createDataFrame([(f"d{i}", f"ward x{i}") for i in range(300)], "document_id string, text string")
    assert r.document_term_counts(docs).rdd.getNumPartitions() >= 20
    postings, _, _ = r.tfidf_index(docs)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Only the join of rare terms sorts.
        assert "BroadcastHashJoin" in postings.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert postings.count() == 3 * 300


def test_tasks_that_weigh_terms_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(r, "TASK_COUNTS", 30)
    docs = spark.createDataFrame([(f"d{i}", f"ward x{i}") for i in range(300)], "document_id string, text string")
    postings, _, _ = r.tfidf_index(docs)
    assert postings.rdd.getNumPartitions() == 30
