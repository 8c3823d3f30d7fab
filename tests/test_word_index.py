"""Ranked search over the index of words and the index of all terms against the scores of all documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from clinlake.operators import retrieval as r, word_index
from clinlake.operators.block_index import pack_index
from clinlake.plans.search import Corpus, ranked_search


@pytest.mark.parametrize("rows", [32_768, 50])
def test_ranks_equal_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(word_index, "DOCUMENTS", rows)
    rng = random.Random(11)
    words = ["ward", "urgent", "home", "été", "transfer"]
    texts = [" ".join([*rng.choices(words, k=rng.randint(0, 4)), *rng.choices(["2150", "07", "x1"], k=rng.randint(0, 2))]) for _ in range(400)]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "document_id string, text string")
    asked = [(i, " ".join(rng.choices([*words, *words, "2150", "unknown"], k=rng.randint(0, 4))), rng.choice([1, 5, 200])) for i in range(60)]
    asked = spark.createDataFrame(asked, "query_id long, query_text string, depth int")

    postings, vocab, n = r.tfidf_index(docs)
    norms = postings.groupBy("document_id").agg(F.max("norm").alias("norm"))
    corpus = Corpus(docs, postings, pack_index(postings, docs, n), word_index.pack_words(docs, norms, n), vocab, n, "")
    got = {(h.query_id, h.rank, h.document_id): h.score for h in ranked_search(corpus, asked).collect()}

    weights: dict[str, dict[str, float]] = {}
    for p in postings.collect():
        weights.setdefault(p.term, {})[p.document_id] = p.weight
    wanted: dict[int, list[tuple[str, float]]] = {}
    for v in r.query_vectors(asked, vocab).collect():
        wanted.setdefault(v.query_id, []).append((v.term, v.wq))
    expected = {}
    for q in asked.collect():
        scores = {f"d{i}": 0.0 for i in range(len(texts))}
        for term, wq in wanted.get(q.query_id, []):
            for d, w in weights[term].items():
                scores[d] += w * wq
        best = sorted(scores, key=lambda d: (-round(scores[d], 6), d))[: q.depth]
        expected |= {(q.query_id, rank, d): scores[d] for rank, d in enumerate(best, 1)}
    assert got == pytest.approx(expected, abs=1e-9)


def test_documents_of_equal_words_are_summed_once():
    texts = ["ward 0 0"] * 500 + ["ward home 0"] * 500
    documents = pa.table({"document_id": [f"d{i:04d}" for i in range(1000)], "words": texts, "norm": np.linspace(2.0, 3.0, 500).tolist() * 2})
    index = word_index._Words(word_index._pack(documents))
    assert index.sizes.tolist() == [500, 500]
    assert len(index.places) == 4
    places, scores = index.best(np.array([index.terms["home"]]), np.array([1.0]), 2, 0)
    assert places.tolist() == [500, 501] and scores[0] == 0.5
