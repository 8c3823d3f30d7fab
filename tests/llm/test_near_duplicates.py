"""The near-duplicate join against all pairs, and components against union-find."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clinlake.llm import near_duplicates as near_duplicates_module
from clinlake.llm.components import components
from clinlake.llm.near_duplicates import JaccardJoin, near_duplicates
from clinlake.llm.tables import read_table


def brute(docs, threshold=0.8):
    """(doc_id, smallest doc_id of the class, links) of every row."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {text} - {None})
    parent, links = {d: d for d, _ in docs}, Counter()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_shingle = {}
    for i, s in enumerate(sets):
        common = Counter(j for x in s for j in by_shingle.get(x, ()))
        for j, n in common.items():
            if n >= threshold * len(s | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(docs[i][0]), root(docs[j][0])))
                parent[b] = a
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    return sorted((d, root(d), links[i]) for i, (d, _) in enumerate(docs))


def result(df, settings=JaccardJoin()):
    return sorted(tuple(r) for r in near_duplicates(df, settings).collect())


def test_documents_table(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    assert result(docs) == brute([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("block", [7, 256])
def test_large_group_and_odd_rows(spark, block):
    # Made-up texts: one group of edited copies, exact copies, nulls, empty and short texts, and a repeated row.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    rows = [(100 + i, " ".join(rng.choice([w, w, w, w, w, w, w, w, w, w, w, w, w, w, w, w, w, w, w, "x"]) for w in base)) for i in range(90)]
    rows += [(300 + i, "Same text, many times over.") for i in range(40)]
    rows += [(1, None), (2, None), (3, ""), (4, ""), (5, "?!"), (6, "one"), (7, "One."), (8, "two words"), (9, "a b c d e f g"), (9, "a b c d e f g")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, links int").repartition(5)
    assert result(df, JaccardJoin(block=block)) == brute(rows)
    assert result(df.limit(0)) == []


def test_only_texts_that_share_a_band_are_compared(spark, monkeypatch):
    # Made-up pages: a chain in which each has most of its boilerplate in common with the next, far from the threshold.
    rows = [(i, " ".join(f"w{k}" for k in range(20 * i, 20 * i + 80))) for i in range(120)]
    rows += [(500 + i, rows[i][1] + " end") for i in range(0, 120, 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    settings = JaccardJoin()
    keyed = pa.Table.from_batches(near_duplicates_module._band_keys(iter([pa.record_batch({"a": [r[0] for r in rows], "b": [0] * len(rows), "text": [r[1] for r in rows]})]), settings))
    bands = Counter(b for keys in keyed["bands"].to_pylist() for b in keys)
    assert sum(n * (n - 1) // 2 for n in bands.values()) < 1200 < len(rows) ** 2 / 2
    assert result(df) == brute(rows)


def test_pruning_keeps_likely_pairs():
    s = JaccardJoin()
    assert s.least_matches(24) < 0.8 * 24 < 24
    assert s.least_matches(240) > 0.6 * 240


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 200)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    parent = {n: n for e in edges for n in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    linked = {n for a, b in edges if a != b for n in (a, b)}
    rng.shuffle(edges)
    got = components(spark.createDataFrame([*edges, (None, 5), edges[0]], "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, root(n)) for n in linked)
