"""The prefix tree of conversations against one built from dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from clinlake.llm import conversation_trie
from clinlake.llm.conversation_trie import double_array, prefix_tree, turn_levels


def brute(turns, ids=()):
    convs = {c: [] for c in ids if c is not None}
    for c, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[1] is not None, t[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, seq in convs.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}

    def below(n):
        return [n] + [x for m in children[n] for x in below(m)]

    out = []
    for n, cs in members.items():
        ends = ",".join(str(c) for c in sorted(cs) if len(convs[c]) == len(n))
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(n) if m)
        leaves = sum(not children[m] for m in below(n))
        parent = min(members[n[:-1]]) if n else None
        out.append((min(cs), len(n), parent, len(cs), len(children[n]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed, n):
    """Random chats with few different turns, so that many begin alike; some columns are null."""
    rng = random.Random(seed)
    texts = ["", None, "hi", "héllo 😀", "ok", "a" * 50]
    return [(c * 37 % 20011, t or None, rng.choice(["user", None]), rng.choice(texts[: 2 + c % 5])) for c in range(n) for t in range(rng.randint(1, 7))]


@pytest.mark.parametrize("shard", [500_000, 60])
def test_tree(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    monkeypatch.setattr(conversation_trie, "LISTED", 64)
    rng = random.Random(1)
    turns = made_up_turns(3, 150) + [(c, t, "user", "same") for c in range(30_000, 30_300) for t in range(3)]
    turns += [(40_000, t, "user", str(t % 9)) for t in range(300)] + [(None, 0, "user", "lost")]
    ids = [50_000, 50_001, 0, None]
    rng.shuffle(turns)
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, key string")
    got = prefix_tree(df, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(turns, ids)


def test_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
    only = prefix_tree(spark.createDataFrame([], schema), spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == brute([], [5, 7])


def test_double_array():
    rng = np.random.default_rng(8)
    lengths = rng.integers(0, 9, 3000)
    turns = rng.zipf(1.3, lengths.sum()) % 5000
    trie, labels = double_array(turns, lengths)
    at, paths, found = np.zeros(3000, np.int64), [()] * 3000, {(): 0}
    for going, here in turn_levels(labels[turns], lengths):
        at[going] = trie.step(at[going], here)
        for i, label in zip(going, here):
            paths[i] += (label,)
            assert found.setdefault(paths[i], at[i]) == at[i] > 0
    assert len(set(found.values())) == len(found) == (trie.check >= 0).sum()
    assert trie.end < 3 * len(found)
    assert trie.step(np.array([0]), np.array([4999_999])) == -1
