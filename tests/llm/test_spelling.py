"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from clinlake.llm import spelling
from clinlake.llm.spelling import letter_runs, one_error_pairs, spelling_variants


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def brute(words, length, count, ratio):
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= length).items() if c >= count}
    near = {w: [v for v in n if one_error(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def made_up_words(seed: int, letters: str, sizes: tuple[int, int], n: int) -> list[str]:
    rng = random.Random(seed)
    some = {"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(n)}
    return [w for w in sorted(some) for _ in range(rng.choice([1, 2, 3, 25, 40, 500]))]


@pytest.mark.parametrize("letters, sizes", [("ab", (1, 9)), ("aé😀", (2, 7)), ("abcdefgh", (3, 5))])
def test_pairs_of_a_block(letters, sizes):
    words = sorted(set(made_up_words(1, letters, sizes, 300)))
    i, j = one_error_pairs(words)
    expected = {(a, b) for a in range(len(words)) for b in range(len(words)) if one_error(words[a], words[b]) and len(words[b]) >= len(words[a])}
    assert len(i) == len(expected) and set(zip(i.tolist(), j.tolist())) == expected


@pytest.mark.parametrize("most", [4096, 7])
def test_variants(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST", most)
    words = made_up_words(2, "abc", (5, 9), 600)
    long = "x" * 300
    words += [None, "", long, long, long[:-1] + "y", long[:-1] + "y", long + "x", long + "x"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = spelling_variants(df, 7, 2, 10).collect()
    expected = brute(words, 7, 2, 10)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r.form and r.root != r.form for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs(spark):
    # Made-up text: only A to Z are lower-cased, and other letters end a run.
    df = spark.createDataFrame([("Éa ÀBÿ-x9Zœu",), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(letter_runs(df.text)).collect()] == [["Éa", "Àbÿ", "x", "z", "u"], None, []]
