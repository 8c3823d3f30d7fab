"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from clinlake.llm.vector_duplicates import Codes, CosineJoin, near_duplicate_vectors


def brute(rows, threshold=0.98):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    ids = [r[0] for r in rows]
    links = [[] for _ in rows]
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            w, other = rows[j][1:]
            if usable(v, label) and usable(w, other) and label == other and len(v) == len(w):
                x, y = np.array(v, "f4").astype("f8"), np.array(w, "f4").astype("f8")
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i].append(j)
                    links[j].append(i)
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        component = min((ids[k] for k in seen if ids[k] is not None), default=None)
        out.append((ids[i], len(links[i]), component, ids[i] == component))
    return sorted(out, key=str)


def made_up_vectors():
    """Random vectors with near copies at many distances, equal ones, and rows that can't be compared."""
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        center = rng.normal(size=24)
        for _ in range(rng.integers(1, 8)):
            noise = rng.normal(size=24) * rng.choice([0.02, 0.1, 0.2])
            rows.append(((center + noise) * 10 ** rng.uniform(-3, 3), int(rng.integers(0, 2))))
    rows = [(i, v.astype("f4").tolist(), label) for i, (v, label) in enumerate(rows)]
    n = len(rows)
    rows += [(n + i, rows[3][1], rows[3][2]) for i in range(30)] + [(n + 30, rows[3][1], 7), (n + 31, rows[3][1], None)]
    rows += [(n + 40, None, 1), (n + 41, [], 1), (n + 42, [0.0] * 24, 1), (n + 43, [None] + [1.0] * 23, 1), (n + 44, [float("nan")] * 24, 1), (n + 45, [float("inf")] * 24, 1)]
    rows += [(5, rows[9][1], rows[9][2]), (5, rows[9][1], rows[9][2]), (n + 50, [1.0, 2.0], 0), (n + 51, [2.0, 4.0], 0), (n + 52, [1.0], 0), (n + 53, [-1.0], 0)]
    return rows


@pytest.mark.parametrize("most", [1024, 9])
def test_links_and_groups(spark, most):
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<float>, label int, a string")
    got = near_duplicate_vectors(df, missed=1e-9, most=most).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 64))
    y = x + rng.normal(size=x.shape) * 0.2
    units = np.concatenate([x, y])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, i, j = Codes.of(units, 160), np.arange(400), np.arange(400, 800)
    true = (units[i] * units[j]).sum(1)
    errors = codes.estimates()[i, j] - true
    assert abs(errors.mean()) < 0.005
    assert (np.abs(errors) < 5 * codes.deviation(i, j, float(true.min()))).all()


def test_keys_grow_with_the_table():
    small, large = CosineJoin(50_000), CosineJoin(5_000_000_000)
    assert small.key_bits < large.key_bits and small.keys < large.keys
    for s in (small, large):
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** s.key_bits) ** s.keys <= s.missed
