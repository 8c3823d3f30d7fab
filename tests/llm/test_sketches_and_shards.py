"""Fingerprints against exact shingle sets; shards against their limit."""

import pytest
from pyspark.sql import functions as F

from clinlake.llm import sketches
from clinlake.llm.shards import hash_bits, write_shards
from clinlake.llm.sketches import containment, distinct_shingles, merge_sketches, merged, resemblance, sketch
from clinlake.llm.tables import read_table


def test_merging_and_estimates(spark):
    whole, part = " ".join(f"w{i}" for i in range(3004)), " ".join(f"w{i}" for i in range(1004))
    df = spark.createDataFrame([(whole, part, "few words only", "k")], "a string, b string, c string, key string")
    a, b, c = (sketch(F.col(x)) for x in "abc")
    row = df.select(distinct_shingles(a), containment(b, a), containment(a, b), resemblance(a, b), distinct_shingles(c), merged(a, b) == a).first()
    # Three standard errors of 128 hashes: 0.27 of the count, 0.37 of a containment, 0.13 of a resemblance.
    assert row[0] == pytest.approx(3000, rel=0.27) and row[1] > 0.63 and row[2] == pytest.approx(1 / 3, rel=0.37)
    assert row[3] == pytest.approx(1 / 3, abs=0.13) and row[4] == 1 and row[5]
    parts = df.select("key", a.alias("sketch")).union(df.select("key", b)).union(df.select("key", c))
    assert merge_sketches(parts, ["key"]).first()["sketch"] == df.select(merged(merged(a, b), c)).first()[0]


def test_no_python_in_fingerprints():
    assert not hasattr(sketches, "np")


@pytest.mark.parametrize("limit", [50, 1000, 10**6])
def test_shards_fit(spark, tmp_path, limit):
    # Made-up rows: texts of very different sizes, nulls, and a doc_id that many rows repeat.
    rows = [(i, None if i % 10 == 0 else "x" * (i % 37), "old") for i in range(600)] + [(700, "y" * 90, "old")] + [(701, "z" * 9, "old")] * 50 + [(None, "n", "old")]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), str(tmp_path / "out"), limit)
    got = spark.read.parquet(str(tmp_path / "out")).withColumn("bits", hash_bits(F.col("doc_id"))).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    shards = {}
    for r in got:
        assert r.bits.startswith(r.shard[1:])
        shards.setdefault(r.shard, []).append(r)
    total = {k: sum(len(r.text or "") for r in v) for k, v in shards.items()}
    for name, members in shards.items():
        assert total[name] == members[0].shard_bytes
        assert total[name] <= limit or len({r.bits for r in members}) == 1
        if len(name) > 1:
            assert sum(n for k, n in total.items() if k.startswith(name[:-1])) > limit
    assert limit < 10**6 or len(shards) == 1


def test_no_shards_for_no_documents(spark, tmp_path):
    write_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"))
