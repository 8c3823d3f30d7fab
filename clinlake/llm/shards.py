"""Dividing documents into shards of a limited size by extendible hashing.

A shard holds the documents whose hash begins with its bits. A shard that
exceeds the limit is split on the next bit, and only that one, so shards differ
in depth. The directory leads from a longer prefix of the hash to the shard.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.tables import read_table, saved
from clinlake.session import run_folder

SHARD_BYTES = 32 << 20
BITS = 60
#: Bits by which the directory's prefixes are longer than those of even shards.
FINER = 5


def hash_bits(doc_id: Column) -> Column:
    """The bits of a document's hash as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(F.xxhash64(doc_id)), 64, "0"), 1, BITS)


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Entries (cell, shard, shard_bytes) for ``sizes`` (bits, bytes), with the length of their cells.

    A shard is a prefix that fits the limit while the next shorter one does
    not, or one whose documents all have the same hash. Cells that need to be
    split further get entries of their own in the next part of the directory.
    """
    parts, base = [], 0
    while True:
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        length = min(BITS, base + FINER + ceil(log2(max(1, total / limit))))
        ends = (F.min("low").alias("low"), F.max("high").alias("high"))
        cells = sizes.select(F.substring("bits", 1, length).alias("cell"), "bytes", F.col("bits").alias("low"), F.col("bits").alias("high"))
        cells = saved(cells.groupBy("cell").agg(F.sum("bytes").alias("bytes"), *ends), "cells")
        prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(length)))).withColumn("shard", F.expr("left(cell, depth)"))
        sums = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), *ends)
        sums = saved(sums.withColumn("large", (F.col("shard_bytes") > limit) & (F.col("low") != F.col("high"))), "sums")
        large = sums.where("large").select(F.col("shard").alias("parent"))
        halves = sums.where("not large and shard != ''").join(large, F.expr("left(shard, length(shard) - 1) = parent"), "left_semi")
        shards = halves.union(sums.where("not large and shard = ''")).select("shard", "shard_bytes")
        parts.append((length, saved(prefixes.select("cell", "shard").join(shards, "shard"), "directory")))
        deeper = large.where(F.length("parent") == length)
        if length == BITS or deeper.isEmpty():
            return parts
        sizes, base = sizes.join(deeper, F.substring("bits", 1, length) == F.col("parent"), "left_semi"), length


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` (doc_id, text, others) to ``path``, one folder for each shard.

    ``limit`` bounds the bytes of a shard's texts; a longer text has a shard of
    its own. Rows that share a doc_id, or have none, are never separated. A
    null text has no bytes. Adds shard and shard_bytes in place of columns of
    these names. An empty table gives an empty folder.
    """
    docs = docs.drop("shard", "shard_bytes").withColumn("bits", hash_bits(F.col("doc_id")))
    sizes = saved(docs.select("bits", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), "sizes")
    found = []
    for n, (length, entries) in enumerate(directory(sizes, limit)):
        entries = entries.select(F.col("cell").alias(f"cell{n}"), F.struct("shard", "shard_bytes").alias(f"found{n}"))
        docs = docs.join(entries, F.substring("bits", 1, length) == F.col(f"cell{n}"), "left").drop(f"cell{n}")
        found.append(f"found{n}")
    place = reduce(F.coalesce, map(F.col, found))
    docs = docs.withColumns({"shard": F.concat(F.lit("b"), place.shard), "shard_bytes": place.shard_bytes}).drop("bits", *found)
    docs.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shard, read back from the written shards."""
    path = run_folder(spark, "llm/sharded")
    docs = read_table(spark, source_dir, "documents")
    write_shards(docs, path)
    written = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, shard_bytes long, shard string").parquet(path)
    return written.select("doc_id", "shard", F.octet_length("text").alias("n_bytes"), "shard_bytes")
