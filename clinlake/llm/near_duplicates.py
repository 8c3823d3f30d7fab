"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold. Texts with the same words are joined
first and count as one. Texts that share a band of MinHash values are
candidates, and are compared in the first band they share. The values are
compared a few at a time: a pair is dropped once the posterior probability
that it reaches the threshold falls below a tolerance. Only documents with a
pair left are read again, to verify it on the shingle sets themselves. Pairs
live only inside tasks, in blocks of bounded size; what leaves a task is one
row per document and band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.blocks import block_pairs, least_linked, paired_blocks, whole_blocks
from clinlake.llm.components import components
from clinlake.llm.tables import read_table, saved
from clinlake.llm.words import Words, mix, shingle_sets, text_slices


@dataclass(frozen=True)
class JaccardJoin:
    """Settings of the join.

    At the defaults, a pair at the threshold escapes all bands with a
    probability of 5e-6, and pruning loses at most ``tolerance`` of the pairs
    it drops. ``block`` is the number of documents of a band in one part.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 40
    rows: int = 6
    step: int = 24
    tolerance: float = 1e-5
    block: int = 512

    @property
    def values(self) -> int:
        return self.bands * self.rows

    def least_matches(self, n: int) -> int:
        """Fewest equal values among ``n`` with which a pair stays a candidate.

        With a uniform prior, the similarity given m matches of n follows a
        beta distribution; its mass above the threshold equals the chance of at
        most m successes in n + 1 draws at the threshold.
        """
        t, mass = self.threshold, 0.0
        for m in range(n + 1):
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if mass >= self.tolerance:
                return m
        return n


def minhashes(shingles: np.ndarray, starts: np.ndarray, values: int) -> np.ndarray:
    """``values`` MinHash values (32 bits) of each shingle set; no set may be empty."""
    rng = np.random.default_rng(3)
    factors, offsets = rng.integers(0, 2**32, (2, values), np.uint32)
    low = shingles.astype(np.uint32)
    out = np.empty((len(starts), values), np.uint32)
    for k in range(values):
        out[:, k] = np.minimum.reduceat(low * (factors[k] | np.uint32(1)) + offsets[k], starts)
    return out


def _band_keys(batches: Iterator[pa.RecordBatch], s: JaccardJoin) -> Iterator[pa.RecordBatch]:
    """Replaces the text, the last column, with a digest of its words, the keys of its bands and its values.

    The values are half of each key, then the last byte of each MinHash value.
    """
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for i, j in text_slices(texts):
            words = Words.of(texts[i:j])
            hashes, bounds = words.hashes(), words.bounds
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes() if b > a else b"text:" + text.encode(), digest_size=16).digest() if text is not None else None
                for a, b, text in zip(bounds[:-1], bounds[1:], texts[i:j])
            ]
            shingles, starts = shingle_sets(words, s.shingle)
            some = np.diff(starts) > 0
            keys, values = np.zeros((0, s.bands), np.uint64), np.full(j - i, None, object)
            if some.any():
                hashed = minhashes(shingles, starts[:-1][some], s.values)
                rows = hashed.reshape(-1, s.bands, s.rows).astype(np.uint64)
                keys = np.broadcast_to(np.arange(s.bands, dtype=np.uint64), rows.shape[:2])
                for k in range(s.rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                values[some] = [a.tobytes() + b.tobytes() for a, b in zip(keys.astype(np.uint32), hashed.astype(np.uint8))]
            offsets = np.concatenate([[0], np.cumsum(some * s.bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns[:2], pa.array(digests, pa.binary()), lists, pa.array(values, pa.binary())], ["doc_id", "text_hash", "digest", "bands", "values"])


def _with_shingles(batches: Iterator[pa.RecordBatch], s: JaccardJoin) -> Iterator[pa.RecordBatch]:
    """Replaces the text, the last column, with the bytes of its shingle set."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        for i, j in text_slices(texts):
            shingles, starts = shingle_sets(Words.of(texts[i:j]), s.shingle)
            sets = [shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            part = batch.slice(i, j - i)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])


def common_counts(sets: list[np.ndarray], p: np.ndarray, q: np.ndarray, width: int = 1 << 15) -> np.ndarray:
    """Sizes of the intersections of the sets p[i] and q[i], by bit matrices of ``width`` columns."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    code, owner = (np.cumsum(shared) - 1)[code[shared[code]]], owner[shared[code]]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    total, out = int(shared.sum()), np.zeros(len(p), np.int64)
    for low in range(0, total, width):
        a, b = np.searchsorted(code, [low, low + width])
        bits = np.zeros((len(sets), -(-min(width, total - low) // 64) * 64), bool)
        bits[owner[a:b], code[a:b] - low] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for i in range(0, len(p), 4096):
            both = packed[p[i : i + 4096]] & packed[q[i : i + 4096]]
            out[i : i + 4096] += np.bitwise_count(both).sum(1, dtype=np.int64)
    return out


def likely_pairs(rows: pa.Table, s: JaccardJoin) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of each block that may reach the threshold and share no earlier band.

    Of each MinHash value only a byte is compared. Equal bytes of different
    values can only keep a pair longer.
    """
    both = np.frombuffer(b"".join(rows["values"].to_pylist()), np.uint8).reshape(len(rows), -1)
    keys, values = np.ascontiguousarray(both[:, : 4 * s.bands]).view(np.uint32), both[:, 4 * s.bands :]
    place, found = rows["place"].to_numpy(), []
    p, q = block_pairs(rows)
    for start in range(0, len(p), 1 << 17):
        i, j = p[start : start + (1 << 17)], q[start : start + (1 << 17)]
        matches = np.zeros(len(i), np.int32)
        for k in range(0, s.values, s.step):
            end = min(k + s.step, s.values)
            matches += (values[i, k:end] == values[j, k:end]).sum(1, dtype=np.int32)
            stay = matches >= s.least_matches(end)
            i, j, matches = i[stay], j[stay], matches[stay]
        first = (keys[i] == keys[j]).argmax(1) == place[i]
        found.append((i[first], j[first]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (p, q)


def _candidates(batches: Iterator[pa.RecordBatch], s: JaccardJoin) -> Iterator[pa.RecordBatch]:
    """The documents of each band that have a likely partner there."""
    for rows in whole_blocks(batches, 256):
        p, q = likely_pairs(rows, s)
        if len(p):
            yield from rows.take(pa.array(np.union1d(p, q))).select(["rep", "text_hash", "band", "place"]).combine_chunks().to_batches()


def _verify(batches: Iterator[pa.RecordBatch], s: JaccardJoin) -> Iterator[pa.RecordBatch]:
    """The links found in each block, by their documents.

    Out: rep, its links to other texts counted with their copies, and the
    smallest document that the links of this block connect it with.
    """
    for rows in whole_blocks(batches, 64):
        p, q = likely_pairs(rows, s)
        if not len(p):
            continue
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        sizes, common = np.array([len(x) for x in sets]), common_counts(sets, p, q)
        good = common >= s.threshold * (sizes[p] + sizes[q] - common) - 1e-9
        p, q = p[good], q[good]
        copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
        np.add.at(links, p, copies[q])
        np.add.at(links, q, copies[p])
        root = least_linked(rows["rep"].to_numpy(), p, q)
        found = pa.table([rows["rep"], pa.array(links), pa.array(root)], ["rep", "links", "root"]).filter(pa.array(links > 0))
        yield from found.combine_chunks().to_batches()


def near_duplicates(docs: DataFrame, settings: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Near-duplicate classes and links of all documents: (doc_id, class_id, links).

    ``docs`` needs doc_id (integer) and text; other columns are ignored. A
    class is a connected component of links, named by its smallest doc_id;
    ``links`` counts the other documents whose similarity reaches the
    threshold, copies included. A text without words equals only the same
    text; a null text links to nothing. Rows that repeat a doc_id count as
    copies and give one row for each; rows without a doc_id are left out.
    """
    s = settings
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    keyed = saved(hashed.mapInArrow(partial(_band_keys, s=s), "doc_id long, text_hash long, digest binary, bands array<long>, values binary"), "bands")
    texts = keyed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"), F.first(F.struct("bands", "values")).alias("v")
    )
    texts = saved(texts.select("digest", F.col("first.doc_id").alias("rep"), "first.text_hash", "copies", "v.*"), "texts")

    def blocks(rows: DataFrame) -> DataFrame:
        return paired_blocks(rows.withColumn("key", F.col("band")), F.struct("rep", "text_hash"), s.block).repartition("block").sortWithinPartitions("block")

    text = ["rep", "text_hash"]
    members = texts.select(*text, F.posexplode("bands").alias("place", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = saved(members.join(shared, "band"), "shared_bands").join(texts.select(*text, "values"), text)
    likely = blocks(members).mapInArrow(partial(_candidates, s=s), "rep long, text_hash long, band long, place int")
    likely = saved(likely.distinct(), "likely")

    read = likely.select(*text).distinct().join(texts.select(*text, "copies", "values"), text)
    rows = docs.withColumn("hash", F.xxhash64("text")).join(read, (F.col("doc_id") == F.col("rep")) & (F.col("hash") == F.col("text_hash")))
    rows = rows.dropDuplicates(text).select(*text, "copies", "values", "text")
    sets = saved(rows.mapInArrow(partial(_with_shingles, s=s), "rep long, text_hash long, copies long, values binary, shingles binary"), "shingles")
    found = saved(blocks(likely.join(sets, text)).mapInArrow(partial(_verify, s=s), "rep long, links long, root long"), "links")

    classes = components(found.select("rep", "root")).withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links")).join(classes, "rep")
    texts = texts.select("digest", "rep", "copies").join(links, "rep", "left")
    return keyed.select("doc_id", "digest").join(texts, "digest", "left").select(
        "doc_id",
        F.coalesce("component", "rep", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table, five-word shingles at 0.8."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
