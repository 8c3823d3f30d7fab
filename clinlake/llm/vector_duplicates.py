"""Near-duplicate embeddings: vectors of one label with a cosine of 0.98 or more.

Every distinct vector is rotated at random and stored as its signs, one bit
each, with a factor that makes inner products with the signs unbiased. The
bits serve twice. Cut into a few keys, they bring similar vectors together.
There the signs of one vector and the coarsely rounded rotation of the other
estimate the cosine, with a bound on the error; only vectors with a partner
that may reach the threshold are read themselves, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.blocks import block_pairs, least_linked, paired_blocks, whole_blocks
from clinlake.llm.components import components
from clinlake.llm.tables import read_table, saved


@dataclass(frozen=True)
class CosineJoin:
    """Settings of the join for a table of ``vectors`` distinct vectors.

    A key has so many bits that ``together`` vectors share it on average if
    they lie evenly, and there are so many keys that a pair at the threshold
    shares none with a probability of ``missed``. ``errors`` is the bound on an
    estimate in standard deviations. ``most`` is the size of a part of a hot key.
    """

    vectors: int
    threshold: float = 0.98
    missed: float = 1e-4
    together: int = 32
    errors: float = 5.0
    most: int = 1024

    @property
    def key_bits(self) -> int:
        return min(max(4, ceil(log2(max(self.vectors, 1) / self.together))), 60)

    @property
    def keys(self) -> int:
        alike = (1 - acos(self.threshold) / pi) ** self.key_bits
        return ceil(log(self.missed) / log(1 - alike))

    def bits(self, size: int) -> int:
        """Bits of the code of a vector with ``size`` components."""
        return 8 * -(-max(size, self.keys * self.key_bits) // 8)


@lru_cache(maxsize=8)
def rotation(size: int, bits: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions into ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(bits, size)))[0]


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long vectors, at length 1, in double precision."""
    rows = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Codes:
    """Binary codes with their factors, and rotations rounded to 16 levels: low + level * step."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray, bits: int) -> Codes:
        turned = units @ rotation(units.shape[1], bits).T
        low = turned.min(1)
        step = np.maximum((turned.max(1) - low) / 15, 1e-30)
        # Rounding up or down at random keeps the estimates unbiased.
        draws = np.random.default_rng(6).random(bits)
        levels = np.minimum(np.floor((turned - low[:, None]) / step[:, None] + draws), 15).astype(np.uint8)
        return cls(turned > 0, np.abs(turned).sum(1) / sqrt(bits), levels, low, step)

    def estimates(self) -> np.ndarray:
        """Of the cosines of all vectors (by their signs) with all others (by their levels)."""
        signs = np.where(self.signs, np.float32(1), np.float32(-1))
        others = self.levels * self.step[:, None].astype(np.float32) + self.low[:, None].astype(np.float32)
        return signs @ others.T / (self.factor * sqrt(signs.shape[1])).astype(np.float32)[:, None]

    def deviation(self, i: np.ndarray, j: np.ndarray, cosine: float) -> np.ndarray:
        """Standard deviation of the estimates (i, j) if ``cosine`` is the true value."""
        f = self.factor[i]
        signs = (1 - f**2) * (1 - cosine**2) / (self.signs.shape[1] - 1)
        return np.sqrt(np.maximum(signs, 0) + self.step[j] ** 2 / 4) / f


def key_values(signs: np.ndarray, s: CosineJoin) -> np.ndarray:
    """The keys of each code, as integers."""
    bits = signs[:, : s.keys * s.key_bits].reshape(len(signs), s.keys, s.key_bits)
    return bits @ (1 << np.arange(s.key_bits, dtype=np.int64))


CODE = "a long, b long, size int, code binary, factor double, levels binary, low double, step double, keys array<long>"


def _encode(batches: Iterator[pa.RecordBatch], s: CosineJoin) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = table["size"].to_numpy()
        for size in np.unique(sizes):
            rows = table.filter(pa.array(sizes == size))
            c = Codes.of(unit_vectors(rows["vector"]), s.bits(int(size)))
            codes, levels = np.packbits(c.signs, axis=1), c.levels[:, ::2] | c.levels[:, 1::2] << 4
            columns = [[row.tobytes() for row in codes], c.factor, [row.tobytes() for row in levels], c.low, c.step, list(key_values(c.signs, s))]
            yield pa.RecordBatch.from_arrays([*(rows[n].combine_chunks() for n in ("a", "b", "size")), *map(pa.array, columns)], [f.split()[0] for f in CODE.split(", ")])


def _bits(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in whole_blocks(batches, 512):
        sizes = table["size"].to_numpy()
        for size in np.unique(sizes):
            yield table.filter(pa.array(sizes == size))


def _first_here(rows: pa.Table, signs: np.ndarray, i: np.ndarray, j: np.ndarray, s: CosineJoin) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose first common key is the one that brought them together."""
    keys, place = key_values(signs, s), rows["place"].to_numpy()
    first = (keys[i] == keys[j]).argmax(1) == place[i]
    return i[first], j[first]


def _uncertain(batches: Iterator[pa.RecordBatch], s: CosineJoin) -> Iterator[pa.RecordBatch]:
    """The rows that have a partner which may reach the threshold."""
    for rows in _by_size(batches):
        i, j = block_pairs(rows)
        signs, levels = np.unpackbits(_bits(rows["code"]), axis=1).astype(bool), _bits(rows["levels"])
        levels = np.stack([levels & 15, levels >> 4], 2).reshape(len(levels), -1)
        c = Codes(signs, rows["factor"].to_numpy(), levels, rows["low"].to_numpy(), rows["step"].to_numpy())
        near = c.estimates()[i, j] >= s.threshold - s.errors * c.deviation(i, j, s.threshold)
        i, j = _first_here(rows, signs, i[near], j[near], s)
        if len(i):
            yield from rows.take(pa.array(np.union1d(i, j))).select(["a", "b", "bucket", "place", "code"]).combine_chunks().to_batches()


def _compare(batches: Iterator[pa.RecordBatch], s: CosineJoin) -> Iterator[pa.RecordBatch]:
    """(a, b, links, root) of the vectors linked in each block; links count the partners' copies."""
    for rows in _by_size(batches):
        i, j = _first_here(rows, np.unpackbits(_bits(rows["code"]), axis=1), *block_pairs(rows), s)
        units = unit_vectors(rows["vector"])
        near = (units @ units.T)[i, j] >= s.threshold
        i, j = i[near], j[near]
        copies, links = rows["copies"].to_numpy(), np.zeros(len(units), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        root = least_linked(rows["a"].to_numpy(), i, j)
        found = pa.table([rows["a"], rows["b"], pa.array(links), pa.array(root)], ["a", "b", "links", "root"]).filter(pa.array(links > 0))
        yield from found.combine_chunks().to_batches()


def near_duplicate_vectors(vectors: DataFrame, **settings: float) -> DataFrame:
    """Links and groups of near-duplicate vectors: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id, vector (an array of numbers) and label; other
    columns are ignored. Two vectors are linked if their labels are equal and
    their cosine reaches the threshold. Vectors without a label, of length zero
    or with a component that is null or not finite link with nothing, nor do
    vectors of different sizes. There is one row for each row of ``vectors``;
    rows that repeat a vec_id are different vectors. ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` says whether it is the
    row's own. ``settings`` are those of :class:`CosineJoin`.
    """
    usable = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(usable & F.col("label").isNotNull(), F.lit(False))
    # Two hashes name a distinct vector with its label.
    a, b = F.when(usable, F.xxhash64("label", "vector")), F.when(usable, F.xxhash64("vector", "label"))
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector", a.alias("a"), b.alias("b"))
    some = named.where("a is not null").groupBy("a", "b").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    some = saved(some.withColumn("size", F.size("vector")), "vectors")
    s = CosineJoin(some.count(), **settings)

    codes = saved(some.select("a", "b", "size", "vector").mapInArrow(partial(_encode, s=s), CODE), "codes")
    labels = some.select("a", "b", F.xxhash64("label", "size").alias("kind"))
    rows = codes.join(labels, ["a", "b"]).select("a", "b", "size", "code", "factor", "levels", "low", "step", "kind", F.posexplode("keys").alias("place", "value"))
    rows = rows.withColumn("key", F.xxhash64("kind", "place", "value")).withColumn("bucket", F.col("key")).drop("kind", "value")

    def blocks(rows: DataFrame) -> DataFrame:
        return paired_blocks(rows, F.col("a"), s.most).repartition("block").sortWithinPartitions("size", "block")

    unsure = blocks(rows).mapInArrow(partial(_uncertain, s=s), "a long, b long, bucket long, place int, code binary")
    unsure = saved(unsure.dropDuplicates(["a", "b", "place"]), "unsure_vectors")
    read = unsure.join(some.select("a", "b", "size", "copies", "vector"), ["a", "b"]).withColumnRenamed("bucket", "key")
    links = saved(blocks(read).mapInArrow(partial(_compare, s=s), "a long, b long, links long, root long"), "vector_links")

    groups = components(links.select("a", "root")).withColumnRenamed("node", "a")
    linked = links.groupBy("a", "b").agg(F.sum("links").alias("links")).join(groups, "a")
    linked = some.select("a", "b", "first", "copies").join(linked, ["a", "b"], "left").withColumn("component", F.coalesce("component", "a"))
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = linked.join(least, "component").select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    found = named.select("vec_id", "a", "b").join(linked, ["a", "b"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates in the embeddings table, among vectors with the same label."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings").withColumnRenamed("embedding", "vector"))
