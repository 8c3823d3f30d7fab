"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is a sorted array of at most K distinct 64-bit hashes. Sketches of
parts merge into the sketch of the whole, and from two of them one can
estimate resemblance, containment and the number of distinct shingles. All of
it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.llm.expressions import let

K = 128
SHINGLE = 5


def sketch(text: Column, k: int = K, shingle: int = SHINGLE) -> Column:
    """The k smallest shingle hashes of ``text``, lower-cased; null counts as empty.

    A shingle is ``shingle`` words in a row. A text with fewer words is one
    shingle; one without words has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        each = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + n) for n in range(1, shingle))))
        return F.slice(each, 1, F.greatest(F.size(words) - shingle + 1, F.least(F.size(words), F.lit(1))))

    return F.slice(F.sort_array(F.array_distinct(let(words, hashes))), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two sketched shingle sets; 1 if both are empty."""
    both = F.array_intersect(a, b)
    share = let(merged(a, b, k), lambda u: F.size(F.array_intersect(u, both)) / F.size(u))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(share)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def merge_sketches(sketches: DataFrame, by: list[str], column: str = "sketch", k: int = K) -> DataFrame:
    """The merged sketch of each group: ``by`` and ``column``. Each task passes on k hashes of a group at most."""
    hashes = sketches.select(*by, F.explode(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
    least = hashes.withColumn("rank", rank).where(F.col("rank") <= k)
    return least.groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(column))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
