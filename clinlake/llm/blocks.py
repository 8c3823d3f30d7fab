"""Comparing the rows of each key with each other, in blocks of bounded size.

Rows that share a key are dealt to blocks so that every two of them meet in
one block. A key with few rows has one block; a key with very many has one for
each pair of its parts, so no task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import saved


def paired_blocks(rows: DataFrame, row_id: Column, size: int) -> DataFrame:
    """``rows`` with block, part and mixed; the column ``key`` (long) goes.

    Keys with over ``size`` rows are split into parts by ``row_id``. Two rows
    of a block are to be compared there unless the block is ``mixed`` and both
    are of the same part. Only the list of split keys, a row for each ``size``
    rows at most, is joined to the rows.
    """
    hot = rows.groupBy("key").agg(F.count("*").alias("count")).where(F.col("count") > size)
    hot = saved(hot.select("key", F.ceil(F.col("count") / size).alias("parts")), "split_keys")
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(hot, "key", "left").withColumn("part", F.pmod(F.xxhash64(row_id), parts))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    block = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("block", block).withColumn("mixed", F.col("part") != F.col("other")).drop("key", "parts", "other")


def whole_blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Rows sorted by block as tables of ``least`` rows or more (but the last) that cut no block in two."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        block = table["block"].to_numpy()
        ends, start = np.flatnonzero(block[1:] != block[:-1]) + 1, 0
        while (i := np.searchsorted(ends, start + least)) < len(ends):
            yield table.slice(start, ends[i] - start)
            start = ends[i]
        rest = table.slice(start)
    if rest is not None and rest.num_rows:
        yield rest


def block_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j), i < j, of rows to be compared in a table of whole blocks."""
    block, part, mixed = (table[c].to_numpy() for c in ("block", "part", "mixed"))
    n = len(block)
    ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, n)
    later = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n) - 1
    i = np.repeat(np.arange(n), later)
    j = np.arange(len(i)) - np.repeat(np.cumsum(later) - later, later) + i + 1
    if mixed.any():
        wanted = ~mixed[i] | (part[i] != part[j])
        i, j = i[wanted], j[wanted]
    return i, j


def least_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each id, the smallest that the links (i, j) connect it with."""
    least = ids.copy()
    while len(i):
        both = np.minimum(least[i], least[j])
        if (both == least[i]).all() and (both == least[j]).all():
            break
        np.minimum.at(least, i, both)
        np.minimum.at(least, j, both)
    return least
