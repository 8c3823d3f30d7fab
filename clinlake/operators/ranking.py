"""Global running sums and ranks without a single-task window.

A window ordered over a whole table runs in one task. These helpers cut
the ordered domain into ranges (buckets), total each bucket with a partial
aggregate, turn the bucket totals - at most a few thousand rows, collected
to the driver - into running offsets, broadcast those back, and window
only within buckets. Every task holds one bucket, whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket the windows are sized for.
TARGET_BUCKET_ROWS = 200_000
MAX_BUCKETS = 4096


def _bucket_by_range(df: DataFrame, order_col: str, n_rows: int) -> DataFrame:
    """Add ``_bucket``: a range bucket of ``order_col`` (ascending values, ascending buckets)."""
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n_rows / TARGET_BUCKET_ROWS)))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (10 * buckets))))
    splits = [-math.inf, *cuts, math.inf]
    return Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep"
    ).transform(df.withColumn(order_col, F.col(order_col).cast("double")))


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
) -> tuple[DataFrame, dict[str, float]]:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order.

    ``df`` must hold one row per distinct ``order_col`` value (aggregate
    first). Returns the frame with ``cum_<col>`` columns and the grand totals.
    """
    n_rows = df.count()
    bucketed = _bucket_by_range(df, order_col, n_rows)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    totals = sorted(totals, key=lambda r: r["_bucket"], reverse=descending)
    running = {c: 0 for c in sum_cols}
    offsets = []
    for r in totals:
        offsets.append((float(r["_bucket"]), *[float(running[c]) for c in sum_cols]))
        for c in sum_cols:
            running[c] += r[c] or 0
    spark = df.sparkSession
    schema = "_bucket double, " + ", ".join(f"_off_{c} double" for c in sum_cols)
    off_df = spark.createDataFrame(offsets, schema)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most MAX_BUCKETS offset rows: a bounded broadcast.
    out = bucketed.join(F.broadcast(off_df), "_bucket", "left").withColumns(
        {f"cum_{c}": F.sum(c).over(w) + F.col(f"_off_{c}") for c in sum_cols}
    )
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols]), {c: float(running[c]) for c in sum_cols}


def hash_rank_within(
    df: DataFrame,
    group_col: str,
    key_col: str,
    seed: int,
    bits: int = 10,
) -> tuple[DataFrame, dict]:
    """0-based rank of each row within ``group_col`` by a seeded hash of ``key_col``.

    The order is (xxhash64(seed, key), key): a reproducible shuffle. Buckets
    are the top ``bits`` bits of the hash, so they follow the order and hold
    about equal shares. Returns the frame with ``rank`` and the group sizes.
    """
    h = F.xxhash64(F.lit(seed), F.col(key_col))
    shift = 64 - bits
    hashed = df.withColumns({"_h": h, "_hb": F.shiftright(h, shift) + F.lit(1 << (bits - 1))})
    counts = hashed.groupBy(group_col, "_hb").agg(F.count(F.lit(1)).alias("n")).collect()
    by_group: dict = {}
    for r in counts:
        by_group.setdefault(r[group_col], []).append((r["_hb"], r["n"]))
    offsets = []
    sizes = {}
    for g, items in by_group.items():
        acc = 0
        for hb, n in sorted(items):
            offsets.append((g, hb, acc))
            acc += n
        sizes[g] = acc
    spark = df.sparkSession
    group_type = df.schema[group_col].dataType.simpleString()
    off_df = spark.createDataFrame(offsets, f"{group_col} {group_type}, _hb bigint, _off bigint")
    w = Window.partitionBy(group_col, "_hb").orderBy("_h", key_col)
    # At most (groups x 2^bits) offset rows: a bounded broadcast.
    ranked = hashed.join(F.broadcast(off_df), [group_col, "_hb"], "left").withColumn(
        "rank", F.row_number().over(w) - 1 + F.col("_off")
    )
    return ranked.drop("_h", "_hb", "_off"), sizes
