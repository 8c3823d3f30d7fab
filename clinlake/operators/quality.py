"""Data-quality rules, dataset profiles, the run gate and content fingerprints.

Key rules and profiles share one aggregation per table: rows are grouped by
the declared key (NULL parts equal each other, as GROUP BY does), and the
per-key counts are rolled up. Grouping combines map-side, so a key held by a
third of all rows adds one partial row per task, and one pass gives rows,
distinct keys and rows with a NULL key part together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUALITY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("records_checked", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("failure_percentage", T.DoubleType()),
        T.StructField("execution_timestamp", T.TimestampType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("source_bytes", T.LongType()),
    ]
)


def _any_null(keys: Sequence[str]) -> Column:
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return any_null


def null_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``null_key_rows`` of ``df``, without a shuffle of the keys."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_any_null(keys)).alias("null_key_rows"),
    )


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` and ``null_key_rows`` of ``df``.

    ``distinct_keys`` counts key tuples with NULL parts equal to each other.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", _any_null(keys))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


def _result(rule: Column, failed: Column, checked: Column, run_id: str, when: dt.datetime, dataset: str) -> list:
    pct = F.when(checked == 0, F.lit(0.0)).otherwise(F.lit(100.0) * failed / checked)
    return [
        F.lit(run_id).alias("run_id"),
        F.lit(dataset).alias("dataset"),
        rule.alias("rule"),
        F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.lit("CRITICAL").alias("severity"),
        checked.alias("records_checked"),
        failed.alias("records_failed"),
        pct.cast("double").alias("failure_percentage"),
        F.lit(when).cast("timestamp").alias("execution_timestamp"),
    ]


def key_rule_results(
    df: DataFrame,
    dataset: str,
    keys: Sequence[str],
    run_id: str,
    executed_at: dt.datetime,
    rules: Sequence[str] = ("NOT_NULL", "UNIQUE"),
) -> DataFrame:
    """NOT_NULL and UNIQUE results for one table, from a single aggregation."""
    counts = key_counts(df, keys) if "UNIQUE" in rules else null_key_counts(df, keys)
    key_list = ",".join(keys)
    parts = []
    if "NOT_NULL" in rules:
        parts.append(
            counts.select(
                *_result(
                    F.lit(f"NOT_NULL({key_list})"),
                    F.col("null_key_rows"),
                    F.col("rows"),
                    run_id,
                    executed_at,
                    dataset,
                )
            )
        )
    if "UNIQUE" in rules:
        parts.append(
            counts.select(
                *_result(
                    F.lit(f"UNIQUE({key_list})"),
                    F.col("rows") - F.col("distinct_keys"),
                    F.col("rows"),
                    run_id,
                    executed_at,
                    dataset,
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile(
    df: DataFrame,
    dataset: str,
    layer: str,
    keys: Sequence[str],
    source_bytes: int | None = None,
) -> DataFrame:
    """Rows, columns, duplicate-key rows and source bytes of one table."""
    counts = key_counts(df, keys)
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.lit(layer).alias("layer"),
        F.col("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        F.lit(source_bytes).cast("bigint").alias("source_bytes"),
    )


def quality_gate(results: DataFrame) -> DataFrame:
    """Per run: rule count, failed rules, and whether every rule passed."""
    return results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("status") == "FAIL").alias("failed_rules"),
    ).withColumn("passed", F.col("failed_rules") == 0)


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], QUALITY_RESULT_SCHEMA)


# --- content fingerprint ----------------------------------------------------

_SLICES = 4
_HEX_PER_SLICE = 15  # 60 bits per slice keeps sums of 10^12 rows inside decimal(38, 0)


def row_encoding(df: DataFrame) -> Column:
    """A NULL-safe, type-stable text encoding of a whole row.

    Each value is written with a marker, so NULL and '' differ, and columns
    are separated by position, so shifting text between columns changes the
    encoding.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        text = F.to_json(F.struct(c.alias("v"))) if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else c.cast("string")
        parts.append(F.when(c.isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat(*parts) if parts else F.lit("")


def fingerprint(df: DataFrame, dataset: str) -> DataFrame:
    """Order- and layout-independent SHA-256 fingerprint of a table's rows.

    Each row is hashed; four 60-bit slices of the row hashes are summed as
    decimals (a multiset hash: the same for any order or partitioning,
    changed by any value or copy count), and the sums with the row count are
    hashed once more. One partial aggregation, no shuffle of rows.
    """
    h = F.sha2(row_encoding(df), 256)
    slices = {
        f"s{i}": F.conv(F.substring(h, 1 + i * _HEX_PER_SLICE, _HEX_PER_SLICE), 16, 10).cast("decimal(38,0)")
        for i in range(_SLICES)
    }
    hashed = df.select(*[v.alias(k) for k, v in slices.items()])
    sums = hashed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(k), F.lit(0).cast("decimal(38,0)")).alias(k) for k in slices],
    )
    digest = F.sha2(F.concat_ws("|", F.col("rows").cast("string"), *[F.col(k).cast("string") for k in slices]), 256)
    return sums.select(F.lit(dataset).alias("dataset"), F.col("rows").cast("bigint"), digest.alias("fingerprint"))
