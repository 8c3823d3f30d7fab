"""Batch-keyed sinks for ``foreachBatch``: a replayed batch replaces its own output.

Each micro-batch writes its rows as one table under ``<sink>/batch=<id>``
(versioned and committed last, see ``clinlake.sources.layers``). A replay
of batch ``id`` after a failure commits a newer version of the same batch,
which readers see instead of the earlier attempt; no other batch is
touched and nothing is deleted. Reading the sink reads the current
version of every batch in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinlake.sources.files import list_names
from clinlake.sources.layers import current_version, write_empty_layer, write_layer

_PREFIX = "batch="
_SNAPSHOT = "_snapshot_through="


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink}/{_PREFIX}{batch_id:012d}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Commit ``df`` as the output of ``batch_id`` (replacing an earlier attempt)."""
    root, name = sink.rsplit("/", 1)
    write_layer(df, root, f"{name}/{_PREFIX}{batch_id:012d}")


def write_empty_batch(spark: SparkSession, schema: T.StructType, sink: str, batch_id: int) -> None:
    """Commit an empty output for ``batch_id`` (marker only), replacing an earlier attempt."""
    root, name = sink.rsplit("/", 1)
    write_empty_layer(spark, root, f"{name}/{_PREFIX}{batch_id:012d}", schema)


def committed_batches(
    spark: SparkSession, sink: str, after: int = -1, before: int | None = None
) -> list[tuple[int, str, dict]]:
    """(batch id, folder, commit marker) of committed batches with after < id < before, in order."""
    out = []
    for name in list_names(spark, sink):
        if not name.startswith(_PREFIX):
            continue
        batch_id = int(name[len(_PREFIX) :])
        if batch_id <= after or (before is not None and batch_id >= before):
            continue
        folder = f"{sink}/{name}"
        marker = current_version(spark, folder)
        if marker is not None:
            out.append((batch_id, folder, marker))
    return sorted(out)


def latest_batch(spark: SparkSession, sink: str, before: int | None = None) -> tuple[int, str, dict] | None:
    """(batch id, folder, commit marker) of the newest committed batch, below ``before`` if given."""
    for name in reversed(list_names(spark, sink)):
        if name.startswith(_PREFIX) and (before is None or int(name[len(_PREFIX) :]) < before):
            marker = current_version(spark, f"{sink}/{name}")
            if marker is not None:
                return int(name[len(_PREFIX) :]), f"{sink}/{name}", marker
    return None


def _latest_snapshot(spark: SparkSession, sink: str, before: int | None) -> tuple[int, str, dict] | None:
    """The newest committed snapshot covering batches below ``before``."""
    best = None
    for name in list_names(spark, sink):
        if not name.startswith(_SNAPSHOT):
            continue
        through = int(name[len(_SNAPSHOT) :])
        if before is not None and through >= before:
            continue
        marker = current_version(spark, f"{sink}/{name}")
        if marker is not None and (best is None or through > best[0]):
            best = (through, f"{sink}/{name}", marker)
    return best


def read_sink(
    spark: SparkSession, sink: str, schema: T.StructType, before_batch: int | None = None, after_batch: int = -1
) -> DataFrame:
    """All committed output (optionally only of batches between two others) as one frame.

    Reads the newest snapshot, if any, plus the batches committed after it.
    """
    snapshot = _latest_snapshot(spark, sink, before_batch) if after_batch < 0 else None
    through = snapshot[0] if snapshot else after_batch
    parts = [snapshot] if snapshot else []
    parts += committed_batches(spark, sink, after=through, before=before_batch)
    paths = [f"{folder}/data/{marker['version']}" for _, folder, marker in parts if not marker.get("empty")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def compact(spark: SparkSession, sink: str, schema: T.StructType, through_batch: int) -> None:
    """Write everything committed up to ``through_batch`` as one snapshot table.

    Readers then open one table plus the later batches instead of every
    batch. Rewriting the same snapshot (a replay) commits a newer version of
    it; nothing is deleted.
    """
    rows = read_sink(spark, sink, schema, before_batch=through_batch + 1)
    root, name = sink.rsplit("/", 1)
    write_layer(rows.coalesce(max(1, spark.sparkContext.defaultParallelism)), root, f"{name}/{_SNAPSHOT}{through_batch:012d}")
