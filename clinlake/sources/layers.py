"""Bronze, Silver, quarantine and Gold tables: replace-on-write, read-back by name.

A table is a folder holding versioned data and commit markers::

    <table>/data/<version>/...parquet
    <table>/_commits/<version>.json      (schema and partition columns)

Writing adds a new version and commits it last; a reader picks the newest
committed version. So a rewrite replaces the table atomically from the
reader's view (readers never see half a write or a mix of two writes), and
nothing is appended to earlier contents. A :class:`Release` does the same for
several tables: one file commits all of them. Earlier versions are left in place
for the operator's retention policy: this code never deletes anything it did
not create in the same call.

Targets must resolve inside the configured data root; anything else is
refused before a byte is written.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinlake.sources.files import list_names, read_text, write_text


class LayerPathError(ValueError):
    """A target outside the data root."""


def _split_scheme(path: str) -> tuple[str, str]:
    if "://" in path:
        scheme, rest = path.split("://", 1)
        return scheme + "://", rest
    if path.startswith("file:"):
        return "file:", path[len("file:") :]
    return "", path


def resolve_target(data_root: str, target: str) -> str:
    """Join ``target`` to ``data_root`` and refuse anything that escapes it."""
    scheme, root = _split_scheme(data_root.rstrip("/"))
    t_scheme, t_path = _split_scheme(target)
    if t_scheme and t_scheme != scheme:
        raise LayerPathError(f"target {target!r} is outside the data root {data_root!r}")
    joined = t_path if t_path.startswith("/") else posixpath.join(root, t_path)
    norm_root = posixpath.normpath(root)
    norm = posixpath.normpath(joined)
    if norm == norm_root or not norm.startswith(norm_root.rstrip("/") + "/"):
        raise LayerPathError(f"target {target!r} is outside the data root {data_root!r}")
    return scheme + norm


def _new_version(spark: SparkSession, path: str) -> str:
    """A version that sorts after all committed ones, whatever this machine's clock says."""
    names = list_names(spark, f"{path}/_commits")
    last = int(names[-1].split("-")[0]) if names else 0
    return f"{max(int(time.time() * 1000), last + 1):015d}-{uuid.uuid4().hex}"


def write_layer(
    df: DataFrame,
    data_root: str,
    target: str,
    partition_columns: tuple[str, ...] | list[str] = (),
    release: str | None = None,
) -> str:
    """Replace the table at ``data_root/target`` with ``df``; returns its path.

    With a ``release``, the new version counts only once that file exists.
    """
    spark = df.sparkSession
    path = resolve_target(data_root, target)
    version = _new_version(spark, path)
    writer = df.write.mode("errorifexists")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.parquet(f"{path}/data/{version}")
    marker = {
        "version": version,
        "schema": df.schema.jsonValue(),
        "partition_columns": list(partition_columns),
        "release": release,
    }
    write_text(spark, f"{path}/_commits/{version}.json", json.dumps(marker))
    return path


def write_empty_layer(spark: SparkSession, data_root: str, target: str, schema: T.StructType) -> str:
    """Commit an empty version of a table without a Spark job (marker only)."""
    path = resolve_target(data_root, target)
    version = _new_version(spark, path)
    marker = {"version": version, "schema": schema.jsonValue(), "partition_columns": [], "empty": True}
    write_text(spark, f"{path}/_commits/{version}.json", json.dumps(marker))
    return path


def current_version(spark: SparkSession, path: str) -> dict | None:
    """The newest committed version's marker, or None when nothing is committed."""
    for name in reversed(list_names(spark, f"{path}/_commits")):
        if name.endswith(".json"):
            marker = json.loads(read_text(spark, f"{path}/_commits/{name}"))
            if not marker.get("release") or read_text(spark, marker["release"]) is not None:
                return marker
    return None


def _read_version(spark: SparkSession, path: str, marker: dict) -> DataFrame:
    schema = T.StructType.fromJson(marker["schema"])
    if marker.get("empty"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data/{marker['version']}").select(*schema.fieldNames())


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_layer`."""
    marker = current_version(spark, path)
    if marker is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return _read_version(spark, path, marker)


def write_and_read(df: DataFrame, data_root: str, target: str, partition_columns=()) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    path = write_layer(df, data_root, target, partition_columns)
    return read_layer(df.sparkSession, path)


class Release:
    """New versions of several tables that readers see all at once, or never.

    Until :meth:`publish`, readers keep the earlier versions; a run that fails
    before leaves every table as it was.
    """

    def __init__(self, spark: SparkSession, data_root: str):
        self.spark, self.data_root = spark, data_root
        self.path = f"{data_root.rstrip('/')}/_releases/{uuid.uuid4().hex}.json"

    def write(self, df: DataFrame, target: str) -> DataFrame:
        """Write a table's new version and return it read back."""
        path = write_layer(df, self.data_root, target, release=self.path)
        for name in reversed(list_names(self.spark, f"{path}/_commits")):
            marker = json.loads(read_text(self.spark, f"{path}/_commits/{name}"))
            if marker.get("release") == self.path:
                return _read_version(self.spark, path, marker)
        raise FileNotFoundError(f"no version of this release at {path}")

    def publish(self) -> None:
        write_text(self.spark, self.path, json.dumps({"published_at": time.time()}))
