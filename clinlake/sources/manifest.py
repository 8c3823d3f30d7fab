"""Source preflight: list source files, size them and hash them, one task per file.

Listing goes through the Hadoop file system of each path, like any Spark
scan. Files up to ``JVM_HASH_MAX_BYTES`` are hashed JVM-side (the
``binaryFile`` source and ``sha2``), one task per file; larger files are
streamed in 8 MiB chunks inside an executor task (``mapInPandas`` over
their paths), so no file passes through the driver and no size is too big.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.session import shared_root
from clinlake.sources.files import read_text, write_text
from clinlake.sources.registry import DatasetSpec, source_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

_DIGEST_SCHEMA = "path string, bytes bigint, sha256 string"
_CHUNK = 8 * 1024 * 1024
JVM_HASH_MAX_BYTES = 256 * 1024 * 1024


def local_path(path: str) -> str:
    """Hadoop-style ``file:`` URIs to plain local paths; other URIs unchanged."""
    if path.startswith("file://"):
        return "/" + path[len("file://") :].lstrip("/")
    if path.startswith("file:"):
        return "/" + path[len("file:") :].lstrip("/")
    return path


def list_source_files(spark: SparkSession, path: str) -> list[tuple[str, int]] | None:
    """Data files under ``path`` with their sizes; None when nothing is there.

    A file path lists itself. A folder lists its files recursively, skipping
    names starting with ``_`` or ``.`` (markers and checksums).
    """
    found = _listed(spark, path)
    return None if found is None else [(name, size) for name, size, _ in found]


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of each data file under ``path``."""
    return [f"{name}:{size}:{changed}" for name, size, changed in _listed(spark, path) or []]


def _listed(spark: SparkSession, path: str) -> list[tuple[str, int, int]] | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return [(local_path(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime()))]
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((local_path(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    out.sort()
    return out


def _open(path: str):
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return fs.open_input_stream(inner)


def _hash_files(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            digest = hashlib.sha256()
            size = 0
            with _open(path) as stream:
                while True:
                    chunk = stream.read(_CHUNK)
                    if not chunk:
                        break
                    size += len(chunk)
                    digest.update(chunk)
            rows.append((path, size, digest.hexdigest()))
        yield pd.DataFrame(rows, columns=["path", "bytes", "sha256"])


def file_digests(spark: SparkSession, files: Sequence[tuple[str, int]]) -> DataFrame:
    """``(path, bytes, sha256)`` per (path, size), hashed in parallel tasks."""
    small = [p for p, size in files if size <= JVM_HASH_MAX_BYTES]
    large = [p for p, size in files if size > JVM_HASH_MAX_BYTES]
    out = spark.createDataFrame([], _DIGEST_SCHEMA)
    if small:
        jvm = (
            spark.read.format("binaryFile")
            .load(small)
            .select(
                F.regexp_replace("path", "^file:(//)?", "").alias("path"),
                F.col("length").alias("bytes"),
                F.sha2("content", 256).alias("sha256"),
            )
        )
        out = out.unionByName(jvm)
    if large:
        df = spark.createDataFrame([(p,) for p in large], "path string")
        df = df.repartition(min(len(large), max(1, spark.sparkContext.defaultParallelism * 4)), "path")
        out = out.unionByName(df.mapInPandas(_hash_files, _DIGEST_SCHEMA))
    return out


def source_manifest(
    spark: SparkSession,
    source_root: str,
    registry: dict[str, DatasetSpec],
    requested: Sequence[str],
) -> DataFrame:
    """One row per requested dataset and source file, all problems reported together.

    status: OK (non-empty file), EMPTY (zero bytes), MISSING (no file),
    UNKNOWN (not registered). ``passed`` is true on every row only when all
    rows are OK.
    """
    listed: list[tuple[str, str | None, str, int | None]] = []
    for name in requested:
        spec = registry.get(name)
        if spec is None:
            listed.append((name, None, "UNKNOWN", None))
            continue
        files = list_source_files(spark, source_path(source_root, spec))
        if not files:
            listed.append((name, None, "MISSING", None))
            continue
        for path, size in files:
            listed.append((name, path, "OK" if size > 0 else "EMPTY", size))
    ok_files = sorted({(p, size) for _, p, s, size in listed if s == "OK"})
    paths = [p for p, _ in ok_files]
    digests = file_digests(spark, ok_files)
    base = spark.createDataFrame(listed, "dataset string, path string, status string, bytes bigint")
    all_ok = all(s == "OK" for _, _, s, _ in listed)
    # One row per listed file: the side is bounded by the number of files.
    joined = base.join(F.broadcast(digests.select("path", F.col("sha256"))), "path", "left") if len(paths) <= 50_000 else base.join(digests.select("path", "sha256"), "path", "left")
    empty_sha = hashlib.sha256(b"").hexdigest()
    return joined.select(
        "dataset",
        F.col("path").alias("file"),
        "status",
        "bytes",
        F.when(F.col("status") == "EMPTY", F.lit(empty_sha)).otherwise(F.col("sha256")).alias("sha256"),
        F.lit(all_ok).alias("passed"),
    )


def source_key(spark: SparkSession, source_root: str, registry: dict[str, DatasetSpec], names: Sequence[str], salt: str = "") -> str:
    """A key for derived artefacts: SHA-256 over the named datasets' file checksums and ``salt``.

    Equal raw content (wherever it lives) gives an equal key; any changed,
    added or removed source file changes it. ``salt`` carries what else the
    artefact depends on, such as the library version.

    Files are only read when their paths, sizes or modification times are new:
    a catalogue under the shared root remembers the checksums of each listing.
    """
    stamps = [f"{name}:{stamp}" for name in sorted(names) for stamp in file_stamps(spark, source_path(source_root, registry[name]))]
    listing = hashlib.sha256("|".join([*sorted(names), *stamps]).encode("utf-8")).hexdigest()
    entry = f"{shared_root(spark)}/clinlake/sources/{listing}.txt"
    content = read_text(spark, entry)
    if content is None:
        rows = source_manifest(spark, source_root, registry, list(names)).select("dataset", "status", "sha256").collect()
        parts = sorted(f"{r['dataset']}:{r['status']}:{r['sha256']}" for r in rows)
        content = hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()
        try:
            write_text(spark, entry, content)
        except Py4JJavaError:
            # Another job may have made the entry in the meantime.
            if read_text(spark, entry) is None:
                raise
    return hashlib.sha256(f"{salt}|{content}".encode("utf-8")).hexdigest()
