"""Small-file helpers over the Hadoop file system of a path (local, HDFS, object stores).

Used for markers, ledger rows and model records: tiny files written and
read by the driver without a Spark job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path, JVM view) for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it exists (files are never rewritten)."""
    fs, p, _ = hadoop_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of ``path``, or None when it does not exist."""
    fs, p, jvm = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, p, _ = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder made by this run another place, which must be free."""
    fs, p, jvm = hadoop_fs(spark, source)
    to = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"cannot move {source} to {target}")
