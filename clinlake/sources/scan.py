"""Source scans: typed, inferred, and with a stable source position.

Every raw row gets ``_source_path`` (its file), ``_source_file`` (the base
name) and ``_source_seq`` (its row position inside that file) at the scan,
before any shuffle. Path and position define source order, which the
cleaning jobs use to pick the latest of repeated rows. Parquet exposes the
position as ``_metadata.row_index``. The CSV reader has none; a CSV file is
read by one task, as a quoted value may span lines, so an increasing number
within the task keeps the rows of a file in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.sources.registry import DatasetSpec, source_path


POSITION_COLUMNS = ("_source_file", "_source_seq", "_source_path")


class SourceSchemaError(ValueError):
    """A source whose columns do not fit the schema it is read with."""


def with_source_position(df: DataFrame, source_format: str = "parquet") -> DataFrame:
    """Add ``_source_file``, ``_source_seq`` and ``_source_path`` from the scan's metadata.

    The metadata give the path as part of a URL; it is decoded, so that it
    equals the path by which the file was listed.
    """
    url = F.regexp_replace("_metadata.file_path", r"\+", "%2B")
    seq = F.col("_metadata.row_index") if source_format == "parquet" else F.monotonically_increasing_id()
    return df.withColumns(
        {
            "_source_file": F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")),
            "_source_seq": seq,
            "_source_path": F.regexp_replace(F.url_decode(url), "^file:(//)?", ""),
        }
    )


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
    )


def source_columns(spark: SparkSession, path: str, source_format: str) -> T.StructType:
    """The columns a source carries, read from its footer or header only."""
    if source_format == "parquet":
        return spark.read.parquet(path).schema
    return _csv_reader(spark).option("inferSchema", False).csv(path).schema


def scan_typed(spark: SparkSession, path: str, schema: T.StructType, source_format: str = "parquet") -> DataFrame:
    """Read a source with a fixed schema, binding columns by name.

    A source lacking a schema column, or (Parquet) carrying it with another
    type, fails before any row is read. For CSV, a value that cannot take its
    type fails the read (``FAILFAST``) instead of becoming NULL. Output
    columns follow ``schema``; values are exactly as stored.
    """
    have = source_columns(spark, path, source_format)
    have_types = {f.name: f.dataType for f in have.fields}
    missing = [f.name for f in schema.fields if f.name not in have_types]
    if missing:
        raise SourceSchemaError(f"{path}: missing columns {missing}")
    if source_format == "parquet":
        wrong = [
            f"{f.name} is {have_types[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            for f in schema.fields
            if have_types[f.name] != f.dataType
        ]
        if wrong:
            raise SourceSchemaError(f"{path}: mistyped columns: {'; '.join(wrong)}")
        df = spark.read.parquet(path)
    else:
        wanted = {f.name: f for f in schema.fields}
        # Bind by name: declare the header's own order, typed from the schema.
        by_header = T.StructType([wanted.get(f.name, T.StructField(f.name, T.StringType())) for f in have.fields])
        df = (
            _csv_reader(spark)
            .schema(by_header)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    df = with_source_position(df, source_format)
    return df.select(*[F.col(f.name) for f in schema.fields], *POSITION_COLUMNS)


def scan_inferred(spark: SparkSession, path: str, source_format: str = "parquet") -> DataFrame:
    """Read a source with the names and types it carries itself."""
    if source_format == "parquet":
        df = spark.read.parquet(path)
    else:
        df = _csv_reader(spark).option("inferSchema", True).csv(path)
    return with_source_position(df, source_format)


def scan_dataset(spark: SparkSession, source_root: str, spec: DatasetSpec) -> DataFrame:
    """Scan a registered dataset: typed when the spec fixes a schema, else inferred."""
    path = source_path(source_root, spec)
    if spec.fixed_schema is not None:
        return scan_typed(spark, path, spec.fixed_schema, spec.source_format)
    return scan_inferred(spark, path, spec.source_format)


def read_table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    """Read a table ``<name>.parquet`` under ``source_root`` as it is."""
    return spark.read.parquet(f"{source_root.rstrip('/')}/{name}.parquet")
