"""Reading source tables and cutting long plans with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.session import run_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared root and read back.

    The result no longer depends on the plan that made it, so a lost executor
    costs a read, not a recomputation.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
