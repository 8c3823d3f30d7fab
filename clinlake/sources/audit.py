"""Run audit records: the append-only run ledger and JSON run reports.

The ledger keeps every state change of every run as its own row (appended,
never updated); a run's current state is the latest change by time, then
by sequence within the run. Reports and quality results are written as
JSON tagged by run id and always read back with an explicit schema, so no
type is ever inferred.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators.quality import PROFILE_SCHEMA, QUALITY_RESULT_SCHEMA
from clinlake.sources.files import write_text

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("change_seq", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("profiles", T.ArrayType(PROFILE_SCHEMA)),
    ]
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _json_value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).isoformat()
    return v


class RunLedger:
    """Append-only ledger of run state changes under ``path``.

    Each state change is one small JSON file created through the Hadoop
    file system (no Spark job per change); files are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(
        self,
        run_id: str,
        pipeline_name: str,
        status: str,
        started_at: dt.datetime,
        completed_at: dt.datetime | None = None,
        records_processed: int = 0,
        records_failed: int = 0,
        metadata: dict | None = None,
        change_seq: int = 0,
    ) -> None:
        recorded = utc_now()
        row = {
            "run_id": run_id,
            "pipeline_name": pipeline_name,
            "status": status,
            "started_at": _json_value(started_at),
            "completed_at": _json_value(completed_at),
            "records_processed": int(records_processed),
            "records_failed": int(records_failed),
            "metadata": json.dumps(metadata or {}, sort_keys=True),
            "change_seq": int(change_seq),
            "recorded_at": _json_value(recorded),
        }
        name = f"{int(recorded.timestamp() * 1e6):020d}-{run_id}-{change_seq}.json"
        write_text(self.spark, f"{self.path}/{name}", json.dumps(row) + "\n")

    def start(self, run_id: str, pipeline_name: str, metadata: dict | None = None) -> dt.datetime:
        started = utc_now()
        self.record(run_id, pipeline_name, "RUNNING", started, metadata=metadata, change_seq=0)
        return started

    def finish(
        self,
        run_id: str,
        pipeline_name: str,
        started_at: dt.datetime,
        status: str,
        records_processed: int,
        records_failed: int = 0,
        metadata: dict | None = None,
    ) -> None:
        if status not in ("SUCCESS", "FAILED"):
            raise ValueError("a run ends as SUCCESS or FAILED")
        self.record(
            run_id,
            pipeline_name,
            status,
            started_at,
            utc_now(),
            records_processed,
            records_failed,
            metadata,
            change_seq=1,
        )

    def changes(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).json(self.path)

    def current(self) -> DataFrame:
        """Latest state per run."""
        return latest_run_state(self.changes())


def latest_run_state(changes: DataFrame) -> DataFrame:
    """One row per run_id: its latest recorded state (a partial aggregate)."""
    cols = [
        "pipeline_name",
        "status",
        "started_at",
        "completed_at",
        "records_processed",
        "records_failed",
    ]
    latest = changes.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.struct("change_seq", "recorded_at")).alias("s")
    )
    return latest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in cols])


def write_quality_results(results: DataFrame, folder: str) -> str:
    """Write quality results as JSON under ``folder/run_id=<id>``; returns the folder."""
    path = f"{folder}/quality_results"
    results.coalesce(1).write.mode("append").partitionBy("run_id").json(path)
    return path


def read_quality_results(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Read quality results back with their declared types."""
    df = spark.read.schema(QUALITY_RESULT_SCHEMA).json(f"{folder}/quality_results")
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select(*QUALITY_RESULT_SCHEMA.fieldNames())


def write_run_report(spark: SparkSession, report: dict, folder: str) -> str:
    """Write one run report (run id, status, times, duration, profiles) as JSON."""
    path = f"{folder}/run_reports/run_id={report['run_id']}"
    row = (
        report["run_id"],
        report["status"],
        report["started_at"],
        report["completed_at"],
        float(report["duration_seconds"]),
        report["profiles"],
    )
    spark.createDataFrame([row], RUN_REPORT_SCHEMA).drop("run_id").coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([f for f in RUN_REPORT_SCHEMA.fields if f.name != "run_id"] + [RUN_REPORT_SCHEMA["run_id"]])
    df = spark.read.schema(schema).json(f"{folder}/run_reports")
    return df.select(*RUN_REPORT_SCHEMA.fieldNames())
