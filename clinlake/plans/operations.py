"""Operations jobs: streaming risk scoring and the side-by-side operations summary.

Each of the pipeline, training, index and evaluation jobs appends its
report to a run-history table; the summary takes the latest completed run
of each history (a ``max_by`` aggregate, one row whatever the history
length) and puts them side by side.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.plans import modeling, pipeline, search
from clinlake.session import run_folder
from clinlake.sources.audit import read_quality_results, utc_now
from clinlake.streaming.scoring import ScoringStream

PIPELINE_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("readmission_feature_rows", T.LongType()),
        T.StructField("patient_360_rows", T.LongType()),
        T.StructField("quality_failures", T.LongType()),
    ]
)
MODEL_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("selected_c", T.DoubleType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)
INDEX_HISTORY = T.StructType(
    [T.StructField("document_count", T.LongType()), T.StructField("completed_at", T.TimestampType())]
)
EVALUATION_HISTORY = T.StructType(
    [
        T.StructField("queries", T.LongType()),
        T.StructField("mean_ndcg_at_5", T.DoubleType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def stream_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score scoring requests as a checkpointed stream with the saved model."""
    fitted, _ = modeling.trained_model(spark, source_dir)
    job = ScoringStream(spark, run_folder(spark, "stream_risk_scoring"), fitted)
    job.run(f"{source_dir.rstrip('/')}/scoring_requests*.parquet")
    return job.scores()


def _append(spark: SparkSession, row: tuple, schema: T.StructType, path: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def record_pipeline_run(spark: SparkSession, source_dir: str, history: str) -> None:
    folder = f"{history}/work/pipeline"
    report = pipeline.run_medallion(spark, source_dir, folder)
    rows = {(p["dataset"], p["layer"]): p["rows"] for p in report["profiles"]}
    failures = (
        read_quality_results(spark, f"{folder}/audit", report["run_id"]).where(F.col("status") == "FAIL").count()
    )
    row = (
        report["run_id"],
        report["status"],
        report["completed_at"],
        rows.get(("readmission_features", "gold")),
        rows.get(("patient_360", "gold")),
        failures,
    )
    _append(spark, row, PIPELINE_HISTORY, f"{history}/pipeline_runs")


def record_training_run(spark: SparkSession, source_dir: str, history: str) -> None:
    report = modeling.run_training(spark, source_dir)
    _append(spark, (report["run_id"], report["selected_c"], report["trained_at"]), MODEL_HISTORY, f"{history}/model_runs")


def record_index_build(spark: SparkSession, source_dir: str, history: str) -> None:
    report = search.retrieval_index_build(spark, source_dir).first()
    _append(spark, (report["document_count"], report["built_at"]), INDEX_HISTORY, f"{history}/index_builds")


def record_evaluation(spark: SparkSession, source_dir: str, history: str) -> None:
    rows = search.retrieval_evaluation(spark, source_dir)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("ndcg_at_5").alias("ndcg")).first()
    _append(spark, (agg["n"], agg["ndcg"], utc_now()), EVALUATION_HISTORY, f"{history}/evaluations")


def _latest(spark: SparkSession, path: str, schema: T.StructType, prefix: str = "") -> DataFrame:
    """One row: the latest completed run of a history (NULLs when the history is empty)."""
    try:
        runs = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        runs = spark.createDataFrame([], schema)
    cols = [c for c in schema.fieldNames() if c != "completed_at"]
    latest = runs.agg(F.max_by(F.struct(*cols), F.col("completed_at")).alias("s"))
    return latest.select(F.lit(1).alias("_k"), *[F.col(f"s.{c}").alias(prefix + c) for c in cols])


def summarize(spark: SparkSession, history: str) -> DataFrame:
    """The latest pipeline, model, index and evaluation reports in one row."""
    p = _latest(spark, f"{history}/pipeline_runs", PIPELINE_HISTORY, "pipeline_")
    mdl = _latest(spark, f"{history}/model_runs", MODEL_HISTORY, "model_")
    idx = _latest(spark, f"{history}/index_builds", INDEX_HISTORY, "index_")
    ev = _latest(spark, f"{history}/evaluations", EVALUATION_HISTORY, "evaluation_")
    # Each side is one aggregate row; they meet on a constant key.
    joined = p.join(mdl, "_k").join(idx, "_k").join(ev, "_k")
    return joined.select(
        F.col("pipeline_run_id"),
        F.col("pipeline_status"),
        F.col("pipeline_readmission_feature_rows").alias("readmission_feature_rows"),
        F.col("pipeline_patient_360_rows").alias("patient_360_rows"),
        F.col("pipeline_quality_failures").alias("quality_failures"),
        F.col("model_run_id"),
        F.col("model_selected_c").alias("selected_c"),
        F.col("index_document_count").alias("index_documents"),
        F.col("evaluation_queries").alias("evaluation_queries"),
        F.col("evaluation_mean_ndcg_at_5").alias("mean_ndcg_at_5"),
    )


def operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the pipeline, training, index build and evaluation once each; summarize the latest runs."""
    history = run_folder(spark, "operations_summary")
    record_pipeline_run(spark, source_dir, history)
    record_training_run(spark, source_dir, history)
    record_index_build(spark, source_dir, history)
    record_evaluation(spark, source_dir, history)
    return summarize(spark, history)
