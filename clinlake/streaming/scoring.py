"""Risk scoring of requests arriving on a stream, with the saved readmission model.

Each micro-batch is validated and scored by the model's column expression
and written to a sink keyed by batch id, so a replay after a restart
overwrites its own output. The stream's checkpoint records which files were
consumed, so a restart neither loses nor repeats requests. Reading the sink
keeps, for each request_id, the row of the first batch that scored it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators import model as m
from clinlake.streaming.sinks import read_sink, write_batch

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("age_at_admission", T.DoubleType()),
        T.StructField("length_of_stay_days", T.DoubleType()),
        T.StructField("prior_admissions", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
        T.StructField("risk_probability", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("model_run_id", T.StringType()),
        T.StructField("disclaimer", T.StringType()),
        T.StructField("_batch_id", T.LongType()),
    ]
)


class ScoringStream:
    """Checkpointed scoring of a landed request stream into a batch-keyed sink."""

    def __init__(self, spark: SparkSession, root: str, model: m.ReadmissionModel):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sink = f"{self.root}/scores"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.model = model

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = m.score_requests(batch, self.model).withColumn("_batch_id", F.lit(batch_id).cast("long"))
        write_batch(scored, self.sink, batch_id)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        reader = self.spark.readStream.schema(REQUEST_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def scored_batches(self) -> DataFrame:
        """The first batch that scored each request: (request_id, batch_id)."""
        rows = read_sink(self.spark, self.sink, SCORED_SCHEMA)
        return rows.groupBy("request_id").agg(F.min("_batch_id").alias("batch_id"))

    def scores(self) -> DataFrame:
        rows = read_sink(self.spark, self.sink, SCORED_SCHEMA)
        cols = [c for c in SCORED_SCHEMA.fieldNames() if c not in ("request_id", "_batch_id")]
        first = rows.groupBy("request_id").agg(F.min_by(F.struct(*cols), F.col("_batch_id")).alias("s"))
        return first.select("request_id", *[F.col(f"s.{c}").alias(c) for c in cols])
