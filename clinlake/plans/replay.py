"""Replay landed files through the event and scoring streams and compare them with the batch jobs.

Shows that a stream's sink does not depend on how its input was split into
files, in which order they came and where the stream was restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import events as ev
from clinlake.operators import model as m
from clinlake.plans import modeling
from clinlake.plans.concurrency import run_all
from clinlake.plans.events import deliveries
from clinlake.session import run_folder
from clinlake.sources.files import list_names, move_folder
from clinlake.sources.scan import read_table
from clinlake.streaming.events import PROCESSED_SCHEMA, EventStreamJob
from clinlake.streaming.scoring import ScoringStream

#: The streams are stopped after this file.
STOP_AFTER = 6


def replay_files(rows: DataFrame, landings: DataFrame, key: str, folder: str, job: Callable[[], EventStreamJob | ScoringStream]) -> DataFrame:
    """Land ``rows`` file by file, in order of file_no, and run the stream after each: (batch_id, file_no).

    ``landings`` says in which file each ``key`` lands; rows it does not name
    come last. ``job`` makes the job anew; it is called again after file
    ``STOP_AFTER``, so the second half knows only what was written.
    """
    spark = rows.sparkSession
    last = (landings.agg(F.max("file_no")).first()[0] or 0) + 1
    numbered = rows.join(landings.select(key, "file_no"), key, "left").select(*rows.columns, F.coalesce("file_no", F.lit(last)).alias("file_no"))
    numbered.write.partitionBy("file_no").parquet(f"{folder}/waiting")
    files = sorted(int(name.split("=")[1]) for name in list_names(spark, f"{folder}/waiting") if name.startswith("file_no="))
    stream = job()
    for before, file_no in zip([None, *files], files):
        if before is not None and before <= STOP_AFTER < file_no:
            stream = job()
        # The stream is not running now, so it finds the whole file and makes one batch of it.
        move_folder(spark, f"{folder}/waiting/file_no={file_no}", f"{folder}/landed/{file_no}")
        stream.run(f"{folder}/landed/*")
    return spark.createDataFrame(list(enumerate(files)), "batch_id bigint, file_no int")


def compared(stream: str, key: str, streamed: DataFrame, batch: DataFrame, handled: DataFrame) -> DataFrame:
    """One row for each row of either side, and whether both sides have it with equal columns."""
    columns = [c for c in batch.columns if c != key]
    left, right = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((streamed, "streamed"), (batch, "batch")))
    both = left.join(right, key, "full").join(handled, key, "left")
    equal = F.col("streamed").isNotNull() & F.col("streamed").eqNullSafe(F.col("batch"))
    return both.select(
        F.lit(stream).alias("stream"), F.col(key).alias("record_id"), "file_no", (F.col("file_no") > STOP_AFTER).alias("after_restart"), equal.alias("equals_batch")
    )


def replayed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed events of a restarted stream against the first valid deliveries."""
    folder = run_folder(spark, "stream_restart_equivalence")
    landings = read_table(spark, source_dir, "event_landings")
    files = replay_files(read_table(spark, source_dir, "clinical_events"), landings, "delivery_id", folder, lambda: EventStreamJob(spark, f"{folder}/job"))
    job = EventStreamJob(spark, f"{folder}/job")
    streamed = job.processed_events()
    handled = job.settled_batches().join(files, "batch_id").join(streamed.select("event_id", "delivery_id"), "event_id")
    valid = ev.validate_events(deliveries(spark, source_dir)).where(F.col("valid"))
    batch = ev.first_deliveries(valid).select(*PROCESSED_SCHEMA.fieldNames())
    return compared("events", "delivery_id", streamed, batch, handled.select("delivery_id", "file_no"))


def replayed_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scores of a restarted stream against those of the batch job, with the same model."""
    folder = run_folder(spark, "stream_restart_equivalence")
    model, _ = modeling.trained_model(spark, source_dir)
    requests = read_table(spark, source_dir, "scoring_requests")
    landings = read_table(spark, source_dir, "scoring_landings")
    files = replay_files(requests, landings, "request_id", folder, lambda: ScoringStream(spark, f"{folder}/job", model))
    job = ScoringStream(spark, f"{folder}/job", model)
    handled = job.scored_batches().join(files, "batch_id").select("request_id", "file_no")
    return compared("scoring", "request_id", job.scores(), m.score_requests(requests, model), handled)


def stream_restart_equivalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both streams, fed file by file and restarted midway, compared with their batch results."""
    events, scores = run_all([lambda: replayed_events(spark, source_dir), lambda: replayed_scores(spark, source_dir)])
    return events.union(scores)
