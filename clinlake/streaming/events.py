"""The event stream job: validate, dead-letter, process each event once, survive restarts.

The topic is read as a file stream (landed deliveries) and every
micro-batch goes through ``foreachBatch``:

1. validate the batch; rejected deliveries go to the dead-letter sink;
2. keep the first valid delivery per event in the batch, plus events whose
   handler failed in an earlier batch and still have attempts left;
3. look the events up among those settled in earlier batches (the current
   one excluded, so a replay redoes exactly the same work);
4. run the handler on the new ones; only events it did not report as failed
   are marked processed. Failed events are retried in later batches, and
   after the last batch of a run, up to ``max_attempts``; then they are
   dead-lettered as ``HANDLER`` failures and settled.

Deliveries may land in any order. When the first delivery of an event (by
received_at, then delivery_id) lands after another one was handled, it goes
to the ``corrections`` sink without a further run of the handler, and reading
the processed events puts it in the other's place. So the result is the same
however the deliveries were split into batches.

All sinks are keyed by step (see ``clinlake.streaming.sinks``): a batch is a
step, and so is each round of retries after it. A restart resumes from the
stream's checkpoint, and a replayed step overwrites itself.

Dedup state is the processed-id store; it grows with the number of
distinct events, exactly as "process once, however late" requires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators import events as ev
from clinlake.plans.concurrency import spread
from clinlake.streaming.sinks import compact, latest_batch, read_sink, write_batch, write_empty_batch

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

STORED_SCHEMA = T.StructType([*PROCESSED_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])

# The batch in which an event was settled, and the delivery that was handled (NULL if none was).
IDS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("handled_at", T.TimestampType()),
        T.StructField("handled_delivery", T.LongType()),
    ]
)

RETRY_SCHEMA = T.StructType(
    [
        *STORED_SCHEMA.fields,
        T.StructField("topic", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("failure_message", T.StringType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("raw_message", T.StringType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("failure_message", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("failed_at", T.TimestampType()),
    ]
)

# A handler receives the events to process and the number of the step, and returns
# the events that failed (delivery_id and failure_message), or None when all succeeded.
Handler = Callable[[DataFrame, int], DataFrame | None]

#: Steps from one batch to the next: the batch itself and the rounds of retries after it.
STEPS = 16


def sink_handler(sink: str) -> Handler:
    """The default handler: write the events to the processed sink of this step."""

    def handle(events: DataFrame, step: int) -> None:
        write_batch(events.select(*STORED_SCHEMA.fieldNames()), sink, step)
        return None

    return handle


class EventStreamJob:
    """Process-once event ingestion over a checkpointed stream.

    ``root`` holds the sinks: ``processed``, ``corrections``,
    ``processed_ids``, ``retry`` and ``dead_letter``, and the stream checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        handler: Handler | None = None,
        max_attempts: int = 10,
        compact_every: int = 50,
    ):
        if not 1 <= max_attempts <= 10:
            raise ValueError("max_attempts must be from 1 to 10")
        self.spark = spark
        self.root = root.rstrip("/")
        self.processed = f"{self.root}/processed"
        self.corrections = f"{self.root}/corrections"
        self.ids = f"{self.root}/processed_ids"
        self.retry = f"{self.root}/retry"
        self.dead = f"{self.root}/dead_letter"
        self.exhausted = f"{self.root}/exhausted_ids"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.handler = handler or sink_handler(self.processed)
        self.max_attempts = max_attempts
        self.compact_every = compact_every

    def pending_retries(self, step: int) -> DataFrame | None:
        """Events whose handler failed and still have attempts left; None if there were no failures.

        Every step hands all pending events to the handler again, so after it
        each pending event is either processed or in that step's retry output:
        only the newest committed one needs reading.
        """
        newest = latest_batch(self.spark, self.retry, before=step)
        if newest is None or newest[2].get("empty"):
            return None
        retries = self.spark.read.schema(RETRY_SCHEMA).parquet(f"{newest[1]}/data/{newest[2]['version']}")
        return retries.where(F.col("attempts") < self.max_attempts).drop("failure_message")

    def compact_stores(self, batch_id: int) -> None:
        """Every ``compact_every`` batches, fold the id stores into one snapshot each."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            compact(self.spark, self.ids, IDS_SCHEMA, batch_id * STEPS - 1)
            compact(self.spark, self.exhausted, IDS_SCHEMA, batch_id * STEPS - 1)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.compact_stores(batch_id)
        # Parse each message once: both the dead letters and the valid events read it.
        checked = ev.validate_events(spread(batch, "delivery_id")).persist()
        try:
            write_batch(ev.dead_letters(checked), self.dead, batch_id * STEPS)
            firsts = ev.first_deliveries(checked.where(F.col("valid"))).select(
                *STORED_SCHEMA.fieldNames(), "topic", "message", F.lit(0).alias("attempts")
            )
            self._handle(firsts, self.pending_retries(batch_id * STEPS), batch_id * STEPS)
        finally:
            checked.unpersist()

    def _handle(self, firsts: DataFrame | None, pending: DataFrame | None, step: int) -> None:
        """Handle the events not settled before ``step`` and store what came of them."""
        given = [df for df in (firsts, pending) if df is not None]
        carried = [c for c in given[0].columns if c not in ("event_id", "attempts")]
        events = given[0] if len(given) == 1 else given[0].unionByName(given[1])
        first = F.min_by(F.struct(*carried), F.struct("received_at", "delivery_id"))
        events = events.groupBy("event_id").agg(first.alias("f"), F.max("attempts").alias("attempts")).select("event_id", "f.*", "attempts")
        stores = [read_sink(self.spark, sink, IDS_SCHEMA, before_batch=step) for sink in (self.ids, self.exhausted)]
        settled = stores[0].unionByName(stores[1]).withColumnRenamed("batch_id", "settled_in")
        looked_up = events.join(settled, "event_id", "left").persist()
        todo = looked_up.where(F.col("settled_in").isNull()).drop(*settled.columns[1:])
        try:
            if latest_batch(self.spark, self.ids, before=step) is None:
                # Nothing was handled before, so nothing can be corrected.
                write_empty_batch(self.spark, STORED_SCHEMA, self.corrections, step)
            else:
                earlier = F.struct("received_at", "delivery_id") < F.struct("handled_at", "handled_delivery")
                late = looked_up.where(F.col("handled_delivery").isNotNull() & earlier)
                write_batch(late.select(*STORED_SCHEMA.fieldNames()), self.corrections, step)
            self._store(todo, self.handler(todo, step), step)
        finally:
            looked_up.unpersist()

    def _store(self, todo: DataFrame, failed: DataFrame | None, step: int) -> None:
        """Mark the processed events; keep the failed ones for the next step or dead-letter them."""
        spark, batch = self.spark, F.lit(step // STEPS).cast("bigint").alias("batch_id")
        handled = ["event_id", batch, F.col("received_at").alias("handled_at"), F.col("delivery_id").alias("handled_delivery")]
        if failed is None:
            write_batch(todo.select(*handled), self.ids, step)
            # Committed empty without running a job.
            for sink, schema in ((self.retry, RETRY_SCHEMA), (f"{self.dead}_handler", DEAD_LETTER_SCHEMA), (self.exhausted, IDS_SCHEMA)):
                write_empty_batch(spark, schema, sink, step)
            return
        failed = failed.select("delivery_id", "failure_message")
        write_batch(todo.join(failed, "delivery_id", "left_anti").select(*handled), self.ids, step)
        bad = todo.join(failed, "delivery_id").withColumn("attempts", (F.col("attempts") + 1).cast("int"))
        write_batch(bad.select(*RETRY_SCHEMA.fieldNames()), self.retry, step)
        exhausted = read_sink(spark, self.retry, RETRY_SCHEMA, before_batch=step + 1, after_batch=step - 1).where(F.col("attempts") >= self.max_attempts)
        letters = exhausted.select(
            "delivery_id",
            F.col("topic").alias("source_topic"),
            F.col("message").alias("raw_message"),
            F.lit("HANDLER").alias("failure_type"),
            "failure_message",
            "attempts",
            F.current_timestamp().alias("failed_at"),
        )
        write_batch(letters, f"{self.dead}_handler", step)
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in IDS_SCHEMA.fields[2:]]
        write_batch(exhausted.select("event_id", batch, *nothing), self.exhausted, step)

    def finish_retries(self) -> None:
        """Hand pending events to the handler until each is processed or out of attempts."""
        while (newest := latest_batch(self.spark, self.ids)) is not None:
            pending = self.pending_retries(newest[0] + 1)
            if pending is None or pending.isEmpty():
                return
            self._handle(None, pending, newest[0] + 1)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Consume everything available at ``source`` (a folder or glob of landed deliveries) and stop, with no retry pending."""
        reader = self.spark.readStream.schema(DELIVERY_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.finish_retries()

    def processed_events(self) -> DataFrame:
        """One row per processed event, from the first valid delivery that has landed."""
        stored = [read_sink(self.spark, sink, STORED_SCHEMA) for sink in (self.processed, self.corrections)]
        return ev.first_deliveries(stored[0].unionByName(stored[1])).select(*PROCESSED_SCHEMA.fieldNames())

    def settled_batches(self) -> DataFrame:
        """The batch in which each processed event was handled: (event_id, batch_id)."""
        return read_sink(self.spark, self.ids, IDS_SCHEMA).select("event_id", "batch_id")

    def dead_letters(self) -> DataFrame:
        return read_sink(self.spark, self.dead, DEAD_LETTER_SCHEMA).unionByName(
            read_sink(self.spark, f"{self.dead}_handler", DEAD_LETTER_SCHEMA)
        )
