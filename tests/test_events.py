"""Event validation against its SQL statement; dedup, dead letters and the stream job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from clinlake.streaming.events import EventStreamJob


def test_failing_handler_retries_then_dead_letters(spark):
    scratch = tempfile.mkdtemp(prefix="events-retry-")
    landed = os.path.join(scratch, "landed")
    # Made-up deliveries for the test: one good event, delivered in two files.
    msg = (
        '{"event_id":"7a2c839f-f96b-4221-ae37-ac836d1c0574","event_type":"admission.created",'
        '"occurred_at":"2113-09-09T12:09:10Z","subject_id":5,"payload":{"a":1}}'
    )
    schema = "delivery_id bigint, topic string, topic_partition int, partition_offset bigint, received_at timestamp, message string"
    for i in range(3):
        spark.createDataFrame(
            [(i + 1, "clinical.events.v1", 0, i, None, msg)], schema
        ).withColumn("received_at", F.current_timestamp()).write.parquet(os.path.join(landed, f"p{i}"))

    def always_fails(df, batch_id):
        return df.select("delivery_id", F.lit("boom").alias("failure_message"))

    job = EventStreamJob(spark, os.path.join(scratch, "job"), handler=always_fails, max_attempts=2)
    job.run(os.path.join(landed, "*"), max_files_per_trigger=1)
    dl = job.dead_letters().where("failure_type = 'HANDLER'").collect()
    assert len(dl) == 1 and dl[0]["attempts"] == 2
    assert job.processed_events().count() == 0


def _land(spark, folder, batches):
    """Land each batch of (delivery_id, event letter, day) as its own file, in order."""
    import json
    import time

    ids = {c: f"{ord(c):08x}-0000-4000-8000-000000000000" for c in "abcd"}
    schema = "delivery_id bigint, topic string, topic_partition int, partition_offset bigint, received_at timestamp, message string"
    for i, batch in enumerate(batches):
        rows = []
        for delivery, letter, day in batch:
            # Made-up event envelopes for the test.
            occurred = (dt.datetime(2150, 1, 1) + dt.timedelta(days=day)).strftime("%Y-%m-%dT%H:%M:%SZ")
            msg = json.dumps(
                {"event_id": ids[letter], "event_type": "lab.observed", "occurred_at": occurred, "subject_id": 7, "payload": {}}
            )
            rows.append((delivery, "t", 0, delivery, dt.datetime(2150, 2, 1) + dt.timedelta(seconds=delivery), msg))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        time.sleep(1.1)
    return {v: k for k, v in ids.items()}


ONE_EVENT = '{"event_id":"7a2c839f-f96b-4221-ae37-ac836d1c0574","event_type":"lab.observed","subject_id":5,"payload":{"n":%d}}'


def _deliveries(spark, folder, name, rows):
    """Land made-up deliveries (delivery_id, second of arrival) of one event as a file."""
    schema = "delivery_id bigint, topic string, topic_partition int, partition_offset bigint, received_at timestamp, message string"
    rows = [(d, "t", 0, d, dt.datetime(2150, 1, 1) + dt.timedelta(seconds=at), ONE_EVENT % d) for d, at in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_first_delivery_may_land_late(spark):
    scratch = tempfile.mkdtemp(prefix="events-late-")
    landed, handled = os.path.join(scratch, "landed"), []
    job = EventStreamJob(spark, os.path.join(scratch, "job"))
    to_sink = job.handler

    def counting(events, step):
        handled.extend(r.delivery_id for r in events.collect())
        return to_sink(events, step)

    job.handler = counting
    for name, rows, first in (("a", [(7, 30), (8, 40)], 7), ("b", [(5, 20)], 5), ("c", [(9, 25)], 5), ("d", [(4, 20), (6, 50)], 4)):
        _deliveries(spark, landed, name, rows)
        job.run(os.path.join(landed, "*"))
        assert [(r.delivery_id, r.payload) for r in job.processed_events().collect()] == [(first, '{"n":%d}' % first)]
    assert handled == [7]


def test_retries_end_without_new_input(spark):
    scratch = tempfile.mkdtemp(prefix="events-drain-")
    landed, calls = os.path.join(scratch, "landed"), []

    def fails_twice(events, step):
        if not events.isEmpty():
            calls.append(step)
        if len(calls) < 3:
            return events.select("delivery_id", F.lit("not yet").alias("failure_message"))
        return to_sink(events, step)

    job = EventStreamJob(spark, os.path.join(scratch, "job"))
    to_sink, job.handler = job.handler, fails_twice
    _deliveries(spark, landed, "a", [(1, 1)])
    job.run(os.path.join(landed, "*"))
    assert calls == [0, 1, 2] and job.processed_events().count() == 1 and job.dead_letters().count() == 0
    _deliveries(spark, landed, "b", [(2, 2)])
    job.run(os.path.join(landed, "*"))
    assert len(calls) == 3 and job.processed_events().first().delivery_id == 1
