"""The live scorer and the windowed service on topics written in the tests."""

from __future__ import annotations

import datetime
import os
import tempfile
from unittest.mock import MagicMock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators import features as feat
from fleetcast.plans import jobs
from fleetcast.plans.runtime import materialize
from fleetcast.sources import messages
from fleetcast.streaming import scorer, status


def _topic_from_series(series, start="2026-01-01T00:00:00Z"):
    msgs, _ = messages.series_to_messages(series, start)
    instant = F.get_json_object("value", "$.instant").cast("timestamp")
    return msgs.select("key", "value", F.lit("machine-input").alias("topic"),
                       F.lit(0).alias("kafka_partition"), (F.col("tick") - 1).alias("kafka_offset"),
                       instant.alias("published_at"))


def _write_in_chunks(topic, folder, bounds):
    """Write the topic as one file per tick range, in publication order."""
    for lo, hi in bounds:
        topic.where((F.col("kafka_offset") >= lo) & (F.col("kafka_offset") < hi)).coalesce(
            1).write.mode("append").parquet(folder)


def _complete_series(spark, folder):
    series = materialize(jobs.machine_series(spark, folder))
    nulls = F.lit(False)
    for s in schemas.SENSORS:
        nulls = nulls | F.col(s).isNull()
    clean = series.groupBy("machineid").agg(F.max(nulls.cast("int")).alias("bad")).where("bad = 0")
    one = clean.orderBy("machineid").first()
    if one is not None:
        return series.where(F.col("machineid") == one["machineid"])
    # Every machine has a null reading: take the first machine's longest complete stretch.
    m = series.agg(F.min("machineid")).first()[0]
    rows = series.where(F.col("machineid") == m).orderBy("tick").collect()
    best, cur = [], []
    for r in rows:
        if any(r[s] is None for s in schemas.SENSORS):
            cur = []
        else:
            cur.append(r)
            if len(cur) > len(best):
                best = list(cur)
    first = best[0]["tick"]
    return series.where((F.col("machineid") == m) & F.col("tick").between(
        first, best[-1]["tick"])).withColumn("tick", F.col("tick") - first + 1)


def test_stream_features_equal_batch_features_across_batches(spark, sf001):
    series = _complete_series(spark, sf001).drop("datetime")
    series = materialize(series)
    base = tempfile.mkdtemp(prefix="stream-")
    topic = _topic_from_series(series)
    n = series.count()
    _write_in_chunks(topic, f"{base}/feed", [(0, 40), (40, n // 2), (n // 2, n)])
    records = messages.decode(scorer.read_topic(spark, path=f"{base}/feed",
                                                max_files_per_trigger=1))
    q = (scorer.stream_features(records).writeStream.format("parquet")
         .option("path", f"{base}/out").option("checkpointLocation", f"{base}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{base}/out")
    batch = feat.training_set(series)
    cols = ["tick", *schemas.FEATURES]
    got = sorted(tuple(r) for r in streamed.select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert len(got) == n - 35
    assert got == want  # bit-identical, not approximately equal


def test_kafka_source_options():
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    reader.load.return_value.select.return_value = "rows"
    assert scorer.read_topic(session, brokers="a:1", topic="sensors", max_records_per_trigger=7) == "rows"
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(c.args for c in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "a:1", "subscribe": "sensors", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 7}


def test_status_keeps_the_newest_row_over_restarts_and_refuses_old_output(spark, tmp_path):
    row = {c: 0.0 for c in status.COLUMNS}

    def run(day, checkpoint):
        # Made-up predictions of two machines; the second batch has an older row of A and a newer one of B.
        rows = [{**row, "machine": m, "instant": datetime.datetime(2026, 1, d), "tick": d} for m, d in day.items()]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        status.start_status_job(stream, f"{tmp_path}/table", f"{tmp_path}/{checkpoint}", True).awaitTermination()
        return {r.machine: r.tick for r in status.read_status(spark, f"{tmp_path}/table").collect()}

    schema = status.read_status(spark, f"{tmp_path}/none").schema
    assert run({"A": 5, "B": 3}, "one") == {"A": 5, "B": 3}
    assert run({"A": 4, "B": 6}, "one") == {"A": 5, "B": 6}
    with pytest.raises(ValueError, match="another checkpoint"):
        run({"A": 7}, "two")


def test_stream_scores_equal_batch_scores(spark, sf001):
    from fleetcast.operators import evaluation, scoring
    series = materialize(_complete_series(spark, sf001).drop("datetime"))
    machine = f"Machine{series.first()['machineid']}"
    # A small invented model for the machine under test.
    nodes = spark.createDataFrame([
        (machine, 0, 0, 4, 170.0, 1, 2, None, 8.0, 100.0),
        (machine, 0, 1, None, None, None, None, -1.0, None, 60.0),
        (machine, 0, 2, 28, 100.5, 3, 4, None, 4.0, 40.0),
        (machine, 0, 3, None, None, None, None, -0.25, None, 20.0),
        (machine, 0, 4, None, None, None, None, 1.0, None, 20.0),
        (machine, 1, 0, 13, 440.0, 1, 2, None, 4.0, 100.0),
        (machine, 1, 1, None, None, None, None, 0.5, None, 30.0),
        (machine, 1, 2, None, None, None, None, -0.5, None, 70.0),
    ], schemas.MODEL_NODES)
    base = tempfile.mkdtemp(prefix="replay-")
    nodes.write.parquet(f"{base}/models")
    n = series.count()
    _write_in_chunks(_topic_from_series(series), f"{base}/feed", [(0, n // 3), (n // 3, n)])
    for q in scorer.start_prediction_job(
            spark, checkpoint=f"{base}/ck", models_path=f"{base}/models",
            output_path=f"{base}/out", quarantine_path=f"{base}/bad",
            input_path=f"{base}/feed", available_now=True, max_files_per_trigger=1):
        q.awaitTermination()
    stream = scorer.read_output(spark, f"{base}/out")
    batch = scoring.score_training_set(feat.training_set(series), nodes)
    diffs = evaluation.prediction_differences(batch, stream).collect()
    assert len(diffs) == n - 35
    assert all(r["difference"] == 0 for r in diffs)
    assert len({r["batch_prediction"] for r in diffs}) > 1


def _starts(seconds):
    return {start for s in seconds for start in range(s - s % 4 - 196, s + 1, 4)}
