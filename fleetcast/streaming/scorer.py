"""The live failure scorer on Structured Streaming.

Topic (Kafka, or a folder of topic files) → decode, invalid messages set aside in
their own sink → one shuffle by machine into one stateful operator
(:func:`fleetcast.streaming.state.score_state`) → stream-static join with the packed
models → failure probability → output rows and keyed JSON messages.

The query keeps its offsets and per-machine state in the checkpoint location, so a
stopped job restarts where it left off with nothing lost or repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetcast import schemas
from fleetcast.operators import scoring
from fleetcast.plans.runtime import path_exists, refuse_old_output
from fleetcast.sources import messages, models
from fleetcast.streaming import state as st

log = logging.getLogger(__name__)

INPUT_TOPIC = "machine-input"
OUTPUT_TOPIC = "machine-output"
TRIGGER_SECONDS = 4
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Most of the topic that one batch takes, so that the first one isn't all that is stored.
BATCH_RECORDS = 500_000
BATCH_FILES = 16

OUTPUT_COLUMNS = ["machine", "instant", "tick", *schemas.RECORD_SENSORS,
                  *schemas.ERROR_FLAGS, *schemas.SERVICE_FLAGS, "prediction"]


def read_topic(spark: SparkSession, *, path: str | None = None, brokers: str | None = None,
               topic: str = INPUT_TOPIC, max_files_per_trigger: int = BATCH_FILES,
               max_records_per_trigger: int = BATCH_RECORDS, after: datetime | None = None) -> DataFrame:
    """The sensor topic as a stream of topic rows, from the earliest offset or with what was published ``after`` a time.

    With ``brokers`` it reads Kafka, at most ``max_records_per_trigger`` records a batch; otherwise topic
    files (Parquet) under ``path``, at most ``max_files_per_trigger`` a batch, oldest file first. Their
    modification times must follow publication order; for a stored topic in any order see
    :func:`fleetcast.plans.stream_jobs.ordered_topic_files`.
    """
    if brokers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", brokers)
               .option("subscribe", topic)
               .option("startingOffsets", "earliest")
               .option("maxOffsetsPerTrigger", max_records_per_trigger))
        if after:
            raw = raw.option("startingTimestamp", int(after.timestamp() * 1000))
        rows = raw.load().select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("topic"), F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("published_at"))
    else:
        rows = (spark.readStream.schema(schemas.TOPIC)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))
    return rows.where(F.col("published_at") > F.lit(after)) if after else rows


def stream_features(records: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Accepted records numbered 36 and up with their 36 features, per machine. With ``states``, as
    :func:`fleetcast.streaming.warm_start.machine_states` gives them, machines go on from there.

    ``records`` are decoded records (a stream or a table). The result has machine,
    instant, tick, the flags and the features in model order (the first four are the
    readings).
    """
    inputs = records.select(
        "machine", F.unix_micros("instant").alias("_us"),
        F.unix_micros("published_at").alias("_pub"), "kafka_partition", "kafka_offset",
        "tick", *schemas.RECORD_SENSORS, *schemas.ERROR_FLAGS, *schemas.SERVICE_FLAGS)
    if states is None:
        out = inputs.groupBy("machine").applyInPandasWithState(
            st.score_state, st.OUTPUT, st.STATE, "append", GroupStateTimeout.NoTimeout)
    else:
        out = inputs.groupBy("machine").transformWithStateInPandas(
            st.ScoreProcessor(), st.OUTPUT, "append", "None", states.groupBy("machine"))
    return out.select("machine", F.timestamp_micros("_us").alias("instant"), "tick",
                      *schemas.ERROR_FLAGS, *schemas.SERVICE_FLAGS, *schemas.FEATURES)


def predict(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Output records: the accepted record and its failure probability (null without a
    model); an incoming prediction field is ignored."""
    rows = scoring.attach_models(features, F.col("machine"), nodes)
    prediction = scoring.with_features(lambda x: scoring.probability(x, F.col("trees")))
    return rows.select(*OUTPUT_COLUMNS[:-1], prediction.alias("prediction"))


def start_prediction_job(spark: SparkSession, *, checkpoint: str, models_path: str,
                         output_path: str, quarantine_path: str,
                         input_path: str | None = None, brokers: str | None = None,
                         input_topic: str = INPUT_TOPIC, output_topic: str = OUTPUT_TOPIC,
                         available_now: bool = False, max_files_per_trigger: int = BATCH_FILES,
                         states: DataFrame | None = None, after: datetime | None = None) -> list[StreamingQuery]:
    """Start the scorer and the quarantine writer; returns both streaming queries.

    Options mirror the service's: ``checkpoint``, ``models`` (a missing store means
    no predictions, not a failure), ``brokers``, input and output topics. Output rows go
    to ``output_path`` (Parquet) and as JSON keyed by machine to the output topic with
    all-replica acknowledgement, or without brokers to ``<output_path>_messages``. Without ``available_now`` the
    trigger fires every 4 seconds. A new checkpoint needs a new ``output_path``.

    A job without its old checkpoint can go on where the messages published up to ``after`` left its machines, given as
    ``states``. Give both again when it is restarted; they are only read for a new checkpoint.
    """
    refuse_old_output(spark, f"{checkpoint}/scorer", output_path)
    topic = read_topic(spark, path=input_path, brokers=brokers, topic=input_topic,
                       max_files_per_trigger=max_files_per_trigger, after=after)
    valid, invalid = messages.split(topic)
    nodes = models.load_model_nodes(spark, models_path)
    scored = predict(stream_features(valid, states), nodes)

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")

    def publish(batch: DataFrame, epoch: int) -> None:
        # Output is written per epoch folder, so a replayed epoch overwrites its own
        # files instead of duplicating rows. Without brokers the encoded messages go
        # to an outbox folder beside the rows.
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{output_path}/epoch={epoch}")
        encoded = messages.encode(batch).select("key", "value")
        if not brokers:
            encoded.write.mode("overwrite").json(f"{output_path}_messages/epoch={epoch}")
        else:
            (encoded
             .write.format("kafka")
             .option("kafka.bootstrap.servers", brokers)
             .option("kafka.acks", "all")
             .option("topic", output_topic)
             .save())
        batch.unpersist()

    with keyed_state_store(spark) if states is not None else nullcontext():
        scorer = trigger(scored.writeStream.foreachBatch(publish)
                         .option("checkpointLocation", f"{checkpoint}/scorer")).start()
    bad = trigger(invalid.writeStream.format("parquet")
                  .option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint}/quarantine")).start()
    return [scorer, bad]


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which states with a given start need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_console_job(scored: DataFrame, checkpoint: str, output_path: str,
                      available_now: bool = False, rows: int = 10) -> StreamingQuery:
    """Print each batch of predictions to the console (``rows`` per batch, as the
    console sink does) and keep the batch in ``output_path``."""
    refuse_old_output(scored.sparkSession, checkpoint, output_path)

    def show(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/epoch={epoch}")
        print(f"Batch: {epoch}")
        spark_batch = batch.sparkSession.read.parquet(f"{output_path}/epoch={epoch}")
        spark_batch.show(rows, truncate=False)

    writer = scored.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{TRIGGER_SECONDS} seconds")
    return writer.start()


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows the scorer has published so far."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], schemas.RECORD)
    return spark.read.parquet(output_path).select(*OUTPUT_COLUMNS)
