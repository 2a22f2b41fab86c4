"""Column names, feature order and fixed schemas shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor order of the model input (and of every feature block).
SENSORS = ["volt", "rotate", "pressure", "vibration"]
# Sensor order of a sensor record on the wire.
RECORD_SENSORS = ["volt", "pressure", "rotate", "vibration"]

# The twelve 0/1 event flags of the machine log, in stored column order.
LOG_FLAGS = [
    "failure1", "service1", "failure2", "service2",
    "failure3", "service3", "failure4", "service4",
    "error1", "error2", "error3", "error4",
]
FAILURE_FLAGS = ["failure1", "failure2", "failure3", "failure4"]
SERVICE_FLAGS = ["service1", "service2", "service3", "service4"]
ERROR_FLAGS = ["error1", "error2", "error3", "error4"]
# Flags that drive the "rows since last event" counters, in model order.
COUNTER_FLAGS = SERVICE_FLAGS + ERROR_FLAGS
# Flags as exported with a machine series.
SERIES_FLAGS = ERROR_FLAGS + SERVICE_FLAGS + FAILURE_FLAGS

WINDOWS = (12, 24, 36)
WARMUP = 36
LOOKAHEAD = 84
MACHINE_PREFIX = "Machine"


def feature_names(windows=WINDOWS) -> list[str]:
    """The 36 model features, in model order: raw sensors, then per window the means
    and the standard deviations, then the eight event counters."""
    names = list(SENSORS)
    for n in windows:
        names += [f"{s}_mean{n}" for s in SENSORS]
        names += [f"{s}_std{n}" for s in SENSORS]
    names += [f"{f}_since" for f in COUNTER_FLAGS]
    return names


FEATURES = feature_names()
COUNTERS = [f"{f}_since" for f in COUNTER_FLAGS]

TELEMETRY = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineid", T.LongType()),
    T.StructField("volt", T.DoubleType()),
    T.StructField("rotate", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
])
ERRORS = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineid", T.LongType()),
    T.StructField("errorid", T.StringType()),
])
MAINT = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineid", T.LongType()),
    T.StructField("comp", T.StringType()),
])
FAILURES = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineid", T.LongType()),
    T.StructField("failure", T.StringType()),
])
MACHINES = T.StructType([
    T.StructField("machineid", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("age", T.DoubleType()),
])

MACHINE_LOG = T.StructType(
    list(TELEMETRY.fields) + [T.StructField(f, T.IntegerType()) for f in LOG_FLAGS]
)

SERIES = T.StructType(
    [T.StructField("machineid", T.LongType()), T.StructField("tick", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in SENSORS]
    + [T.StructField(f, T.IntegerType()) for f in SERIES_FLAGS]
)

# Topic rows as a Kafka source presents them, plus the broker time.
TOPIC = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

# A sensor record: the input message and, with a prediction, the output message.
RECORD = T.StructType(
    [
        T.StructField("machine", T.StringType()),
        T.StructField("instant", T.TimestampType()),
        T.StructField("tick", T.LongType()),
    ]
    + [T.StructField(s, T.DoubleType()) for s in RECORD_SENSORS]
    + [T.StructField(f, T.BooleanType()) for f in ERROR_FLAGS + SERVICE_FLAGS]
    + [T.StructField("prediction", T.DoubleType())]
)

MODEL_NODES = T.StructType([
    T.StructField("machine", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])
