"""The sensor-message codec: JSON records on a Kafka-style topic.

A topic row is ``(key, value, topic, kafka_partition, kafka_offset, published_at)``
as a Kafka source presents it. :func:`decode` turns valid values into typed records
and :func:`quarantine` keeps the rest with their position; both are plain column
expressions, so they run unchanged on a stream. :func:`encode` and
:func:`series_to_messages` produce keyed JSON for the output topic and for replays.

A value is valid when it is one JSON object in which ``machine`` and ``instant`` are
strings (``instant`` as ``YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z``), ``tick`` is an integral
number, the four readings are numbers and the eight flags are booleans, all present
and not null; ``prediction``, if present, is a number or null. Unknown fields are
ignored and strings are kept as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas

FLAGS = schemas.ERROR_FLAGS + schemas.SERVICE_FLAGS
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
REQUIRED = ["machine", "instant", "tick", *schemas.RECORD_SENSORS, *FLAGS]
POSITION = ["kafka_partition", "kafka_offset"]

_PAYLOAD = T.StructType(
    [T.StructField("machine", T.StringType()), T.StructField("instant", T.StringType()),
     T.StructField("tick", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in schemas.RECORD_SENSORS]
    + [T.StructField(f, T.BooleanType()) for f in FLAGS]
    + [T.StructField("prediction", T.DoubleType())])
# The prediction field read as text tells a JSON null from a value of the wrong type.
_INSIDE = T.StructType([T.StructField("object", T.StructType([T.StructField("prediction", T.StringType())])),
                        T.StructField("_corrupt", T.StringType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sole_object(schema: T.StructType) -> Column:
    """The value parsed as an array around it: anything before or behind one object, a second
    object too, makes that malformed or longer than one, unless a bracket behind the object closes the array."""
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(schema), _STRICT)
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def _inside_object() -> Column:
    """The value parsed as a field of an object around it, which such a bracket makes malformed."""
    return F.from_json(F.concat(F.lit('{"object":'), "value", F.lit("}")), _INSIDE,
                       _STRICT | {"columnNameOfCorruptRecord": "_corrupt"})


def _parsed(topic: DataFrame) -> DataFrame:
    """Topic rows with the parsed payload ``_p`` and a validity flag ``_valid``."""
    # Parse inside a generator: filters on the parsed fields cannot be pushed below it,
    # so each message is parsed once instead of once per field the checks read.
    machine = F.try_variant_get(F.try_parse_json("value"), "$.machine", "variant")
    parsed = F.array(F.struct(_sole_object(_PAYLOAD).alias("_p"),
                              _inside_object().alias("_pt"),
                              F.schema_of_variant(machine).alias("_machine_type")))
    df = topic.select("*", F.inline(parsed))
    instant = F.expr("try_cast(_p.instant AS TIMESTAMP)")
    valid = ((F.col("_machine_type") == "STRING") & F.col("_p.instant").rlike(INSTANT_PATTERN) & instant.isNotNull())
    for c in REQUIRED:
        valid = valid & F.col(f"_p.{c}").isNotNull()
    valid = valid & F.col("_pt._corrupt").isNull()
    bad_prediction = F.col("_pt.object.prediction").isNotNull() & F.col("_p.prediction").isNull()
    valid = valid & ~bad_prediction
    return df.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumn(
        "_instant", instant)


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "kafka_partition", "kafka_offset", "published_at", "key",
        F.col("_p.machine").alias("machine"), F.col("_instant").alias("instant"),
        F.col("_p.tick").alias("tick"),
        *[F.col(f"_p.{s}").alias(s) for s in schemas.RECORD_SENSORS],
        *[F.col(f"_p.{f}").alias(f) for f in FLAGS],
        F.col("_p.prediction").alias("prediction"))


def decode(topic: DataFrame) -> DataFrame:
    """Valid messages as typed records, with topic position and key as stored."""
    parsed = _parsed(topic)
    return _records(parsed.where(F.col("_valid")))


def quarantine(topic: DataFrame) -> DataFrame:
    """Messages that are not valid records: position, key and raw value."""
    parsed = _parsed(topic)
    return parsed.where(~F.col("_valid")).select(*POSITION, "key", "value")


def split(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(decode(topic), quarantine(topic))`` from one parse, for a stream that writes
    both sides in one ``foreachBatch``."""
    parsed = _parsed(topic)
    return (_records(parsed.where(F.col("_valid"))),
            parsed.where(~F.col("_valid")).select(*POSITION, "key", "value"))


# Instants --------------------------------------------------------------------------

_DAY_US = 86_400_000_000


def epoch_millis(instant: Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(instant) / 1000).cast("long")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("long").cast("string"), 2, "0")


def iso_instant(instant: Column) -> Column:
    """ISO-8601 UTC text ``YYYY-MM-DDTHH:MM:SS[.fff|.ffffff]Z`` with the fewest exact
    fraction digits; independent of the session time zone."""
    us = F.unix_micros(instant)
    day = F.floor(us / _DAY_US)
    in_day = us - day * _DAY_US
    secs = F.floor(in_day / 1_000_000)
    frac = in_day - secs * 1_000_000
    fraction = (F.when(frac == 0, F.lit(""))
                 .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long")
                                                                   .cast("string"), 3, "0")))
                 .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    text = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
                    _two_digits(F.floor(secs / 3600)), F.lit(":"), _two_digits(F.floor(secs / 60) % 60),
                    F.lit(":"), _two_digits(secs % 60), fraction, F.lit("Z"))
    return F.when(instant.isNotNull(), text)


def normalize_instants(records: DataFrame) -> DataFrame:
    """Position, parsed instant, its epoch milliseconds and canonical text."""
    return records.select(*POSITION, "instant",
                          epoch_millis(F.col("instant")).alias("epoch_millis"),
                          iso_instant(F.col("instant")).alias("instant_text"))


# Encoding --------------------------------------------------------------------------

def record_json(with_prediction: bool = True) -> Column:
    """JSON text of a record row; a null prediction is left out, the instant is exact
    ISO-8601 UTC text."""
    fields = [F.col("machine"), iso_instant(F.col("instant")).alias("instant"), F.col("tick"),
              *[F.col(s) for s in schemas.RECORD_SENSORS], *[F.col(f) for f in FLAGS]]
    if with_prediction:
        fields.append(F.col("prediction"))
    return F.to_json(F.struct(*fields))


def encode(records: DataFrame) -> DataFrame:
    """Keyed output messages: key = machine, value = UTF-8 JSON of the record."""
    return records.select(F.col("machine").alias("key"), "instant",
                          record_json().alias("value"))


def series_to_records(series: DataFrame, start: str = "2026-01-01T00:00:00Z",
                      step_seconds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Typed sensor records from an exported machine series: machine name
    ``Machine<id>``, instant = start + step x tick, readings, and flags true exactly
    when they are 1; failure flags are dropped. Rows with a null reading are returned
    separately."""
    complete = F.lit(True)
    for s in schemas.SENSORS:
        complete = complete & F.col(s).isNotNull()
    name = F.concat(F.lit(schemas.MACHINE_PREFIX), F.col("machineid").cast("string"))
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    instant = F.timestamp_micros(start_us + F.col("tick") * step_seconds * 1_000_000)
    records = series.where(complete).select(
        name.alias("machine"), instant.alias("instant"), "tick",
        *[F.col(s) for s in schemas.RECORD_SENSORS],
        *[(F.col(f) == 1).alias(f) for f in FLAGS])
    return records, series.where(~complete)


def series_to_messages(series: DataFrame, start: str = "2026-01-01T00:00:00Z",
                       step_seconds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Replay an exported machine series as sensor messages.

    One message per reading without a null value: key = ``Machine<id>``, instant =
    start + step x tick. Rows with a null reading are returned separately.
    """
    records, rejected = series_to_records(series, start, step_seconds)
    messages = records.select(F.col("machine").alias("key"), "tick",
                              record_json(with_prediction=False).alias("value"))
    return messages, rejected


def _decode_sql() -> str:
    numbers = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    checks = [
        "json_type(j, '$.machine') = 'VARCHAR'",
        "json_type(j, '$.instant') = 'VARCHAR'",
        "regexp_full_match(json_extract_string(j, '$.instant'), "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z')",
        "TRY_CAST(json_extract_string(j, '$.instant') AS TIMESTAMPTZ) IS NOT NULL",
        "json_type(j, '$.tick') IN ('BIGINT', 'UBIGINT')",
        *[f"json_type(j, '$.{s}') IN {numbers}" for s in schemas.RECORD_SENSORS],
        *[f"json_type(j, '$.{f}') = 'BOOLEAN'" for f in FLAGS],
        f"coalesce(json_type(j, '$.prediction'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')",
    ]
    fields = ", ".join(
        [f"CAST(json_extract(j, '$.{s}') AS DOUBLE) AS {s}" for s in schemas.RECORD_SENSORS]
        + [f"CAST(json_extract(j, '$.{f}') AS BOOLEAN) AS {f}" for f in FLAGS])
    return f"""
WITH t AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                           AND json_type(value) = 'OBJECT' THEN value END AS j
           FROM sensor_messages),
v AS (SELECT *, j IS NOT NULL AND {" AND ".join(checks)} AS valid FROM t)
SELECT kafka_partition, kafka_offset, published_at, key,
       json_extract_string(j, '$.machine') AS machine,
       CAST(json_extract_string(j, '$.instant') AS TIMESTAMPTZ) AS instant,
       CAST(json_extract(j, '$.tick') AS BIGINT) AS tick, {fields},
       CAST(json_extract(j, '$.prediction') AS DOUBLE) AS prediction
FROM v WHERE coalesce(valid, false)
"""


# Reference SQL (DuckDB, over sensor_messages): valid messages decoded.
DECODE_SENSOR_MESSAGES_SQL = _decode_sql()
# Reference SQL: messages that are not valid records.
QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, key, value FROM sensor_messages
WHERE (kafka_partition, kafka_offset) NOT IN (
  SELECT (kafka_partition, kafka_offset) FROM ({DECODE_SENSOR_MESSAGES_SQL}))
"""
