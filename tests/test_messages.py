"""The sensor-message codec on messages written in the tests."""

from __future__ import annotations

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.sources import messages

GOOD = {"machine": "Machine7", "instant": "2026-03-01T10:00:05.250Z", "tick": 12,
        "volt": 170.5, "pressure": 100, "rotate": 450.25, "vibration": 40.0,
        "error1": False, "error2": True, "error3": False, "error4": False,
        "service1": False, "service2": False, "service3": True, "service4": False}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Messages below are made up for the test; the invalid ones are deliberately broken.
CASES = [
    (json.dumps(GOOD), True),
    (_with(prediction=None), True),
    (_with(prediction=0.25), True),
    (_with(extra={"a": [1, 2]}), True),
    (_with(instant="2026-03-01T10:00:05.123456789Z"), True),
    (_with(instant="2026-03-01T10:00:05Z"), True),
    (_with(prediction="0.3"), False),
    (_with(volt="170.5"), False),
    (_with(tick=12.5), False),
    (_with(tick="12"), False),
    (_with(machine=7), False),
    (_with(error1="false"), False),
    (_with(error1=None), False),
    (_with(service4=KeyError), False),
    (_with(instant="2026-03-01 10:00:05"), False),
    (_with(instant="2026-03-01T10:00:05"), False),
    (_with(instant="2026-02-30T10:00:05Z"), False),
    (json.dumps(GOOD)[:-7], False),
    ("[" + json.dumps(GOOD) + "]", False),
    (None, False),
    ("", False),
    (json.dumps(GOOD) + json.dumps(GOOD), False),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), False),
    (json.dumps(GOOD) + " and more}", False),
    (_with(volt="NaN"), False),
    (_with(volt=float("nan")), False),
    (_with(prediction="NaN"), False),
    (json.dumps(GOOD).replace('"', "'"), False),
    (_with(machine=7, extra={"machine": "Machine7"}), False),
    (json.dumps(GOOD) + "]", False),
    (json.dumps(GOOD) + "] junk", False),
    (json.dumps(GOOD) + "] and more}", False),
    (json.dumps(GOOD) + "}", False),
    (json.dumps(GOOD) + "} ]", False),
    (json.dumps(GOOD) + "\n", True),
    ("\t" + json.dumps(GOOD), True),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [("k", v, "machine-input", 0, i, datetime.datetime(2026, 3, 1, 10, 0, i % 60))
            for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_validity(topic):
    valid = {r["kafka_offset"] for r in messages.decode(topic).collect()}
    bad = {r["kafka_offset"] for r in messages.quarantine(topic).collect()}
    assert valid == {i for i, (_, ok) in enumerate(CASES) if ok}
    assert bad == {i for i, (_, ok) in enumerate(CASES) if not ok}


def test_decoded_values(topic):
    r = messages.decode(topic).where("kafka_offset = 0").first()
    assert r["machine"] == "Machine7" and r["tick"] == 12 and r["pressure"] == 100.0
    assert r["error2"] is True and r["service3"] is True and r["prediction"] is None
    us = r["instant"].replace(tzinfo=datetime.timezone.utc).timestamp()
    assert us == pytest.approx(datetime.datetime(2026, 3, 1, 10, 0, 5, 250000,
                                                 tzinfo=datetime.timezone.utc).timestamp())


def test_encode_then_decode_round_trip(spark, topic):
    records = messages.decode(topic).withColumn(
        "prediction", F.when(F.col("kafka_offset") % 2 == 0, F.lit(0.125)))
    encoded = messages.encode(records).select(
        "key", "value", F.lit("out").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("published_at"))
    back = messages.decode(encoded)
    cols = ["machine", "instant", "tick", *schemas.RECORD_SENSORS, *messages.FLAGS, "prediction"]
    def key(r):
        return tuple((v is None, v) for v in r)
    assert sorted(back.select(*cols).collect(), key=key) == sorted(
        records.select(*cols).collect(), key=key)
    assert encoded.where("value LIKE '%prediction%'").count() == records.where(
        "prediction IS NOT NULL").count()


def test_iso_instants_and_millis(spark):
    text = ["1969-12-31T23:59:59.999500Z", "2026-03-01T10:00:05Z", "2026-03-01T10:00:05.250Z",
            "2026-03-01T10:00:05.000001Z"]
    df = spark.createDataFrame([(t,) for t in text], "s string").select(
        "s", F.col("s").cast("timestamp").alias("instant"))
    out = df.select("s", messages.iso_instant(F.col("instant")).alias("t"),
                    messages.epoch_millis(F.col("instant")).alias("ms")).collect()
    assert [r["t"] for r in out] == text
    assert out[0]["ms"] == -1
    assert out[2]["ms"] == 1772359205250


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000),
                min_size=1, max_size=300))
def test_instant_text_parses_back_to_the_instant(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(
        "us", F.timestamp_micros("us").alias("instant"))
    out = df.select("us", messages.iso_instant(F.col("instant")).alias("t"),
                    messages.epoch_millis(F.col("instant")).alias("ms"))
    back = out.select("us", "t", "ms", F.unix_micros(F.col("t").cast("timestamp")).alias("back"))
    for r in back.collect():
        assert r["back"] == r["us"], r["t"]
        assert r["ms"] == r["us"] // 1000
        frac = r["t"][19:-1]
        assert frac == "" or len(frac) in (4, 7)
