"""Readers for the five raw logs (telemetry, errors, maint, failures, machines).

Every reader applies a declared schema: Parquet columns are cast to it, CSV is read
as text with that schema's column names and parsed column by column, never with
type inference. ``machineid`` may arrive as a whole-valued decimal such as
``746.0``. A row whose required key column is missing or unparsable fails the load,
or with ``bad="split"`` is returned separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas


def _parse(name: str, dtype: T.DataType, raw: Column,
           raw_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, unparsable flag) for one column read as text or typed data."""
    if type(raw_type) is type(dtype) or (
            isinstance(dtype, T.LongType) and isinstance(raw_type, T.IntegralType)):
        return raw.cast(dtype), F.lit(False)
    if isinstance(dtype, T.LongType):
        as_double = F.expr(f"try_cast(`{name}` AS DOUBLE)")
        whole = as_double.isNotNull() & (as_double == F.floor(as_double))
        value = F.when(whole, as_double.cast("long"))
        return value, raw.isNotNull() & value.isNull()
    if isinstance(dtype, T.TimestampNTZType):
        value = F.expr(f"try_cast(`{name}` AS TIMESTAMP_NTZ)")
        return value, raw.isNotNull() & value.isNull()
    if isinstance(dtype, T.DoubleType):
        value = F.expr(f"try_cast(`{name}` AS DOUBLE)")
        return value, raw.isNotNull() & value.isNull()
    return raw.cast(dtype), F.lit(False)


def _read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        return spark.read.csv(path, schema=text, header=True, mode="FAILFAST")
    raise ValueError(f"unknown format {fmt!r}")


def typed_table(raw: DataFrame, schema: T.StructType, required: list[str],
                bad: str = "fail"):
    """Cast ``raw`` to ``schema``. Required columns must be present and parse.

    ``bad="fail"`` raises inside the job on the first bad row (no extra scan);
    ``bad="split"`` returns ``(good, bad_rows)`` where ``bad_rows`` keeps the raw text.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    typed, problems = [], []
    for field in schema.fields:
        value, unparsable = _parse(field.name, field.dataType, F.col(field.name),
                                   raw.schema[field.name].dataType)
        typed.append((field.name, value))
        problems.append(unparsable)
        if field.name in required:
            problems.append(value.isNull())
    is_bad = F.lit(False)
    for p in problems:
        is_bad = is_bad | p
    if bad == "fail":
        msg = "row with a missing or unparsable required field: " + ", ".join(required)
        # A filter is evaluated whichever columns are read, and lets others pass to the scan.
        checked = raw.where(F.when(is_bad, F.raise_error(F.lit(msg)).cast("boolean")).otherwise(True))
        return checked.select(*[v.cast(f.dataType).alias(n) for (n, v), f in zip(typed, schema.fields)])
    if bad == "split":
        flagged = raw.withColumn("_bad", is_bad)
        good = flagged.where(~F.col("_bad")).select(
            *[v.cast(f.dataType).alias(n) for (n, v), f in zip(typed, schema.fields)])
        rejected = flagged.where(F.col("_bad")).select(
            *[F.col(f.name).cast("string").alias(f.name) for f in schema.fields])
        return good, rejected
    raise ValueError(f"unknown bad-row policy {bad!r}")


def load_telemetry(spark: SparkSession, path: str, fmt: str = "parquet", bad: str = "fail"):
    """Raw sensor readings: datetime, machineid, volt, rotate, pressure, vibration.
    Repeats and late rows are kept; null readings stay null."""
    return typed_table(_read_raw(spark, path, schemas.TELEMETRY, fmt), schemas.TELEMETRY,
                       ["datetime", "machineid"], bad)


def load_errors(spark: SparkSession, path: str, fmt: str = "parquet", bad: str = "fail"):
    """Raw error log; ``errorid`` is kept exactly as stored (no trimming or case folding)."""
    return typed_table(_read_raw(spark, path, schemas.ERRORS, fmt), schemas.ERRORS,
                       ["datetime", "machineid"], bad)


def load_maint(spark: SparkSession, path: str, fmt: str = "parquet", bad: str = "fail"):
    """Raw maintenance log; ``comp`` is kept exactly as stored."""
    return typed_table(_read_raw(spark, path, schemas.MAINT, fmt), schemas.MAINT,
                       ["datetime", "machineid"], bad)


def load_failures(spark: SparkSession, path: str, fmt: str = "parquet", bad: str = "fail"):
    """Raw component-failure log; ``failure`` is kept exactly as stored."""
    return typed_table(_read_raw(spark, path, schemas.FAILURES, fmt), schemas.FAILURES,
                       ["datetime", "machineid"], bad)


def load_machines(spark: SparkSession, path: str, fmt: str = "parquet", bad: str = "fail"):
    """Raw roster: machineid, model, age. Repeats and corrections are kept."""
    return typed_table(_read_raw(spark, path, schemas.MACHINES, fmt), schemas.MACHINES,
                       ["machineid"], bad)


class RawTables:
    """The five raw logs of one data set folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark, self.folder, self.fmt = spark, folder.rstrip("/"), fmt

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def telemetry(self) -> DataFrame:
        return load_telemetry(self.spark, self._path("telemetry"), self.fmt)

    def errors(self) -> DataFrame:
        return load_errors(self.spark, self._path("errors"), self.fmt)

    def maint(self) -> DataFrame:
        return load_maint(self.spark, self._path("maint"), self.fmt)

    def failures(self) -> DataFrame:
        return load_failures(self.spark, self._path("failures"), self.fmt)

    def machines(self) -> DataFrame:
        return load_machines(self.spark, self._path("machines"), self.fmt)
