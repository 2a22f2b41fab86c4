"""Model features of a numbered machine series: rolling sensor statistics, event
counters and the look-ahead failure label.

Everything is one pass of built-in window functions over ``(machine, block)``
partitions (see :mod:`fleetcast.operators.series`): one shuffle, one sort, no Python.

Counter rules (``counters=``):

* ``"default"``: 1 on an event row, otherwise the previous value + 1; a machine with
  no event yet counts its ticks. Same rule on streams, so batch equals stream.
* ``"serving"``: the default rule but seeded at the warm-up tick ``W`` with ``W``;
  events at or before ``W`` are forgotten. This is how the live scorer behaves.
* ``"training"``: the historical training-time rule, which looks into the future:
  no event gives ``t``; a sole event gives ``t`` up to it and ``0`` after it; with two
  or more events, ``t`` minus the latest event strictly before ``t``, never counting
  the last event. Batch only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas
from fleetcast.operators.series import BLOCK_ROWS, block_carry, number_rows, with_blocks

SERIES_ORDER = ["datetime", "volt", "rotate", "pressure", "vibration"]


def machine_series(log: DataFrame) -> DataFrame:
    """Number each machine's log rows by time: ``tick`` 1..n without gaps, ordered by
    datetime, then volt, rotate, pressure, vibration ascending with nulls first."""
    return number_rows(log, "machineid", [F.col(c).asc_nulls_first() for c in SERIES_ORDER])


def any_failure(cols: Sequence[str] = schemas.FAILURE_FLAGS) -> Column:
    return F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in cols]).cast("int")


def _latest_event(mode: str, f: str, tick: Column, w: Window) -> Column:
    """Tick of the block's latest event up to a row, or before it under the training rule."""
    return F.max(F.when(F.col(f) == 1, tick)).over(
        w.rowsBetween(Window.unboundedPreceding, -1 if mode == "training" else 0))


def _counter(mode: str, f: str, tick: Column) -> Column:
    """The counter, from the latest event in the block (``_<f>__latest``) and what is carried into it."""
    latest = F.greatest(F.col(f"{f}__carry"), F.col(f"_{f}__latest"))
    if mode in ("default", "serving"):
        return F.when(latest.isNull(), tick).otherwise(tick - latest + 1)
    if mode == "training":
        k, last, prev = F.col(f"{f}__count"), F.col(f"{f}__last"), F.col(f"{f}__prev")
        return (F.when(k == 0, tick)
                 .when(k == 1, F.when(tick <= last, tick).otherwise(F.lit(0)))
                 .when(tick <= last, tick - F.coalesce(latest, F.lit(0)))
                 .otherwise(tick - prev))
    raise ValueError(f"unknown counter rule {mode!r}")


def _chunk(windows: Sequence[int]) -> int:
    return min(windows)


def _with_chunk_moments(df: DataFrame, sensors: Sequence[str], windows: Sequence[int],
                        w: Window) -> DataFrame:
    """Per sensor: running null count, and the sum and sample variance of the last
    ``c`` rows (``c`` = the shortest window), the building blocks of every window."""
    if not windows:
        return df
    c = _chunk(windows)
    frame = w.rowsBetween(1 - c, 0)
    cols = {}
    for s in sensors:
        cols[f"_{s}__nulls"] = F.sum(F.col(s).isNull().cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
        cols[f"_{s}__sum"] = F.sum(s).over(frame)
        cols[f"_{s}__var"] = F.var_samp(s).over(frame)
    return df.withColumns(cols)


def _window_moments(s: str, n: int, windows: Sequence[int], w: Window,
                    tick: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of sensor ``s`` over the last ``n`` rows.

    A window of ``k`` chunks of ``c`` rows combines the chunks' sums and variances:
    the sum is the chunks' sum (oldest first) and the sum of squared deviations is the
    within-chunk part plus ``c * (chunk mean - mean)^2`` per chunk. Windows that are
    not a multiple of ``c`` use a direct frame. Null when fewer than ``n`` rows exist
    or any of the ``n`` readings is null.
    """
    c = _chunk(windows)
    nulls = F.col(f"_{s}__nulls")
    full = (tick >= n) & (nulls - F.coalesce(F.lag(nulls, n).over(w), F.lit(0)) == 0)
    if c == 1 or n % c:  # a chunk of one row has no deviation
        frame = w.rowsBetween(1 - n, 0)
        return (F.when(full, F.avg(s).over(frame)), F.when(full, F.stddev_samp(s).over(frame)))
    k = n // c
    sums = [F.lag(f"_{s}__sum", j * c).over(w) if j else F.col(f"_{s}__sum")
            for j in reversed(range(k))]
    vars_ = [F.lag(f"_{s}__var", j * c).over(w) if j else F.col(f"_{s}__var")
             for j in reversed(range(k))]
    total = sums[0]
    for x in sums[1:]:
        total = total + x
    mean = total / F.lit(float(n))
    if k == 1:
        return F.when(full, mean), F.when(full, F.sqrt(vars_[0]))
    ss = vars_[0] * F.lit(float(c - 1))
    for v in vars_[1:]:
        ss = ss + v * F.lit(float(c - 1))
    for x in sums:
        d = x / F.lit(float(c)) - mean
        ss = ss + F.lit(float(c)) * d * d
    return F.when(full, mean), F.when(full, F.sqrt(ss / F.lit(float(n - 1))))


def _one_block(df: DataFrame, tick: str, block_rows: int, back: int, ahead: int) -> bool:
    """Whether no machine has more rows than one block (a one-column aggregate)."""
    longest = df.agg(F.max(tick)).first()[0]
    return longest is None or longest <= max(block_rows, back + ahead + 1)


def series_features(series: DataFrame, *, key: str = "machineid", tick: str = "tick",
                    sensors: Sequence[str] = schemas.SENSORS,
                    windows: Sequence[int] = schemas.WINDOWS,
                    counters: str | None = "default",
                    counter_flags: Sequence[str] = schemas.COUNTER_FLAGS,
                    warmup: int = schemas.WARMUP,
                    lookahead: int | None = schemas.LOOKAHEAD,
                    failure_flags: Sequence[str] = schemas.FAILURE_FLAGS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of ``series`` with ``<s>_mean<n>``, ``<s>_std<n>`` for each sensor and
    window, ``<flag>_since`` counters (unless ``counters`` is None) and
    ``any_failure`` and ``label`` (unless ``lookahead`` is None).

    A mean or deviation is null until ``n`` rows exist or when any of the ``n``
    readings is null; deviations divide by ``n - 1``.
    """
    back = max(windows) - 1 if windows else 0
    ahead = lookahead or 0
    df = series
    if counters == "serving":
        df = df.withColumns({f: F.when(F.col(tick) > warmup, F.col(f)).otherwise(F.lit(0))
                             for f in counter_flags})
    if lookahead is not None:
        df = df.withColumn("any_failure", any_failure(failure_flags))
    blocks = with_blocks(df, tick, back, ahead, block_rows)
    w = Window.partitionBy(key, "_block").orderBy(tick)
    t = F.col(tick)
    blocks = _with_chunk_moments(blocks, sensors, windows, w)
    new_cols = {}
    for n in windows:
        for s in sensors:
            new_cols[f"{s}_mean{n}"], new_cols[f"{s}_std{n}"] = _window_moments(s, n, windows, w, t)
    new_cols = {c: new_cols[c] for n in windows for kind in ("mean", "std")
                for c in [f"{s}_{kind}{n}" for s in sensors]}
    if counters is not None:
        for f in counter_flags:
            new_cols[f"_{f}__latest"] = _latest_event(counters, f, t, w)
    if lookahead is not None:
        # A failure lies in t..t+L exactly when the latest failure up to row t+L is at
        # or after t. The frame only grows, so each row costs constant work, and it
        # shares the sort of the other windows; the halo holds the next L rows.
        upto_ahead = w.rowsBetween(Window.unboundedPreceding, lookahead)
        latest = F.max(F.when(F.col("any_failure") == 1, t)).over(upto_ahead)
        new_cols["label"] = F.coalesce((latest >= t).cast("int"), F.lit(0))
    out = blocks.withColumns(new_cols).where(F.col("_home"))
    if counters is not None:
        # What earlier blocks hand on joins the finished rows, so that it isn't sorted with them.
        if counters != "training" and _one_block(df, tick, block_rows, back, ahead):
            # Every machine fits in one block: nothing to carry between blocks.
            out = out.withColumns({f"{f}__carry": F.lit(None).cast("long") for f in counter_flags})
        else:
            carry = block_carry(df, key, tick, counter_flags, block_rows, back, ahead,
                                second_last=(counters == "training"))
            out = out.join(carry, [key, "_block"], "left")
        out = out.withColumns({f"{f}_since": _counter(counters, f, t).cast("long") for f in counter_flags})
    drop = [c for c in out.columns if c.startswith("_") or "__" in c]
    return out.drop(*drop)


def training_set(series: DataFrame, *, warmup: int = schemas.WARMUP,
                 counters: str = "default", lookahead: int = schemas.LOOKAHEAD,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows with ``tick >= warmup``: machineid, tick, the 36 features in model order
    and ``label``."""
    feats = series_features(series, counters=counters, warmup=warmup, lookahead=lookahead,
                            block_rows=block_rows)
    return feats.where(F.col("tick") >= warmup).select(
        "machineid", "tick", *schemas.FEATURES, "label")


def rolling_sensor_stats(series: DataFrame, windows: Sequence[int] = schemas.WINDOWS,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Long form: one row per (machineid, tick, sensor, window) with mean and std."""
    feats = series_features(series, windows=windows, counters=None, lookahead=None,
                            block_rows=block_rows)
    cells = [F.struct(F.lit(s).alias("sensor"), F.lit(n).cast("int").alias("window"),
                      F.col(f"{s}_mean{n}").alias("mean"), F.col(f"{s}_std{n}").alias("std"))
             for s in schemas.SENSORS for n in windows]
    return feats.select("machineid", "tick", F.inline(F.array(*cells)))


def event_counters(series: DataFrame, counters: str, warmup: int = schemas.WARMUP,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """machineid, tick and the eight ``<flag>_since`` counters under one rule; the
    serving rule starts at ``tick = warmup``."""
    feats = series_features(series, windows=(), counters=counters, warmup=warmup,
                            lookahead=None, block_rows=block_rows)
    if counters == "serving":
        feats = feats.where(F.col("tick") >= warmup)
    return feats.select("machineid", "tick", *schemas.COUNTERS)


def failure_labels(series: DataFrame, lookahead: int = schemas.LOOKAHEAD,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """machineid, tick, any_failure and the look-ahead ``label`` for every row."""
    feats = series_features(series, windows=(), counters=None, lookahead=lookahead,
                            block_rows=block_rows)
    return feats.select("machineid", "tick", "any_failure", "label")


def feature_vectors(training: DataFrame) -> DataFrame:
    """The model-ready form: 36 features as one ordered array of doubles (nulls stay
    null elements, zero is a value) with the label."""
    return training.select(
        "machineid", "tick",
        F.array(*[F.col(c).cast("double") for c in schemas.FEATURES]).alias("features"),
        "label")


def label_balance(training: DataFrame) -> DataFrame:
    """Per machine: rows, positives, their share, rows with all 36 features, and
    whether only one class occurs."""
    complete = F.lit(True)
    for c in schemas.FEATURES:
        complete = complete & F.col(c).isNotNull()
    agg = training.groupBy("machineid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.count(F.when(complete, 1)).alias("complete_rows"))
    return agg.select(
        "machineid", "rows", "positives",
        (F.col("positives") / F.col("rows")).alias("positive_share"),
        "complete_rows",
        ((F.col("positives") == 0) | (F.col("positives") == F.col("rows"))).alias("single_class"))


def _series_sql() -> str:
    from fleetcast.operators.machine_log import MACHINE_LOG_SQL
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in SERIES_ORDER)
    return (f"log AS ({MACHINE_LOG_SQL}),\n"
            f"series AS (SELECT *, row_number() OVER (PARTITION BY machineid ORDER BY {order})"
            f" AS tick FROM log)")


def _stats_sql(windows=schemas.WINDOWS) -> tuple[list[str], str]:
    stats = []
    for n in windows:
        for kind, fn in (("mean", "avg"), ("std", "stddev_samp")):
            for s in schemas.SENSORS:
                stats.append(f"CASE WHEN count({s}) OVER w{n} = {n} THEN {fn}({s}) OVER w{n} END "
                             f"AS {s}_{kind}{n}")
    specs = ", ".join(
        f"w{n} AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN {n - 1} PRECEDING "
        f"AND CURRENT ROW)" for n in windows)
    return stats, specs


_UPTO = ("upto AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING "
         "AND CURRENT ROW)")
_AHEAD = (f"ahead AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN CURRENT ROW "
          f"AND {schemas.LOOKAHEAD} FOLLOWING)")


def _training_set_sql() -> str:
    stats, specs = _stats_sql()
    counters = [f"coalesce(tick - max(CASE WHEN {f} = 1 THEN tick END) OVER upto + 1, tick) "
                f"AS {f}_since" for f in schemas.COUNTER_FLAGS]
    return f"""
WITH {_series_sql()},
feats AS (
  SELECT machineid, tick, {", ".join(schemas.SENSORS)}, {", ".join(stats)}, {", ".join(counters)},
         max(greatest(failure1, failure2, failure3, failure4)) OVER ahead AS label
  FROM series
  WINDOW {specs}, {_UPTO}, {_AHEAD})
SELECT machineid, tick, {", ".join(schemas.FEATURES)}, label::INT AS label
FROM feats WHERE tick >= {schemas.WARMUP}
"""


def _rolling_sensor_stats_sql() -> str:
    cells = []
    for s in schemas.SENSORS:
        for n in schemas.WINDOWS:
            cells.append(
                f"SELECT machineid, tick, '{s}' AS sensor, {n}::INT AS window, "
                f"CASE WHEN count({s}) OVER w{n} = {n} THEN avg({s}) OVER w{n} END AS mean, "
                f"CASE WHEN count({s}) OVER w{n} = {n} THEN stddev_samp({s}) OVER w{n} END AS std "
                f"FROM series WINDOW w{n} AS (PARTITION BY machineid ORDER BY tick "
                f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")
    return f"WITH {_series_sql()}\n" + "\nUNION ALL\n".join(cells)


def _failure_labels_sql() -> str:
    return f"""
WITH {_series_sql()}
SELECT machineid, tick, greatest(failure1, failure2, failure3, failure4)::INT AS any_failure,
       max(greatest(failure1, failure2, failure3, failure4)) OVER ahead::INT AS label
FROM series WINDOW {_AHEAD}
"""


def _time_since_serving_sql() -> str:
    w = schemas.WARMUP
    counters = [f"coalesce(tick - max(CASE WHEN {f} = 1 AND tick > {w} THEN tick END) OVER upto"
                f" + 1, tick) AS {f}_since" for f in schemas.COUNTER_FLAGS]
    return f"""
WITH {_series_sql()},
c AS (SELECT machineid, tick, {", ".join(counters)} FROM series WINDOW {_UPTO})
SELECT * FROM c WHERE tick >= {w}
"""


def _time_since_training_sql() -> str:
    parts = []
    for f in schemas.COUNTER_FLAGS:
        parts.append(f"""
    CASE WHEN count(CASE WHEN {f} = 1 THEN 1 END) OVER whole = 0 THEN tick
         WHEN count(CASE WHEN {f} = 1 THEN 1 END) OVER whole = 1 THEN
              CASE WHEN tick <= max(CASE WHEN {f} = 1 THEN tick END) OVER whole THEN tick ELSE 0 END
         ELSE tick - coalesce(max(CASE WHEN {f} = 1 AND tick < max_{f} THEN tick END) OVER before, 0)
    END AS {f}_since""")
    maxes = ", ".join(f"max(CASE WHEN {f} = 1 THEN tick END) OVER (PARTITION BY machineid) "
                      f"AS max_{f}" for f in schemas.COUNTER_FLAGS)
    return f"""
WITH {_series_sql()},
s2 AS (SELECT *, {maxes} FROM series)
SELECT machineid, tick, {",".join(parts)}
FROM s2
WINDOW whole AS (PARTITION BY machineid),
       before AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING
                  AND 1 PRECEDING)
"""


# Reference SQL (DuckDB, over the raw tables): the training set.
TRAINING_SET_SQL = _training_set_sql()
# Reference SQL: rolling statistics in long form.
ROLLING_SENSOR_STATS_SQL = _rolling_sensor_stats_sql()
# Reference SQL: look-ahead failure labels of every reading.
FAILURE_LABELS_SQL = _failure_labels_sql()
# Reference SQL: counters under the live scorer's rule from the warm-up tick.
TIME_SINCE_SERVING_SQL = _time_since_serving_sql()
# Reference SQL: counters under the historical training-time rule.
TIME_SINCE_TRAINING_SQL = _time_since_training_sql()
# Reference SQL: class balance of the training rows.
LABEL_BALANCE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT machineid, count(*) AS rows, count(CASE WHEN label = 1 THEN 1 END) AS positives,
       count(CASE WHEN label = 1 THEN 1 END) / count(*) AS positive_share,
       count(CASE WHEN {" AND ".join(f"{c} IS NOT NULL" for c in schemas.FEATURES)} THEN 1 END)
         AS complete_rows,
       (count(CASE WHEN label = 1 THEN 1 END) = 0
        OR count(CASE WHEN label = 1 THEN 1 END) = count(*)) AS single_class
FROM t GROUP BY machineid
"""
# Reference SQL: every machine's series as exported (tick order within a machine).
MACHINE_SERIES_SQL = f"""
WITH {_series_sql()}
SELECT machineid, tick, {", ".join(schemas.SENSORS)}, {", ".join(schemas.SERIES_FLAGS)}
FROM series
"""
