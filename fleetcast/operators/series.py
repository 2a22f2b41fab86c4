"""Per-machine series arithmetic that stays balanced when one machine is huge.

Two building blocks replace ``Window.partitionBy(machine)``, which would put a whole
machine in one task:

* :func:`number_rows` gives each row its 1-based position within its machine. Rows
  are range-partitioned on the full sort key, so a hot machine is cut across many
  partitions; each partition numbers its rows locally, and a small table of
  per-partition run lengths supplies the offsets.
* :func:`with_blocks` cuts every machine's numbered rows into blocks of
  ``block_rows`` consecutive ticks and copies the few rows a row frame reaches
  into the neighbouring block (a halo). Row-frame windows then partition on
  ``(machine, block)`` and every group is bounded by ``block_rows`` plus the halo.

Running values that reach back to the start of the series (the last event before a
row) are carried from block to block through :func:`block_carry`, a per-block
aggregate whose prefix is taken over the small block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.plans.runtime import materialize, small_table

BLOCK_ROWS = 1 << 16


def number_rows(df: DataFrame, key: str, order: Sequence[str | Column],
                tick: str = "tick") -> DataFrame:
    """Add ``tick``: the 1-based position of each row within ``key`` in ``order``.

    ``order`` must be a total order within a key for ticks to be deterministic.
    The ranged rows are written once below the shared folder, so later actions and
    recovery never re-run the range partitioning.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(F.col(key), *order_cols)
                .sortWithinPartitions(F.col(key), *order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ranged")
    # Within one sorted partition the rows of a key form one contiguous run.
    runs = ranged.groupBy("_part", key).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    runs = small_table(runs.select("_part", key, "_first", "_before"))
    numbered = ranged.join(runs, ["_part", key])
    return numbered.withColumn(
        tick, (F.col("_row") - F.col("_first") + 1 + F.col("_before")).cast("long")
    ).drop("_part", "_row", "_first", "_before")


def block_of(tick: Column, block_rows: int) -> Column:
    return F.floor((tick - 1) / F.lit(block_rows)).cast("long")


def with_blocks(df: DataFrame, tick: str, back: int, ahead: int,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give each row its block ``_block`` and ``_home = true``; add copies with
    ``_home = false`` of the last ``back`` rows of a block into the next block and of
    the first ``ahead`` rows into the previous block.

    Windows partitioned by ``(key, _block)`` then see every row a frame of ``back``
    rows before and ``ahead`` rows after a home row can reach.
    """
    block_rows = max(block_rows, back + ahead + 1)
    t = F.col(tick)
    b = block_of(t, block_rows)
    pos = (t - 1) - b * block_rows
    home = F.struct(b.alias("_block"), F.lit(True).alias("_home"))
    nxt = F.when(pos >= block_rows - back, F.struct((b + 1).alias("_block"),
                                                    F.lit(False).alias("_home")))
    prv = F.when((pos < ahead) & (b > 0), F.struct((b - 1).alias("_block"),
                                                   F.lit(False).alias("_home")))
    copies = F.filter(F.array(home, nxt, prv), lambda s: s.isNotNull())
    return df.withColumn("_copy", F.explode(copies)).select(
        "*", "_copy._block", "_copy._home").drop("_copy")


def block_carry(df: DataFrame, key: str, tick: str, flags: Sequence[str],
                block_rows: int = BLOCK_ROWS, back: int = 0, ahead: int = 0,
                second_last: bool = False) -> DataFrame:
    """Per ``(key, _block)``: for each flag, the last event tick in earlier blocks
    (``<flag>__carry``), plus the machine-wide event count and last event tick
    (``__count``, ``__last``) and, with ``second_last``, the second-to-last event tick
    (``__prev``).

    One partial aggregate over the rows (a few rows per block survive the map side),
    then windows over the small block table only; ``second_last`` costs one more
    pass over the rows.
    """
    block_rows = max(block_rows, back + ahead + 1)
    t = F.col(tick)
    per_block = df.groupBy(F.col(key), block_of(t, block_rows).alias("_block")).agg(
        *[F.max(F.when(F.col(f) == 1, t)).alias(f"{f}__max") for f in flags],
        *[F.count(F.when(F.col(f) == 1, t)).alias(f"{f}__n") for f in flags],
    )
    if not second_last:
        return _carry_columns(per_block, key, flags, None)
    # Second-to-last event of each block: the greatest event tick below its maximum.
    second = (df.select(F.col(key), block_of(t, block_rows).alias("_block"), t.alias("_t"),
                        *[F.col(f) for f in flags])
              .join(small_table(per_block), [key, "_block"])
              .groupBy(key, "_block")
              .agg(*[F.max(F.when((F.col(f) == 1) & (F.col("_t") < F.col(f"{f}__max")),
                                  F.col("_t"))).alias(f"{f}__max2") for f in flags]))
    return _carry_columns(per_block.join(second, [key, "_block"], "left"), key, flags, True)


def _carry_columns(blocks: DataFrame, key: str, flags: Sequence[str], second_last) -> DataFrame:
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    out = []
    for f in flags:
        last = F.max(f"{f}__max").over(whole)
        out += [
            F.max(f"{f}__max").over(earlier).alias(f"{f}__carry"),
            F.sum(f"{f}__n").over(whole).alias(f"{f}__count"),
            last.alias(f"{f}__last"),
        ]
    blocks = blocks.select(key, "_block", *[F.col(c) for c in blocks.columns
                                             if c.endswith("__max") or c.endswith("__max2")],
                           *out)
    if not second_last:
        return small_table(blocks.select(
            key, "_block",
            *[F.col(f"{f}__{s}") for f in flags for s in ("carry", "count", "last")]))
    # Second-to-last event of the machine: in the block of the last event, that
    # block's second maximum; elsewhere each block's maximum.
    prev = []
    for f in flags:
        cand = F.when(F.col(f"{f}__max") == F.col(f"{f}__last"), F.col(f"{f}__max2")) \
                .otherwise(F.col(f"{f}__max"))
        prev.append(F.max(cand).over(whole).alias(f"{f}__prev"))
    blocks = blocks.select(key, "_block",
                           *[F.col(f"{f}__{s}") for f in flags for s in ("carry", "count", "last")],
                           *prev)
    return small_table(blocks)


def running_totals(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto`` for each of ``columns``: its sum over the rows of the same ``key`` up to this one in the
    ascending order of ``order``, whose values must differ within a key.

    As in :func:`number_rows`, a key with many rows is cut across partitions, and the sums before each part come from
    a small table.
    """
    ranged = materialize(df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()), "ranged")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", key).agg(*[F.sum(c).alias(c) for c in columns])
    parts = small_table(parts.select("_part", key, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns]))
    within = Window.partitionBy("_part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(parts, ["_part", key]).select(
        *df.columns, *[(F.sum(c).over(within) + F.col(f"_{c}")).alias(f"{c}_upto") for c in columns])
