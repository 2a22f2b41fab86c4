"""Balanced row numbering against a plain sort, with one key holding most rows."""

from __future__ import annotations

import random


from fleetcast.operators.series import number_rows


def test_number_rows_splits_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        key = 500 if rng.random() < 0.7 else rng.randint(1, 20)
        rows.append((key, rng.random(), i))
    df = spark.createDataFrame(rows, "k long, v double, i long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = number_rows(df, "k", ["v", "i"], "n").select("k", "i", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        for n, r in enumerate(ordered, start=1):
            want[(k, r[2])] = n
    assert {(r["k"], r["i"]): r["n"] for r in got} == want
