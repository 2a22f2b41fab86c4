"""Failure precursors against a plain pandas computation."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetcast import schemas
from fleetcast.operators.precursors import failure_precursors
from fleetcast.plans import jobs
from fleetcast.plans.runtime import materialize


@pytest.mark.parametrize("block_rows", [1 << 20, 100])
def test_precursors_match_pandas(spark, odd, block_rows):
    series = materialize(jobs.machine_series(spark, odd))
    got = {(r["component"], r["sensor"]): r
           for r in failure_precursors(series, lead=48, block_rows=block_rows).collect()}
    pdf = series.toPandas().sort_values(["machineid", "tick"])
    rows = []
    for _, g in pdf.groupby("machineid"):
        g = g.reset_index(drop=True)
        for k in range(1, 5):
            fail_ticks = g.loc[g[f"failure{k}"] == 1, "tick"].tolist()
            g[f"b{k}"] = [any(t < f <= t + 48 for f in fail_ticks) for t in g["tick"]]
        for s in schemas.SENSORS:
            mean, std = g[s].mean(), g[s].std(ddof=1)
            g[f"z_{s}"] = (g[s] - mean) / std if std > 0 else float("nan")
        rows.append(g)
    allrows = pd.concat(rows)
    for k in range(1, 5):
        for s in schemas.SENSORS:
            z = allrows.loc[allrows[f"b{k}"], f"z_{s}"].dropna()
            r = got[(f"comp{k}", s)]
            assert r["readings"] == len(z)
            assert r["failures"] == int((allrows[f"failure{k}"] == 1).sum())
            if len(z):
                assert r["mean_z"] == pytest.approx(z.mean(), rel=1e-9, abs=1e-12)
            else:
                assert r["mean_z"] is None
