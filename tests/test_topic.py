"""Topic views beyond the reference SQL: the printed summary's rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from fleetcast.plans import jobs


def _half_up(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_feature_summary_rounds_shortest_text_half_away_from_zero(spark, odd):
    snap = {r["machine"]: r for r in jobs.sensor_snapshot(spark, odd).collect()}
    summary = jobs.feature_summary(spark, odd).collect()
    assert len(summary) == len(snap)
    for r in summary:
        s = snap[r["machine"]]
        for c in r.asDict():
            if "_mean" in c or "_std" in c:
                assert r[c] == _half_up(s[c]), c
            else:
                assert r[c] == s[c], c
