"""Correlated pairs found block by block, against comparing every pair by itself."""

from __future__ import annotations

import numpy as np

from tickwise.operators import correlation


def test_pairs_equal_a_comparison_one_by_one(spark, monkeypatch):
    """Made-up series with gaps; some share a driver, one is constant, one has a huge value."""
    monkeypatch.setattr(correlation, "BLOCK", 8)
    draw = np.random.default_rng(3)
    drivers = draw.normal(size=(5, 90))
    series = {f"s{i:02}": drivers[i % 5] * 0.01 + draw.normal(size=90) * 0.01 for i in range(40)}
    series["s07"][:] = 0.1
    series["s11"][4] = 1e200
    there = {name: draw.random(90) < 0.7 for name in series}
    rows = [(name, at, float(values[at])) for name, values in series.items() for at in np.flatnonzero(there[name]).tolist()]
    found = correlation.correlated_pairs(spark.createDataFrame(rows, "name string, at int, value double"), 0.5, 40).collect()
    want = set()
    for a in series:
        for b in series:
            both = there[a] & there[b]
            if a < b and "s07" not in (a, b) and both.sum() >= 40 and not ("s11" in (a, b) and both[4]):
                want |= {(a, b)} if np.corrcoef(series[a][both], series[b][both])[0, 1] >= 0.5 else set()
    pairs = [tuple(sorted(row)) for row in found]
    assert len(pairs) == len(set(pairs)) and len(want) > 20
    assert {pair for pair in pairs if "s11" not in pair} == {pair for pair in want if "s11" not in pair}
