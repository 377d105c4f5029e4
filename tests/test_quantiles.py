"""Exact distributed quantiles against numpy's linear interpolation."""

from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.operators.distribution import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key, n in ((1, 1), (2, 2), (3, 57), (4, 3000)):
        vals = np.round(rng.choice([rng.uniform(0, 5), rng.uniform(0, 200000)], n), 2)
        if key == 4:
            vals[:1500] = 12.34  # heavy duplicates
        rows += [(key, Decimal(f"{v:.2f}")) for v in vals]
    rows.append((5, None))
    df = spark.createDataFrame(rows, "k long, v decimal(18,2)")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.k: [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_quantiles(df, "v", probs, ["k"]).collect()}
    assert 5 not in got
    for key in (1, 2, 3, 4):
        vals = np.array([float(v) for k, v in rows if k == key])
        assert got[key] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-9)
