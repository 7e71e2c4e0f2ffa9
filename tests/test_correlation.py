"""Correlations over made-up returns, against pandas."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from barforge.operators.correlation import block_count, return_blocks, return_correlations


@pytest.fixture(scope="module")
def wide():
    """Made-up returns of 12 symbols, of which one is constant and some days are missing."""
    draw = np.random.default_rng(3)
    days = [date(2024, 1, 1) + timedelta(days=k) for k in range(90)]
    frame = pd.DataFrame(draw.normal(0, 0.01, (90, 12)), index=days, columns=[f"S{k}" for k in range(11)] + ["é"])
    frame["S4"] = 0.25
    frame = frame.mask(draw.random(frame.shape) < 0.1)
    frame.loc[days[:50], "S7"] = np.nan
    return frame


def test_a_return_is_stored_once_for_any_number_of_blocks(spark, wide):
    rows = [(s, d, float(x)) for s in wide for d, x in wide[s].items() if x == x]
    returns = spark.createDataFrame(rows, "Symbol string, Date date, x double")
    for blocks in (1, 40):
        stored = return_blocks(returns, blocks).collect()
        assert sum(np.isfinite(np.frombuffer(b["x"])).sum() for b in stored) == len(rows)
        assert sorted(s for b in stored for s in b["symbols"]) == sorted(wide)
    assert [block_count(n) for n in (0, 150, 15_000, 90_000)] == [1, 5, 62, 176]


@pytest.mark.parametrize("blocks", [1, 5, None])
def test_correlations_match_pandas(spark, wide, blocks):
    rows = [(s, d, float(x)) for s in wide for d, x in wide[s].items() if x == x]
    returns = spark.createDataFrame([*rows, (None, date(2024, 1, 1), 0.1), ("S1", date(2023, 1, 1), float("inf"))], "Symbol string, Date date, adj_ret double")
    found = {(r["symbol_a"], r["symbol_b"]): (r["n_days"], r["corr"]) for r in return_correlations(returns, 60, blocks=blocks).collect()}
    expected = wide.corr()
    names = sorted(wide)
    for k, a in enumerate(names):
        for b in names[k + 1 :]:
            common = int((wide[a].notna() & wide[b].notna()).sum())
            n, corr = found.pop((a, b), (None, None))
            assert n == (common if common >= 60 else None)
            if n and "S4" not in (a, b):
                assert corr == pytest.approx(expected.loc[a, b], abs=1e-9)
            else:
                assert corr is None
    assert not found
