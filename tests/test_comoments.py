"""Blocked covariances and correlations against plain ones."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from eodlake.plans.analytics import closest_return_peers
from eodlake.plans.portfolio_path import PortfolioPath


def cells(frame, keys):
    return {tuple(r[k] for k in keys): r for r in frame.collect()}


def assert_same_moments(found, expected):
    keys = ["portfolio_id", "symbol_a", "symbol_b"]
    a, b = cells(found, keys), cells(expected, keys)
    assert a.keys() == b.keys() and len(a) > 0
    for key, e in b.items():
        f = a[key]
        assert f.n_dates == e.n_dates and (f.mean_a is None) == (e.mean_a is None) and (f.covariance is None) == (e.covariance is None)
        assert f.mean_a is None or f.mean_a == pytest.approx(e.mean_a, rel=1e-9, abs=1e-15)
        assert f.covariance is None or f.covariance == pytest.approx(e.covariance, rel=1e-9, abs=1e-16)


def plain_peers(wide, k):
    out = {}
    for a in wide:
        found = []
        for b in wide:
            both = wide[[a, b]].dropna() if a != b else pd.DataFrame()
            if len(both) >= 2 and both[a].nunique() > 1 and both[b].nunique() > 1:
                found.append((-np.corrcoef(both[a], both[b])[0, 1], b, len(both)))
        out[a] = sorted(found)[:k]
    return out


def assert_peers(found, wide, k):
    rows = {}
    for r in found.collect():
        rows.setdefault(r.symbol, []).append(r)
    for symbol, expected in plain_peers(wide, k).items():
        got = sorted(rows.get(symbol, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
        assert [(r.peer, r.n_dates) for r in got] == [(p, n) for _, p, n in expected]
        assert np.allclose([r.correlation for r in got], [-c for c, _, _ in expected], atol=1e-12)


def test_peers_of_the_market(spark, sf0001):
    from eodlake.plans.analysis_path import AnalysisPath

    returns = AnalysisPath(spark, sf0001).returns().toPandas()
    assert_peers(closest_return_peers(spark, sf0001), returns.pivot(index="date", columns="symbol", values="ret").astype(float), 10)
