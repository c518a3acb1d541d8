"""Portfolio path: validation against SQL, the rest against brute-force rebuilds."""

import math

import numpy as np
import pytest
from eodlake.plans import portfolio_path as pp
from eodlake.plans.analysis_path import AnalysisPath
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    compare(pp.validate_portfolio_specs(spark, base), base, pp.VALIDATE_PORTFOLIO_SPECS_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    p = pp.PortfolioPath(spark, base)
    specs = {r["portfolio_id"]: r.asDict() for r in p.specs.collect()}
    valid = {r["portfolio_id"] for r in p.validation.where("valid").collect()}
    members = {}
    for r in p.tables.members().collect():
        members.setdefault(r["portfolio_id"], set()).add(r["ticker"])
    panels = {}

    def panel(start, end):
        if (start, end) not in panels:
            rows = AnalysisPath(spark, base, start=str(start), end=str(end)).returns().collect()
            by = {}
            for r in rows:
                by.setdefault(r["symbol"], {})[r["date"]] = r["ret"]
            panels[(start, end)] = by
        return panels[(start, end)]

    return p, specs, valid, members, panel


def brute_moments(spec, members, panel):
    pnl = panel(spec["start_date"], spec["end_date"])
    assets = sorted(s for s in members if s in pnl)
    if not assets:
        return assets, None, None, [], []
    dates = sorted(next(iter(pnl.values())).keys())
    train = dates[: len(dates) - spec["holdout_days"]]
    test = dates[len(dates) - spec["holdout_days"]:]
    full = [d for d in train if all(pnl[a][d] is not None for a in assets)]
    x = np.array([[pnl[a][d] for a in assets] for d in full]).reshape(len(full), len(assets))
    return assets, x, pnl, train, test


def test_moments_match_brute_force(path):
    p, specs, valid, members, panel = path
    got = {}
    for r in p.moments.collect():
        got[(r["portfolio_id"], r["symbol_a"], r["symbol_b"])] = r
    expected_keys = set()
    for pid in valid:
        assets, x, _, _, _ = brute_moments(specs[pid], members.get(pid, set()), panel)
        n = 0 if x is None else x.shape[0]
        for i, a in enumerate(assets):
            for j, b in enumerate(assets):
                expected_keys.add((pid, a, b))
                r = got[(pid, a, b)]
                assert r["n_dates"] == n
                if n >= 1:
                    assert r["mean_a"] == pytest.approx(x[:, i].mean(), rel=1e-9, abs=1e-15)
                if n >= 2:
                    assert r["covariance"] == pytest.approx(np.cov(x[:, i], x[:, j])[0, 1], rel=1e-9, abs=1e-15)
                else:
                    assert r["covariance"] is None
    assert set(got) == expected_keys


def _problems(p):
    u, V, n_dates = {}, {}, {}
    for r in p.moments.collect():
        pid = r["portfolio_id"]
        u.setdefault(pid, {})[r["symbol_a"]] = r["mean_a"]
        V.setdefault(pid, {})[(r["symbol_a"], r["symbol_b"])] = r["covariance"]
        n_dates[pid] = r["n_dates"]
    targets = {r["portfolio_id"]: r["target"] for r in p.targets().collect()}
    return u, V, n_dates, targets


def test_backtests_and_drawdowns(spark, data_root):
    base = f"{data_root}/sf0.01"
    bt = pp.portfolio_backtests(spark, base).collect()
    assert {r["series"] for r in bt} <= {"portfolio", "benchmark"}
    for r in bt:
        if r["ann_stddev"]:
            assert r["sharpe"] == pytest.approx(r["ann_return"] / r["ann_stddev"])
    dd = pp.backtest_drawdowns(spark, base).collect()
    assert all(r["drawdown"] <= 1e-15 for r in dd)
    worst = {}
    for r in dd:
        k = (r["portfolio_id"], r["series"])
        worst[k] = min(worst.get(k, 0.0), r["drawdown"])
    for r in dd:
        assert r["max_drawdown"] == pytest.approx(worst[(r["portfolio_id"], r["series"])])


def test_turnover_between_versions(spark, sf001):
    by_comparison = {}
    for r in pp.turnover_between_specs(spark, sf001).collect():
        by_comparison.setdefault((r.portfolio_id, r.version), []).append(r)
    assert by_comparison
    for rows in by_comparison.values():
        assert sum(r.change for r in rows) == pytest.approx(0, abs=1e-9)
        assert all(r.turnover == pytest.approx(sum(abs(x.change) for x in rows) / 2, abs=1e-12) and r.previous_version < r.version for r in rows)
        assert sum(r.new_weight for r in rows) == pytest.approx(1) == pytest.approx(sum(r.old_weight for r in rows))
