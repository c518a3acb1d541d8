"""Return statistics and chart series against their DuckDB restatements."""

import pytest

from eodlake.plans import analytics as an
from eodlake.plans import database_path as db
from tests.oracle import compare

STATS_COLUMNS = [
    "symbol", "observations", "nas", "minimum", "quartile1", "median", "arithmetic_mean",
    "geometric_mean", "quartile3", "maximum", "se_mean", "variance", "stddev", "skewness", "kurtosis",
]
CAPM_COLUMNS = [
    "symbol", "n", "alpha", "beta", "beta_plus", "beta_minus", "r_squared", "annualized_alpha",
    "correlation", "tracking_error", "active_premium", "information_ratio", "treynor",
]

CASES = [
    (an.return_stats, an.RETURN_STATS_SQL, STATS_COLUMNS),
    (an.return_distribution, an.RETURN_DISTRIBUTION_SQL, None),
    (an.annualized_returns, an.ANNUALIZED_RETURNS_SQL, None),
    (an.cumulative_return, an.CUMULATIVE_RETURN_SQL, None),
    (an.capm, an.CAPM_SQL, CAPM_COLUMNS),
    (an.boxplot_stats, an.BOXPLOT_STATS_SQL, None),
    (an.cumulative_return_series, an.CUMULATIVE_RETURN_SERIES_SQL, None),
    (an.drawdown_series, an.DRAWDOWN_SERIES_SQL, None),
    (an.relative_performance, an.RELATIVE_PERFORMANCE_SQL, None),
    (an.calendar_returns, an.CALENDAR_RETURNS_SQL, None),
    (an.rolling_risk, an.ROLLING_RISK_SQL, None),
    (db.exclusion_evidence, db.EXCLUSION_EVIDENCE_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, cols):
    base = f"{data_root}/{folder}"
    df = job(spark, base)
    if cols:
        df = df.select(*cols)
    compare(df, base, sql, rel=1e-8)
