"""Return, risk and chart-data reports over the analysis path's return matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import comoments, periods, series, stats, volatility
from eodlake.plans.analysis_path import DEFAULT_BENCHMARK, AnalysisPath
from eodlake.plans.database_path import annualized_sql, annualized_table
from eodlake.plans.sql_fragments import DENSE_PATH_CTE
from eodlake.sources import snapshots


def _matrix(spark: SparkSession, base: str) -> DataFrame:
    return AnalysisPath(spark, base).returns()


def return_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen descriptive statistics of each symbol's daily returns."""
    return stats.return_stats(_matrix(spark, base))


def return_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Deviation, skewness and kurtosis, moment and sample forms."""
    return stats.return_distribution(_matrix(spark, base))


def annualized_returns(spark: SparkSession, base: str) -> DataFrame:
    """Annualized return, deviation and Sharpe ratio, 252 periods per year."""
    return annualized_table(_matrix(spark, base), ["symbol"], 252.0)


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's total compounded return."""
    return stats.cumulative_return(_matrix(spark, base))


def capm(spark: SparkSession, base: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each asset against the benchmark: alpha, betas, correlation and ratios."""
    return stats.capm(_matrix(spark, base), benchmark)


def boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of each symbol's daily returns."""
    return stats.boxplot_stats(_matrix(spark, base))


def approx_return_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Return quartiles from a quantile sketch, cheap at any group size."""
    return stats.approx_quartiles(_matrix(spark, base))


def cumulative_return_series(spark: SparkSession, base: str) -> DataFrame:
    """Running compounded return per symbol and date."""
    return series.cumulative_series(_matrix(spark, base))


def drawdown_series(spark: SparkSession, base: str) -> DataFrame:
    """Drawdown from the running peak per symbol and date."""
    return series.drawdown_series(series.cumulative_series(_matrix(spark, base)))


def calendar_returns(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's compounded return per calendar month, with that of the whole year beside it."""
    return series.calendar_returns(_matrix(spark, base))


def drawdown_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every drawdown of each symbol: start, trough, recovery, depth and length."""
    return series.drawdown_episodes(drawdown_series(spark, base))


def rolling_risk(spark: SparkSession, base: str, width: int = 63, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Rolling annualized deviation of each symbol and its beta against the benchmark."""
    return series.rolling_risk(_matrix(spark, base), width, benchmark)


def closest_return_peers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` other symbols whose daily returns correlate most with each symbol's own."""
    matrix = snapshots.write_snapshot(_matrix(spark, base), snapshots.run_folder(spark, "peers"), "returns")
    return comoments.closest_peers(matrix, k)


def holding_period_returns(spark: SparkSession, base: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Return, risk and beta of every symbol for every holding period of whole months."""
    return periods.holding_periods(periods.monthly_summaries(_matrix(spark, base), benchmark))


def volatility_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Expected deviation of each symbol's daily returns for each of the last 12 months, from earlier returns only."""
    return volatility.volatility_forecasts(snapshots.write_snapshot(_matrix(spark, base), snapshots.run_folder(spark, "volatility"), "returns"))


def relative_performance(spark: SparkSession, base: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Running performance of each asset relative to the benchmark."""
    return series.relative_performance(_matrix(spark, base), benchmark)


# -- the same results restated in DuckDB SQL, for tests -------------------
# DuckDB has no Student's t quantile or incomplete beta, so the confidence
# limits of return_stats and the p-value of capm are left out here and tested
# on their own.

_MOMENTS = """,
rr AS (SELECT * FROM screened WHERE ret IS NOT NULL),
mu AS (SELECT symbol, avg(ret) AS mu FROM rr GROUP BY symbol),
cm AS (
  SELECT rr.symbol, count(*) AS n, avg(power(ret - mu, 2)) AS m2, avg(power(ret - mu, 3)) AS m3,
         avg(power(ret - mu, 4)) AS m4
  FROM rr JOIN mu USING (symbol) GROUP BY rr.symbol
),
g AS (
  SELECT symbol, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
         CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS g2
  FROM cm
)"""

RETURN_STATS_SQL = (
    "WITH" + DENSE_PATH_CTE + _MOMENTS + """
SELECT s.symbol, count(*) AS observations, count(*) - count(ret) AS nas, min(ret) AS minimum,
  quantile_cont(ret, 0.25) AS quartile1, quantile_cont(ret, 0.5) AS median, avg(ret) AS arithmetic_mean,
  CASE WHEN count(ret) > 0 AND product(1 + ret) >= 0 THEN pow(product(1 + ret), 1.0 / count(ret)) - 1 END AS geometric_mean,
  quantile_cont(ret, 0.75) AS quartile3, max(ret) AS maximum,
  CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) / sqrt(count(ret)) END AS se_mean,
  CASE WHEN count(ret) >= 2 THEN var_samp(ret) END AS variance,
  CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS stddev,
  any_value(g.g1) AS skewness, any_value(g.g2) AS kurtosis
FROM screened s LEFT JOIN g USING (symbol) GROUP BY s.symbol"""
)

RETURN_DISTRIBUTION_SQL = (
    "WITH" + DENSE_PATH_CTE + _MOMENTS + """
SELECT s.symbol, stddev_samp(ret) AS stddev, any_value(g1) AS skewness, any_value(g2) + 3 AS kurtosis,
  any_value(g2) AS excess_kurtosis,
  CASE WHEN count(ret) >= 3 THEN any_value(g1) * count(ret) * count(ret) / ((count(ret) - 1) * (count(ret) - 2)) END AS sample_skewness,
  CASE WHEN count(ret) >= 4 THEN ((count(ret) + 1) * any_value(g2) + 6) * (count(ret) - 1) / ((count(ret) - 2) * (count(ret) - 3)) END
    AS sample_excess_kurtosis
FROM screened s LEFT JOIN g USING (symbol) GROUP BY s.symbol"""
)

ANNUALIZED_RETURNS_SQL = "WITH" + DENSE_PATH_CTE + annualized_sql("screened", 252)

CUMULATIVE_RETURN_SQL = (
    "WITH" + DENSE_PATH_CTE + """
SELECT symbol, coalesce(product(1 + ret), 1) - 1 AS cumulative_return FROM screened GROUP BY symbol"""
)

_PAIRS = """,
pr AS (
  SELECT a.symbol, a.date, a.ret AS ra, b.ret AS rb
  FROM screened a JOIN screened b ON b.date = a.date AND b.symbol = 'MKTTR'
  WHERE a.symbol <> 'MKTTR' AND a.ret IS NOT NULL AND b.ret IS NOT NULL
)"""

CAPM_SQL = (
    "WITH" + DENSE_PATH_CTE + _PAIRS + """,
c AS (
  SELECT symbol, count(*) AS n, regr_intercept(ra, rb) AS alpha, regr_slope(ra, rb) AS beta,
    regr_slope(ra, rb) FILTER (WHERE rb > 0) AS beta_plus, regr_slope(ra, rb) FILTER (WHERE rb < 0) AS beta_minus,
    CASE WHEN stddev_samp(ra) > 0 AND stddev_samp(rb) > 0
         THEN greatest(least(covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)), 1), -1) END AS rho,
    CASE WHEN count(*) >= 2 THEN stddev_samp(ra - rb) * sqrt(252) END AS te,
    CASE WHEN product(1 + ra) >= 0 THEN pow(product(1 + ra), 252.0 / count(*)) - 1 END AS ann_a,
    CASE WHEN product(1 + rb) >= 0 THEN pow(product(1 + rb), 252.0 / count(*)) - 1 END AS ann_b
  FROM pr GROUP BY symbol
)
SELECT symbol, n, alpha, beta, beta_plus, beta_minus, rho * rho AS r_squared,
  pow(1 + alpha, 252) - 1 AS annualized_alpha, rho AS correlation, te AS tracking_error,
  ann_a - ann_b AS active_premium, CASE WHEN te <> 0 THEN (ann_a - ann_b) / te END AS information_ratio,
  CASE WHEN beta <> 0 THEN ann_a / beta END AS treynor
FROM c"""
)

BOXPLOT_STATS_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
rk AS (
  SELECT symbol, ret, row_number() OVER (PARTITION BY symbol ORDER BY ret) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM screened WHERE ret IS NOT NULL
),
dep AS (SELECT DISTINCT symbol, n, floor((n + 3) / 2) / 2 AS h FROM rk),
hg AS (
  SELECT d.symbol,
    (SELECT avg(ret) FROM rk WHERE rk.symbol = d.symbol AND (rn = floor(d.h) OR rn = ceil(d.h))) AS lh,
    (SELECT avg(ret) FROM rk WHERE rk.symbol = d.symbol AND (rn = d.n + 1 - floor(d.h) OR rn = d.n + 1 - ceil(d.h))) AS uh
  FROM dep d
)
SELECT s.symbol,
  min(ret) FILTER (WHERE ret >= lh - 1.5 * (uh - lh) AND ret <= uh + 1.5 * (uh - lh)) AS lower_whisker,
  any_value(lh) AS lower_hinge, median(ret) AS median, avg(ret) AS mean, any_value(uh) AS upper_hinge,
  max(ret) FILTER (WHERE ret >= lh - 1.5 * (uh - lh) AND ret <= uh + 1.5 * (uh - lh)) AS upper_whisker,
  count(ret) FILTER (WHERE NOT (ret >= lh - 1.5 * (uh - lh) AND ret <= uh + 1.5 * (uh - lh))) AS n_outliers
FROM screened s LEFT JOIN hg USING (symbol) GROUP BY s.symbol"""
)

CUMULATIVE_RETURN_SERIES_SQL = (
    "WITH" + DENSE_PATH_CTE + """
SELECT symbol, date, product(1 + coalesce(ret, 0)) OVER w AS wealth, product(1 + coalesce(ret, 0)) OVER w - 1 AS cum_return
FROM screened WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

DRAWDOWN_SERIES_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
wl AS (
  SELECT symbol, date, product(1 + coalesce(ret, 0)) OVER (PARTITION BY symbol ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM screened
)
SELECT symbol, date, wealth / greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
FROM wl"""
)

RELATIVE_PERFORMANCE_SQL = (
    "WITH" + DENSE_PATH_CTE + _PAIRS + """,
pp AS (
  SELECT symbol, date, product(1 + ra) OVER w AS pa, product(1 + rb) OVER w AS pb
  FROM pr WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, CASE WHEN pb <> 0 THEN pa / pb END AS relative FROM pp"""
)

CALENDAR_RETURNS_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
dated AS (SELECT symbol, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m, ret FROM screened),
years AS (SELECT symbol, y, product(1 + ret) - 1 AS year_ret FROM dated WHERE ret IS NOT NULL GROUP BY ALL)
SELECT symbol, y, m, count(ret) AS n_returns,
       CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS month_ret, any_value(year_ret) AS year_ret
FROM dated LEFT JOIN years USING (symbol, y) GROUP BY symbol, y, m"""
)

ROLLING_RISK_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
nth AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM screened)),
own AS (SELECT s.symbol, s.date, k, s.ret, b.ret AS bench FROM screened s JOIN nth USING (date)
        LEFT JOIN screened b ON b.date = s.date AND b.symbol = 'MKTTR')
SELECT a.symbol, a.date, count(w.ret) AS n_returns, stddev_samp(w.ret) * sqrt(252) AS ann_stddev,
       CASE WHEN min(w.bench) FILTER (w.ret IS NOT NULL) < max(w.bench) FILTER (w.ret IS NOT NULL) THEN regr_slope(w.ret, w.bench) END AS beta
FROM own a JOIN own w ON w.symbol = a.symbol AND w.k BETWEEN a.k - 62 AND a.k
WHERE a.k >= 63 GROUP BY a.symbol, a.date"""
)

HOLDING_PERIODS_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
own AS (SELECT s.symbol, s.date, s.ret, CASE WHEN s.ret IS NOT NULL THEN b.ret END AS bench FROM screened s LEFT JOIN screened b ON b.date = s.date AND b.symbol = 'MKTTR'),
months AS (SELECT DISTINCT date_trunc('month', date) AS m FROM screened),
g AS (
  SELECT symbol, a.m AS first_month, z.m AS last_month, count(ret) AS n, product(1 + ret) AS growth, stddev_samp(ret) AS sd,
         count(bench) AS pairs, min(bench) < max(bench) AS moves, regr_slope(ret, bench) AS slope
  FROM months a JOIN months z ON a.m <= z.m JOIN own ON date_trunc('month', own.date) BETWEEN a.m AND z.m
  GROUP BY symbol, a.m, z.m
)
SELECT symbol, CAST(first_month AS DATE) AS first_month, CAST(last_month AS DATE) AS last_month, n AS n_returns, CASE WHEN n > 0 THEN growth - 1 END AS total_return,
       CASE WHEN n > 0 AND growth >= 0 THEN pow(growth, 252.0 / n) - 1 END AS ann_return, CASE WHEN n > 1 THEN sd * sqrt(252.0) END AS ann_stddev,
       CASE WHEN n > 1 AND sd > 0 AND growth >= 0 THEN (pow(growth, 252.0 / n) - 1) / (sd * sqrt(252.0)) END AS sharpe, CASE WHEN pairs > 1 AND moves THEN slope END AS beta
FROM g"""
)
