"""The database and analysis paths against their DuckDB restatements."""

import pytest

from eodlake.plans import analysis_path as ap
from eodlake.plans import database_path as dp
from tests.oracle import compare

CASES = [
    (dp.build_trading_calendar, dp.TRADING_CALENDAR_SQL),
    (dp.month_end_calendar, dp.MONTH_END_CALENDAR_SQL),
    (dp.extract_price_window, dp.PRICE_WINDOW_SQL),
    (dp.symbol_completeness, dp.SYMBOL_COMPLETENESS_SQL),
    (dp.incomplete_exclusions, dp.INCOMPLETE_EXCLUSIONS_SQL),
    (dp.outlier_exclusions, dp.OUTLIER_EXCLUSIONS_SQL),
    (dp.exclusion_list, dp.EXCLUSION_LIST_SQL),
    (dp.clean_prices, dp.CLEAN_PRICES_SQL),
    (dp.previous_price_pairs, dp.PREVIOUS_PRICE_PAIRS_SQL),
    (dp.sql_daily_returns, dp.DAILY_RETURNS_SQL),
    (dp.return_summary, dp.RETURN_SUMMARY_SQL),
    (dp.top_returns, dp.TOP_RETURNS_SQL),
    (dp.export_daily_prices, dp.EXPORT_DAILY_PRICES_SQL),
    (dp.export_monthly_prices, dp.EXPORT_MONTHLY_PRICES_SQL),
    (dp.export_daily_returns, dp.EXPORT_DAILY_RETURNS_SQL),
    (dp.sql_return_exports, dp.EXPORT_DAILY_RETURNS_SQL),
    (dp.refresh_after_exclusions, dp.DAILY_RETURNS_SQL),
    (dp.month_end_prices, dp.MONTH_END_PRICES_SQL),
    (dp.monthly_price_stats, dp.MONTHLY_PRICE_STATS_SQL),
    (dp.mean_price_per_day, dp.MEAN_PRICE_PER_DAY_SQL),
    (dp.panel_profile, dp.PANEL_PROFILE_SQL),
    (dp.clean_symbol_sharpe, dp.CLEAN_SYMBOL_SHARPE_SQL),
    (ap.dense_symbol_completeness, ap.DENSE_SYMBOL_COMPLETENESS_SQL),
    (ap.dense_price_panel, ap.DENSE_PRICE_PANEL_SQL),
    (ap.filled_price_panel, ap.FILLED_PRICE_PANEL_SQL),
    (ap.dense_returns, ap.DENSE_RETURNS_SQL),
    (ap.max_return_per_symbol, ap.MAX_RETURN_SQL),
    (ap.dense_return_matrix, ap.RETURN_MATRIX_SQL),
    (ap.monthly_returns, ap.MONTHLY_RETURNS_SQL),
    (ap.monthly_annualized_returns, ap.MONTHLY_ANNUALIZED_SQL),
    (ap.return_series, ap.RETURN_SERIES_SQL),
    (ap.holdout_split, ap.HOLDOUT_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    compare(job(spark, base), base, sql, rel=1e-9)
