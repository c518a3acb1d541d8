"""Shared pieces of the DuckDB restatements used to test the jobs.

The DuckDB SQL restates each job the direct way (correlated lookups,
self-joins, window fills over a materialized grid), so that a test comparing
it with the Spark job checks the rewrites the jobs use.  Tables are read as
views named after the tables.
"""

# Calendar 2013-01-01 to 2021-12-31.  `earlier` counts the trading days before a date, so the
# trading day with that number is the previous one.
CALENDAR_CTE = """
days AS (
  SELECT CAST(t.d AS DATE) AS date, isodow(t.d) < 6 AND h.holiday_date IS NULL AS open
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) t(d)
  LEFT JOIN (SELECT DISTINCT holiday_date FROM market_holidays WHERE closure = 'full') h ON h.holiday_date = CAST(t.d AS DATE)
),
counted AS (
  SELECT date, open, count(*) FILTER (open) OVER (ORDER BY date) - CAST(open AS INTEGER) AS earlier,
         max(date) FILTER (open) OVER (PARTITION BY date_trunc('month', date)) AS last_open
  FROM days
),
sessions AS (SELECT date AS session, earlier + 1 AS number FROM counted WHERE open),
cal AS (
  SELECT date, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m, CAST(day(date) AS INTEGER) AS d,
         strftime(date, '%a') AS dow, CAST(open AS INTEGER) AS trading, CAST(date = last_open AS INTEGER) AS eom,
         session AS prev_trading_day, last_day(date) AS month_end, earlier
  FROM counted LEFT JOIN sessions ON number = earlier
)"""


def pairs_cte(name: str, prices: str) -> str:
    """Each price with those of the same symbol one trading day earlier, matched by day numbers."""
    return f"""
{name} AS (
  WITH placed AS (SELECT symbol, date, adj_close, earlier, trading FROM {prices} NATURAL JOIN (SELECT date, earlier, trading FROM cal)),
  before AS (SELECT symbol, earlier + 1 AS earlier, date AS prev_date, adj_close AS prev_adj_close FROM placed WHERE trading = 1)
  SELECT symbol, date, adj_close, prev_date, prev_adj_close, adj_close / nullif(prev_adj_close, 0) - 1 AS ret
  FROM placed JOIN before USING (symbol, earlier)
)"""


# Prices of a window, NaN read as NULL, identical rows once.
def price_window_cte(name: str, lo: str, hi: str, quotes: str = "eod_quotes") -> str:
    return f"""
{name} AS (
  SELECT symbol, date, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS adj_close
  FROM eod_indices WHERE date BETWEEN DATE '{lo}' AND DATE '{hi}'
  UNION
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END
  FROM {quotes} WHERE date BETWEEN DATE '{lo}' AND DATE '{hi}'
)"""


def database_path_cte(lo: str = "2015-01-01", hi: str = "2020-12-31", quotes: str = "eod_quotes") -> str:
    """The database path over a window: incomplete tickers, returns without them, outliers, the keyed list, clean prices and returns."""
    return (
        CALENDAR_CTE
        + ","
        + price_window_cte("win", lo, hi, quotes)
        + f""",
ndays AS (SELECT count(*) AS n FROM cal WHERE trading = 1 AND date BETWEEN DATE '{lo}' AND DATE '{hi}'),
compl AS (
  SELECT ticker, count(*) AS price_count, count(*) / (SELECT n FROM ndays) AS pct_complete
  FROM {quotes} WHERE date BETWEEN DATE '{lo}' AND DATE '{hi}' GROUP BY ticker
),
incompl AS (SELECT ticker, 'More than 1% missing' AS reason FROM compl WHERE pct_complete < 0.99),
clean1 AS (SELECT * FROM win WHERE symbol NOT IN (SELECT ticker FROM incompl)),
"""
        + pairs_cte("ret1", "clean1")
        + """,
outl AS (SELECT DISTINCT symbol, 'Return higher than 100%' AS reason FROM ret1 WHERE ret > 1.0),
excl AS (
  SELECT ticker AS symbol, reason FROM incompl
  UNION ALL
  SELECT symbol, reason FROM outl WHERE symbol NOT IN (SELECT ticker FROM incompl)
),
clean AS (SELECT * FROM win WHERE symbol NOT IN (SELECT symbol FROM excl)),
"""
        + pairs_cte("pairs", "clean")
        + """,
rets AS (SELECT symbol, date, ret FROM pairs)"""
    )


DATABASE_PATH_CTE = database_path_cte()


def dense_path_cte(kind: str = "trading", start: str = "2015-01-01", end: str = "2020-12-31") -> str:
    """The analysis path restated over an explicit grid (kind: trading or eom)."""
    return (
        CALENDAR_CTE
        + f""",
sd AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM cal WHERE {kind} = 1),
bnd AS (
  SELECT coalesce((SELECT max(date) FROM sd WHERE date < DATE '{start}'), DATE '{start}') AS b,
         (SELECT count(*) FROM sd WHERE date BETWEEN DATE '{start}' AND DATE '{end}') AS n
),
src AS (
  SELECT DISTINCT symbol, date, adj_close FROM (
    SELECT symbol, date, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS adj_close FROM eod_indices
    UNION ALL
    SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END FROM eod_quotes
  ) u
  WHERE date BETWEEN (SELECT b FROM bnd) AND DATE '{end}'
    AND ('{kind}' = 'trading' OR date IN (SELECT date FROM sd))
),
dcompl AS (
  SELECT symbol, count(*) AS n_rows, count(*) / (SELECT n FROM bnd) AS pct_complete FROM src GROUP BY symbol
),
kept AS (SELECT symbol FROM dcompl WHERE pct_complete >= 0.99),
cell AS (
  SELECT symbol, date, CASE WHEN count(*) = count(adj_close) THEN avg(adj_close) END AS price
  FROM src GROUP BY symbol, date
),
grid AS (
  SELECT k.symbol, sd.date, sd.idx, c.price
  FROM kept k CROSS JOIN sd LEFT JOIN cell c ON c.symbol = k.symbol AND c.date = sd.date
  WHERE sd.date BETWEEN (SELECT b FROM bnd) AND DATE '{end}'
),
runs AS (
  SELECT *,
    max(CASE WHEN price IS NOT NULL THEN idx END) OVER (PARTITION BY symbol ORDER BY idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
    min(CASE WHEN price IS NOT NULL THEN idx END) OVER (PARTITION BY symbol ORDER BY idx
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS na,
    max(idx) OVER (PARTITION BY symbol) AS last_idx
  FROM grid
),
filled AS (
  SELECT r.symbol, r.date, r.idx, r.price AS raw,
    CASE WHEN r.price IS NOT NULL THEN r.price
         WHEN r.pa IS NOT NULL AND coalesce(r.na, r.last_idx + 1) - r.pa - 1 <= 3
         THEN (SELECT g.price FROM grid g WHERE g.symbol = r.symbol AND g.idx = r.pa) END AS price,
    r.price IS NULL AND r.pa IS NOT NULL AND coalesce(r.na, r.last_idx + 1) - r.pa - 1 <= 3 AS filled
  FROM runs r
),
dret AS (
  SELECT symbol, date, idx,
    CASE WHEN lag(price) OVER (PARTITION BY symbol ORDER BY idx) = 0 THEN NULL
         ELSE price / lag(price) OVER (PARTITION BY symbol ORDER BY idx) - 1 END AS ret
  FROM filled
),
dret_grid AS (
  SELECT * FROM dret
  WHERE date >= DATE '{start}'
),
screened AS (
  SELECT symbol, date, ret FROM dret_grid
  WHERE symbol NOT IN (SELECT symbol FROM dret_grid GROUP BY symbol HAVING max(ret) > 1.0)
)"""
    )


DENSE_PATH_CTE = dense_path_cte()
