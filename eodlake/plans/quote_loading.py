"""Batch load of landed vendor quote files into the quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators.long_series import running_value
from eodlake.operators.prices import without_symbols
from eodlake.operators.quotes import apply_winners, latest_per_key
from eodlake.plans.database_path import WINDOW_START, DatabasePath
from eodlake.plans.sql_fragments import database_path_cte
from eodlake.sources import snapshots
from eodlake.sources.file_types import infer_types, split_lines
from eodlake.sources.quote_lines import classify_lines, quarantined, valid_quotes
from eodlake.sources.tables import MarketTables


def parse_quote_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed quote rows of the valid landed lines; nothing merged or removed."""
    return valid_quotes(classify_lines(MarketTables(spark, base).quote_lines()))


def quarantined_quote_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines failing validation, with the first failing check."""
    return quarantined(classify_lines(MarketTables(spark, base).quote_lines()))


def load_quote_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate, quarantine and upsert the landed lines; returns the merged quote table.

    The quarantine and the merged table are each published as a new complete
    snapshot version.  The merge is computed from all landed lines and picks
    the latest line per key, so a rerun after a stop gives the same table:
    no line is lost and none is applied twice.
    """
    t = MarketTables(spark, base)
    root = root or snapshots.run_folder(spark, "quote_load")
    lines = classify_lines(t.quote_lines())
    snapshots.write_snapshot(quarantined(lines), root, "quarantine")
    winners = snapshots.write_snapshot(latest_per_key(valid_quotes(lines)), root, "winners")
    return snapshots.write_snapshot(apply_winners(t.quotes(), winners), root, "eod_quotes")


def refresh_returns_from_files(
    spark: SparkSession, base: str, lo: str = WINDOW_START, hi: str = "2021-12-31", root: str | None = None
) -> DataFrame:
    """Daily returns brought up to date with the landed vendor files, for the window ``[lo, hi]``.

    Loads the files into the quote table, judges every symbol again on the merged quotes, and
    writes the exclusion list, the clean prices and then their returns.  Each table is a new
    complete version under ``root``; the same files give the same tables again.
    """
    root = root or snapshots.run_folder(spark, "refresh_returns")
    p = DatabasePath(spark, base, lo, hi, quotes=load_quote_files(spark, base, root))
    excluded = snapshots.write_snapshot(p.exclusions(), root, "exclusions")
    snapshots.write_snapshot(without_symbols(p.first_clean, excluded), root, "clean_prices")
    return snapshots.write_snapshot(without_symbols(p.first_returns, excluded), root, "daily_returns")


def infer_file_types(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Column types of all vendor files and the lines that settle them; lines with too few or too many fields are listed apart."""
    split = split_lines(MarketTables(spark, base).quote_lines())
    uneven = split.where("line_no > 1 AND size(fields) <> n_columns").select("file_name", "line_no", "line", "n_columns")
    snapshots.write_snapshot(uneven, root or snapshots.run_folder(spark, "file_types"), "uneven_lines")
    return infer_types(split)


def late_quotes(spark: SparkSession, base: str, block: str = "minute") -> DataFrame:
    """Valid vendor lines whose quote is older than the newest one landed by then, and by how many days.

    It shows how late quotes arrive, to choose the watermark of a stream.  All lines form one
    series by landing time, which runs in blocks.  Lines without a landing time are left out.
    """
    lines = valid_quotes(classify_lines(MarketTables(spark, base).quote_lines())).where("landed_at IS NOT NULL")
    seen = running_value(lines.select("file_name", "line_no", "landed_at", "ticker", "date"), "newest_date", "max", F.col("date"), "landed_at", block)
    return seen.where("newest_date > date").withColumn("days_late", F.date_diff("newest_date", "date"))


# -- the same results restated in DuckDB SQL, for tests -------------------

CLASSIFIED_LINES_CTE = r"""
t AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt
  FROM quote_file_lines
),
p AS (SELECT *, string_split(txt, ',') AS parts FROM t),
f AS (
  SELECT *, trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3, trim(parts[4]) AS f4,
         trim(parts[5]) AS f5, trim(parts[6]) AS f6, trim(parts[7]) AS f7, trim(parts[8]) AS f8
  FROM p
),
c AS (
  SELECT *,
    CASE
      WHEN line_no = 1 OR trim(txt) = '' THEN NULL
      WHEN len(parts) <> 8 THEN 'field_count'
      WHEN f1 = '' THEN 'ticker'
      WHEN NOT regexp_matches(f2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(f2, '%Y-%m-%d') IS NULL THEN 'date'
      WHEN NOT (
        (f3 IN ('', 'null') OR regexp_matches(f3, '^[+-]?[0-9]+(\.[0-9]*)?$')) AND
        (f4 IN ('', 'null') OR regexp_matches(f4, '^[+-]?[0-9]+(\.[0-9]*)?$')) AND
        (f5 IN ('', 'null') OR regexp_matches(f5, '^[+-]?[0-9]+(\.[0-9]*)?$')) AND
        (f6 IN ('', 'null') OR regexp_matches(f6, '^[+-]?[0-9]+(\.[0-9]*)?$')) AND
        (f7 IN ('', 'null') OR regexp_matches(f7, '^[+-]?[0-9]+(\.[0-9]*)?$')) AND
        (f8 IN ('', 'null') OR regexp_matches(f8, '^[+-]?[0-9]+(\.[0-9]*)?$'))) THEN 'number'
    END AS reason,
    line_no = 1 OR trim(txt) = '' AS skipped
  FROM f
),
v AS (
  SELECT file_name, line_no, landed_at, f1 AS ticker, CAST(f2 AS DATE) AS date,
    CAST(CASE WHEN f3 IN ('', 'null') THEN NULL ELSE f3 END AS FLOAT) AS open,
    CAST(CASE WHEN f4 IN ('', 'null') THEN NULL ELSE f4 END AS FLOAT) AS high,
    CAST(CASE WHEN f5 IN ('', 'null') THEN NULL ELSE f5 END AS FLOAT) AS low,
    CAST(CASE WHEN f6 IN ('', 'null') THEN NULL ELSE f6 END AS FLOAT) AS close,
    CAST(CASE WHEN f7 IN ('', 'null') THEN NULL ELSE f7 END AS FLOAT) AS adj_close,
    CAST(CASE WHEN f8 IN ('', 'null') THEN NULL ELSE f8 END AS DOUBLE) AS volume
  FROM c WHERE NOT skipped AND reason IS NULL
)"""

PARSE_QUOTE_LINES_SQL = "WITH" + CLASSIFIED_LINES_CTE + " SELECT * FROM v"

QUARANTINED_QUOTE_LINES_SQL = (
    "WITH" + CLASSIFIED_LINES_CTE + " SELECT file_name, line_no, line, reason FROM c WHERE NOT skipped AND reason IS NOT NULL"
)

LATE_QUOTES_SQL = (
    "WITH" + CLASSIFIED_LINES_CTE + """,
s AS (SELECT file_name, line_no, landed_at, ticker, date, max(date) OVER (ORDER BY landed_at) AS newest_date FROM v WHERE landed_at IS NOT NULL)
SELECT *, CAST(newest_date - date AS INTEGER) AS days_late FROM s WHERE newest_date > date"""
)

LOAD_QUOTE_FILES_SQL = (
    "WITH" + CLASSIFIED_LINES_CTE + """,
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM v
  ) WHERE rn = 1
)
SELECT q.ticker, q.date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.received_at
FROM eod_quotes q WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = q.ticker AND w.date = q.date)
UNION ALL
SELECT ticker, date, open, high, low, close, adj_close, volume, landed_at FROM w"""
)

REFRESH_RETURNS_SQL = f"WITH merged AS ({LOAD_QUOTE_FILES_SQL}), {database_path_cte('2015-01-01', '2021-12-31', 'merged')} SELECT * FROM rets"

INFER_FILE_TYPES_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt FROM quote_file_lines
),
f AS (SELECT *, list_transform(string_split(txt, ','), lambda x: trim(x, ' ')) AS fields FROM t),
h AS (
  SELECT file_name, len(fields) AS n, unnest(range(1, len(fields) + 1)) AS position, replace(lower(unnest(fields)), ' ', '_') AS column_name
  FROM f WHERE line_no = 1
),
v AS (
  SELECT h.file_name, position, column_name, line_no, fields[position] AS value
  FROM h JOIN f ON f.file_name = h.file_name AND line_no > 1 AND len(fields) = n AND trim(txt, ' ') <> ''
),
k AS (
  SELECT *, CASE
    WHEN value IN ('', 'null') THEN NULL
    WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN CASE WHEN try_cast(value AS BIGINT) IS NULL THEN 2 ELSE 1 END
    WHEN regexp_full_match(value, '[+-]?[0-9]+[.][0-9]+') THEN 2
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL THEN 4
    ELSE 8 END AS kind
  FROM v
),
-- Kinds seen so far as bits: 1 and 2 are numbers, 4 a date, 8 text.
seen AS (SELECT file_name, position, line_no, bit_or(kind) OVER (PARTITION BY file_name, position ORDER BY line_no) AS bits FROM k),
named AS (SELECT *, CASE WHEN bits >= 5 THEN 'string' WHEN bits = 4 THEN 'date' WHEN bits >= 2 THEN 'double' WHEN bits = 1 THEN 'bigint' END AS type FROM seen),
final AS (SELECT file_name, position, arg_max(type, line_no) AS type FROM named WHERE type IS NOT NULL GROUP BY file_name, position),
since AS (SELECT file_name, position, type, min(line_no) AS since_line FROM final JOIN named USING (file_name, position, type) GROUP BY ALL),
merged AS (SELECT column_name, bit_or(kind) AS bits FROM k GROUP BY column_name)
SELECT h.file_name, CAST(h.position AS INTEGER) AS position, h.column_name, s.type, s.since_line,
       CASE WHEN bits >= 5 THEN 'string' WHEN bits = 4 THEN 'date' WHEN bits >= 2 THEN 'double' WHEN bits = 1 THEN 'bigint' END AS merged_type
FROM h LEFT JOIN since s ON s.file_name = h.file_name AND s.position = h.position LEFT JOIN merged m ON m.column_name = h.column_name"""
