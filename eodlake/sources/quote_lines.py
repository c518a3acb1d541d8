"""Validation and typing of raw vendor quote-file lines.

Each landed line is checked on its own with built-in string functions, so
parsing is a narrow, fully parallel projection.  A line is skipped if it is a
header (line 1) or blank; otherwise it is valid if it has exactly eight
comma-separated fields which, trimmed of spaces, are a non-empty ticker, a
real ``YYYY-MM-DD`` date and six numbers, each a plain decimal, ``null`` or
empty.  Invalid lines carry the first failing check as their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]
NUMBER_FIELDS = PRICE_FIELDS + ["volume"]

# A plain decimal: optional sign, digits, optional point and fraction.  \z allows no line ending after it.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NULL_TOKEN = "null"

# Quarantine reasons, in the order the checks are applied.
REASON_FIELD_COUNT = "field_count"
REASON_TICKER = "ticker"
REASON_DATE = "date"
REASON_NUMBER = "number"


def _number_ok(v: Column) -> Column:
    return (v == "") | (v == NULL_TOKEN) | v.rlike(DECIMAL_PATTERN)


def _number(v: Column, typ: str) -> Column:
    return F.when((v == "") | (v == NULL_TOKEN), F.lit(None).cast(typ)).otherwise(v.cast(typ))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('skipped', 'valid', 'invalid'), ``reason`` and the typed fields."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(text, ",", -1)
    f = [F.trim(F.get(F.col("_parts"), i)) for i in range(len(FIELDS))]
    base = lines.select("*", text.alias("_text"), parts.alias("_parts"))
    date_ok = f[1].rlike(DATE_PATTERN) & F.try_to_date(f[1], "yyyy-MM-dd").isNotNull()
    numbers_ok = _number_ok(f[2])
    for v in f[3:]:
        numbers_ok = numbers_ok & _number_ok(v)
    skipped = (F.col("line_no") == 1) | (F.trim(F.col("_text")) == "")
    reason = (
        F.when(skipped, F.lit(None))
        .when(F.size("_parts") != len(FIELDS), F.lit(REASON_FIELD_COUNT))
        .when(f[0] == "", F.lit(REASON_TICKER))
        .when(~date_ok, F.lit(REASON_DATE))
        .when(~numbers_ok, F.lit(REASON_NUMBER))
    )
    status = F.when(skipped, "skipped").when(reason.isNull(), "valid").otherwise("invalid")
    return _typed_select(base, status, reason)


def _typed_select(base: DataFrame, status: Column, reason: Column) -> DataFrame:
    # Typed fields are only produced for valid lines, where every cast is safe.
    staged = base.select("file_name", "line_no", "line", "landed_at", "_parts", status.alias("status"), reason.alias("reason"))
    f = [F.trim(F.get(F.col("_parts"), i)) for i in range(len(FIELDS))]
    ok = F.col("status") == "valid"
    cols = [
        F.when(ok, f[0]).alias("ticker"),
        F.when(ok, F.try_to_date(f[1], "yyyy-MM-dd")).alias("date"),
        *[F.when(ok, _number(f[2 + i], "float")).alias(c) for i, c in enumerate(PRICE_FIELDS)],
        F.when(ok, _number(f[7], "double")).alias("volume"),
    ]
    return staged.select("file_name", "line_no", "line", "landed_at", "status", "reason", *cols)


def valid_quotes(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, with their file, line number and landing time."""
    return classified.where(F.col("status") == "valid").select(
        "file_name", "line_no", "landed_at", *FIELDS
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines exactly as landed, with the reason."""
    return classified.where(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason")
