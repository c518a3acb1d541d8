"""Load reference data that arrives as CSV files: the trading calendar and downloaded index histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.operators.tables import add_columns, update_from
from eodlake.sources import snapshots
from eodlake.sources.csv_files import load_typed_csv

CALENDAR_FILE = "date date, y int, m int, d int, dow string, trading smallint"
INDEX_FIELDS = {
    "Date": ("date", "date"),
    "Open": ("open", "float"),
    "High": ("high", "float"),
    "Low": ("low", "float"),
    "Close": ("close", "float"),
    "Adj Close": ("adj_close", "float"),
    "Volume": ("volume", "double"),
}
INDEX_TABLE = "eod_indices"


def fill_trading_days(calendar: DataFrame) -> DataFrame:
    """Update ``eom`` and ``prev_trading_day`` of every date from the calendar's own trading days.

    ``prev_trading_day`` is the latest trading day before the date, NULL if there is none; ``eom``
    is 1 on each month's last trading day, else 0.  Updating again changes nothing.
    """
    # A calendar has one row per day, so one task can hold it.
    open_day = F.when(F.col("trading") == 1, F.col("date"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    last_open = F.max(open_day).over(Window.partitionBy(F.trunc("date", "month")))
    found = calendar.select(
        "date",
        F.max(open_day).over(before).alias("prev_trading_day"),
        F.when(F.col("date") == last_open, 1).otherwise(0).cast("smallint").alias("eom"),
    )
    return update_from(update_from(calendar, found, ["date"], "eom"), found, ["date"], "prev_trading_day")


def update_calendar(spark: SparkSession, path: str, anchor: dt.date, root: str | None = None) -> DataFrame:
    """Load the calendar file ``path``, add the trading day ``anchor`` if the file lacks it, and fill the derived columns.

    The anchor is the trading day before the file's first date, so that this date has a previous one.
    """
    root = root or snapshots.run_folder(spark, "update_calendar")
    loaded = load_typed_csv(spark, path, CALENDAR_FILE)
    row = (anchor, anchor.year, anchor.month, anchor.day, f"{anchor:%a}", 1)
    added = spark.createDataFrame([row], CALENDAR_FILE).join(loaded.select("date"), "date", "left_anti")
    table = add_columns(loaded.unionByName(added), {"eom": "smallint", "prev_trading_day": "date"})
    table = snapshots.write_snapshot(table, root, "loaded_calendar")
    return snapshots.write_snapshot(fill_trading_days(table), root, "custom_calendar")


def _typed(text: Column, name: str, kind: str) -> Column:
    """``text`` as ``kind``; 'null' and a missing field give NULL, anything else that does not fit is an error."""
    given = F.when(text != "null", text)
    value = given.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"{name} is no {kind}: "), given)).cast(kind)
    return F.when(given.isNull() | value.isNotNull(), value).otherwise(wrong)


def read_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all index files under ``folder``, those of each symbol in ``symbol=<symbol>/``.

    Each file names its columns in its first line and may lack some, which are then NULL.  A line with
    more or fewer fields than its header is an error.  All files are read in one pass, whatever their columns.
    """
    lines = spark.read.schema("value string, symbol string").text(folder)
    lines = lines.select("symbol", F.col("_metadata.file_path").alias("file"), F.rtrim(F.col("value"), F.lit("\r")).alias("line")).where("line <> ''")
    is_header = F.col("line").startswith("Date,")
    headers = lines.where(is_header).select("file", F.split("line", ",").alias("names")).distinct()
    # A file without a header has no names, which is an error too.
    rows = lines.where(~is_header).join(headers, "file", "left").withColumn("fields", F.split("line", ",", -1))
    broken = F.raise_error(F.concat(F.lit("fields differ from the header: "), "line")).cast("map<string,string>")
    fits = F.size("fields") == F.size("names")
    named = rows.select("symbol", F.when(fits, F.map_from_arrays("names", "fields")).otherwise(broken).alias("at"))
    return named.select("symbol", *[_typed(F.col("at")[header], name, kind).alias(name) for header, (name, kind) in INDEX_FIELDS.items()])


def load_index_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load downloaded index histories into the index table under ``root``, keyed by symbol and date.

    Loaded rows replace those of the same key; other rows stay.  A value of the wrong type, a missing
    date or a repeated key raises an error before the table changes.  Loading the same files again
    gives the same table.
    """
    root = root or snapshots.run_folder(spark, "load_index_files")
    loaded = snapshots.write_snapshot(read_index_files(spark, folder), root, "loaded_files")
    wrong = loaded.groupBy("symbol", "date").count().where("`count` > 1 or date is null or symbol is null").first()
    if wrong is not None:
        raise ValueError(f"missing or repeated key in index files: {wrong.symbol}, {wrong.date}")
    stored = snapshots.read_snapshot(spark, root, INDEX_TABLE)
    if stored is not None:
        loaded = loaded.unionByName(stored.join(loaded.select("symbol", "date"), ["symbol", "date"], "left_anti"))
    return snapshots.write_snapshot(loaded, root, INDEX_TABLE)
