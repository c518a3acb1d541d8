"""Wide CSV files: the date, then one column per symbol, in as many files as the column limit needs.

No list of symbols reaches the driver and no expression is made per symbol: the symbols are
numbered in Spark, and each line is built from its sorted cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators.ranking import number_rows


def write_wide_csv(cells: DataFrame, value: str, path: str, root: str, max_columns: int = 1600) -> None:
    """Write ``symbol, date, value`` cells, one per key, as files ``file_no=<n>`` under ``path``.

    Symbols stand in sorted order, and every file has a header and a line for each date in ascending
    order; a missing or NULL cell is empty.  ``cells`` is read several times, so it should be stored.
    ``root`` takes the list of symbols.  Symbols must not contain line breaks.
    """
    per_file = max_columns - 1
    one_line = F.when(~F.col("symbol").rlike(r"[\r\n]"), F.col("symbol")).otherwise(F.raise_error(F.lit("a symbol has a line break")))
    place = F.col("place") - 1
    symbols = number_rows(cells.select("symbol").distinct(), [F.col("symbol")], root, "columns", "place").select(
        one_line.alias("symbol"), (F.floor(place / per_file) + 1).cast("int").alias("file_no"), (place % per_file + 2).cast("int").alias("column_no")
    )
    quoted = F.concat(F.lit('"'), F.replace("symbol", F.lit('"'), F.lit('""')), F.lit('"'))
    names = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("column_no", quoted.alias("name")))), lambda c: c["name"]), ",")
    files = symbols.groupBy("file_no").agg(F.max("column_no").alias("width"), F.concat(F.lit("date,"), names).alias("line"))
    headers = files.select("file_no", F.lit(None).cast("date").alias("date"), "line")

    filled = cells.where(F.col(value).isNotNull()).join(symbols, "symbol")
    rows = filled.groupBy("file_no", "date").agg(F.array_sort(F.collect_list(F.struct("column_no", F.col(value).cast("string").alias("text")))).alias("row"))
    dates = cells.select("date").distinct().withColumn("file_no", F.explode(F.sequence(F.lit(1), F.lit(files.count()))))
    lines = dates.join(rows, ["file_no", "date"], "left").join(F.broadcast(files.select("file_no", "width")), "file_no")
    # As many commas as columns lie between a cell and the one before it.
    before = lambda i: F.coalesce(F.get("row", i - 1)["column_no"], F.lit(1))
    text = F.array_join(F.transform("row", lambda c, i: F.concat(F.repeat(F.lit(","), c["column_no"] - before(i)), c["text"])), "")
    rest = F.repeat(F.lit(","), F.col("width") - F.coalesce(F.element_at("row", -1)["column_no"], F.lit(1)))
    lines = lines.select("file_no", "date", F.concat(F.col("date").cast("string"), F.coalesce(text, F.lit("")), rest).alias("line"))
    sorted_lines = headers.unionByName(lines).repartition("file_no").sortWithinPartitions("file_no", "date")
    sorted_lines.select("file_no", "line").write.partitionBy("file_no").text(path)


def read_wide_csv(spark: SparkSession, path: str, value: str) -> DataFrame:
    """The cells of files written by ``write_wide_csv``, as ``file_no, column_no, symbol, date, value``; empty cells are NULL."""
    lines = spark.read.text(path)
    header = F.col("value").startswith("date,")
    names = F.regexp_extract_all("value", F.lit(r'"([^"]*(?:""[^"]*)*)"'), F.lit(1))
    columns = lines.where(header).select("file_no", F.posexplode(names).alias("place", "name"))
    columns = columns.select("file_no", (F.col("place") + 2).alias("column_no"), F.replace("name", F.lit('""'), F.lit('"')).alias("symbol"))
    fields = lines.where(~header).select("file_no", F.split("value", ",", -1).alias("fields"))
    cells = fields.select("file_no", F.get("fields", F.lit(0)).cast("date").alias("date"), F.posexplode("fields").alias("place", "text")).where("place > 0")
    cells = cells.select("file_no", (F.col("place") + 1).alias("column_no"), "date", F.when(F.col("text") != "", F.col("text").cast("double")).alias(value))
    return cells.join(columns, ["file_no", "column_no"]).select("file_no", "column_no", "symbol", "date", value)
