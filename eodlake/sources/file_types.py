"""Column types of many delimited files at once, whatever their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ["bigint", "double", "date", "string"]


def value_type(v: Column) -> Column:
    """The first type that fits a trimmed value; NULL for an empty value or 'null'."""
    whole, real = v.rlike(r"^[+-]?[0-9]+\z"), v.rlike(r"^[+-]?[0-9]+\.[0-9]+\z")
    day = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return (
        F.when((v == "") | (v == "null"), None)
        .when(whole & v.try_cast("bigint").isNotNull(), "bigint")
        .when(whole | real, "double")
        .when(day, "date")
        .otherwise("string")
    )


def _combined(has: dict[str, Column]) -> Column:
    """The type that all values fit, given which types occur: numbers combine to double, other mixtures to string."""
    number = has["bigint"] | has["double"]
    return (
        F.when(has["string"] | (has["date"] & number), "string").when(has["double"], "double").when(has["bigint"], "bigint").when(has["date"], "date")
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, fields, n_columns``: the trimmed fields of every line that is not blank, and the header's field count."""
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.transform(F.split(text, ",", -1), lambda f: F.trim(f))
    cut = lines.select("file_name", "line_no", "line", fields.alias("fields")).where((F.col("line_no") == 1) | (F.trim(text) != ""))
    headers = cut.where("line_no = 1").select("file_name", F.size("fields").alias("n_columns"))
    return cut.join(headers, "file_name")


def infer_types(split: DataFrame) -> DataFrame:
    """One row per file and column position with its type, the line that settles it, and the type of all columns of that name.

    ``split`` comes from ``split_lines``; lines with another number of fields than their header are left
    out.  One aggregation finds the first line of each type per column, and everything else follows from these.
    """
    position = lambda p: (F.col(p) + 1).alias("position")
    name = F.replace(F.lower("name"), F.lit(" "), F.lit("_")).alias("column_name")
    columns = split.where("line_no = 1").select("file_name", F.posexplode("fields").alias("place", "name")).select("file_name", position("place"), name)
    values = split.where("line_no > 1 AND size(fields) = n_columns").select("file_name", "line_no", F.posexplode("fields").alias("place", "value"))
    typed = values.select("file_name", position("place"), "line_no", value_type(F.col("value")).alias("type"))
    first = typed.groupBy("file_name", "position").agg(*[F.min(F.when(F.col("type") == t, F.col("line_no"))).alias(t) for t in TYPES])
    found = columns.join(first, ["file_name", "position"], "left").withColumn("type", _combined({t: F.col(t).isNotNull() for t in TYPES}))
    number = F.least("bigint", "double")
    mixed = F.when(F.col("date").isNotNull() & number.isNotNull(), F.greatest(F.col("date"), number))
    since = F.when(F.col("type") == "string", F.least(F.col("string"), mixed))
    for t in TYPES[:3]:
        since = since.when(F.col("type") == t, F.col(t))
    merged = found.groupBy("column_name").agg(_combined({t: F.coalesce(F.bool_or(F.col("type") == t), F.lit(False)) for t in TYPES}).alias("merged_type"))
    # Names may be as many as columns, or one for all files; the join is left to adaptive execution.
    return found.withColumn("since_line", since).join(merged, "column_name").select(
        "file_name", "position", "column_name", "type", F.col("since_line").cast("int").alias("since_line"), "merged_type"
    )
