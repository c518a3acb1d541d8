"""CSV import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header.

    Large exports stay split into one file per partition; ``single_file``
    coalesces to one task and is meant for small, report-sized outputs only.
    Dates are written ISO formatted; NULL becomes an empty field; spaces around text stay.
    """
    out = df.coalesce(1) if single_file else df
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("errorifexists").options(header=True, dateFormat="yyyy-MM-dd", **spaces).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV with a header, typed by ``schema`` or by inference.

    With a schema the read fails on malformed rows instead of guessing, and
    rows that are entirely empty (a trailing blank line) are dropped.
    """
    r = spark.read.option("header", True)
    if schema is not None:
        df = r.schema(schema).option("mode", "FAILFAST").csv(path)
    else:
        df = r.option("inferSchema", True).csv(path)
    return df.dropna(how="all")


def load_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str, fill: dict[str, object] | None = None
) -> DataFrame:
    """Load a CSV into a declared schema, adding columns the file lacks.

    ``fill`` gives a constant for each column of ``schema`` that the file does
    not carry (for example the symbol of a single-index download), typed as the
    schema says.
    """
    target = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    fill = fill or {}
    present = StructType([f for f in target.fields if f.name not in fill])
    df = read_csv(spark, path, present)
    return df.select(
        *[
            (F.lit(fill[f.name]).cast(f.dataType) if f.name in fill else F.col(f.name)).alias(f.name)
            for f in target.fields
        ]
    )
