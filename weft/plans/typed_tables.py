"""Uploaded table files as typed data.

Every value of an upload is text. These functions find the type that each column of
each file is meant to have, save the rows with their values in those types, and read
one file back as a table with typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import is_float_field, to_double
from weft.plans.lines import parsed_lines
from weft.session import fresh_path
from weft.sources.delimited import join_catalog

# Values that stand for a missing one, in lower case.
MISSING = ("", "na", "n/a", "nan")


def trimmed(value: Column) -> Column:
    """Text without the white space, Unicode's too, at its ends."""
    return F.regexp_replace(value, r"(?U)\A\s+|\s+\z", "")


# How a trimmed value is converted to each type, in the order in which types are tried; null if it does not fit.
CONVERSIONS = {
    "bigint": lambda v: F.when(v.rlike(r"\A[+-]?[0-9]+\z"), v.try_cast("bigint")),
    "double": lambda v: F.when(is_float_field(v), to_double(v)),
    "date": lambda v: F.when(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), v.try_cast("date")),
}


def column_types(lines: DataFrame, percent: int = 95) -> DataFrame:
    """Per file, its columns in order, each with its type and how many values fit.

    ``lines`` has ``file_id``, ``line`` and ``fields``. A file's width is the most common
    field count among its non-blank lines, ties to the larger; other lines do not count. A
    column has the first type of ``CONVERSIONS`` that at least ``percent`` percent of its
    values fit, missing ones aside, else 'string'. Returns ``(file_id, columns)`` with
    structs of position, type, n_values, n_missing and n_unfit.

    All widths are counted in the same pass, pre-aggregated by task, and the file's own is
    chosen from the counts.
    """
    values = lines.where(F.col("line") != "").select(
        "file_id", F.size("fields").alias("width"), F.posexplode("fields").alias("position", "value")
    ).withColumn("value", trimmed(F.col("value")))
    present = ~F.lower("value").isin(*MISSING)
    counts = values.groupBy("file_id", "width", "position").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(present).alias("n_values"),
        *[F.count_if(present & fits(F.col("value")).isNotNull()).alias(t) for t, fits in CONVERSIONS.items()])
    enough = lambda t: (F.col("n_values") > 0) & (100 * F.col(t) >= percent * F.col("n_values"))
    found = F.coalesce(*[F.when(enough(t), F.struct(F.lit(t).alias("type"), F.col(t).alias("n_fit")))
                         for t in CONVERSIONS], F.struct(F.lit("string").alias("type"), F.col("n_values").alias("n_fit")))
    typed = counts.withColumn("found", found).select("file_id", "width", "n_rows", F.struct(
        "position", F.col("found.type"), "n_values", (F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        (F.col("n_values") - F.col("found.n_fit")).alias("n_unfit")).alias("column"))
    widths = typed.groupBy("file_id", "width", "n_rows").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    return widths.groupBy("file_id").agg(F.max_by("columns", F.struct("n_rows", "width")).alias("columns"))


def typed_value(value: Column, column_type: Column) -> Column:
    """A field as a variant of its column's type; null if it is missing or does not fit."""
    v = trimmed(value)
    out = F.when(column_type == "string", v.cast("variant"))
    for t, convert in CONVERSIONS.items():
        out = out.when(column_type == t, convert(v).cast("variant"))
    return F.when(~F.lower(v).isin(*MISSING), out)


def publish(lines: DataFrame, path: str) -> DataFrame:
    """Save table files with typed values under the new folder ``path``; returns their columns.

    ``lines`` are split lines with ``line_id, file_id, line_no, line, fields``. The folder gets

    * ``columns``: the result of ``column_types``, which is returned as stored;
    * ``rows/table=data``: the lines of their file's width, with ``values`` as variants;
    * ``rows/table=set_aside``: all other lines, blank ones too, with their text in ``line``.
    """
    spark = lines.sparkSession
    column_types(lines).write.mode("errorifexists").parquet(f"{path}/columns")
    columns = spark.read.parquet(f"{path}/columns")
    files = lines.select("file_id").distinct().join(
        columns.select("file_id", F.col("columns.type").alias("types")), "file_id", "left")
    kept = F.coalesce((F.col("line") != "") & (F.size("fields") == F.size("types")), F.lit(False))
    join_catalog(lines, files).select(
        "file_id", "line_id", "line_no", F.when(~kept, F.col("line")).alias("line"),
        F.when(kept, F.zip_with("fields", "types", typed_value)).alias("values"),
        F.when(kept, "data").otherwise("set_aside").alias("table"),
    ).write.mode("errorifexists").partitionBy("table").parquet(f"{path}/rows")
    return columns


def read_published(spark: SparkSession, path: str, file_id: int) -> DataFrame:
    """One published file as a table: line_id, line_no and typed columns c0, c1, ..."""
    found = spark.read.parquet(f"{path}/columns").where(F.col("file_id") == file_id).select("columns.type").first()
    if found is None:
        raise KeyError(f"file {file_id} has no published columns")
    rows = spark.read.parquet(f"{path}/rows").where((F.col("table") == "data") & (F.col("file_id") == file_id))
    return rows.select("line_id", "line_no", *[
        F.variant_get(F.col("values")[i], "$", t).alias(f"c{i}") for i, t in enumerate(found.type)])


def publish_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Save all table files with typed values; report each column's type and what did not fit."""
    columns = publish(parsed_lines(spark, root, kinds=["table"], keep=("line",)), fresh_path(spark, "typed-tables"))
    return columns.select("file_id", F.inline("columns"))
