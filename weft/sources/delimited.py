"""Delimited text sources and sinks.

A data set of delimited text is a DataFrame with an ``array<string>`` column
of fields (default ``fields``). Lines are split at every occurrence of a
literal separator; empty fields are kept, a blank line gives one empty field,
and nothing is trimmed or unquoted.

Three ways in:

* ``parse_catalog_lines``: lines already stored in a table, each tagged with the
  file it came from, split on that file's declared separator;
* ``read_delimited_text``: text files on any Hadoop-compatible file system;
* ``read_folder_text`` / ``folder_fields``: one whole file per row, line feeds
  deleted, then split.

One way out: ``write_delimited_text`` writes one text line per row.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import split_literal
from weft.session import path_exists
from weft.sources.wide_text import read_wide_text

FIELDS = "fields"

# Lines from which on a file is joined apart from the others when the catalog is too large to broadcast.
LARGE_FILE = 10_000_000


def broadcast_fits(df: DataFrame) -> bool:
    """Whether Spark's estimate of a table's size is within the session's broadcast limit."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def join_catalog(lines: DataFrame, catalog: DataFrame, large_file: int = LARGE_FILE) -> DataFrame:
    """Join lines to the catalog rows of their file (inner, on ``file_id``).

    A catalog within the broadcast limit is broadcast as it is. A larger one is
    shuffled with the lines, except for files of ``large_file`` lines or more, which
    would each end in one task: their catalog rows, at most one for so many lines,
    are broadcast.
    """
    if broadcast_fits(catalog):
        return lines.join(F.broadcast(catalog), "file_id")
    large = [r.file_id for r in lines.groupBy("file_id").count().where(F.col("count") >= large_file).collect()]
    if not large:
        return lines.join(catalog, "file_id")
    ids = lines.sparkSession.createDataFrame([(i,) for i in large], lines.select("file_id").schema)
    some = lines.join(F.broadcast(ids), "file_id", "left_semi").join(
        F.broadcast(catalog.join(F.broadcast(ids), "file_id", "left_semi")), "file_id")
    return lines.join(F.broadcast(ids), "file_id", "left_anti").join(catalog, "file_id").unionByName(some)


def parse_catalog_lines(lines: DataFrame, files: DataFrame, kinds: list[str] | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Split stored lines on the separator of the file they belong to.

    ``lines`` has ``line_id, file_id, line_no, line``; ``files`` is the file
    catalog with ``file_id, separator, kind``. Lines whose file is not in the
    catalog are left out (inner join). ``kinds`` keeps only files of those
    declared kinds; the filter runs on the small catalog side before the join.
    ``keep`` names extra columns to carry along: ``line``, ``separator``,
    ``kind`` or further columns of ``lines``.

    The catalog side is reduced to the few columns needed; see ``join_catalog``
    for how it meets the lines.
    """
    cat = files.select("file_id", "separator", "kind")
    if kinds is not None:
        cat = cat.where(F.col("kind").isin(list(kinds)))
    if "kind" not in keep:
        cat = cat.drop("kind")
    extra = [c for c in keep if c not in ("line", "separator", "kind")]
    joined = join_catalog(lines.select("line_id", "file_id", "line_no", "line", *extra), cat)
    return joined.select(
        "line_id", "file_id", "line_no",
        split_literal("line", F.col("separator")).alias(FIELDS),
        *keep,
    )


def _decoded(raw: Column, charset: str) -> Column:
    """Text of a binary column; charsets that Spark does not decode itself go through Python's codecs."""
    name = codecs.lookup(charset).name
    if name in ("ascii", "iso8859-1") or name.startswith(("utf-16", "utf-32")):
        return F.decode(raw, {"ascii": "US-ASCII", "iso8859-1": "ISO-8859-1"}.get(name, name.upper()))

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else bytes(v).decode(name, "replace"))

    return decode(raw)


def read_delimited_text(spark: SparkSession, path: str, separator: str, charset: str = "utf-8") -> DataFrame:
    """Read text files at ``path`` as one row of fields per line.

    ``charset`` is the encoding of the files. The line-oriented text reader
    splits large files across tasks; so does ``wide_text`` for UTF-16 and UTF-32,
    whose line breaks are not single bytes. A missing path is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"nothing to read at {path}")
    name = codecs.lookup(charset).name
    if name == "utf-8":
        text = spark.read.text(path).select(F.col("value").alias("line"))
    elif not name.startswith(("utf-16", "utf-32")):
        text = spark.read.text(path).select(_decoded(F.col("value").cast("binary"), charset).alias("line"))
    else:
        text = read_wide_text(spark, path, name)
    return text.select(split_literal("line", separator).alias(FIELDS))


def read_folder_text(spark: SparkSession, path: str, separator: str = ",", charset: str = "utf-8") -> DataFrame:
    """Read every file under ``path`` as one row: file name and fields.

    Line feeds are deleted with nothing in their place, so values on adjacent
    lines fuse; carriage returns stay. Empty files give no row. Each file is
    read by one task, so a single file must fit in a task's memory.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"nothing to read at {path}")
    content = F.col("value")
    if codecs.lookup(charset).name != "utf-8":
        content = _decoded(content.cast("binary"), charset)
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), content.alias("content")
    )
    return folder_fields(whole, separator=separator, keep=("file",))


def folder_fields(files: DataFrame, separator: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty ``content``: line feeds deleted, then split."""
    return files.where(F.col("content") != "").select(
        *keep, split_literal(F.regexp_replace("content", "\n", ""), separator).alias(FIELDS)
    )


def write_delimited_text(df: DataFrame, path: str, separator: str = "\t", fields: str = FIELDS) -> int:
    """Write each row's fields, joined by ``separator``, as one text line.

    The target folder must not exist; an existing folder is refused and left
    untouched. A row that could not be read back unchanged is not written: one
    with a field that is null or holds the separator, a line feed or a carriage
    return, and one that is null or has no fields. The number of such rows,
    counted while writing, is returned.
    """
    spark = df.sparkSession
    if separator == "":
        raise ValueError("separator must not be empty")
    if path_exists(spark, path):
        raise FileExistsError(f"{path} is already there and stays as it is")
    fits = (F.size(fields) > 0) & F.forall(
        F.col(fields),
        lambda x: x.isNotNull() & (F.instr(x, separator) == 0) & (F.instr(x, "\n") == 0) & (F.instr(x, "\r") == 0),
    )
    written = Observation()
    (df.select(F.col(fields), F.coalesce(fits, F.lit(False)).alias("_fits"))
     .observe(written, F.count_if(~F.col("_fits")).alias("rejected"))
     .where("_fits")
     .select(F.array_join(fields, separator).alias("value"))
     .write.mode("errorifexists").text(path))
    return written.get["rejected"]


SOURCE_TYPES = ("file", "folder")


def read_source(spark: SparkSession, path: str, source_type: str = "file", separator: str = ",",
                charset: str = "utf-8") -> DataFrame:
    """Read delimited data as one row per line (``file``) or per whole file (``folder``).

    Any other type is refused, as is a missing path.
    """
    if source_type == "file":
        return read_delimited_text(spark, path, separator, charset)
    if source_type == "folder":
        return read_folder_text(spark, path, separator, charset)
    raise ValueError(f"source type {source_type!r} is none of {SOURCE_TYPES}")
