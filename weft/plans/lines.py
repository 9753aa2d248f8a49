"""Jobs over uploaded delimited files.

Every uploaded file is stored line by line in ``text_lines`` and described in
the ``data_files`` catalog (owner, declared separator and kind). These jobs
read the lines, split each on its file's separator, and clean, convert,
profile, sort or sample them. Each takes the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from weft.functions.text import fields_to_doubles, is_float_field, python_slice
from weft.operators import rows as R
from weft.operators.numeric import clean_points, label_and_features, numeric_rows
from weft.session import fresh_path
from weft.sources.delimited import (
    folder_fields,
    parse_catalog_lines,
    read_delimited_text,
    write_delimited_text,
)
from weft.sources.tables import read_table

log = logging.getLogger(__name__)


def parsed_lines(spark: SparkSession, root: str, kinds: list[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of catalogued files split on their file's separator."""
    return parse_catalog_lines(
        read_table(spark, root, "text_lines"), read_table(spark, root, "data_files"), kinds, keep
    )


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued line as fields: line_id, file_id, line_no, fields."""
    return parsed_lines(spark, root).select("line_id", "file_id", "line_no", "fields")


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Upload-folder files as one row each, line feeds deleted, split on commas."""
    files = read_table(spark, root, "folder_files")
    return folder_fields(files, ",", keep=("blob_id", "folder", "name"))


def map_rows(spark: SparkSession, root: str) -> DataFrame:
    """A per-row function of each parsed line: field count, first and last field, length."""
    lines = parsed_lines(spark, root, keep=("line",))
    return lines.select(
        "line_id",
        F.size("fields").alias("n_fields"),
        F.element_at("fields", 1).alias("first_field"),
        F.element_at("fields", -1).alias("last_field"),
        F.length("line").alias("n_chars"),
    )


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines with more than two fields."""
    lines = parsed_lines(spark, root)
    return R.filter_expr(lines, F.size("fields") > 2).select("line_id", "file_id", "fields")


def slice_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fields from position 1 up to but excluding the last (``fields[1:-1]``)."""
    lines = parsed_lines(spark, root)
    return lines.select("line_id", python_slice("fields", 1, -1).alias("fields"))


def distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines with repeated items removed; every line is kept."""
    lines = parsed_lines(spark, root, kinds=["basket"])
    # Items are returned sorted, so equal baskets give equal arrays.
    out = R.distinct_within_rows(lines, output="items")
    return out.select("line_id", F.array_sort("items").alias("items"))


def coerce_none(spark: SparkSession, root: str) -> DataFrame:
    """Conversion method 'no': rows pass unchanged."""
    return R.convert(parsed_lines(spark, root), "no").select("line_id", "fields")


def coerce_int(spark: SparkSession, root: str) -> DataFrame:
    """Conversion method 'int': rows of plain digit fields, as bigints."""
    out = R.convert(parsed_lines(spark, root), "int", output="values")
    return out.select("line_id", "values")


def coerce_float(spark: SparkSession, root: str) -> DataFrame:
    """Conversion method 'float': rows whose fields all parse as floats, as doubles."""
    out = R.convert(parsed_lines(spark, root), "float", output="values")
    return out.select("line_id", "values")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of field 0 across all table files."""
    lines = parsed_lines(spark, root, kinds=["table"])
    return R.distinct_field_values(lines, 0)


def _sorted_table_rows(spark: SparkSession, root: str, ascending: bool) -> DataFrame:
    lines = parsed_lines(spark, root, kinds=["table"]).select(
        "line_id", R.field_value("fields", 0).alias("sort_value")
    )
    key = F.col("sort_value")
    # line_id ends the order so that ties of a frequent value spread over tasks.
    order = [key.asc(), F.col("line_id").asc()] if ascending else [key.desc(), F.col("line_id").asc()]
    return R.with_global_position(lines, order).select("line_id", "sort_value", "pos")


def sort_field_asc(spark: SparkSession, root: str) -> DataFrame:
    """Table rows globally sorted ascending by field 0 as text, with positions."""
    return _sorted_table_rows(spark, root, True)


def sort_field_desc(spark: SparkSession, root: str) -> DataFrame:
    """Table rows globally sorted descending by field 0 as text, with positions."""
    return _sorted_table_rows(spark, root, False)


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli sample of all lines, fraction 0.1, seed 666."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    return R.sample_rows(lines, 0.1, 666)


def sample_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 10% sample of lines chosen by an MD5 hash of line_id."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    return R.sample_by_key(lines, "line_id", 0.1, 666)


def cache_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Parse lines once, keep them, and serve two outputs from the same copy.

    The first output (a per-file line count, logged) fills the cache; the
    returned rows are read from it.
    """
    kept = R.cache(parsed_lines(spark, root).select("line_id", "file_id", "fields"))
    per_file = kept.groupBy("file_id").count().count()
    log.info("cache_reuse: %d files seen in the cached lines", per_file)
    return kept.select("line_id", "fields")


def file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog file: lines, blank lines, field-count range and distinct lines."""
    files = read_table(spark, root, "data_files").select("file_id")
    lines = parsed_lines(spark, root, keep=("line",))
    stats = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
        F.min(F.size("fields")).alias("min_fields"),
        F.max(F.size("fields")).alias("max_fields"),
        F.count_distinct("line").alias("n_distinct"),
    )
    out = files.join(stats, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
        F.col("min_fields").cast("int"),
        F.col("max_fields").cast("int"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def catalog_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files without lines, and lines whose file is not catalogued."""
    files = read_table(spark, root, "data_files").select("file_id")
    lines = read_table(spark, root, "text_lines").select("line_id", "file_id")
    # Reduce lines to their distinct file ids first: a partial aggregate per
    # task, so the anti join that follows is between two small sides.
    used = lines.select("file_id").distinct()
    no_lines = files.join(used, "file_id", "left_anti").select(
        F.lit("file_without_lines").alias("kind"), F.col("file_id").alias("id")
    )
    orphans = lines.join(files, "file_id", "left_anti").select(
        F.lit("line_without_file").alias("kind"), F.col("line_id").alias("id")
    )
    return no_lines.unionByName(orphans)


def preview_file_heads(spark: SparkSession, root: str) -> DataFrame:
    """The first three lines of each file by line number, split into fields."""
    w = Window.partitionBy("file_id").orderBy("line_no")
    # row_number with a filter on it is planned with a partial per-task top 3
    # before the shuffle, so a very large file sends only 3 rows per task, and
    # only the lines kept are joined and split.
    heads = (read_table(spark, root, "text_lines").withColumn("rank", F.row_number().over(w))
             .where(F.col("rank") <= 3))
    lines = parse_catalog_lines(heads, read_table(spark, root, "data_files"), keep=("rank",))
    return lines.select("file_id", F.col("rank").cast("int"), "line_no", "fields")


def duplicate_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines that occur more than once in the same file, with counts."""
    lines = read_table(spark, root, "text_lines")
    return (lines.groupBy("file_id", "line")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
            .where(F.col("n") >= 2))


def top_basket_items(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` items found in the most basket lines."""
    baskets = parsed_lines(spark, root, kinds=["basket"])
    items = baskets.select(F.explode(F.array_distinct("fields")).alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_baskets"))
    top = counts.orderBy(F.col("n_baskets").desc(), F.col("item").asc()).limit(k)
    # The window runs over the k rows left after the top-k.
    w = Window.orderBy(F.col("n_baskets").desc(), F.col("item").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n_baskets")


def sentence_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word token over all sentence files, and lines holding it."""
    sentences = parsed_lines(spark, root, kinds=["sentence"])
    tokens = sentences.select("line_id", F.explode("fields").alias("token")).where(F.col("token") != "")
    per_line = tokens.groupBy("token", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines"))


def approx_distinct_field_values(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct field-0 values per file."""
    lines = parsed_lines(spark, root)
    return lines.groupBy("file_id").agg(
        F.approx_count_distinct(F.element_at("fields", 1), rsd).cast("bigint").alias("approx_distinct")
    )


def _points(spark: SparkSession, root: str) -> DataFrame:
    return clean_points(parsed_lines(spark, root, kinds=["points"]))


def _point_values(spark: SparkSession, root: str) -> DataFrame:
    pts = _points(spark, root)
    return pts.select("file_id", F.posexplode("values").alias("position", "value"))


def approx_field_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every field of every points file."""
    vals = _point_values(spark, root)
    q = vals.groupBy("file_id", "position").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("q")
    )
    return q.select(
        "file_id", F.col("position").cast("int"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def points_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each points field."""
    vals = _point_values(spark, root)
    return vals.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.mean("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select("file_id", F.col("position").cast("int"), "n", "mean", "stddev", "min", "max")


def label_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lines split into a label (field 0) and features (the rest), as doubles."""
    lines = parsed_lines(spark, root, kinds=["labelled"])
    nums = numeric_rows(lines, min_fields=2)
    return label_and_features(nums).select("line_id", "file_id", "label", "features")


def classify_numeric_lines(lines: DataFrame) -> DataFrame:
    """Give each line of a numeric file a status: blank, width, not_number or ok.

    A file's width is the most common field count among its non-blank lines,
    ties to the larger. ok rows carry their fields as doubles in ``values``.
    """
    non_blank = lines.where(F.col("line") != "")
    counts = non_blank.groupBy("file_id", F.size("fields").alias("width")).agg(F.count(F.lit(1)).alias("_n"))
    widths = counts.groupBy("file_id").agg(F.max_by("width", F.struct("_n", "width")).alias("width"))
    joined = lines.join(widths, "file_id", "left")
    status = (F.when(F.col("line") == "", "blank")
              .when(F.size("fields") != F.col("width"), "width")
              .when(~F.forall("fields", is_float_field), "not_number")
              .otherwise("ok"))
    return joined.withColumn("status", status).withColumn(
        "values", F.when(F.col("status") == "ok", fields_to_doubles("fields"))
    )


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split numeric files' lines into clean rows (as doubles) and quarantined rows.

    Clean rows are written to ``<out>/table=clean`` and the rest, with their
    reason, to ``<out>/table=quarantine`` in one pass; the result is read back
    from what was written.
    """
    lines = parsed_lines(spark, root, kinds=["points", "labelled"], keep=("line",))
    classified = classify_numeric_lines(lines).select(
        "line_id", "file_id", "status", "values",
        F.when(F.col("status") == "ok", "clean").otherwise("quarantine").alias("table"),
    )
    out = fresh_path(spark, "quarantine")
    classified.write.mode("errorifexists").partitionBy("table").parquet(out)
    return spark.read.parquet(out).select("line_id", "file_id", "status", "values")


def prepare_float_rows(spark: SparkSession, root: str) -> DataFrame:
    """Prepare job: numeric rows of points files as doubles, written as text and read back.

    Each kept row is written as one comma-separated line of line_id, file_id,
    line_no and its values; Java's shortest round-tripping double text
    (including NaN and Infinity) makes the read-back values equal.
    """
    lines = parsed_lines(spark, root, kinds=["points"])
    nums = numeric_rows(lines)
    as_text = nums.select(
        F.concat(
            F.array(F.col("line_id").cast("string"), F.col("file_id").cast("string"),
                    F.col("line_no").cast("string")),
            F.transform("values", lambda x: x.cast("string")),
        ).alias("fields")
    )
    out = fresh_path(spark, "float-rows")
    rejected = write_delimited_text(as_text, out, ",")
    if rejected:
        raise RuntimeError(f"{rejected} numeric rows could not be written as text")
    back = read_delimited_text(spark, out, ",")
    return back.select(
        F.element_at("fields", 1).cast("bigint").alias("line_id"),
        F.element_at("fields", 2).cast("bigint").alias("file_id"),
        F.element_at("fields", 3).cast("bigint").alias("line_no"),
        fields_to_doubles(F.slice("fields", 4, F.size("fields") - 3)).alias("values"),
    )


def write_delimited_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write table files' rows as tab-separated text and read the folder back.

    Rows with a field holding a tab, line feed or carriage return are not
    written; their count is logged.
    """
    lines = parsed_lines(spark, root, kinds=["table"]).select("fields")
    out = fresh_path(spark, "delimited")
    rejected = write_delimited_text(lines, out, "\t")
    log.info("write_delimited_text: %d rows rejected", rejected)
    return read_delimited_text(spark, out, "\t")


# Separators that uploads declare, in order of preference when equally good.
COMMON_SEPARATORS = (",", ";", "|", "||", "\t", " ")


def separator_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flag files whose declared separator splits few lines while another splits most.

    Per catalogued file with non-blank lines: n_lines (non-blank),
    declared_share (share of them containing the declared separator, i.e.
    splitting into two or more fields), best_separator and best_share (the
    common separator contained in the largest share, ties by the order of
    COMMON_SEPARATORS) and suspect (declared share under one half while the
    best other separator reaches one half). One pass over the lines, with
    partial aggregation per task.
    """
    lines = parsed_lines(spark, root, keep=("line", "separator")).where(F.col("line") != "")
    counts = [F.count(F.when(F.instr("line", sep) > 0, 1)).alias(f"_c{i}")
              for i, sep in enumerate(COMMON_SEPARATORS)]
    per_file = lines.groupBy("file_id", "separator").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.instr(F.col("line"), F.col("separator")) > 0, 1)).alias("_declared"),
        *counts,
    )
    best = F.greatest(*[
        F.struct((F.col(f"_c{i}") / F.col("n_lines")).alias("share"), F.lit(-i).alias("rank"),
                 F.lit(sep).alias("sep"))
        for i, sep in enumerate(COMMON_SEPARATORS)
    ])
    out = per_file.select(
        "file_id", "separator", "n_lines",
        (F.col("_declared") / F.col("n_lines")).alias("declared_share"),
        best.alias("_best"),
    )
    return out.select(
        "file_id", "separator", "n_lines", "declared_share",
        F.col("_best.sep").alias("best_separator"), F.col("_best.share").alias("best_share"),
        ((F.col("declared_share") < 0.5) & (F.col("_best.share") >= 0.5)
         & (F.col("_best.sep") != F.col("separator"))).alias("suspect"),
    )
