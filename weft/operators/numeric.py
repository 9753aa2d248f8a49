"""Numeric views of delimited rows: rows whose fields all parse as numbers,
the most common row width of each file, and label/feature splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import all_float_fields, fields_to_doubles

FIELDS = "fields"
VALUES = "values"


def all_finite(values: Column | str) -> Column:
    """True when no element of an array of doubles is NaN or infinite."""
    v = F.col(values) if isinstance(values, str) else values
    return F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def numeric_rows(df: DataFrame, fields: str = FIELDS, output: str = VALUES, finite: bool = False,
                 non_negative: bool = False, min_fields: int = 1) -> DataFrame:
    """Keep rows whose fields all parse as floats and add them as doubles.

    ``finite`` also drops rows holding NaN or an infinity; ``non_negative``
    drops rows holding a negative value; ``min_fields`` drops shorter rows.
    """
    out = df.where(all_float_fields(fields))
    if min_fields > 1:
        out = out.where(F.size(fields) >= min_fields)
    out = out.withColumn(output, fields_to_doubles(fields))
    if finite:
        out = out.where(all_finite(output))
    if non_negative:
        out = out.where(F.forall(F.col(output), lambda x: x >= 0))
    return out


def modal_widths(df: DataFrame, array_col: str, key: str = "file_id") -> DataFrame:
    """Per ``key``, the most common array length; ties go to the larger length.

    Counts are pre-aggregated per (key, length) before the shuffle, so a key
    holding a large share of the rows costs no more than any other.
    """
    counts = df.groupBy(key, F.size(array_col).alias("width")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.max_by("width", F.struct("_n", "width")).alias("width"))


def rows_of_modal_width(df: DataFrame, array_col: str, key: str = "file_id") -> DataFrame:
    """Keep the rows whose length is their ``key``'s most common length."""
    widths = modal_widths(df, array_col, key)
    return df.join(widths, [df[key] == widths[key], F.size(df[array_col]) == widths["width"]], "left_semi")


def clean_points(df: DataFrame, fields: str = FIELDS, key: str = "file_id") -> DataFrame:
    """Rows of all-numeric, finite fields with their file's most common width.

    Adds ``values`` (doubles). These are the rows that clustering and the
    per-field statistics use.
    """
    nums = numeric_rows(df, fields, VALUES, finite=True)
    return rows_of_modal_width(nums, VALUES, key)


def label_and_features(df: DataFrame, label: int = 0, values: str = VALUES) -> DataFrame:
    """Split numeric rows into ``label`` (one position) and ``features`` (the rest).

    A negative ``label`` counts from the end and is resolved per row before
    the split, so the label never appears among the features.
    """
    v = F.col(values)
    n = F.size(v)
    pos = F.lit(label) if label >= 0 else n + F.lit(label)
    return df.withColumn("label", F.element_at(v, pos + 1)).withColumn(
        "features", F.concat(F.slice(v, F.lit(1), pos), F.slice(v, pos + 2, F.greatest(n - pos - 1, F.lit(0))))
    )
