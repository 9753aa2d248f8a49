"""Row operators on a data set of fields: map, filter, slice, de-duplicate
within a row, type conversion, distinct values of a field, sort, sample,
cache and preview.

Each takes a DataFrame with an array column of fields (default ``fields``)
and returns a DataFrame; other columns pass through, so keys survive a chain
of operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import (
    all_digit_fields,
    all_float_fields,
    element,
    fields_to_doubles,
    fields_to_longs,
    in_hash_sample,
    python_slice,
)
from weft.session import checkpoint_root

FIELDS = "fields"
CONVERSION_METHODS = ("no", "int", "float")


def map_expr(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns computed per row by Column or SQL expressions."""
    exprs = {name: (F.expr(c) if isinstance(c, str) else c) for name, c in columns.items()}
    return df.withColumns(exprs)


def map_udf(df: DataFrame, fn: Callable, return_type: T.DataType | str, output: str = FIELDS,
            fields: str = FIELDS) -> DataFrame:
    """Apply a Python function to each row's fields (Arrow-batched UDF).

    Prefer ``map_expr``: a Python function is opaque to the optimizer and
    runs in Python workers.
    """
    f = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, f(F.col(fields)))


def filter_expr(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows for which a Column or SQL condition is true."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def filter_udf(df: DataFrame, fn: Callable, fields: str = FIELDS) -> DataFrame:
    """Keep rows for which a Python predicate on the fields is truthy."""
    pred = F.udf(lambda row: bool(fn(row)), T.BooleanType(), useArrow=True)
    return df.where(pred(F.col(fields)))


def slice_fields(df: DataFrame, start: int | None, end: int | None, fields: str = FIELDS,
                 output: str | None = None) -> DataFrame:
    """Keep fields ``[start:end)`` of each row with Python slice rules."""
    return df.withColumn(output or fields, python_slice(fields, start, end))


def distinct_within_rows(df: DataFrame, fields: str = FIELDS, output: str | None = None) -> DataFrame:
    """Remove repeated values inside each row; the row count is unchanged."""
    return df.withColumn(output or fields, F.array_distinct(F.col(fields)))


def convert(df: DataFrame, method: str, fields: str = FIELDS, output: str | None = None) -> DataFrame:
    """Type conversion of whole rows.

    ``no`` passes rows unchanged. ``int`` keeps rows whose every field is
    ASCII digits fitting a signed 64-bit integer and converts them to bigint.
    ``float`` keeps rows whose every field parses as a float and converts them
    to double. Another method is an error. Non-string input is cast to string
    first, so already converted rows convert again by the same rule.
    """
    if method not in CONVERSION_METHODS:
        raise ValueError(f"rows are converted by one of {', '.join(CONVERSION_METHODS)}, not by {method!r}")
    if method == "no":
        return df
    out = output or fields
    as_text = F.transform(F.col(fields), lambda x: x.cast("string"))
    if method == "int":
        return df.where(all_digit_fields(as_text)).withColumn(out, fields_to_longs(as_text))
    return df.where(all_float_fields(as_text)).withColumn(out, fields_to_doubles(as_text))


def field_value(fields: str, position: int) -> Column:
    """The field at a 0-based position (negative counts from the end)."""
    return element(fields, position)


def distinct_field_values(df: DataFrame, position: int, fields: str = FIELDS, output: str = "value") -> DataFrame:
    """Distinct values of one field position; a row too short is an error."""
    return df.select(field_value(fields, position).alias(output)).distinct()


def sort_by_field(df: DataFrame, position: int, ascending: bool = True, fields: str = FIELDS) -> DataFrame:
    """Global sort on one field, compared as stored (text sorts as text)."""
    key = field_value(fields, position)
    return df.orderBy(key.asc() if ascending else key.desc())


def sample_rows(df: DataFrame, fraction: float, seed: int = 666) -> DataFrame:
    """Bernoulli sample without replacement; the size is approximate."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 666) -> DataFrame:
    """Repeatable sample: the same rows on every run and partitioning.

    A row is kept when the first 8 hex digits of md5('<seed>:<key>') fall
    below ``fraction * 2**32``.
    """
    return df.where(in_hash_sample(key, fraction, seed))


def cache(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a data set for reuse by later actions; rows are unchanged."""
    return df.persist(level)


def preview(df: DataFrame, n: int = 1, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows as JSON text, for a person to inspect.

    Without ``order_by`` the rows are whichever come first; with it, the first
    under that order (planned as a top-k, without a full sort).
    """
    src = df.orderBy(*order_by) if order_by else df
    return src.limit(n).select(F.to_json(F.struct(*df.columns)).alias("preview"))


def with_global_position(df: DataFrame, order: list[Column], output: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a global sort order.

    ``order`` must be a total order (end it with a unique key), so that range
    partitioning can split runs of equal sort keys across tasks and every
    recomputation gives each row the same position. The sort runs as a
    distributed range-partitioned sort; only one count per partition reaches
    the driver, to turn in-partition indexes into global positions. The
    sorted rows are checkpointed to the shared checkpoint folder first, so
    counts and positions come from the same copy.
    """
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_part"]: r["n"] for r in ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    if not offsets:
        return ranked.drop("_part", "_mono").withColumn(output, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the record index within the partition in the lower 33 bits.
    local_index = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.withColumn(
        output, (F.element_at(offset_map, F.col("_part")) + local_index + 1).cast("bigint")
    ).drop("_part", "_mono")
