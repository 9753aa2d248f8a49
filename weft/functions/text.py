"""Column expressions for delimited text: literal splitting, numeric tests,
conversions and Python-style slicing.

All of these are built from Spark SQL functions, so they run inside the JVM
and compose with any other Column expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions; a separator is
# escaped character by character so that it is matched literally.
_REGEX_META = r"([\\\[\](){}.*+?^$|])"

# A field that parses as a float: optional white space, optional sign, digits
# with an optional point and digits or a point and digits, an optional
# exponent, or inf / infinity / nan; then optional white space. \A and \z
# anchor at the true ends, so a trailing line feed is not let through.
FLOAT_PATTERN = r"(?i)\A\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*\z"

# A field that is one or more ASCII digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(separator) -> Column:
    """Regex that matches ``separator`` literally (separator may be a column)."""
    return F.regexp_replace(_col(separator), _REGEX_META, r"\\$1")


def split_literal(line, separator) -> Column:
    """Split ``line`` at every occurrence of the literal ``separator``.

    Empty fields are kept (limit -1), a blank line gives one empty field and
    nothing is trimmed or unquoted. ``separator`` is a column or a Python string.
    """
    if isinstance(separator, str):
        if separator == "":
            raise ValueError("separator must not be empty")
        return F.split(_col(line), re.sub(_REGEX_META, r"\\\1", separator), -1)
    return F.split(_col(line), literal_pattern(separator), -1)


def is_float_field(field) -> Column:
    """True when a string parses as a float under the rule of FLOAT_PATTERN."""
    return _col(field).rlike(FLOAT_PATTERN)


def is_digits_field(field) -> Column:
    """True when a string is one or more ASCII digits."""
    return _col(field).rlike(DIGITS_PATTERN)


def to_double(field) -> Column:
    """Convert a field accepted by ``is_float_field`` to a double.

    White space is stripped; nan, inf and infinity are read in any case and
    with either sign; anything else goes through Spark's numeric cast. The cast
    comes first, as it reads nearly all fields without a regular expression.
    """
    stripped = F.regexp_replace(_col(field), r"\A\s+|\s+\z", "")
    low = F.lower(stripped)
    return F.coalesce(
        _col(field).try_cast("double"),
        F.when(low.rlike(r"\A[+-]?nan\z"), F.lit(float("nan")))
        .when(low.rlike(r"\A\+?inf(inity)?\z"), F.lit(float("inf")))
        .when(low.rlike(r"\A-inf(inity)?\z"), F.lit(float("-inf")))
        .otherwise(stripped.try_cast("double")),
    )


def all_float_fields(fields) -> Column:
    """True when every element of an array of strings is a float field."""
    return F.forall(_col(fields), is_float_field)


def fields_to_doubles(fields) -> Column:
    """Element-wise ``to_double`` over an array of strings."""
    return F.transform(_col(fields), to_double)


def all_digit_fields(fields) -> Column:
    """True when every element is ASCII digits and fits a signed 64-bit integer."""
    return F.forall(
        _col(fields), lambda x: x.rlike(DIGITS_PATTERN) & x.try_cast("bigint").isNotNull()
    )


def fields_to_longs(fields) -> Column:
    """Element-wise conversion of digit strings to bigint ('007' gives 7)."""
    return F.transform(_col(fields), lambda x: x.try_cast("bigint"))


def python_slice(arr, start: int | None = None, end: int | None = None) -> Column:
    """``arr[start:end]`` with Python's rules for a step of 1.

    Positions are 0-based, a negative bound counts from the end, bounds clamp
    to the array, and an empty or reversed range gives an empty array.
    """
    a = _col(arr)
    n = F.size(a)

    def clamp(bound, default):
        if bound is None:
            return default
        b = F.lit(int(bound))
        if bound < 0:
            return F.greatest(n + b, F.lit(0))
        return F.least(b, n)

    lo = clamp(start, F.lit(0))
    hi = clamp(end, n)
    length = F.greatest(hi - lo, F.lit(0))
    return F.slice(a, lo + 1, length)


def element(arr, position: int) -> Column:
    """Field at a 0-based position; a negative position counts from the end.

    An out-of-range position is an error, as in Python indexing, whatever the
    session's ANSI setting.
    """
    a = _col(arr)
    n = F.size(a)
    if position >= 0:
        ok, idx = n > F.lit(position), F.lit(position + 1)
    else:
        ok, idx = n >= F.lit(-position), F.lit(position)
    return F.when(ok, F.element_at(a, idx)).otherwise(
        F.raise_error(F.lit(f"field position {position} is out of range"))
    )


def hash_fraction_key(key, seed: int = 666) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:<key>').

    Compare with ``fraction * 2**32`` to keep a repeatable share of rows that
    does not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_hash_sample(key, fraction: float, seed: int = 666) -> Column:
    """True for the rows whose ``hash_fraction_key`` falls below the fraction."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return hash_fraction_key(key, seed).cast("double") < F.lit(fraction * 2.0**32)
