"""Splitting, numeric tests, conversion and slicing against Python's own rules."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.functions.text import (
    all_digit_fields,
    fields_to_doubles,
    is_float_field,
    python_slice,
    split_literal,
)
from weft.operators import rows as R

# Ragged delimited lines: signs, decimals, blanks, padding, quotes, suffixes.
F1_LINES = ["1,2,3", "10,2,2", "-1,2,3", "1.5,2,3", "a,b,a", "4,,6", "", "7,8", " 9,1e3,nan",
            '"x,y",z', "1d,2,3"]


def _f1(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(F1_LINES)], "id int, line string")
    return df.select("id", split_literal("line", ",").alias("fields"))


def test_split_keeps_empty_fields_and_blank_lines(spark):
    got = {r.id: r.fields for r in _f1(spark).collect()}
    assert got == {i: s.split(",") for i, s in enumerate(F1_LINES)}


def test_separators_are_literal(spark):
    cases = [("a|b||c", "|"), ("a||b|||c", "||"), ("x.y.z", "."), ("a\\Eb", "\\E"), ("1 2  3", " "),
             ("p\tq", "\t"), ("a$b^c", "$")]
    df = spark.createDataFrame(cases, "line string, sep string")
    for r in df.select("line", "sep", split_literal("line", F.col("sep")).alias("f")).collect():
        assert r.f == r.line.split(r.sep)


def test_convert_int_and_float_follow_python(spark):
    df = _f1(spark)
    ints = {r.id: r.fields for r in R.convert(df, "int").collect()}
    assert ints == {0: [1, 2, 3], 1: [10, 2, 2], 7: [7, 8]}
    floats = {r.id: r.fields for r in R.convert(df, "float").collect()}
    assert set(floats) == {0, 1, 2, 3, 7, 8}
    assert floats[8][:2] == [9.0, 1000.0] and math.isnan(floats[8][2])


def test_unknown_conversion_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        R.convert(_f1(spark), "double")


def test_slice_and_distinct_fields(spark):
    df = _f1(spark)
    sliced = {r.id: r.fields for r in R.slice_fields(df, 1, 3).collect()}
    assert sliced == {i: s.split(",")[1:3] for i, s in enumerate(F1_LINES)}
    values = {r.value for r in R.distinct_field_values(df, -1).collect()}
    assert values == {"", "2", "3", "6", "8", "a", "nan", "z"}


def test_distinct_position_out_of_range_is_an_error(spark):
    import pytest

    with pytest.raises(Exception):
        R.distinct_field_values(_f1(spark), 2).collect()


def test_sort_on_text_field(spark):
    got = [r.fields[0] for r in R.sort_by_field(_f1(spark), 0).collect()]
    assert got == sorted(s.split(",")[0] for s in F1_LINES)


field_text = st.text(alphabet=" +-.0123456789eEinfatyINFAN\t", max_size=8)


def _python_float_ok(s):
    try:
        float(s)
    except ValueError:
        return False
    return "_" not in s


@settings(max_examples=30, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=60))
def test_float_rule_matches_python(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    got = df.select("f", is_float_field("f").alias("ok"),
                    fields_to_doubles(F.array("f"))[0].alias("v")).collect()
    for r in got:
        assert r.ok == _python_float_ok(r.f), r.f
        if r.ok:
            want = float(r.f)
            assert (math.isnan(want) and math.isnan(r.v)) or want == r.v, r.f


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" +-0123456789a", max_size=6), min_size=1, max_size=60))
def test_digit_rule_matches_python(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    for r in df.select("f", all_digit_fields(F.array("f")).alias("ok")).collect():
        want = r.f.isascii() and r.f.isdigit() and int(r.f) < 2**63
        assert r.ok == want, r.f


def test_python_slice_matches_python_exhaustively(spark):
    arrays = [list(range(n)) for n in range(8)]
    bounds = [(a, b) for a in range(-9, 10) for b in range(-9, 10)]
    df = spark.createDataFrame([(x,) for x in arrays], "arr array<int>")
    cols = [python_slice("arr", a, b).alias(f"s{i}") for i, (a, b) in enumerate(bounds)]
    for r in df.select("arr", *cols).collect():
        for i, (a, b) in enumerate(bounds):
            assert r[f"s{i}"] == r.arr[a:b], (r.arr, a, b)
    open_ended = df.select("arr", python_slice("arr", None, -2).alias("x"), python_slice("arr", 2, None).alias("y"))
    for r in open_ended.collect():
        assert r.x == r.arr[:-2] and r.y == r.arr[2:]
