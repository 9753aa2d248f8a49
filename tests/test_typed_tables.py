"""Column types of uploaded tables against plain Python, and the saved rows read back."""

import datetime
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from weft.plans.lines import parsed_lines
from weft.plans.typed_tables import column_types, publish, publish_typed_tables, read_published
from weft.session import fresh_path

NUMBER = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)", re.I)


def is_date(v):
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and bool(datetime.date.fromisoformat(v))
    except ValueError:
        return False


FITS = {"bigint": lambda v: bool(re.fullmatch("[+-]?[0-9]+", v)) and -2**63 <= int(v) < 2**63,
        "double": lambda v: bool(NUMBER.fullmatch(v)), "date": is_date}


def plain(rows):
    """{(file, position): (type, values, missing, unfit)} of (file, line, fields) tuples."""
    by_width = defaultdict(lambda: defaultdict(list))
    for file, line, fields in rows:
        if line != "":
            by_width[file][len(fields)].append([f.strip() for f in fields])
    out = {}
    for file, widths in by_width.items():
        width = max(widths, key=lambda w: (len(widths[w]), w))
        for i, column in enumerate(zip(*widths[width])):
            values = [v for v in column if v.lower() not in ("", "na", "n/a", "nan")]
            fit = {t: sum(map(test, values)) for t, test in FITS.items()} | {"string": len(values)}
            kind = next(t for t in fit if t == "string" or values and 100 * fit[t] >= 95 * len(values))
            out[file, i] = (kind, len(values), len(column) - len(values), len(values) - fit[kind])
    return out


def found(df):
    return {(r.file_id, r.position): (r.type, r.n_values, r.n_missing, r.n_unfit) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_table_files_equal_plain_python(spark, scale):
    root = data_dir(scale)
    rows = parsed_lines(spark, root, kinds=["table"], keep=("line",)).select("file_id", "line", "fields").collect()
    assert found(publish_typed_tables(spark, root)) == plain(map(tuple, rows))


def made_up(spark, files):
    rows = [(100 * f + i, f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no long, line string").withColumn(
        "fields", F.split("line", ",", -1))


def test_saved_rows_have_the_found_types(spark):
    # Made-up files. File 1: 19 of 20 whole numbers fit, which is just enough; 2: only blank lines; 3: width 1.
    day = "2024-02-29"
    files = {1: ["x,y,2023-02-29,t"] + [f" {i} ,{i}.5,{day},N/a" for i in range(19)] + ["1,2", "", ",,,"],
             2: ["", ""], 3: ["9223372036854775808", "", "7"]}
    lines = made_up(spark, files)
    path = fresh_path(spark, "typed-test")
    columns = publish(lines, path).select("file_id", F.inline("columns"))
    assert found(columns) == plain([(r.file_id, r.line, r.fields) for r in lines.collect()])
    assert [t for _, t in read_published(spark, path, 1).dtypes] == ["bigint", "bigint", "bigint", "double", "date", "string"]
    rows = {tuple(r)[1:] for r in read_published(spark, path, 1).collect()}
    assert rows == {(0, None, None, None, "t"), (22, None, None, None, None)} | {
        (i + 1, i, i + 0.5, datetime.date(2024, 2, 29), None) for i in range(19)}
    assert [r.c0 for r in read_published(spark, path, 3).orderBy("line_no").collect()] == [2.0**63, 7.0]
    aside = spark.read.parquet(f"{path}/rows").where("table = 'set_aside'").select("file_id", "line").collect()
    assert Counter(map(tuple, aside)) == Counter([(1, "1,2"), (1, ""), (2, ""), (2, ""), (3, "")])
    with pytest.raises(KeyError):
        read_published(spark, path, 2)


def test_no_lines_and_types_just_missed(spark):
    lines = made_up(spark, {1: ["1"] * 18 + ["a"]})
    assert found(column_types(lines).select("file_id", F.inline("columns"))) == {(1, 0): ("string", 19, 0, 0)}
    assert publish(lines.where("false"), fresh_path(spark, "typed-test")).count() == 0
