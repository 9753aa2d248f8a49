"""Readers and writers of delimited text and folders."""

import os

import pytest

from weft.session import fresh_path
from weft.sources.delimited import read_delimited_text, read_folder_text, write_delimited_text


def test_folder_files_become_one_row_each(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1,2\n3,4\n")
    (tmp_path / "b.txt").write_text("5,6")
    (tmp_path / "e.txt").write_text("")
    got = {os.path.basename(r.file): r.fields for r in read_folder_text(spark, str(tmp_path)).collect()}
    assert got == {"a.txt": ["1", "23", "4"], "b.txt": ["5", "6"]}


def test_text_round_trip_and_rejected_rows(spark):
    rows = [["a", "b", ""], [""], ["x y", "z"], ["bad\tfield"], ["line\nbreak", "q"]]
    df = spark.createDataFrame([(r,) for r in rows], "fields array<string>")
    path = fresh_path(spark, "test-text")
    assert write_delimited_text(df, path, "\t") == 2
    back = sorted(tuple(r.fields) for r in read_delimited_text(spark, path, "\t").collect())
    assert back == sorted(tuple(r) for r in rows[:3])
    with pytest.raises(FileExistsError):
        write_delimited_text(df, path, "\t")
    assert sorted(tuple(r.fields) for r in read_delimited_text(spark, path, "\t").collect()) == back


def test_other_charsets_are_decoded(spark, tmp_path):
    (tmp_path / "l1.txt").write_bytes("caf\xe9;1\n\nna\xefve;2\n".encode("latin-1"))
    got = [r.fields for r in read_delimited_text(spark, str(tmp_path), ";", "ISO-8859-1").collect()]
    assert got == [["café", "1"], [""], ["naïve", "2"]]


def test_missing_paths_are_errors(spark):
    with pytest.raises(FileNotFoundError):
        read_delimited_text(spark, fresh_path(spark, "missing"), ",")
    with pytest.raises(FileNotFoundError):
        read_folder_text(spark, fresh_path(spark, "missing"))


def test_source_types(spark, tmp_path):
    from weft.sources.delimited import read_source

    (tmp_path / "a.txt").write_text("1|2\n3|4\n")
    assert sorted(r.fields for r in read_source(spark, str(tmp_path), "file", "|").collect()) == [
        ["1", "2"], ["3", "4"]]
    assert [r.fields for r in read_source(spark, str(tmp_path), "folder", "|").collect()] == [["1", "23", "4"]]
    with pytest.raises(ValueError):
        read_source(spark, str(tmp_path), "sql", "|")


def test_rows_that_text_cannot_hold_are_counted(spark):
    rows = [(["a"],), ([],), (None,), (["b", None],), ([""],)]
    path = fresh_path(spark, "test-text")
    assert write_delimited_text(spark.createDataFrame(rows, "fields array<string>"), path, ",") == 3
    assert sorted(r.fields for r in read_delimited_text(spark, path, ",").collect()) == [[""], ["a"]]
    assert write_delimited_text(spark.createDataFrame([], "fields array<string>"), fresh_path(spark, "none"), ",") == 0


@pytest.mark.parametrize("charset", ["gbk", "ISO-8859-1", "utf-16"])
def test_charsets_in_both_modes(spark, tmp_path, charset):
    from weft.sources.delimited import read_source

    word = "é" if charset == "ISO-8859-1" else "中文"
    (tmp_path / "a.txt").write_bytes(f"{word},1\n2,{word}\n".encode(charset))
    lines = read_source(spark, str(tmp_path), "file", ",", charset)
    assert [r.fields for r in lines.collect()] == [[word, "1"], ["2", word]]
    whole = read_source(spark, str(tmp_path), "folder", ",", charset)
    assert [r.fields for r in whole.collect()] == [[word, "12", word]]
