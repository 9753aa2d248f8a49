"""Files read back in the character set they were declared in. All lines are made up."""

import random
import re
from collections import Counter

import pytest
from weft.sources.delimited import read_delimited_text
from weft.sources.wide_text import read_wide_text

FILES = [(1, None, ","), (2, "UTF-8", "||"), (3, "gbk", ";"), (4, "GBK", " "), (5, "Latin-1", "\t"), (6, "klingon", ","), (7, " utf-8", ",")]
LINES = ["", "a,b;c", "é;ü||x", "中文;1 2", "日本\t,", "||", " padded ", "a\nb", "\r", "x;;", "\xa0", "a b  c", "😀,1", "x" * 5000]


@pytest.mark.parametrize("charset", ["utf-16", "utf-16-le", "utf-16-be", "utf-32", "utf-32-be"])
def test_wide_files_have_the_same_lines_however_they_are_cut(spark, tmp_path, charset):
    draw = random.Random(2)
    parts = ["a", "ਊ", "ഀ", "਀", "😀", "\n", "\r\n", "\r", "\n\n", "long " * 9]
    texts = ["".join(draw.choices(parts, k=60)) for _ in range(6)] + ["", "\n", "x", "\r\r", "a\r\n", "\r\n\r\n"]
    want = []
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.txt").write_bytes(text.encode(charset))
        if text:
            want += re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)\\Z", "", text))
    for step in (4, 12, 64, 1 << 20):
        frame = read_wide_text(spark, str(tmp_path), charset, step)
        assert Counter(r.line for r in frame.collect()) == Counter(want)
    assert Counter(r.fields[0] for r in read_delimited_text(spark, str(tmp_path), "|", charset).collect()) == Counter(want)
