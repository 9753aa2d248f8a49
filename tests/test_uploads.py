"""Changes between versions of uploaded files, against plain counting. All lines are made up."""

from collections import Counter
from datetime import datetime

from weft.plans.uploads import changed_lines, file_versions


def test_changes_between_versions(spark):
    at = datetime(2025, 1, 1)
    files = [(5, 1, "a", at), (3, 1, "a", at), (9, 1, "a", datetime(2026, 1, 1)), (4, 2, "a", at), (6, 1, "A", at),
             (7, 1, "b", at), (8, 1, "b", at), (10, 1, "b", at)]
    versions = file_versions(spark.createDataFrame(files, "file_id long, account_id long, path string, uploaded_at timestamp"))
    assert {tuple(r) for r in versions.collect()} == {(5, 3), (9, 5), (8, 7), (10, 8)}
    contents = {3: ["x", "x", "y", ""], 5: ["x", "x", "x", " x", "X"], 9: [], 7: ["same"] * 50, 8: ["same"] * 80, 10: ["same"] * 80,
                4: ["other"], 99: ["no such file"]}
    lines = spark.createDataFrame([(f, line) for f, all_ in contents.items() for line in all_], "file_id long, line string")
    want = set()
    for now, before in ((5, 3), (9, 5), (8, 7), (10, 8)):
        a, b = Counter(contents[before]), Counter(contents[now])
        want.add((now, before, (a & b).total(), (b - a).total(), (a - b).total()))
    assert {tuple(r) for r in changed_lines(lines, versions).collect()} == want
    assert changed_lines(lines.limit(0), versions).where("n_kept + n_added + n_removed = 0").count() == 4
