"""The manifest against plain hashing over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from weft.llm.manifest import prove_rows, record_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def proofs(rows):
    """id, leaf, subroot, root, proof and folded root of rows (id, group, leaf, received)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in groups[g]]) for g in order]
    top = levels([t[-1][0] for t in trees])
    for number, group in enumerate(order):
        for place, (row_id, _, leaf, received) in enumerate(groups[group]):
            proof, folded = "", received
            for tree, at in ((trees[number], place), (top, number)):
                for nodes in tree[:-1]:
                    run, inside = nodes[at // 8 * 8:at // 8 * 8 + 8], at % 8
                    proof += "".join(run[:inside] + run[inside + 1:])
                    folded = digest(*run[:inside], folded, *run[inside + 1:])
                    at //= 8
            yield row_id, leaf, trees[number][-1][0], top[-1][0], proof, folded


@pytest.mark.parametrize("groups", [{"a": 1}, {"a": 9, None: 1}, {"a": 65, "é": 8, "Z": 1, None: 3, "b": 64},
                                    {f"group {i}": 1 + i % 3 for i in range(20)}, {"large": 600, "b": 2}])
def test_proofs_equal_plain_hashing(spark, groups):
    rows = [(i, group) for group, n in groups.items() for i in range(n)]
    rows = [(i, group, digest(f"{i} {group}"), digest(f"{i} {group}" + "!" * (i % 3 == 1))) for i, group in rows]
    rows += [(None, rows[0][1], digest("no id"), digest("no id"))] * 2
    df = spark.createDataFrame([(*r, "x", 0) for r in rows],
                               "doc_id long, lang string, leaf string, received string, node string, start int")
    found = [tuple(r) for r in prove_rows(df.repartition(4)).collect()]
    by_text = lambda r: tuple(map(str, r))
    assert sorted(found, key=by_text) == sorted(proofs(rows), key=by_text)
    assert sum(r[5] == r[3] for r in found) == sum(r[2] == r[3] for r in rows)


def test_no_rows_give_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")).count() == 0


def test_records_are_told_apart_by_length_and_null(spark):
    rows = spark.createDataFrame([(1, "é", None), (12, "", "-"), (None, None, None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:1", "2:é", "-"), digest("2:12", "0:", "1:-"), digest("---")]
