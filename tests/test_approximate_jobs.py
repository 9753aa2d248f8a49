"""Jobs whose exact rows are not fixed: bounds, repeatability and stated error."""

import math

import duckdb
import pytest

from compare import data_dir, duck
from weft.operators import rows as R
from weft.plans import lines
from weft.plans.lines_sql import CLEAN_POINTS_CTE, PARSED_LINES_CTE


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_sample_rows_size_and_subset(spark, root):
    got = lines.sample_rows(spark, root).collect()
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{root}/text_lines.parquet'").fetchone()[0]
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    ids = [r.line_id for r in got]
    assert len(ids) == len(set(ids))
    want = dict(duckdb.connect().execute(f"SELECT line_id, line FROM '{root}/text_lines.parquet'").fetchall())
    assert all(want[r.line_id] == r.line for r in got)


def test_sample_by_key_ignores_layout(spark, root):
    df = spark.read.parquet(f"{root}/text_lines.parquet").select("line_id", "line")
    a = {r.line_id for r in R.sample_by_key(df, "line_id", 0.1).collect()}
    b = {r.line_id for r in R.sample_by_key(df.repartition(13, "line"), "line_id", 0.1).collect()}
    assert a == b and a


def test_approx_distinct_within_error(spark, root):
    con = duck(root)
    exact = dict(con.execute(
        f"WITH {PARSED_LINES_CTE} SELECT file_id, count(DISTINCT fields[1]) FROM parsed GROUP BY file_id"
    ).fetchall())
    got = {r.file_id: r.approx_distinct for r in lines.approx_distinct_field_values(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[f] - e) <= 0.1 * e + 2 for f, e in exact.items())


def test_approx_quantiles_within_rank_error(spark, root):
    con = duck(root)
    vals = {}
    for f, v in con.execute(f"WITH {CLEAN_POINTS_CTE} SELECT file_id, v FROM points").fetchall():
        for p, x in enumerate(v):
            vals.setdefault((f, p), []).append(x)
    got = lines.approx_field_quantiles(spark, root).collect()
    assert {(r.file_id, r.position) for r in got} == set(vals)
    for r in got:
        xs = sorted(vals[(r.file_id, r.position)])
        n = len(xs)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in xs
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n + 1, (r.file_id, r.position, q)


def test_cache_reuse_keeps_rows_in_memory(spark, root):
    df = lines.cache_reuse(spark, root)
    assert "InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString()
    assert df.count() == duckdb.connect().execute(
        f"SELECT count(*) FROM '{root}/text_lines.parquet' l JOIN '{root}/data_files.parquet' f USING (file_id)"
    ).fetchone()[0]
    spark.catalog.clearCache()


def test_sorted_positions_are_a_permutation(spark, root):
    for job, descending in ((lines.sort_field_asc, False), (lines.sort_field_desc, True)):
        got = sorted((r.pos, r.sort_value) for r in job(spark, root).collect())
        assert [p for p, _ in got] == list(range(1, len(got) + 1))
        keys = [v.encode("utf-8") for _, v in got]
        assert keys == sorted(keys, reverse=descending)


def test_preview_first_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id int, v string")
    assert [r.preview for r in R.preview(df, 2, ["id"]).collect()] == ['{"id":1,"v":"a"}', '{"id":2,"v":"b"}']
    assert R.preview(df.limit(0), 1).count() == 0
