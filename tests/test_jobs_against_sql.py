"""Each job with reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from compare import assert_same, data_dir, duck
from weft.plans import jobs, jobs_sql, lines, lines_sql, uploads, uploads_sql

# Jobs whose function name differs from the name of their SQL constant.
RENAMED = {"write_delimited_text": "write_delimited_text_roundtrip"}


def _cases():
    for module, sql_module in ((lines, lines_sql), (jobs, jobs_sql), (uploads, uploads_sql)):
        for const in sorted(vars(sql_module)):
            if const.endswith("_SQL"):
                name = const[: -len("_SQL")].lower()
                yield pytest.param(getattr(module, RENAMED.get(name, name)), getattr(sql_module, const), id=name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_reference_sql(spark, scale, con, job, sql):
    assert_same(job(spark, data_dir(scale)), con, sql)
