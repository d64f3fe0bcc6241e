"""Every job with reference SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the same landing tables; rows are compared as
multisets.  Both the smallest sample and the deliberately messy sample
(nulls, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import duckdb
import pytest

from patrolstar import jobs
from patrolstar.plans.sql import reference_sql
from patrolstar.sources.landing import LANDING_TABLES
from tests.compare import diff

SQL = reference_sql()
SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sample in SAMPLES:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in LANDING_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{sample}/{t}.parquet')")
        cons[sample] = con
    return cons


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, duck, sample, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/{sample}").collect()
    ref = duck[sample].sql(SQL[name]).fetchall()
    problem = diff(rows, ref)
    assert not problem, f"{name} on {sample}:\n{problem}"


def test_schemas_match_reference_columns(spark, data_root, duck):
    for name in sorted(SQL):
        df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
        ref_cols = [d[0] for d in duck["sf0.001"].sql(SQL[name]).description]
        assert df.columns == ref_cols, name
