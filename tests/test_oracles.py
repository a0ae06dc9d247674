"""Jobs against their SQL statements, run by DuckDB over the same raw tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from settlekit.plans import jobs
from settlekit.plans.oracles import ORACLE_SQL
from settlekit.schemas import RAW_TABLES
from tests.helpers import data_dir


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, sample):
    folder = data_dir(sample)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duck(folder, ORACLE_SQL[name])
    got = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    assert Counter(got) == Counter(want)
