"""Every job that has reference SQL equals DuckDB running it over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import duck

from tidemark.plans import events, events_sql, keyed, text

JOBS = []
for module, sql_module in ((events, events_sql), (keyed, keyed), (text, text)):
    for name in dir(sql_module):
        if name.endswith("_SQL") and not name.startswith("_"):
            JOBS.append((name[: -len("_SQL")].lower(), getattr(module, name[: -len("_SQL")].lower()), getattr(sql_module, name)))


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sorted(tuples):
    return sorted(tuples, key=lambda t: tuple((x is not None, x) for x in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_equals_reference_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    got = job(spark, root)
    cols = got.columns
    expect = duck(root).sql(sql).fetchall()
    exp_cols = [c for c in duck(root).sql(sql).columns]
    assert exp_cols == cols or sorted(exp_cols) == sorted(cols)
    order = [exp_cols.index(c) for c in cols]
    want = _sorted([tuple(_norm(r[i]) for i in order) for r in expect])
    have = _sorted([tuple(_norm(r[c]) for c in cols) for r in got.collect()])
    assert have == want
