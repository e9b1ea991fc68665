"""Each job with a SQL statement of its own must return the same rows as DuckDB running that statement."""

import os

import pytest

from oracle import assert_same
from tickcast.plans import actions, deliveries, evaluation, feed, panel, scoring, sheets

JOBS = [
    (module, name)
    for module in (feed, panel, scoring, actions, sheets, deliveries, evaluation)
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("module,sql_name", JOBS, ids=[n[: -len("_SQL")].lower() for _, n in JOBS])
def test_job_matches_sql(spark, sf001, module, sql_name):
    job = getattr(module, sql_name[: -len("_SQL")].lower())
    assert_same(job(spark, sf001), sf001, getattr(module, sql_name))


@pytest.mark.parametrize("module,sql_name", JOBS, ids=[n[: -len("_SQL")].lower() for _, n in JOBS])
def test_job_matches_sql_on_odd_rows(spark, data_root, module, sql_name):
    odd = os.path.join(data_root, "odd")
    job = getattr(module, sql_name[: -len("_SQL")].lower())
    assert_same(job(spark, odd), odd, getattr(module, sql_name))
