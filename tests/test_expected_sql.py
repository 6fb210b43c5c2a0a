"""Every job with expected-result SQL returns the same rows as the SQL run on
DuckDB over the same tables."""

import importlib
import os
import pkgutil

import pytest

from cumulus import plans
from cumulus.plans import sql as expected_sql
from oracle import data_dir, diff, duck, rows_of_duck, rows_of_spark

# The copy with NULLs, repeated rows and repeated keys is the harder input;
# the smallest scale stands in when it is absent.
SCALES = ["odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else ["sf0.001"]


def job(name):
    """The plan function called ``name``, or ``name`` with ``_job`` where an operator has the plain name."""
    modules = [importlib.import_module(f"cumulus.plans.{m.name}") for m in pkgutil.iter_modules(plans.__path__)]
    found = [f for m in modules for n in (f"{name}_job", name) if getattr(f := getattr(m, n, None), "__module__", None) == m.__name__]
    return found[0] if found else None


def _cases():
    for scale in SCALES:
        for name in expected_sql.available():
            yield pytest.param(scale, name, id=f"{scale}-{name}")


@pytest.mark.parametrize("scale,name", list(_cases()))
def test_job_matches_expected_sql(spark, scale, name):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    actual = rows_of_spark(job(name)(spark, base))
    expected = rows_of_duck(duck(base), expected_sql.load(name))
    problem = diff(actual, expected)
    assert problem is None, problem


def test_every_expected_sql_has_a_job():
    assert all(map(job, expected_sql.available()))
