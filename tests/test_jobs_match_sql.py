"""Compare each job that has an exact result with the DuckDB reference query of the same name."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from footcast import plans
from tests.support import assert_matches_sql, write_data_dir

# These jobs raise ValueError when there are no training weeks.
JOBS_REQUIRING_HISTORY = {"time_split", "forecast_intervals"}


def _jobs_with_sql():
    for module in iter_modules(plans.__path__, "footcast.plans."):
        if module.name.endswith("_sql"):
            job_module = import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(import_module(module.name)).items():
                job = getattr(job_module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    yield pytest.param(job, sql, id=job.__name__)


pytestmark = pytest.mark.parametrize("job, sql", list(_jobs_with_sql()))


def test_on_sample_tables(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)


def test_on_edge_case_tables_without_broadcast_joins(
    spark, awkward_dir, no_broadcast, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


def test_on_empty_tables(spark, tmp_path, job, sql):
    data_dir = write_data_dir(tmp_path)
    if job.__name__ in JOBS_REQUIRING_HISTORY:
        with pytest.raises(ValueError, match="training"):
            job(spark, data_dir)
    else:
        assert_matches_sql(job(spark, data_dir), data_dir, sql)
