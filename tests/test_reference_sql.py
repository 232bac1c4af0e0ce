"""Every job with reference SQL matches it at sf0.01 and on the odd-row tables."""

import os

import pytest

from courierlens.plans.reference_sql import reference_sql
from courierlens.plans.registry import JOBS
from tests.compare import assert_matches_sql
from tests.conftest import data_root

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(JOBS[name](spark, folder), SQL[name], folder)
