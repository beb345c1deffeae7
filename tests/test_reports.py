"""Each query against its equivalent SQL, on the sf0.01 tables and the dirty copy."""

import os

import pytest

from tests.compare import assert_matches_sql, duck
from tests.conftest import data_root
from tests.sql_checks import EQUIVALENT_SQL, job

NAMES = sorted(EQUIVALENT_SQL)


@pytest.fixture(scope="module")
def cons():
    return {name: duck(os.path.join(data_root(), name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_equivalent_sql(spark, cons, dataset, name):
    folder = os.path.join(data_root(), dataset)
    assert_matches_sql(job(name)(spark, folder), cons[dataset], EQUIVALENT_SQL[name])
