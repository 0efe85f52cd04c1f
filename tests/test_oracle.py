"""Every job with reference SQL returns exactly the rows the SQL states, on two data sets."""

import os

import pytest

import compare
from starforge.plans import queries, reference_sql

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    out = {}
    for name in DATASETS:
        path = os.path.join(data_root, name)
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
        out[name] = (path, compare.duck(path))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, connections, dataset, name):
    path, con = connections[dataset]
    result = getattr(queries, name)(spark, path)
    problem = compare.diff(result, con, reference_sql.QUERIES[name])
    assert problem is None, problem
