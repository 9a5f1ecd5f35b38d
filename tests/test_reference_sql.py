"""Every query with reference SQL returns the same rows as DuckDB running
that SQL, on the smallest scale and on the table copy with odd rows
(NULLs, repeated rows and repeated keys)."""

import os

import pytest

from fulfilment import jobs
from fulfilment.reference_sql import names, reference_sql
from tests.helpers import assert_same_rows, duck

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, root):
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, reference_sql(name))
