"""Every report with reference SQL equals it, on the sample and on the odd tables."""

import os

import pytest

import edgetally.queries as q
from edgetally.sql import available, reference_sql
from tests.conftest import data_folder
from tests.oracle import diff, duck_connection

# The sample, and the small copy with nulls, repeated rows and repeated keys
# when it sits beside the scale folders.
FOLDERS = [data_folder("sf0.001")] + [f for f in [data_folder("odd")] if os.path.isdir(f)]


@pytest.fixture(scope="module", params=FOLDERS, ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", available())
def test_report_equals_reference_sql(spark, folder, duck, name):
    assert diff(getattr(q, name)(spark, folder), duck, reference_sql(name)) == ""
