"""Every report that has a reference statement returns the same rows."""

import pytest

from rulebatch.catalog import REPORTS
from rulebatch.plans.reference_sql import available, load_sql
from tests.conftest import assert_same_rows, data_root

NAMES = [n for n in available() if n in REPORTS]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, data):
    root = data_root(data)
    assert_same_rows(REPORTS[name](spark, root), root, load_sql(name))
