"""Every job with reference SQL returns exactly the reference rows."""

from __future__ import annotations

import pytest

from listingkit.plans import catalog
from listingkit.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

JOBS = [name for name in available() if name in catalog.JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference(spark, name, folder):
    base = data_dir(folder)
    df = catalog.JOBS[name](spark, base)
    assert_same_rows(df, duck(base), reference_sql(name))
