"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from loopwise.plans import feed, interchange, lookup, records, reports
from loopwise.plans.reference_sql import reference_sql
from tests.compare import assert_same

JOBS = {
    **{name: getattr(records, name) for name in dir(records) if not name.startswith("_")},
    **{name: getattr(lookup, name) for name in dir(lookup) if not name.startswith("_")},
    **{name: getattr(interchange, name) for name in dir(interchange) if not name.startswith("_")},
    **{name: getattr(feed, name) for name in dir(feed) if not name.startswith("_")},
    **{name: getattr(reports, name) for name in dir(reports) if not name.startswith("_")},
}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_job_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert name in JOBS, f"no job named {name}"
    assert_same(JOBS[name](spark, root), root, SQL[name])
