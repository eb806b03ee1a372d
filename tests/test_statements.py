"""Every job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from compare import differences
from issuer_registry import jobs, statements


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements.BY_JOB))
def test_job_matches_statement(spark, tables, name, folder):
    root = tables[folder]
    diff = differences(getattr(jobs, name)(spark, root), statements.BY_JOB[name], root)
    assert not diff, "\n".join(diff)
