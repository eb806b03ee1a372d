"""Plan checks: Python runs only where a job needs it, never row at a time,
and every window is partitioned."""

from __future__ import annotations

import inspect
import re

import pytest
from compare import broadcast_lines

from issuer_registry import jobs
from issuer_registry.plans import holdings
from issuer_registry.runtime import cut_lineage

# Jobs whose plans may evaluate a vectorised pandas UDF: string similarity
# (fuzzy links, renames and the jobs built on them) and HTML decoding.
PYTHON_JOBS = {
    "link_holders_fuzzy", "link_holders_fuzzy_blocked", "detect_renames", "refresh_scope", "changed_rows",
    "refresh_profiles", "export_changed_profiles", "clean_subsidiaries", "consolidate_holders_p",
    "html_profile_fields", "html_board_sections", "html_listing_symbols", "prefer_source",
    "listing_history", "date_missed_delistings", "refresh_profiles_from_pages", "refresh_profiles_with_fallback",
}

# Windows without a partition key run over small derived tables only: the
# per-partition row counts that number sorted rows.
UNPARTITIONED_WINDOW_JOBS = {"refresh_batch_slice"}


def _job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name.startswith("stream_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out.append(name)
    return sorted(out)


@pytest.mark.parametrize("name", [n for n in _job_names() if n not in ("refresh_inputs", "latest_payloads",
                                                                         "latest_profiles")])
def test_plan_shape(spark, tables, name):
    df = getattr(jobs, name)(spark, tables["sf0.001"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF"
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan, "unexpected Python evaluation"
    unpartitioned = _unpartitioned_windows(plan)
    if name in UNPARTITIONED_WINDOW_JOBS:
        assert unpartitioned
    else:
        assert not unpartitioned, "window without a partition key"


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort order or the frame, that is,
    windows with no partition key."""
    firsts = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [f for f in firsts if " ASC" in f or " DESC" in f or f.startswith("specifiedwindowframe")]


def test_latest_payload_is_partially_aggregated_and_pruned(spark, tables):
    """One company may hold a large share of the landed rows: the latest
    payload per company is combined in each task before the shuffle, and the
    scan reads only the columns it needs, with the status filter pushed down."""
    plan = jobs.payload_holder_rows(spark, tables["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    scan = [line for line in plan.split("\n") if "profile_payloads.parquet" in line]
    assert scan and all("EqualTo(http_status,200)" in line for line in scan)
    assert all("landed_at" not in line.split("ReadSchema:")[1] for line in scan)


def test_staging_does_not_broadcast_the_active_companies(spark, tables, monkeypatch):
    written = {}

    def recorded(df, label):
        written[label] = broadcast_lines(df)
        return cut_lineage(df, label)

    for module in (jobs, holdings):
        monkeypatch.setattr(module, "cut_lineage", recorded)
    written["staging-rows"] = broadcast_lines(jobs.stage_holdings(spark, tables["sf0.001"]))
    assert {"staging-payloads", "staging-holders"} < written.keys()
    # The delisting date is read only to find the active companies.
    assert not [line for lines in written.values() for line in lines if "staging-stored" in line and "delisting_date" in line]


def test_staged_lists_are_not_broadcast(spark, tables):
    assert not [line for line in broadcast_lines(jobs.refresh_holdings(spark, tables["sf0.001"])) if "staging-rows" in line]
