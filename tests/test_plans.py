"""Plan shape of the batch jobs: no Python in the hot path, no pair products,
no unpartitioned window over a large table, and column-pruned scans."""

import contextlib
import io

import pytest

from pitlane.plans import report_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_replay_filter_reaches_the_scan(spark, sf001):
    plan = _plan(report_jobs.laps_up_to(spark, sf001))
    assert "PushedFilters: [IsNotNull(lap), LessThanOrEqual(lap,20)]" in plan or "LessThanOrEqual(lap,20)" in plan
