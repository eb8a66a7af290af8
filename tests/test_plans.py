"""Plan shape of every query job: what would not survive a large cluster is rejected.

* no Cartesian product or nested-loop join;
* no row-at-a-time or scalar Python evaluation (grouped pandas is allowed);
* a single-partition exchange only above a bounded input: per-partition
  counts, a top-k or limit, or a global aggregate.
"""

import contextlib
import inspect
import io
import re

import pytest

from conftest import data_dir
from pitchside.plans import matches, scouting

SKIP = {"scope", "country_table", "competition_table", "accepted_records", "player_table",
        "change_rows", "enriched_team_match", "enriched_team_season", "team_match_downloads",
        "register_views"}
BOUNDED_CHILD = re.compile(r"keys=\[_pid|TakeOrderedAndProject|Limit|keys=\[\]")


def _jobs():
    for module in (scouting, matches):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                yield name, fn


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name,job", list(_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_shape(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert BOUNDED_CHILD.search(child), f"{name}: unbounded single partition\n{plan}"
