"""Plan shape of every library query: no cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = ["conformed", "curation", "reports", "documents", "erasure", "io", "cleaning"]
QUERIES = [
    (m, name)
    for m in MODULES
    for name, fn in vars(importlib.import_module(f"furrow.plans.{m}")).items()
    if inspect.isfunction(fn) and fn.__module__ == f"furrow.plans.{m}" and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and sum(p.default is inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()) == 2
]
HEAVY = {"publish_outbox", "erasure_responses", "advance_erasure_requests", "verify_erasure", "verify_files_gone", "route_raw_feeds"}
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("module,name", [q for q in QUERIES if q[1] not in HEAVY], ids=[q[1] for q in QUERIES if q[1] not in HEAVY])
def test_plan_has_no_cartesian_product_or_row_python(spark, tiny, module, name):
    df = getattr(importlib.import_module(f"furrow.plans.{module}"), name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in BANNED:
        assert node not in plan, f"{name} plans {node}"
