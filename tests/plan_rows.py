"""What a query's physical plan holds, and how many rows its joins made when it ran."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager


@contextmanager
def fixed_plans(spark):
    """Plans stay as they are made at first, so that they can be counted."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan()


def operators(frame) -> Counter:
    """How often each operator is in the plan; all kinds of joins count as ``Join``."""
    found = Counter()
    for node in _nodes(_plan(frame)):
        name = node.nodeName().split(" ")[0]
        found["Join" if name.endswith("Join") else name] += 1
    return found


def most_joined_rows(frame) -> int:
    """Run the query; the most rows that one of its joins returned."""
    frame.collect()
    rows = [0]
    for node in _nodes(_plan(frame)):
        if node.nodeName().endswith("Join") and node.metrics().contains("numOutputRows"):
            rows.append(node.metrics().apply("numOutputRows").value())
    return max(rows)
