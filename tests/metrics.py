"""Helpers for reading Spark SQL metrics from an executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan nodes whose names start with ``node_prefix``."""
    df.collect()
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def _iter_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for plans in (node.children(), node.subqueries()):
        for i in range(plans.size()):
            yield from _iter_plan_nodes(plans.apply(i))
