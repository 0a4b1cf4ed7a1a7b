"""Helpers for inspecting a DataFrame's physical plan and scan metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a DataFrame and sum a metric across the file scans that report it."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    metrics = [
        node.metrics().get(metric_name)
        for node in nodes
        if node.nodeName().startswith("Scan")
    ]
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
