"""Measure the shuffle write size of a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written."""
    df.collect()
    return _subtree_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def _subtree_shuffle_bytes(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _subtree_shuffle_bytes(node.executedPlan())
    if name.endswith("QueryStage"):
        return _subtree_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    )
    children = node.children()
    return node_bytes + sum(
        _subtree_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
