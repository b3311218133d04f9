"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.sources.lakehouse import ensure_checkpoint_dir


def kept(rows: DataFrame) -> DataFrame:
    """The rows, computed once and stored in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``large`` moves the neighbours greater than the node, else the smaller ones
    and the node are moved.
    """
    towards = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    both = towards.unionAll(links.select(F.col("a").alias("node"), F.col("b").alias("other"))) if large else towards
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = both.join(least, "node")
    if large:
        moved = moved.filter("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).unionAll(
            least.select(F.col("least").alias("a"), F.col("node").alias("b"))
        )
    return moved.filter("a < b").distinct()


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node`` and ``component`` of all links of one task, by merging trees of nodes."""
    above: dict = {}

    def top(node):
        while (higher := above.setdefault(node, node)) != node:
            above[node] = node = above[higher]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pd.DataFrame([(node, top(node)) for node in list(above)], columns=["node", "component"])


def connected_components(links: DataFrame, one_task: int = 1_000_000) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has the columns ``a`` and ``b``, numbers in any order.  Each pass
    pulls neighbourhoods towards their smallest node until nothing moves, which
    takes about as many passes as the logarithm of a component's size.  At most
    ``one_task`` links are joined in one task instead, which spares the passes.
    """
    links = kept(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    if links.count() <= one_task:
        kind = links.schema["a"].dataType.simpleString()
        return kept(links.coalesce(1).mapInPandas(_joined, f"node {kind}, component {kind}"))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = kept(_star(_star(links, large=True), large=False))
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
