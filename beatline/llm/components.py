"""Connected components of a large sparse graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import staged


def _renamed(column: str, table: str) -> F.Column:
    return F.coalesce(F.col(f"{table}.root"), F.col(column))


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> root`` to the end of each chain, twice as far each time."""
    while True:
        a, b = parents.alias("a"), parents.alias("b")
        step = a.join(b, F.col("a.root") == F.col("b.node"), "left").select(
            "a.node", _renamed("a.root", "b").alias("root"), F.col("b.root").isNotNull().alias("moved")
        )
        step = staged(step, "component-roots")
        parents = step.select("node", "root")
        if step.where("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Each round hangs every node that has a smaller neighbour under
    the smallest one, then replaces nodes by their roots and drops links that
    became loops, so the number of rounds grows with the logarithm of a
    component's size, also for long chains. Hot nodes only meet in partial
    aggregates and in joins that adaptive execution can split.
    """
    def ends(df: DataFrame) -> DataFrame:
        kept = df.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        return staged(kept.distinct(), "component-links")

    left = ends(links)
    labels = None
    while not left.isEmpty():
        hung = _roots(staged(left.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node"), "component-hooks"))
        if labels is None:
            labels = hung
        else:
            moved = labels.alias("l").join(hung.alias("h"), F.col("l.root") == F.col("h.node"), "left")
            # nodes that were roots until now get their first label here
            labels = staged(
                moved.select("l.node", _renamed("l.root", "h").alias("root")).unionByName(hung), "component-labels"
            )
        x, y = hung.alias("x"), hung.alias("y")
        left = ends(
            left.join(x, F.col("high") == F.col("x.node"), "left")
            .join(y, F.col("low") == F.col("y.node"), "left")
            .select(_renamed("high", "x").alias("a"), _renamed("low", "y").alias("b"))
        )
    if labels is None:
        return left.select(F.col("high").alias("node"), F.col("low").alias("root"))
    roots = labels.select(F.col("root").alias("node"), "root").distinct()
    return labels.unionByName(roots)
