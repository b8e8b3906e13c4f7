"""Graphs given as tables of links: connected components and the importance of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.session import new_work_dir

#: Steps of the importance between two writes to the shared folder.
STEPS_PER_WRITE = 5


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has two columns of whole numbers.  Nodes without a link to another one are
    left out.  In each round every node's larger neighbours, then its smaller ones, are
    linked with its smallest neighbour, until each component is a star.  Neighbourhoods
    are reduced to their minimum before the shuffle and never gathered in one place.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    while True:
        # All neighbours of a node: the larger ones get its smallest neighbour, or itself.
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = edges.toDF("other", "node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # The smaller neighbours of a node, and the node, get the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high").select("low", "least").where("low > least").union(least)
        edges = stored(moved.toDF("high", "low").distinct(), "links")
        # Done when every node has one smaller neighbour, which has none itself.
        again = edges.groupBy("high").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if again.isEmpty() and edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").isEmpty():
            break
    roots = edges.select("low").distinct()
    return edges.toDF("node", "component").union(roots.select("low", "low"))


def importance(links: DataFrame, nodes: DataFrame, damping: float = 0.85, accuracy: float = 1e-3) -> DataFrame:
    """PageRank: ``node`` and ``score``, which sum to 1 and are exact to within the share ``accuracy`` for every node.

    ``links`` has ``origin``, ``target`` and how often the link occurs, ``n``; each pair once.  ``nodes`` has one
    column, without repeats.  What nodes without outgoing links hold is shared among all nodes: that only scales
    all scores alike, so it is left out until the end.
    """
    out = links.groupBy("origin").agg(F.sum("n").alias("all"))
    shares = stored(links.join(out, "origin").select("origin", "target", (damping * F.col("n") / F.col("all")).alias("share")), "shares")
    start = stored(nodes.toDF("node").withColumn("value", F.lit(1.0)), "nodes")
    # Begin with what a node would hold if all that links to it were average: the sum of all values is right then.
    first = shares.select(F.col("target").alias("node"), (F.col("share") / (1 - damping)).alias("value"))
    values = stored(start.union(first).groupBy("node").agg(F.sum("value").alias("value")), "importance")
    while True:
        found = values
        for _ in range(STEPS_PER_WRITE):
            received = shares.join(found.withColumnRenamed("node", "origin"), "origin").select("target", F.col("share") * F.col("value"))
            found = start.union(received).groupBy("node").agg(F.sum("value").alias("value"))
        found = stored(found, "importance")
        # All later steps together change a node by at most its value times the largest change of this round.
        change = found.join(values.withColumnRenamed("value", "before"), "node").agg(F.max(F.abs(F.col("value") - F.col("before")))).first()[0]
        values = found
        if change is None or change <= accuracy / 2:
            break
    total = values.agg(F.sum("value")).first()[0]
    return values.select("node", (F.col("value") / F.lit(total)).alias("score"))
