"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a long, b long)``; a component is named by its smallest node.

    Each round points every node at its smallest neighbour, follows the pointers once more, and renames the links'
    ends accordingly; links inside a component vanish. The links left shrink by at least half a round, whatever the
    shape of the graph. Rounds are tables in shared storage, and only their row counts reach the driver.
    """
    left = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "components-links")
    names = None
    while not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        step = step.select("node", F.least("node", "to").alias("to"))
        on = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(on, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "components-step")
        if names is None:
            names = step.withColumnRenamed("to", "component")
        else:
            moved = step.select(F.col("node").alias("component"), "to")
            names = names.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        names = stored(names, "components-names")
        end = lambda name: step.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        left = stored(
            left.join(end("a"), "a").join(end("b"), "b").filter("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            "components-links")
    return names if names is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
