"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it can reach, for every node of ``edges`` (``a``, ``b``).

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far every time.  All state
    is one label per node, stored between rounds.

    The edges are stored first, as they come and once: a search that reads its
    rows in another order may connect the same nodes by other edges, and both
    directions of an edge must be there.
    """
    edges = stored(edges.select("a", "b"), "component-pairs")
    ways = stored(edges.union(edges.select("b", "a")).distinct(), "component-edges")
    labels = stored(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")), "component-labels")
    while True:
        offered = ways.join(labels, ways["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(offered, labels["node"] == offered["a"]).select(
            "node", "component", F.least("component", "near").alias("lower")
        )
        through = labels.select(F.col("node").alias("_via"), F.col("component").alias("_far"))
        jumped = stored(
            hooked.join(through, hooked["lower"] == through["_via"]).select(
                "node", F.least("lower", "_far").alias("component"), (F.least("lower", "_far") < F.col("component")).alias("moved")
            ),
            "component-labels",
        )
        labels = jumped.select("node", "component")
        if not jumped.filter("moved").limit(1).count():
            return labels
