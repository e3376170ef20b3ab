"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``(node, root)``, root being its smallest node.

    ``links`` has columns ``a`` and ``b``, in any direction, repeats and
    self-links allowed.  Every node holds a pointer to a smaller or equal node of
    its component.  A round offers each node, and the node it points to, the
    smallest pointer target seen among its neighbours, and lets every pointer skip
    one step; chains and stars both collapse in a number of rounds that grows with
    the logarithm of their length.  Offers are reduced by ``min`` before they are
    shuffled, so a hub with very many links is no hot spot.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    nodes = stored(both.groupBy("a").agg(F.min("b").alias("least"))
                   .select(F.col("a").alias("node"), F.least("a", "least").alias("root")), "components")
    while True:
        target = nodes.select(F.col("node").alias("root"), F.col("root").alias("next"))
        skipped = nodes.join(target, "root").select("node", "root", "next")
        seen = (both.join(skipped.select(F.col("node").alias("b"), "next"), "b")
                .groupBy("a").agg(F.min("next").alias("least")))
        offers = skipped.join(seen, skipped["node"] == seen["a"])
        offers = offers.select(F.inline(F.array(
            F.struct("node", F.least("root", "next", "least").alias("root")),
            F.struct(F.col("root").alias("node"), F.least("next", "least").alias("root")),
        )))
        after = stored(offers.groupBy("node").agg(F.min("root").alias("root")), "components")
        moved = after.join(nodes.withColumnRenamed("root", "before"), "node").filter("root <> before")
        if moved.isEmpty():
            return after
        nodes = after
