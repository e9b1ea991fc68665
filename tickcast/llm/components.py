"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) for every node of the two-column table ``links``.

    Nodes are longs. Each round hangs every node below the lowest neighbours of its own lower neighbours, and those
    neighbours below each other, until all nodes hang directly below their component's lowest. Rounds grow with the
    logarithm of the longest chain; all of them stay distributed, and each is stored, so none is computed again.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "components")
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())):
        lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
        raised = links.join(lowest.select(F.col("node").alias("low"), "lowest"), "low", "left").select(
            "node", F.coalesce("lowest", "low").alias("low")
        )
        lowest = raised.groupBy("node").agg(F.min("low").alias("lowest"))
        siblings = raised.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        links = stored(siblings.union(lowest).distinct(), "components")
    return links.toDF("node", "component").union(links.select("low", "low").distinct())
