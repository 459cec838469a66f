"""Connected components using only joins (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from ledgerlight.sources.scratch import hint_broadcast_if_small, pin


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its smallest reachable id, ``component_id``.

    The smallest id of each component is omitted from the result. In each iteration, a vertex's parent
    is its smallest neighbour. The edge to the parent is shortcut to the grandparent, and every other
    edge is rewired to its endpoints' parents, so path lengths halve and the edge count never grows.
    Both sides of each join are materialized so that AQE can split the skewed partition of a
    high-degree parent.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    while True:
        parents = pin(edges.groupBy("high").agg(F.min("low").alias("parent")))
        parent_lookup = hint_broadcast_if_small(parents)
        joined = edges.join(parent_lookup, "high").join(
            parent_lookup.toDF("low", "low_parent"), "low", "left"
        )
        if joined.where("low != parent OR low_parent IS NOT NULL").isEmpty():
            return parents.toDF("doc_id", "component_id")
        endpoints = expr("if(low = parent, high, parent)"), coalesce(
            "low_parent", "low"
        )
        edges = pin(
            joined.select(
                greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
            ).where("high != low")
        )
