"""Group near-duplicate pairs into connected components, each with one representative."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.graphs import components_from_edges
from tracklake.operators.joins import lookup
from tracklake.scratch import checkpoint


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component in ``edges`` (``a``, ``b``).

    ``component_id`` is the component's minimum ``id``, and ``keeper`` is the node with that id.
    Ties are broken by the smallest ``key``.
    """
    members = components_from_edges(edges).join(nodes, "node")
    members = checkpoint(members.select("node", "component", "id", "key"))
    representatives = members.groupBy("component").agg(
        F.min("id").alias("component_id"),
        F.min_by("node", F.struct(F.isnull("id"), "id", "key")).alias("keeper"),
    )
    labels = lookup(members, representatives, ["component"]).select(
        "node", "component_id", "keeper"
    )
    return nodes.join(labels, "node", "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "keeper": F.coalesce("keeper", "node"),
        }
    )


def is_component_representative() -> Column:
    """Return whether a row's ``id`` equals its ``component_id``. False for a null id."""
    return F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
