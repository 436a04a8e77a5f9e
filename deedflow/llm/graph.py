"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node``, ``component``.

    ``links`` holds pairs (``a``, ``b``) of longs in either direction; repeated
    pairs and self-links are harmless, and no links give no rows.  Each step
    takes the smallest label among a node's neighbours, then follows that label
    to its own label, so labels travel twice as far with every step.  Every
    step's labels are written to the shared checkpoint folder, which cuts the
    lineage and survives lost executors.
    """
    both = materialize(
        links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links"
    )
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    labels = labels.select("node", F.least("node", "component").alias("component"))
    while True:
        nearest = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offered"))
        )
        lowered = materialize(
            labels.join(nearest, "node").select(
                "node", F.least("component", "offered").alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        follow = lowered.select(F.col("node").alias("component"), F.col("component").alias("further"))
        followed = materialize(
            lowered.join(follow, "component").select("node", F.col("further").alias("component"), "before"), "labels"
        )
        labels = followed.select("node", "component")
        if followed.where("component <> before").isEmpty():
            return labels
