"""Connected components of a graph given as pairs of longs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stage

# Labels of more nodes than this are never broadcast, as every pass would send them through the driver.
BROADCAST_NODES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node of ``edges`` (a, b).

    Each pass gives a node the smallest label around it and then that label's own label, which shortens long
    chains by half.  Passes go on until no label changes.  Labels are staged in the shared folder, so a lost
    executor never repeats earlier passes, and edges are only aggregated, never gathered.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).where("a != b"), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    many = labels.count() > BROADCAST_NODES
    while True:
        known = labels.hint("merge") if many else labels
        around = both.join(known, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        spread = known.join(around, F.col("a") == F.col("node")).select(
            "node", "component", F.least("component", "near").alias("spread")
        )
        above = known.select(F.col("node").alias("up"), F.col("component").alias("higher"))
        moved = spread.join(above, F.col("spread") == F.col("up"), "left").select(
            "node", F.least("spread", "higher").alias("component"), (F.least("spread", "higher") < F.col("component")).alias("changed")
        )
        moved = stage(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
