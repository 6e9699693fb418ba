"""Connected components of a bipartite node-key graph, by iterative min-label propagation.

Nodes (e.g. orders) are linked through shared keys (e.g. totes or unit labels).
Each round every key takes the smallest label of its nodes and every node takes
the smallest label of its keys; then every node also takes the label of its
label's node (pointer jumping).  Labels are always node ids of the same
component and never grow, so at the fixed point each component carries its
smallest id; the jump lets a label travel along a long chain of orders in a
number of rounds that grows with the logarithm of the chain, not its length.  Both steps are ``groupBy().min()`` with
map-side partial aggregation, so a key shared by a huge number of nodes costs
one partial minimum per partition, never a list of its nodes.  Lineage is cut
every round with a reliable ``checkpoint()`` in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletry.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component``: the smallest node id (text order) of each node's component.

    ``edges`` has one row per (node, key) link; nodes without a key should be
    given as rows with a NULL key and form components of one.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    links = links.checkpoint()
    pairs = links.filter(F.col("key").isNotNull())
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_labels = pairs.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = (
            pairs.join(key_labels, "key")
            .groupBy("node")
            .agg(F.min("key_label").alias("proposed"))
        )
        spread = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("proposed", "label")).alias("label"), F.col("label").alias("previous")
        )
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        updated = (
            spread.join(parents, "label", "left")
            .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"), "previous")
        ).checkpoint()
        changed = updated.filter(F.col("label") != F.col("previous")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
