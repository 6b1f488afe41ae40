"""Connected components of a bipartite membership graph, by label propagation with pointer
jumping.

Nodes belong to groups; two nodes are linked when they share a group, and components are the
transitive closure. Each round (1) gives every group the least label of its members and every
node the least label of its groups, then (2) replaces each node's label by its label's label,
which halves the length of label chains, so long chains settle in logarithmically many rounds.
All steps are grouped aggregates and equi-joins; a group with very many members is
pre-aggregated on the map side. Labels are checkpointed into the session's checkpoint folder
every round by default (``checkpoint_every`` spaces this out, caching in between), so a lost
executor never has to recompute more than a round or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpweave.session import shared_folder


def connected_components(
    nodes: DataFrame, memberships: DataFrame, max_rounds: int = 100, checkpoint_every: int = 1
) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has one column ``node``; ``memberships`` has columns ``node`` and ``group`` (a
    node may be in many groups, a group may hold many nodes). Returns ``node``, ``component``.
    Raises ``RuntimeError`` when ``max_rounds`` pass without convergence.
    """
    shared_folder(nodes.sparkSession)
    edges = memberships.select("node", "group").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("component", F.col("node")).checkpoint()
    held: DataFrame | None = None
    for round_no in range(1, max_rounds + 1):
        group_min = edges.join(labels, on="node").groupBy("group").agg(F.min("component").alias("gmin"))
        node_min = edges.join(group_min, on="group").groupBy("node").agg(F.min("gmin").alias("nmin"))
        spread = labels.join(node_min, on="node", how="left").select(
            "node",
            F.col("component").alias("__old"),
            F.least("component", F.coalesce("nmin", "component")).alias("__new"),
        )
        parent = spread.select(F.col("node").alias("__l"), F.col("__new").alias("__ll"))
        updated = spread.join(parent, spread["__new"] == parent["__l"], "left").select(
            "node",
            F.least("__new", F.coalesce("__ll", "__new")).alias("component"),
            (F.least("__new", F.coalesce("__ll", "__new")) < F.col("__old")).alias("__changed"),
        )
        checkpointed = round_no % checkpoint_every == 0
        updated = updated.checkpoint() if checkpointed else updated.cache()
        # a full pass: it also fills the cache that the next round reads
        changed = updated.where(F.col("__changed")).count()
        if held is not None:
            held.unpersist()
        held, labels = (None if checkpointed else updated), updated.drop("__changed")
        if changed == 0:
            # hand back a result with its lineage cut and no cache left behind
            result = labels if checkpointed else labels.checkpoint()
            if held is not None:
                held.unpersist()
            return result
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
