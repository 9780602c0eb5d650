"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into its hub: the node with the lowest hash among itself and its neighbours. This
shrinks any graph by a constant factor, so long chains need no more iterations than dense clusters. Contraction
continues until no edges remain, so no single task has to hold the whole graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.runtime import materialize, prepare_for_skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected edge list with columns ``a`` and ``b``.

    Returns ``node``, ``component`` (the component's minimum node) and ``component_size``. Use a self-loop to include
    an isolated node.
    """
    edges = _normalize_edges(edges)
    hub_mappings = [_choose_hubs(edges, salt=0)]
    while not (edges := _contract_edges(edges, hub_mappings[-1])).isEmpty():
        hub_mappings.append(_choose_hubs(edges, salt=len(hub_mappings)))

    roots = hub_mappings.pop().withColumnRenamed("hub", "root")
    for hubs in reversed(hub_mappings):
        joined = hubs.join(roots.withColumnRenamed("node", "hub"), "hub", "left")
        roots = materialize(
            joined.select("node", F.coalesce("root", "hub").alias("root"))
        )

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return roots.join(prepare_for_skew_join(components), "root").drop("root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_hubs(edges: DataFrame, salt: int) -> DataFrame:
    hashed = [
        F.struct(F.xxhash64(F.lit(salt), end).alias("draw"), F.col(end).alias("hub"))
        for end in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["hub"].alias("hub"))
    )


def _contract_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = (
            edges.join(hubs.withColumnRenamed("node", end), end)
            .drop(end)
            .withColumnRenamed("hub", end)
        )
    return _normalize_edges(edges.where(F.col("a") != F.col("b")))
