"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration removes a constant fraction of the nodes in expectation, even on a long
chain, so the number of iterations is logarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with its component. Ids may be numbers or strings.

    Returns `node` and `component`, which is the id of an arbitrary member. Nodes with only
    self-loops are excluded.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        edges = _normalize_edges(_contract_edges(edges, leaders))

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        leader_labels = lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize(leader_labels.select("node", component), "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct(), "edges"
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("rank"), F.col(col).alias("id"))
        for col in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges_with_leaders = edges
    for col in "ab":
        edges_with_leaders = lookup(
            edges_with_leaders, leaders.toDF(col, f"leader_{col}"), [col], like=edges
        )
    return edges_with_leaders.select(
        F.col("leader_a").alias("a"), F.col("leader_b").alias("b")
    )
