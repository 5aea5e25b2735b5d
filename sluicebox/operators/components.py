"""Connected components by randomised contraction.

In each iteration, every node picks the node with the smallest hash among itself and its neighbours as its
representative, and nodes with the same representative are merged. The graph shrinks by a constant factor per
iteration in expectation, so even a long chain converges in a logarithmic number of iterations, and completed
components need no further work. See Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from sluicebox.operators.joins import lookup_join
from sluicebox.operators.skew import detect_hot_keys
from sluicebox.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component, given undirected (``node``, ``peer``) edges.

    ``group_id`` is the smallest node in the component and ``group_size`` is its node count.
    """
    both_directions = [
        struct(col(src).alias("node"), col(dst).alias("peer"))
        for src, dst in (("node", "peer"), ("peer", "node"))
    ]
    edges = materialize(input_edges.select(inline(array(*both_directions))), "edges")
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(
                _choose_representatives(edges, seed=len(contractions)), "leaders"
            )
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "edges")

    labels = contractions.pop()
    for representatives in reversed(contractions):
        joined = lookup_join(
            representatives, labels.toDF("leader", "final_leader"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("final_leader", "leader").alias("leader")
        )
    labels = materialize(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, components, "leader").drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("id"))
        for endpoint in ("node", "peer")
    )
    return edges.groupBy("node").agg(
        F.min(least(*hashed_endpoints))["id"].alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint, salted_key in detect_hot_keys(edges, "node", "peer").items():
        edges = lookup_join(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), salted_key
        )
    return (
        edges.select("node_leader", "peer_leader")
        .toDF("node", "peer")
        .filter("node != peer")
        .distinct()
    )
