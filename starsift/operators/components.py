"""Connected components by iterative graph contraction.

Each pass draws a new random vertex order and merges every vertex into the lowest-ordered vertex
within a few hops. This shrinks any component, even a long chain, by a factor of about the hop
count, so the number of passes is logarithmic and each is cheaper than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020), and Łącki,
Mirrokni and Włodarczyk, "Connected components at scale via local contractions" (2018).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from starsift.operators.balance import skew_join
from starsift.operators.messages import SendMessages, sending_along
from starsift.sources.scratch import IterationCheckpoint, materialize

# The first pass runs on the full graph. Later passes use more hops on the rest, mostly chains.
FIRST_PASS_HOPS = 3
LATER_PASS_HOPS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` in ``edges`` with its component's minimum id and size.

    ``edges`` is a materialized table of ``source`` and ``target``, treated as undirected.
    """
    spark = edges.sparkSession
    edge_checkpoint = IterationCheckpoint(spark, "contracted-links")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        symmetric_edges = edges.select("source", "target").union(
            edges.select("target", "source")
        )
        self_loops = (
            symmetric_edges.select("source").distinct().select("source", "source")
        )
        with sending_along(
            symmetric_edges.union(self_loops), like=symmetric_edges
        ) as send:
            hops = LATER_PASS_HOPS if leader_mappings else FIRST_PASS_HOPS
            leaders = _choose_representatives(
                symmetric_edges, send, hops, seed=len(leader_mappings)
            )
            leader_mappings.append(
                IterationCheckpoint(spark, "leaders").advance(leaders)
            )
            edges = edge_checkpoint.advance(_contract_edges(send, leader_mappings[-1]))

    leaders = materialize(
        reduce(_resolve_representatives, reversed(leader_mappings)), "components"
    )
    components = leaders.groupBy("leader").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(leaders, components, "leader").drop("leader")


def _choose_representatives(
    symmetric_edges: DataFrame, send: SendMessages, hops: int, seed: int
) -> DataFrame:
    sort_keys = [
        struct(xxhash64(lit(seed), endpoint).alias("order"), col(endpoint).alias("id"))
        for endpoint in ("source", "target")
    ]
    min_sort_key = F.min("first").alias("first")
    messages = symmetric_edges.select(
        col("target").alias("id"), least(*sort_keys).alias("first")
    )
    for _ in range(hops - 1):
        messages = send(messages.groupBy("id").agg(min_sort_key))
    return messages.groupBy("id").agg(F.min("first")["id"].alias("leader"))


def _contract_edges(send: SendMessages, leaders: DataFrame) -> DataFrame:
    """Return the deduplicated edges between different leaders.

    The neighbours of a high-degree vertex are two hops apart and so have few distinct leaders,
    which keeps that vertex from becoming a hot key in the join.
    """
    neighbour_leaders = (
        send(leaders).select("id", col("leader").alias("other")).distinct()
    )
    cross_edges = neighbour_leaders.join(leaders, "id").filter(
        col("leader") < col("other")
    )
    return cross_edges.select("leader", "other").toDF("source", "target").distinct()


def _resolve_representatives(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each leader from the earlier pass with its leader from the later pass, if any."""
    joined = skew_join(earlier, later.toDF("leader", "next"), "leader", "left")
    return joined.select("id", coalesce("next", "leader").alias("leader"))
