"""Co-purchase graph construction, PageRank and label propagation.

Product ids are used directly as vertex ids, so a hash collision can never merge two products.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from starsift.operators.balance import skew_join
from starsift.operators.messages import sending_along
from starsift.sources.scratch import IterationCheckpoint, materialize

log = logging.getLogger(__name__)

RESET_PROBABILITY = 0.15
TOLERANCE = 0.001
LABEL_ITERATIONS = 5

# Number of iterations chained into one query before checkpointing to truncate the lineage.
ITERATIONS_PER_QUERY = 8


def build_edge_list(products: DataFrame) -> DataFrame:
    """Return one edge per ``also_buy`` entry, keeping duplicates, self-loops and unlisted targets."""
    edges = products.select(
        "listing_id",
        col("product_id").alias("source_id"),
        explode("also_buy").alias("target_id"),
    )
    return edges.filter(col("target_id").isNotNull())


@dataclass(frozen=True)
class Graph:
    """A directed multigraph whose ``links`` hold an ``edges`` count per ``source`` and ``target``.

    Every vertex also has a self-link, with a count of zero unless it has self-loops. Message passing
    therefore reaches every vertex, so no iteration needs an outer join to retain them all.
    """

    links: DataFrame

    @classmethod
    def of_catalogue(cls, products: DataFrame) -> "Graph":
        """Build the graph from ``build_edge_list``, with all listed products and targets as vertices."""
        edges = build_edge_list(products)
        links = (
            edges.select("source_id", "target_id", lit(1))
            .union(edges.select("target_id", "target_id", lit(0)))
            .union(products.select("product_id", "product_id", lit(0)))
            .toDF("source", "target", "edges")
            .groupBy("source", "target")
            .agg(F.sum("edges").alias("edges"))
        )
        return cls(materialize(links, "links"))

    def vertices(self) -> DataFrame:
        self_links = self.links.filter(col("source") == col("target"))
        return self_links.select(col("source").alias("id"))

    def size(self) -> tuple[int, int]:
        """Return the vertex count and the edge count."""
        is_self_link = col("source") == col("target")
        num_vertices, num_edges = self.links.agg(
            count_if(is_self_link), F.sum("edges")
        ).first()
        return num_vertices, num_edges or 0


def compute_degrees(products: DataFrame) -> DataFrame:
    """Return the ``out_degree`` and ``in_degree`` of every ``product_id`` that has an edge."""
    endpoints = build_edge_list(products).unpivot(
        [], ["source_id", "target_id"], "end", "product_id"
    )
    return endpoints.groupBy("product_id").agg(
        count_if(col("end") == "source_id").alias("out_degree"),
        count_if(col("end") == "target_id").alias("in_degree"),
    )


def pagerank(
    graph: Graph, tolerance: float = TOLERANCE, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Compute the ``pagerank`` of each ``id``, scaled to mean 1. Dangling vertices propagate no rank.

    Vertices propagate only rank deltas and accumulate small ones, so converged parts of the graph
    stop sending messages. Iteration ends once no pending delta exceeds ``tolerance``. Each rank is
    then within a relative error of ``tolerance / reset`` of its limit, regardless of graph size.
    """
    if tolerance <= 0 or not 0 < reset <= 1:
        raise ValueError(
            "PageRank needs a positive tolerance and a reset probability in (0, 1]"
        )
    out_degrees = graph.links.groupBy("source").agg(F.sum("edges").alias("out_degree"))
    link_weight = (1 - reset) * col("edges") / greatest("out_degree", lit(1))
    weighted_links = skew_join(graph.links, out_degrees, "source").withColumn(
        "share", link_weight
    )

    rank = col("sent") + col("unsent")
    metrics = (F.max("unsent").alias("unsent"), avg(rank).alias("mean"))
    update_ranks = make_delta_pagerank_step(least=tolerance / 2)

    ranks = graph.vertices().withColumns(
        {"sent": lit(0.0), "unsent": lit(float(reset))}
    )
    checkpoint = IterationCheckpoint(ranks.sparkSession, "pagerank")
    with sending_along(
        weighted_links.drop("edges", "out_degree"), like=graph.links
    ) as send:
        while True:
            for _ in range(ITERATIONS_PER_QUERY):
                ranks = update_ranks(send(ranks))
            observation = Observation()
            ranks = checkpoint.advance(ranks.observe(observation, *metrics))
            log.info("Largest gain not yet passed on: %s", observation.get["unsent"])
            if (observation.get["unsent"] or 0) <= tolerance:
                return ranks.select(
                    "id", (rank / (observation.get["mean"] or 1)).alias("pagerank")
                )


def make_delta_pagerank_step(least: float) -> Callable[[DataFrame], DataFrame]:
    """Build one PageRank iteration over links joined to their source's ``sent`` and ``unsent`` rank.

    A source whose pending delta is below ``least`` retains it and shuffles only its self-link row.
    """
    is_self_link = col("source") == col("id")
    is_active = col("unsent") >= least
    sent_delta = when(is_active, col("unsent")).otherwise(0.0)
    incoming_delta = col("unsent") * when(is_active, col("share")).otherwise(1.0)
    sent = F.sum(when(is_self_link, col("sent") + sent_delta)).alias("sent")
    unsent = F.sum(incoming_delta).alias("unsent")
    is_needed = is_self_link | is_active
    return lambda messages: messages.filter(is_needed).groupBy("id").agg(sent, unsent)


def propagate_labels(graph: Graph, iterations: int = LABEL_ITERATIONS) -> DataFrame:
    """Assign each ``id`` a ``label`` by repeatedly adopting its neighbours' most frequent label.

    Labels are initialised to vertex ids. Each edge votes in both directions, and ties go to the
    smallest label.
    """
    reversed_links = graph.links.select("target", "source", "edges").filter(
        col("edges") > 0
    )
    undirected_links = graph.links.union(reversed_links)
    labels = graph.vertices().withColumn("label", col("id"))
    top_label = F.min(struct(-col("votes"), "label"))["label"].alias("label")
    checkpoint = IterationCheckpoint(labels.sparkSession, "labels")
    with sending_along(undirected_links) as send:
        for iteration in range(1, iterations + 1):
            votes = (
                send(labels).groupBy("id", "label").agg(F.sum("edges").alias("votes"))
            )
            labels = votes.groupBy("id").agg(top_label)
            if iteration == iterations or iteration % ITERATIONS_PER_QUERY == 0:
                labels = checkpoint.advance(labels)
    return labels
