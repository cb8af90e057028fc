"""Jobs on the co-purchase graph, whose edges run from each listing to its also_buy entries."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, desc, lit, when

from starsift.functions import stars
from starsift.functions.numbers import finite_or_null
from starsift.operators import components
from starsift.operators.balance import skew_join
from starsift.operators.catalogue import get_first_listings
from starsift.operators.graph import (
    Graph,
    compute_degrees,
    build_edge_list,
    pagerank,
    propagate_labels,
)
from starsift.operators.ranking import top_n, top_n_per_group
from starsift.sessions import run_concurrently
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import Tables, read_table, write_table

log = logging.getLogger(__name__)

NO_TITLE = "No Title"

# Inclusive lower bounds of the middle and high price bands, in dollars.
MIDDLE_PRICE_THRESHOLD = 20
HIGH_PRICE_THRESHOLD = 100

NUM_INFLUENTIAL_PRODUCTS = 10
NUM_TOP_COMMUNITIES = 3
EXAMPLES_PER_COMMUNITY = 10


def graph_report(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Report the edge count, most influential products, largest component and largest communities.

    Writes details with titles to influential_products and community_members, and the summary to report.
    """
    output = output_folder(spark, output, "graph_report")
    products = read_table(spark, tables, "products")
    graph = Graph.of_catalogue(products)
    (vertex_count, edge_count), influential, members, vertex_components = (
        run_concurrently(
            spark,
            graph.size,
            lambda: write_table(
                _get_top_influential(graph, products), output, "influential_products"
            ),
            lambda: write_table(
                _get_top_communities(graph, products), output, "community_members"
            ),
            lambda: components.connected_components(graph.links),
        )
    )
    log.info(
        "The co-purchase graph has %d vertices and %d edges", vertex_count, edge_count
    )

    edge_count_row = spark.range(1, numPartitions=1).select(lit(1).alias("place"))
    component_roots = vertex_components.filter(col("id") == col("component_id"))
    largest = top_n(component_roots, 1, [desc("component_size"), "component_id"])
    sections = [
        _build_report_section("edges", edge_count_row, lit(None), lit(edge_count)),
        _build_report_section(
            "influential", influential, col("product_id"), col("pagerank")
        ),
        _build_report_section(
            "component", largest, col("component_id"), col("component_size")
        ),
        _build_report_section(
            "community", members, col("community_id"), col("member_count")
        ).distinct(),
    ]
    return write_table(reduce(DataFrame.unionByName, sections), output, "report")


def graph_edges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the directed edge list, including duplicates, self-loops and uncatalogued targets."""
    return build_edge_list(read_table(spark, tables, "products"))


def graph_vertices(spark: SparkSession, tables: Tables) -> DataFrame:
    """List every vertex with its title and degrees, including products seen only as edge targets."""
    products = read_table(spark, tables, "products")
    titles = get_first_listings(products, "title").select(
        "product_id", _title_or_default()
    )
    return titles.join(compute_degrees(products), "product_id", "full").select(
        "product_id",
        col("title").isNotNull().alias("in_catalog"),
        "title",
        coalesce("out_degree", lit(0)).alias("out_degree"),
        coalesce("in_degree", lit(0)).alias("in_degree"),
    )


def product_pagerank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each product's PageRank centrality, normalised to a mean of 1."""
    return _rename_to_product_id(pagerank(_read_graph(spark, tables)))


def top_influential_products(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top ten listings by product PageRank."""
    return _get_top_influential(
        _read_graph(spark, tables), read_table(spark, tables, "products")
    )


def connected_components(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each product's connected component id (the smallest member id) and component size."""
    return _rename_to_product_id(
        components.connected_components(_read_graph(spark, tables).links)
    )


def product_communities(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group products into co-purchase communities by five iterations of label propagation."""
    return _detect_communities(_read_graph(spark, tables))


def top_communities(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top three communities by listing count, with the first ten listings of each."""
    return _get_top_communities(
        _read_graph(spark, tables), read_table(spark, tables, "products")
    )


def centrality_by_category_and_price(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate PageRank by category and price band, to see whether cheap accessories are the hubs."""
    price = finite_or_null(col("price"))
    price_band = (
        when(price < MIDDLE_PRICE_THRESHOLD, "low")
        .when(price < HIGH_PRICE_THRESHOLD, "middle")
        .when(price >= HIGH_PRICE_THRESHOLD, "high")
        .otherwise("unknown")
    )
    listings = get_first_listings(
        read_table(spark, tables, "products"), "main_cat", "price"
    )
    segments = materialize(
        listings.join(product_pagerank(spark, tables), "product_id")
        .groupBy("main_cat", price_band.alias("price_band"))
        .agg(
            count("*").alias("product_count"),
            avg("pagerank").alias("avg_pagerank"),
            F.max("pagerank").alias("max_pagerank"),
            F.sum("pagerank").alias("rank_sum"),
        ),
        "segments",
    )
    total = segments.agg(F.sum("rank_sum")).scalar()
    return segments.withColumn("rank_share", col("rank_sum") / total).drop("rank_sum")


def community_ratings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the catalogue product count and rating statistics for each community."""
    product_ids = read_table(spark, tables, "products").select("product_id").distinct()
    stats = (
        read_table(spark, tables, "reviews")
        .groupBy("product_id")
        .agg(*stars.aggregate_rating_stats())
    )
    communities = (
        product_ids.join(product_communities(spark, tables), "product_id")
        .join(stats, "product_id", "left")
        .groupBy("community_id")
        .agg(count("*").alias("product_count"), *stars.merge_rating_stats())
    )
    return communities.select(
        "community_id",
        "product_count",
        coalesce("rating_count", lit(0)).alias("review_count"),
        stars.mean_rating().alias("avg_rating"),
        stars.negative_ratio().alias("negative_ratio"),
    )


def _read_graph(spark: SparkSession, tables: Tables) -> Graph:
    return Graph.of_catalogue(read_table(spark, tables, "products"))


def _rename_to_product_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "product_id")


def _detect_communities(graph: Graph) -> DataFrame:
    return propagate_labels(graph).toDF("product_id", "community_id")


def _title_or_default() -> Column:
    return coalesce("title", lit(NO_TITLE)).alias("title")


def _join_to_listings(products: DataFrame, vertex_attributes: DataFrame) -> DataFrame:
    listings = products.select("listing_id", "product_id", _title_or_default())
    return skew_join(listings, vertex_attributes, "product_id")


def _get_top_influential(graph: Graph, products: DataFrame) -> DataFrame:
    listings = _join_to_listings(products, _rename_to_product_id(pagerank(graph)))
    top_listings = top_n(
        listings,
        NUM_INFLUENTIAL_PRODUCTS,
        [desc("pagerank"), "product_id", "listing_id"],
    )
    return top_listings.select("place", "listing_id", "product_id", "title", "pagerank")


def _get_top_communities(graph: Graph, products: DataFrame) -> DataFrame:
    members = _join_to_listings(products, _detect_communities(graph))
    sizes = members.groupBy("community_id").agg(count("*").alias("member_count"))
    largest = top_n(sizes, NUM_TOP_COMMUNITIES, [desc("member_count"), "community_id"])
    top_members = members.join(
        broadcast(largest.withColumnRenamed("place", "rank")), "community_id"
    )
    return top_n_per_group(
        top_members, ["community_id"], EXAMPLES_PER_COMMUNITY, ["listing_id"]
    ).select(
        col("rank").alias("place"),
        "community_id",
        "member_count",
        "listing_id",
        "product_id",
        "title",
    )


def _build_report_section(
    name: str, df: DataFrame, product_id: Column, amount: Column
) -> DataFrame:
    return df.select(
        lit(name).alias("section"),
        "place",
        product_id.cast("string").alias("product_id"),
        amount.cast("double").alias("amount"),
    )
