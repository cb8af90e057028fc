import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from starsift.operators.components import connected_components
from starsift.operators.graph import (
    Graph,
    pagerank,
    make_delta_pagerank_step,
    propagate_labels,
)
from starsift.plans import graph as jobs
from tests.support import (
    assert_same_rows,
    frame,
    is_finite,
    as_tuples,
    sql,
    read_table_records,
)

SMALL_GRAPH = ["12", "12", "13", "23", "31", "43", "56", "65", "75", "39"]


def build_graph(spark, edges):
    listings = [(n, source, [target]) for n, (source, target) in enumerate(edges)]
    schema = "listing_id bigint, product_id string, also_buy array<string>"
    return Graph.of_catalogue(frame(spark, listings, schema))


def solve_exact_pagerank(tables):
    """Compute exact PageRank scores by solving the linear system."""
    products = read_table_records(tables, "products")
    edges = [
        (row["product_id"], target)
        for row in products
        for target in row["also_buy"] or []
    ]
    edges = [edge for edge in edges if edge[1] is not None]
    ids = sorted(
        {row["product_id"] for row in products} | {target for _, target in edges}
    )
    index = {id_: n for n, id_ in enumerate(ids)}
    out_degree = Counter(edge[0] for edge in edges)
    coefficients = np.eye(len(ids))
    for source, target in edges:
        coefficients[index[target], index[source]] -= 0.85 / out_degree[source]
    ranks = np.linalg.solve(coefficients, np.full(len(ids), 0.15))
    return dict(zip(ids, ranks / ranks.mean()))


def run_reference_sql(tables, job):
    return as_tuples(
        sql(tables, (Path(jobs.__file__).parent / "sql" / f"{job}.sql").read_text())
    )


def test_graph_algorithms_handle_duplicate_edge_and_sink(spark):
    graph = build_graph(spark, SMALL_GRAPH)
    ids = "12345679"
    expected_ranks = [
        0.721117,
        0.635251,
        1.163524,
        0.226619,
        2.204938,
        2.100816,
        0.226619,
        0.721117,
    ]
    assert graph.size() == (8, 10)
    assert dict(as_tuples(pagerank(graph))) == pytest.approx(
        dict(zip(ids, expected_ranks)), rel=0.007
    )
    assert dict(as_tuples(propagate_labels(graph))) == dict(zip(ids, "21126552"))
    expected_components = [(id_, "1", 5) for id_ in "12349"] + [
        (id_, "5", 3) for id_ in "567"
    ]
    assert_same_rows(connected_components(graph.links), expected_components)


def test_pagerank_delta_below_threshold_is_retained_and_not_propagated(spark):
    edges = [
        ("busy", "busy", 0.0, 1.0, 0.5),
        ("busy", "reached", 0.5, 1.0, 0.5),
        ("settled", "settled", 0.25, 2.0, 0.0625),
        ("settled", "unreached", 0.25, 2.0, 0.0625),
    ]
    schema = "source string, id string, share double, sent double, unsent double"
    expected = [("busy", 1.5, 0.0), ("reached", None, 0.25), ("settled", 2.0, 0.0625)]
    assert_same_rows(
        frame(spark, edges, schema).transform(make_delta_pagerank_step(least=0.1)),
        expected,
    )


def test_pagerank_matches_exact_solution_on_edge_case_tables(unbroadcast, odd_shop):
    ranks = dict(as_tuples(jobs.product_pagerank(unbroadcast, odd_shop)))
    assert ranks == pytest.approx(solve_exact_pagerank(odd_shop), rel=0.007)
    assert sum(ranks.values()) == pytest.approx(len(ranks))


def test_centrality_by_category_and_price(spark, odd_shop):
    ranks = solve_exact_pagerank(odd_shop)
    ranks_by_segment = defaultdict(list)
    listings_desc = sorted(
        read_table_records(odd_shop, "products"), key=lambda row: -row["listing_id"]
    )
    for product_id, row in {row["product_id"]: row for row in listings_desc}.items():
        price_band = "unknown"
        if is_finite(row["price"]):
            price_band = (
                "low"
                if row["price"] < 20
                else "middle" if row["price"] < 100 else "high"
            )
        ranks_by_segment[row["main_cat"], price_band].append(ranks[product_id])
    total_rank = sum(map(sum, ranks_by_segment.values()))

    report_df = jobs.centrality_by_category_and_price(spark, odd_shop)
    actual = {row[:2]: row[2:] for row in as_tuples(report_df)}
    assert actual.keys() == ranks_by_segment.keys()
    for segment, segment_ranks in ranks_by_segment.items():
        expected = (
            len(segment_ranks),
            np.mean(segment_ranks),
            max(segment_ranks),
            sum(segment_ranks) / total_rank,
        )
        assert actual[segment] == pytest.approx(expected, rel=0.007)


def test_connected_components_converges_on_long_chains(spark):
    ids = [f"{number:04}" for number in range(600)]
    shuffled_ids = random.Random(0).sample(ids[300:], 300)
    edges = [
        *itertools.pairwise(ids[:300]),
        *itertools.pairwise(shuffled_ids),
        ("alone", None),
    ]
    expected = [(id_, "0000" if id_ < "0300" else "0300", 300) for id_ in ids]
    actual_df = connected_components(build_graph(spark, edges).links)
    assert_same_rows(actual_df, [*expected, ("alone", "alone", 1)])


def test_connected_components_distinguishes_ids_differing_after_nul_byte(spark):
    chains = [[f"{number:02}\0{suffix}" for number in range(40)] for suffix in "ab"]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    expected = [(id_, chain[0], 40) for chain in chains for id_ in chain]
    assert_same_rows(connected_components(build_graph(spark, edges).links), expected)


def test_graph_algorithms_handle_skew_from_high_degree_hub(unbroadcast):
    num_spokes = 30_000
    spoke = col("id").cast("string")
    hub = lit("hub")
    inbound_df = unbroadcast.range(num_spokes).select("id", spoke, array(hub))
    outbound_df = unbroadcast.range(num_spokes).select(
        col("id") + num_spokes, hub, array(spoke)
    )
    graph = Graph.of_catalogue(
        inbound_df.union(outbound_df).toDF("listing_id", "product_id", "also_buy")
    )

    hub_rank = (0.5 + 0.25 * num_spokes) / 0.75
    ranks = dict(as_tuples(pagerank(graph, reset=0.5)))
    assert ranks.pop("hub") == pytest.approx(hub_rank, rel=0.002)
    assert len(ranks) == num_spokes
    assert np.allclose(
        list(ranks.values()), 0.5 + 0.5 * hub_rank / num_spokes, rtol=0.002
    )
    assert Counter(label for _, label in as_tuples(propagate_labels(graph))) == {
        "hub": num_spokes,
        "0": 1,
    }
    components_df = (
        connected_components(graph.links)
        .groupBy("component_id", "component_size")
        .count()
    )
    assert as_tuples(components_df) == [("0", num_spokes + 1, num_spokes + 1)]
