import random
from itertools import pairwise

from daymark.llm.components import EDGE_SCHEMA, connected_components
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import reference_components


def test_chain_star_and_random_graphs_match_reference_across_partitions(
    spark, set_conf, any_grouping
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    other_nodes = nodes[600:]
    edges = [*pairwise(chain_nodes), *((max(star_nodes), leaf) for leaf in star_nodes)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(150)] * 2
    expected = reference_components(nodes, edges)
    assert values(
        connected_components(create_small_dataframe(spark, edges, EDGE_SCHEMA))
    ) == sorted((node, root) for node, root in expected.items() if node != root)


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(create_small_dataframe(spark, [], EDGE_SCHEMA)).collect()
        == []
    )
