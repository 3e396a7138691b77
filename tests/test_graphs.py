"""Test graph algorithms against directly computed reference results."""

import random
import re

import numpy as np
import pytest

from shopsignal.operators import graphs
from shopsignal.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from shopsignal.plans.traffic.navigation import page_importance
from shopsignal.plans.traffic.sql import PAGE_TRANSITIONS
from shopsignal.workspace import measured
from tests.support.compare import collect_sorted_rows, run_sql


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source bigint, target bigint")


def path(nodes):
    return list(zip(nodes, nodes[1:]))


def exact_page_rank(weighted_edges) -> dict:
    nodes = sorted({node for edge in weighted_edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in weighted_edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )
    return dict(zip(nodes, scores))


def test_connected_components_with_long_chain_star_and_isolated_node(spark):
    chain_nodes = random.Random(1).sample(range(100), 100)
    star_edges = [(150, leaf) for leaf in range(101, 140)]
    components = dict(
        collect_sorted_rows(
            connected_components(
                create_edges_df(spark, [*path(chain_nodes), *star_edges, (-4, -4)])
            )
        )
    )
    star_component = dict.fromkeys([*range(101, 140), 150], 101)
    assert components == dict.fromkeys(chain_nodes, 0) | star_component | {-4: -4}


def test_shortest_path_lengths_with_chains_shortcuts_and_cycles(spark):
    rng = random.Random(2)
    random_edges = [
        (rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(90)
    ]
    chain_edges = path(range(200))
    shortcut_edges = path([3, 250, 251, 150, 0])
    cycle_edges = path([900, 901, 902, 900, 903])
    edges = [
        *chain_edges,
        *shortcut_edges,
        *random_edges,
        *cycle_edges,
        (199, 300),
        (1, 301),
        (903, 5),
    ]

    expected, frontier = {}, {0}
    for hops in range(len(edges)):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {target for source, target in edges if source in frontier} - set(
            expected
        )
    assert collect_sorted_rows(
        shortest_path_lengths(create_edges_df(spark, edges), 0)
    ) == sorted(expected.items())


def test_page_rank_with_dangling_nodes(spark, as_if_huge):
    edges = [
        (1, 2, 5),
        (1, 3, 1),
        (2, 3, 2),
        (2, 4, 2),
        (3, 1, 1),
        (3, 5, 4),
        (6, 1, 1),
        (6, 6, 1),
    ]
    scores_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, n bigint"), "n"
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        exact_page_rank(edges), abs=1e-8
    )


def test_page_rank_does_not_reshuffle_edges(spark, as_if_huge, monkeypatch, capsys):
    def explain_and_measure(df, **aggregates):
        df.explain("formatted")
        return measured(df, **aggregates)

    monkeypatch.setattr(graphs, "measured", explain_and_measure)
    rng = random.Random(4)
    hub_edges = [(0, node, 1 + node % 3) for node in range(1, 80)]
    random_edges = [(rng.randrange(1, 8), rng.randrange(80), 2) for _ in range(60)]
    edges = [*hub_edges, *random_edges, (5, 0, 3), (100, 0, 1)]
    scores_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, n bigint"), "n"
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        exact_page_rank(edges), abs=1e-8
    )

    plans = capsys.readouterr().out
    assert "share#" in plans
    assert not re.search(
        r"Exchange\nInput .*share#.*\nArguments: .*ENSURE_REQUIREMENTS", plans
    )


def test_page_importance_converges_to_exact_page_rank(spark, sample_dir):
    transitions = [
        row[:3] for row in collect_sorted_rows(run_sql(sample_dir, PAGE_TRANSITIONS))
    ]
    scores = dict(collect_sorted_rows(page_importance(spark, sample_dir)))
    assert scores == pytest.approx(exact_page_rank(transitions), rel=1e-6)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
