"""Tests comparing the graph jobs with dense-matrix reference implementations."""

import numpy as np
import pandas as pd

from meterdeck.operators import network
from meterdeck.queries import routes
from meterdeck.schema import ROUTE_KEY
from tests.building import make_clean_trips_df, trip
from tests.comparing import expected_clean_trips


def assert_matches_pagerank(ranks, trips):
    nodes = np.union1d(trips.pulocationid, trips.dolocationid)
    counts = pd.crosstab(trips.pulocationid, trips.dolocationid).reindex(
        index=nodes, columns=nodes, fill_value=0
    )
    transitions = (
        counts.div(counts.sum(axis=1), axis=0).fillna(1 / len(nodes)).to_numpy()
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    expected = np.column_stack([nodes, counts.sum(axis=1), counts.sum(axis=0), scores])
    np.testing.assert_allclose(sorted(ranks.collect()), expected, rtol=1e-7)


def test_flow_rank_matches_pagerank(spark, data_dir):
    assert_matches_pagerank(
        routes.zone_flow_rank(spark, data_dir), expected_clean_trips(data_dir)
    )


def test_flow_rank_converges_with_dangling_nodes_cycles_and_disconnected_components(
    spark,
):
    edges = [(1, 2), (2, 1), (3, 1), (3, 4), (5, 5)]
    rows = [
        trip(pulocationid=origin, dolocationid=destination)
        for origin, destination in edges
    ]
    assert_matches_pagerank(
        network.zone_flow_rank(make_clean_trips_df(spark, rows)), pd.DataFrame(rows)
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = (
        expected_clean_trips(data_dir)
        .groupby(list(ROUTE_KEY))
        .trip_duration_mins.agg(["size", "mean"])
    )
    mean_durations = edges[edges["size"] >= 3]["mean"].unstack()
    nodes = np.union1d(mean_durations.index, mean_durations.columns)
    direct = mean_durations.reindex(index=nodes, columns=nodes).to_numpy()
    shortest = np.where(np.isnan(direct), np.inf, direct)
    for via in range(len(nodes)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via]])

    expected = [
        (nodes[i], nodes[j], shortest[i, j], direct[i, j])
        for i, j in np.argwhere(shortest < np.inf)
        if i != j
    ]
    actual = routes.fastest_zone_paths(spark, data_dir).orderBy(
        "from_locationid", "to_locationid"
    )
    np.testing.assert_allclose(actual.toArrow().to_pandas(), expected, rtol=1e-12)


def test_fastest_paths_prefer_faster_multi_hop_path_and_exclude_rare_routes(spark):
    chain = [
        trip(seconds=120, pulocationid=node, dolocationid=node + 1)
        for node in range(40)
    ]
    slow_trip = trip(seconds=6000, pulocationid=0, dolocationid=40)
    rare_trip = trip(pulocationid=40, dolocationid=0)
    paths = network.fastest_zone_paths(
        make_clean_trips_df(spark, (chain + [slow_trip]) * 3 + [rare_trip] * 2)
    ).collect()
    assert len(paths) == 41 * 40 // 2
    assert (0, 40, 80.0, 100.0) in paths
