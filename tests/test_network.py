import numpy as np
import pytest

from cabcarbon.frames import create_small_dataframe
from cabcarbon.operators import flow_rank, network
from cabcarbon.queries import geography
from tests.builders import trip, build_trips_df
from tests.compare import query_sql_layers


def compute_stationary_distribution(routes):
    """Return each zone's ID, departures, arrivals and PageRank using the full transition matrix."""
    zones, zone_indices = np.unique(
        np.asarray(routes, dtype=np.int64), return_inverse=True
    )
    counts = np.zeros((len(zones), len(zones)))
    np.add.at(counts, tuple(zone_indices.reshape(-1, 2).T), 1)
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    restart_probs = np.full(len(zones), 0.15 / len(zones))
    pagerank = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, restart_probs
    )
    return np.column_stack([zones, counts.sum(axis=1), counts.sum(axis=0), pagerank])


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_flow_rank_matches_exact_pagerank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    routes_pdf = query_sql_layers(
        "SELECT pulocationid, dolocationid FROM trips", data_dir
    ).dropna()
    actual = sorted(geography.zone_flow_rank(spark, data_dir).collect())
    np.testing.assert_allclose(
        actual, compute_stationary_distribution(routes_pdf), rtol=1e-9
    )


def test_flow_rank_converges_across_multiple_blocks(spark):
    routes = [
        (src, dst) for src in range(6) for dst in ((src + 1) % 6, src, 7, 7, 8, 9 + src)
    ]
    trips_df = build_trips_df(
        spark, [trip(pulocationid=src, dolocationid=dst) for src, dst in routes]
    )
    ranks_df = flow_rank.zone_flow_rank(trips_df, tolerance=1e-6, routes_per_block=10)
    np.testing.assert_allclose(
        sorted(ranks_df.collect()),
        compute_stationary_distribution(routes),
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_mileage_chart_matches_floyd_warshall(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges_pdf = query_sql_layers(
        "SELECT pulocationid, dolocationid, median(trip_distance) FROM trips"
        " WHERE pulocationid <> dolocationid GROUP BY ALL HAVING count(trip_distance) >= 3",
        data_dir,
    )
    edge_miles = {
        (src, dst): miles for src, dst, miles in edges_pdf.itertuples(index=False)
    }
    zones = sorted({zone for edge in edge_miles for zone in edge})
    distances = np.array(
        [[edge_miles.get((src, dst), np.inf) for dst in zones] for src in zones]
    )
    for via in range(len(zones)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    expected = {
        (zones[i], zones[j]): pytest.approx(
            (distances[i, j], edge_miles.get((zones[i], zones[j])))
        )
        for i, j in np.argwhere(np.isfinite(distances))
        if i != j
    }
    actual = geography.zone_mileage_chart(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert len(actual) == len(expected) > 0


def test_shortest_paths_prefers_multi_hop_path_over_longer_direct_edge(spark):
    edges = [(zone, zone + 1, 1.0) for zone in range(37)] + [(0, 37, 50.0)]
    edges_df = create_small_dataframe(
        spark, edges, "from_zone bigint, to_zone bigint, miles double"
    )
    expected = [
        (src, dst, dst - src) for src in range(38) for dst in range(src + 1, 38)
    ]
    assert sorted(network.shortest_paths(edges_df).collect()) == expected


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain_into_cycle = {zone: zone + 1 for zone in range(20)} | {20: 16}
    edges = chain_into_cycle | {30: 30, 31: 30, 40: 41, 41: 40, 50: 50}
    edges_df = create_small_dataframe(
        spark, list(edges.items()), "locationid bigint, target bigint"
    )
    components = {}
    for zone, component_id in network.find_connected_components(edges_df).collect():
        components.setdefault(component_id, set()).add(zone)
    assert sorted(components.values(), key=min) == [
        set(range(21)),
        {30, 31},
        {40, 41},
        {50},
    ]
