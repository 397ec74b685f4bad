"""Test graph algorithms against brute-force references and on topologies that need many iterations."""

import random

import numpy as np
import pytest

from gateclock.graph.communities import airport_communities
from gateclock.graph.components import daily_network_components
from gateclock.graph.edges import filter_operated_flights
from gateclock.graph.pagerank import airport_pagerank
from gateclock.graph.paths import earliest_arrival, fewest_hops
from gateclock.sources import tables
from tests.builders import make_timestamp, day, make_flight, flights
from tests.compare import assert_rows

IGNORED_FLIGHTS = [
    make_flight("A00", "A00"),
    make_flight("A00", None),
    make_flight(None, "A01"),
    make_flight("A00", "ZZZ", cancelled=1.5),
]


def code(node_id):
    return f"A{node_id:02d}"


def generate_regional_routes(seed):
    """Generate routes clustered into five regions, with a hub, sink nodes and a disconnected component."""
    rng = random.Random(seed)
    edges = [(0, rng.randrange(1, 65)) for _ in range(150)] + [(70, 71)]
    for _ in range(400):
        origin = rng.randrange(60)
        edges.append(
            (
                origin,
                (
                    rng.randrange(60)
                    if rng.random() < 0.15
                    else origin // 12 * 12 + rng.randrange(12)
                ),
            )
        )
    return [(src, dst) for src, dst in edges if src != dst]


TOPOLOGIES = {
    "regions": generate_regional_routes(1),
    "one_route": [(0, 1)],
    "ring": [(0, 1), (1, 2), (2, 0)],
    "star": [edge for leaf in range(1, 30) for edge in ((0, leaf), (leaf, 0))],
    "chain": [(node_id, node_id + 1) for node_id in range(60)],
}


@pytest.fixture(params=[*TOPOLOGIES, "sample"])
def network(request, spark, sample_dir):
    """Return flights, their sorted airport codes, and an adjacency matrix weighted by operated flight count."""
    if request.param == "sample":
        flights_df = tables.flights(spark, sample_dir)
        edges = filter_operated_flights(flights_df).select("origin", "dest").collect()
    else:
        edges = [(code(src), code(dst)) for src, dst in TOPOLOGIES[request.param]]
        flights_df = flights(
            spark,
            [make_flight(*edge, cancelled=None) for edge in edges] + IGNORED_FLIGHTS,
        )
    codes, endpoint_indices = np.unique(np.array(edges), return_inverse=True)
    weights = np.zeros((len(codes), len(codes)))
    np.add.at(weights, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    return flights_df, codes.tolist(), weights


def test_pagerank_matches_closed_form_solution(network):
    flights_df, codes, weights = network
    n, departures = len(codes), weights.sum(axis=1)
    transition_matrix = np.where(
        departures[:, None] > 0, weights / np.maximum(departures, 1)[:, None], 1 / n
    )
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )

    actual = sorted(airport_pagerank(flights_df).collect())
    assert [(row.airport, row.departures) for row in actual] == list(
        zip(codes, departures)
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-7)


def modularity_matrix(adjacency):
    degrees = adjacency.sum(axis=1)
    return (adjacency - np.outer(degrees, degrees) / degrees.sum()) / degrees.sum()


def greedy_modularity(adjacency):
    """Return the modularity reached by repeatedly merging the two communities with the largest gain."""
    gains = modularity_matrix(adjacency)
    while len(gains) > 1:
        i, j = np.unravel_index(np.argmax(np.triu(gains, 1)), gains.shape)
        if i >= j or gains[i, j] <= 0:
            break
        gains[i] += gains[j]
        gains[:, i] += gains[:, j]
        gains = np.delete(np.delete(gains, j, 0), j, 1)
    return np.trace(gains)


def test_communities_are_connected_with_modularity_near_greedy_baseline(network):
    flights_df, codes, weights = network
    adjacency = weights + weights.T
    actual = sorted(airport_communities(flights_df).collect())
    assert [(row.airport, row.num_flights) for row in actual] == list(
        zip(codes, adjacency.sum(axis=1))
    )

    labels = np.array([row.community for row in actual])
    same_community = labels[:, None] == labels
    reachable = (same_community & (adjacency > 0)) | np.eye(len(codes), dtype=bool)
    for _ in range(len(codes).bit_length()):
        reachable = reachable @ reachable
    assert (reachable == same_community).all()
    assert labels.tolist() == [codes[row.argmax()] for row in same_community]
    assert (
        modularity_matrix(adjacency)[same_community].sum()
        >= 0.9 * greedy_modularity(adjacency) - 1e-12
    )


def test_fewest_hops_has_no_depth_limit(spark):
    num_airports = 45
    ring = [
        make_flight(code(node_id), code((node_id + 1) % num_airports))
        for node_id in range(num_airports)
    ]
    hops_df = fewest_hops(
        flights(
            spark,
            [
                *ring,
                make_flight("A00", "A30", airline="XB"),
                make_flight(airline=None),
                *IGNORED_FLIGHTS,
            ],
        )
    )
    expected = [
        ("XA", code(src), code(dst), (dst - src) % num_airports)
        for src in range(num_airports)
        for dst in range(num_airports)
        if src != dst
    ]
    assert_rows(hops_df, [*expected, ("XB", "A00", "A30", 1)])


def test_cancelled_flight_splits_long_chain_into_two_components(spark):
    chain = [
        make_flight(
            code(n),
            code(n + 1),
            on=day_number,
            cancelled=int((day_number, n) == (2, 29)),
        )
        for day_number in (1, 2)
        for n in range(89)
    ]
    expected_connected = [("XA", day(1), code(n), "A00", 90) for n in range(90)]
    expected_split = [
        ("XA", day(2), code(n), *(("A00", 30) if n < 30 else ("A30", 60)))
        for n in range(90)
    ]
    assert_rows(
        daily_network_components(flights(spark, chain + IGNORED_FLIGHTS)),
        expected_connected + expected_split,
    )


def test_earliest_arrival_uses_indirect_route_to_make_onward_connection(spark):
    def leg(origin, dest, departure_hhmm, **overrides):
        return make_flight(
            origin,
            dest,
            **{"crsdeptime": departure_hhmm, "depdelay": 0, "arrdelay": 0} | overrides,
        )

    rows = [
        leg("HUB", "BBB", 2000),
        leg("HUB", "AAA", 600),
        leg("AAA", "BBB", 740, depdelay=5),
        leg("AAA", "TOO_TIGHT", 744),
        leg("BBB", "CCC", 1000),
        leg("CCC", "HUB", 1200),
        leg("CCC", "DDD", 2330),
        leg("CCC", "NEXT_DAY", 1200, on=2),
        leg("CCC", "UNKNOWN", 1200, arrdelay=None),
    ]
    expected_arrivals = {
        "AAA": make_timestamp(1, 7),
        "BBB": make_timestamp(1, 8, 40),
        "CCC": make_timestamp(1, 11),
        "DDD": make_timestamp(2, 0, 30),
    }
    assert_rows(
        earliest_arrival(flights(spark, rows), "HUB"),
        [(day(1), *arrival) for arrival in expected_arrivals.items()],
    )
