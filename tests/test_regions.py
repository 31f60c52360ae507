import math
import random
from itertools import combinations

from plumewatch.operators.components import connected_components
from plumewatch.operators.regions import cluster_regional_events
from tests.samples import make_df, make_scored_row
from tests.support import sorted_rows


def groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return {frozenset(component) for component in component_by_node.values()}


def are_linked(left, right):
    locations = [(row["latitude"], row["longitude"]) for row in (left, right)]
    if not all(
        None not in location and abs(location[0]) <= 90 and abs(location[1]) <= 180
        for location in locations
    ):
        return False
    (lat1, lon1), (lat2, lon2) = (map(math.radians, location) for location in locations)
    sin_half_dlat = math.sin((lat1 - lat2) / 2)
    sin_half_dlon = math.sin((lon1 - lon2) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    within_time_window = (
        abs((left["event_time"] - right["event_time"]).total_seconds()) <= 3600
    )
    return (
        within_time_window and 2 * 6371 * math.asin(min(1, math.sqrt(haversine))) <= 25
    )


def brute_force_events(rows):
    flagged = {row["seq"]: row for row in rows if row["anomaly"] >= 0.7}
    edges = [
        (a, b)
        for a, b in combinations(flagged, 2)
        if are_linked(flagged[a], flagged[b])
    ]
    result = []
    for event in groups(flagged, edges):
        times, devices = (
            [flagged[seq][name] for seq in event]
            for name in ("event_time", "device_id")
        )
        summary = (min(event), len(event), len(set(devices)), min(times), max(times))
        result += [(seq, flagged[seq]["device_id"], *summary) for seq in event]
    return sorted(result)


def make_edge_case_locations():
    """Yield (lat, lon, minute) cases: pole and date line, clusters ~25 km apart, time boundaries, invalid coordinates."""
    rng = random.Random(8)
    for _ in range(150):
        yield rng.uniform(40, 41), rng.uniform(7, 8.3), rng.randrange(600)
        yield rng.uniform(89.6, 90), rng.uniform(-180, 180), rng.randrange(2000)
        yield rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(
            179.7, 180
        ), rng.randrange(2000)
    for cluster_pair in range(12):
        for i in range(40):
            yield -30 + cluster_pair + i % 2 * 0.2345 + rng.uniform(
                0, 0.0105
            ), rng.uniform(0, 0.01), rng.randrange(50)
    for minute in (0, 60, 120, 181, -(10**8), 60 - 10**8):
        yield 10.0, 10.0, minute
    for location in [
        (None, 0.0),
        (0.0, None),
        (90.5, 0.0),
        (0.0, -181.0),
        (math.nan, 0.0),
    ] * 2:
        yield *location, 0


def test_regional_events_match_brute_force(spark, either_plan):
    points = [*make_edge_case_locations(), *[(40.5, 7.5, 30)] * 300]
    rows = [
        make_scored_row(
            seq,
            f"d{seq % 7}",
            minute,
            latitude=lat,
            longitude=lon,
            anomaly=0.7 if seq % 50 else 0.675,
        )
        for seq, (lat, lon, minute) in enumerate(points)
    ]
    assert sorted_rows(
        cluster_regional_events(make_df(spark, rows, "scored_readings"))
    ) == brute_force_events(rows)


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(400, 700)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)]
    labels = connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert groups(nodes, labels) == groups(nodes, edges)
    assert len({component for _, component in labels}) == len(groups(nodes, edges))
