"""Tests for regions, stands and the deployment plan against local reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.builders import make_df, make_silver_df, trip
from tests.comparison import collect_rows
from tripmill.operators import deployment, flows
from tripmill.operators.regions import label_regions
from tripmill.operators.stands import place_stands
from tripmill.queries import dataset
from tripmill.schema import INT, LONG, build_schema

MILES_PER_DEGREE = np.array([69.0, 52.3])


def flood_fill(cells: set) -> dict:
    region_by_cell = {}
    for seed_cell in sorted(cells):
        stack = [seed_cell]
        while stack:
            y, x = cell = stack.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = seed_cell
                stack += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return region_by_cell


def make_serpentine_cells(size: int) -> set:
    column_cells = {(y, x) for y in range(size) for x in range(0, size, 2)}
    return column_cells | {
        (size if x % 4 == 1 else -1, x) for x in range(1, size - 1, 2)
    }


def make_random_cells(size: int) -> set:
    rng = random.Random(3)
    return {(y, -x) for y in range(size) for x in range(size) if rng.random() < 0.4}


@pytest.mark.parametrize(
    "cells",
    [{(0, 0), (0, 2), (2, 1)}, make_serpentine_cells(41), make_random_cells(60)],
)
def test_region_labels_match_flood_fill(spark, cells):
    rows = [{"cell_y": y, "cell_x": x, "trip_count": 3} for y, x in cells]
    labelled_df = label_regions(
        make_df(spark, rows, build_schema(cell_y=INT, cell_x=INT, trip_count=LONG))
    )
    region_by_cell = flood_fill(cells)
    region_sizes = Counter(region_by_cell.values())
    assert sorted(collect_rows(labelled_df)) == [
        (*cell, 3, *region, region_sizes[region], 3 * region_sizes[region])
        for cell, region in sorted(region_by_cell.items())
    ]


def squared_distances(points: np.ndarray, stands: np.ndarray) -> np.ndarray:
    return (((points[:, None] - stands[None]) * MILES_PER_DEGREE) ** 2).sum(axis=2)


def assert_stands_match_or_beat_baseline(trips_df) -> None:
    points = np.array(
        collect_rows(trips_df.select("pickup_latitude", "pickup_longitude"))
    )
    stand_rows = sorted(place_stands(trips_df).collect())
    stands = np.array([(row.latitude, row.longitude) for row in stand_rows])
    expected_count = min(20, len(np.unique(points, axis=0)))
    assert [row.stand_id for row in stand_rows] == list(range(1, expected_count + 1))
    assert stands.tolist() == sorted(stands.tolist())

    sq_distances = squared_distances(points, stands)
    for index, row in enumerate(stand_rows):
        cluster_mask = sq_distances.argmin(axis=1) == index
        assert row.trip_count == cluster_mask.sum() > 0
        assert row.avg_miles == pytest.approx(
            np.sqrt(sq_distances[cluster_mask, index]).mean(), abs=1e-9
        )
        assert (
            math.hypot(
                *(points[cluster_mask].mean(axis=0) - stands[index]) * MILES_PER_DEGREE
            )
            <= 0.1
        )

    points_by_cell = defaultdict(list)
    for point in points:
        points_by_cell[tuple(np.floor(point * 50))].append(point)
    busiest_cells = sorted(
        points_by_cell, key=lambda cell: (-len(points_by_cell[cell]), cell)
    )[:20]
    baseline_stands = np.array(
        [np.mean(points_by_cell[cell], axis=0) for cell in busiest_cells]
    )
    assert (
        sq_distances.min(axis=1).sum()
        <= squared_distances(points, baseline_stands).min(axis=1).sum() + 1e-9
    )


def random_points(count: int, span_degrees: float) -> list[tuple[float, float]]:
    rng = random.Random(count)
    return [
        (40.5 + rng.random() * span_degrees, -74.2 + rng.random() * span_degrees)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(random_points(1, 0.4) * 7, id="one point"),
        pytest.param(random_points(12, 0.01) * 3, id="fewer points than stands"),
        pytest.param(random_points(20, 0.4), id="as many points as stands"),
        pytest.param(random_points(60, 0.0004), id="all within one block"),
        pytest.param(
            random_points(300, 0.4) + random_points(1, 0.4) * 300, id="one hot point"
        ),
    ],
)
def test_places_stands_for_edge_case_pickups(spark, points):
    rows = [trip(pickup_latitude=y, pickup_longitude=x) for y, x in points]
    assert_stands_match_or_beat_baseline(make_silver_df(spark, rows))


def test_places_stands_for_realistic_pickups(spark, sample_dir):
    assert_stands_match_or_beat_baseline(dataset.trips(spark, sample_dir))


def test_fleet_accumulates_in_cell_without_pickups(spark):
    same_cell_trip = trip(dropoff_latitude=40.7023, dropoff_longitude=-73.9512)
    origin, sink = sorted(
        flows.fleet_drift(make_silver_df(spark, [same_cell_trip, trip()])).collect()
    )
    assert (origin.demand_share, origin.fleet_share) == (1, 0.5**12)
    assert (sink.demand_share, sink.fleet_share) == (0, 1 - 0.5**12)


@pytest.mark.parametrize("others, reported", [(999, [1, 999]), (1000, [1000])])
def test_frequent_route_requires_at_least_one_in_a_thousand_trips(
    spark, others, reported
):
    trips_df = make_silver_df(spark, [trip(dropoff_latitude=40.9)] + [trip()] * others)
    assert (
        sorted(row.estimated_trips for row in flows.frequent_routes(trips_df).collect())
        == reported
    )


BALANCE_SCHEMA = build_schema(
    plan_hour=INT, cell_y=INT, cell_x=INT, needed=LONG, idle=LONG
)


def match(spark, balances: list[tuple]) -> list:
    rows = [dict(zip(BALANCE_SCHEMA.names, balance)) for balance in balances]
    return deployment.match_vehicles(make_df(spark, rows, BALANCE_SCHEMA)).collect()


def test_moves_exhaust_surplus_or_shortage_without_exceeding_either(spark):
    rng = random.Random(9)
    balances = [
        (hour, y, x, rng.randrange(4 + hour), rng.randrange(5))
        for hour in range(3)
        for y in range(2020, 2051, 2)
        for x in range(-3715, -3680)
    ]
    surplus = {(hour, y, x): idle - needed for hour, y, x, needed, idle in balances}
    for move in match(spark, balances):
        origin = move.plan_hour, move.from_y, move.from_x
        destination = move.plan_hour, move.to_y, move.to_x
        surplus[origin] -= move.vehicles
        surplus[destination] += move.vehicles
        assert move.vehicles > 0 and surplus[origin] >= 0 >= surplus[destination]
    for hour in range(3):
        remaining = [amount for key, amount in surplus.items() if key[0] == hour]
        assert min(remaining) >= 0 or max(remaining) <= 0


def test_nearest_vehicles_are_dispatched_first(spark):
    balances = [(8, 2020, -3700, 0, 9), (8, 2040, -3700, 5, 0), (8, 2041, -3700, 0, 3)]
    moves = sorted(
        (move.vehicles, move.from_y, move.miles) for move in match(spark, balances)
    )
    assert moves == [(2, 2020, pytest.approx(27.6)), (3, 2041, pytest.approx(1.38))]


def test_dispatches_from_nearer_of_two_distant_surplus_cells(spark):
    balances = [(8, 2020, -3700, 0, 4), (8, 2050, -3700, 0, 4), (8, 2039, -3700, 4, 0)]
    assert [(move.from_y, move.vehicles) for move in match(spark, balances)] == [
        (2050, 4)
    ]


def test_total_distance_is_close_to_optimal_assignment(spark):
    rng, balances, optimal_miles = random.Random(4), [], 0
    cells = list(itertools.product(range(2020, 2051), range(-3715, -3680)))
    for hour in range(24):
        sampled_cells = rng.sample(cells, 11)
        shortage_cells, surplus_cells = sampled_cells[:5], sampled_cells[5:]
        balances += [(hour, *cell, 1, 0) for cell in shortage_cells] + [
            (hour, *cell, 0, 1) for cell in surplus_cells
        ]
        miles = (
            np.sqrt(
                squared_distances(np.array(shortage_cells), np.array(surplus_cells))
            )
            / 50
        )
        optimal_miles += min(
            miles[range(5), assignment].sum()
            for assignment in itertools.permutations(range(6), 5)
        )
    assert (
        optimal_miles
        <= sum(move.miles for move in match(spark, balances))
        < 1.3 * optimal_miles
    )


def test_deployment_plan_uses_historical_demand_from_same_weekday(spark):
    wednesdays = ["2023-03-01", "2023-03-08"]
    rows = [trip(f"{day} {hour}:00:00") for day in wednesdays for hour in (11, 12)] * 3
    rows += [
        trip(f"{day} 12:00:00") for day in ("2023-02-22", "2023-03-09", "2023-03-15")
    ] * 9
    plan_df = deployment.deployment_plan(
        make_silver_df(spark, rows), date(2023, 3, 15), weeks=2
    )
    assert collect_rows(plan_df.drop("miles")) == [
        (date(2023, 3, 15), 12, 2036, -3696, 2035, -3698, 3)
    ]


def test_sparse_demand_is_not_lost_to_rounding(spark):
    rows = [trip(pickup_latitude=40.41 + step * 0.02) for step in range(16)]
    balance_df = deployment.forecast_balance(
        make_silver_df(spark, rows), date(2023, 3, 15), weeks=8
    )
    assert sum(row.needed for row in balance_df.collect()) == 2
