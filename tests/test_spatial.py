"""Test spatial clustering and neighbour outlier detection against brute-force pairwise comparisons."""

from __future__ import annotations

from random import Random
from statistics import median

from ridgecast.operators.graph import connected_components
from ridgecast.operators.keyed import lookup
from ridgecast.operators.observations.outliers import find_neighbour_outliers
from ridgecast.operators.spatial import Grid, cluster_stations
from tests.support import at, create_df, collect_sorted


def generate_coordinates(rng):
    """Generate a dense cluster spanning four grid cells, sparse points, boundary cases and duplicate points."""
    dense_points = [
        (rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2)) for _ in range(150)
    ]
    sparse_points = [
        (round(rng.uniform(1, 4), 2), round(rng.uniform(1, 4), 2)) for _ in range(150)
    ]
    boundary_points = [
        (10.1, 5.0),
        (10.35, 5.25),
        (10.6000004, 5.0),
        (10.8500011, 5.0),
        (179.9, 0.0),
        (-179.9, 0.0),
    ]
    return [*dense_points, *sparse_points, *boundary_points, *[(0.3, 0.3)] * 20]


def are_within_tolerance(point_a, point_b):
    return all(
        round(abs(a - b), 6) <= 0.25 for a, b in zip(point_a, point_b, strict=True)
    )


def test_station_clusters_and_neighbour_counts_match_brute_force(spark):
    locations = {
        f"station {i}": point for i, point in enumerate(generate_coordinates(Random(3)))
    }
    adjacency = {
        name: {
            other
            for other in locations
            if are_within_tolerance(locations[name], locations[other])
        }
        for name in locations
    }
    clusters = {name: {name} for name in locations}
    for neighbours in adjacency.values():
        merged_cluster = set().union(*(clusters[name] for name in neighbours))
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))

    rows = [(name, *point, True) for name, point in locations.items()]
    stations_df = create_df(
        spark, "station string, x double, y double, usable boolean", rows
    )
    expected = [
        (name, min(clusters[name]), len(clusters[name]), len(adjacency[name]) - 1)
        for name in sorted(locations)
    ]
    assert collect_sorted(cluster_stations(stations_df)) == expected


def test_long_chain_forms_one_connected_component(spark):
    nodes = Random(4).sample(range(600), 600)
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        [*zip(nodes, nodes[1:], strict=False), (700, 700), (801, 800)],
    )
    assert collect_sorted(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 600)
    ] + [(801, 800)]


def test_count_prefilter_does_not_drop_outliers(spark):
    rng = Random(6)
    points = generate_coordinates(rng)
    stations = [
        (f"{i:03d}", f"name {i // 2}", *point) for i, point in enumerate(points)
    ]
    temp_choices_by_time = {
        "00:00": [0.0] * 20 + [10.0, 10.1, -25.0],
        "01:00": [0.0, 2.4, 10.1, 12.5],
        "02:00": [99.0, 500.0, 1e9],
    }

    rows, expected = [], []
    for time_text, choices in temp_choices_by_time.items():
        time, temps = at(f"2025-01-01 {time_text}"), {
            station: rng.choice(choices) for station in stations
        }
        for (station_number, name, *point), temp in temps.items():
            rows.append((station_number, time, temp))
            neighbour_temps = [
                temps[other]
                for other in stations
                if other[1] != name and are_within_tolerance(other[2:], point)
            ]
            if (
                len(neighbour_temps) >= 2
                and abs(deviation := round(temp - median(neighbour_temps), 6)) > 10
            ):
                expected.append(
                    (
                        station_number,
                        time,
                        temp,
                        len(neighbour_temps),
                        median(neighbour_temps),
                        deviation,
                    )
                )

    series_df = create_df(
        spark, "station_number string, obs_time timestamp_ntz, temp double", rows
    )
    outliers_df = find_neighbour_outliers(
        series_df,
        create_df(
            spark, "station_number string, name string, x double, y double", stations
        ),
    )
    assert collect_sorted(outliers_df) == sorted(expected)


def test_dense_cluster_rows_are_replicated_once_per_cell_regardless_of_outlier_count(
    spark, monkeypatch
):
    rng, join_row_counts = Random(8), []
    stations = [
        (str(n), str(n), rng.uniform(0, 0.5), rng.uniform(0, 0.5)) for n in range(2_000)
    ]
    rows = [
        (str(n), at("2025-01-01"), rng.gauss(30 * (n % 50 == 0), 1))
        for n in range(2_000)
    ]

    def lookup_and_count(*args, **kwargs):
        result_df = lookup(*args, **kwargs)
        join_row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(
        "ridgecast.operators.observations.outliers.lookup", lookup_and_count
    )
    series_df = create_df(
        spark, "station_number string, obs_time timestamp_ntz, temp double", rows
    )
    outliers_df = find_neighbour_outliers(
        series_df,
        create_df(
            spark, "station_number string, name string, x double, y double", stations
        ),
    )
    expected = {
        station[0]: median(
            rows[n][2]
            for n, other in enumerate(stations)
            if other != station and are_within_tolerance(station[2:], other[2:])
        )
        for station in stations[::50]
    }
    assert (
        dict(collect_sorted(outliers_df, "station_number", "neighbour_temp"))
        == expected
    )
    assert max(join_row_counts) == 4 * len(rows)


def test_neighbourhood_sums_cross_tile_boundaries(spark):
    rng, grid = Random(6), Grid(0.25)
    cell_indices = [*range(-3, 3), *range(61, 67)]
    samples = [
        (number, rng.randrange(2), rng.choice(cell_indices), rng.choice(cell_indices))
        for number in range(300)
    ]
    rows = [
        (number, hour, (x + 0.5) * grid.side, (y + 0.5) * grid.side)
        for number, hour, x, y in samples
    ]
    points_df = create_df(
        spark,
        "number bigint, hour int, x double, y double",
        [*rows, (300, 0, None, None)],
    )
    sums_df = grid.with_sums_around(
        points_df.withColumn("cell", grid.cell()), ["hour"], ["number"]
    )
    assert collect_sorted(
        sums_df.select("number", sums_df.around.number.alias("total"))
    ) == [
        (
            number,
            sum(
                other
                for other, other_hour, u, v in samples
                if other_hour == hour and abs(u - x) <= 1 and abs(v - y) <= 1
            ),
        )
        for number, hour, x, y in samples
    ]
