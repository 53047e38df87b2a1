import pytest

from skyledger.operators import grid
from skyledger.panel import STATIONS
from tests.support import day, make_station_rows, table


def create_station_network(spark, *stations: tuple) -> tuple:
    """Build (station_days, stations, panel) from (latitude, longitude, temperatures) tuples, with IDs starting at 0."""
    day_rows = [
        row
        for i, (*_, temperatures) in enumerate(stations)
        for row in make_station_rows(i, temperatures)
    ]
    station_rows = [
        {"station_id": i, "latitude": lat, "longitude": lon}
        for i, (lat, lon, _) in enumerate(stations)
    ]
    return (
        table(spark, "station_days", day_rows),
        table(spark, "stations", station_rows),
        STATIONS,
    )


def test_buddy_check_flags_only_isolated_spikes_across_date_line(spark):
    shared = [0.0, 20.0, 0.0, 0.0, 0.0]
    faulty = [0.0, 20.0, 0.0, 15.0, 0.0]
    neighbors = [
        (1.0, 179.0, faulty),
        (2.0, -179.0, shared),
        (-3.0, 180.0, shared),
        (12.0, 165.0, shared),
    ]
    remote_or_invalid = [
        (25.0, -175.0, faulty),
        (None, 179.0, faulty),
        (91.0, 179.0, faulty),
    ]
    rows = grid.buddy_check(
        *create_station_network(spark, *neighbors, *remote_or_invalid)
    ).collect()
    assert [row for row in rows if row.is_suspect] == [(0, day(3), 8.0, 3, -4.0, True)]
    assert {(row.station_id, row.n_buddies) for row in rows} == {
        (0, 3),
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 0),
    }


def test_cells_are_weighted_by_area_not_station_count(spark):
    tropical = [(10.0, 10.0, [0.0, *[None] * 364, 2.0])] * 3
    polar = (90.0, 0.0, [0.0, *[None] * 364, 10.0])
    anomalies = sorted(
        grid.area_weighted_anomalies(
            *create_station_network(spark, *tropical, polar), cell_degrees=60
        ).collect()
    )
    # The tropical cell covers 1/12 of the globe and the polar cell covers 1/24.
    assert [row[:3] for row in anomalies] == [(day(0), 4, 2), (day(365), 4, 2)]
    assert anomalies[1][3:] == pytest.approx((1 / 8, (3 * 1 + 5) / 4, (2 * 1 + 5) / 3))


def test_cell_size_must_divide_180_degrees(spark):
    with pytest.raises(ValueError, match="divide 180"):
        grid.assign_grid_cells(table(spark, "stations", []), STATIONS, cell_degrees=7)
