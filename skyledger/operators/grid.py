"""Spatial consistency checks and area-weighted means for series on a latitude-longitude grid.

Both use per-cell aggregates instead of pairwise joins, so their cost stays linear even for dense cells. Values are
converted to deviations from their series' calendar-month mean, which makes different elevations comparable.
"""

from itertools import product

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.sql import aggregate, array, double, with_columns
from skyledger.operators.anomalies import Z_THRESHOLD, add_zscores
from skyledger.panel import Panel
from skyledger.runtime import broadcast_if_small, stage

CELL_DEGREES = 10
MIN_BUDDIES = 3
# Lower bound on the buddies' standard deviation, in degrees, because a small sample can agree by chance.
MIN_SPREAD = 2.0

_CELL_KEYS = ("cell_row", "cell_column")


def assign_grid_cells(
    locations_df: DataFrame, panel: Panel, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Assign a grid cell to each series with a valid ``latitude`` and ``longitude``, indexed from (-90, -180)."""
    if not 0 < cell_degrees <= 90 or 180 % cell_degrees:
        raise ValueError("cell_degrees must divide 180 into two or more rows.")
    return locations_df.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    ).selectExpr(
        *panel.keys,
        f"least(floor((latitude + 90) / {cell_degrees}), {180 // cell_degrees - 1}) AS cell_row",
        f"floor((longitude + 180) / {cell_degrees}) % {360 // cell_degrees} AS cell_column",
    )


def buddy_check(
    daily_df: DataFrame,
    locations_df: DataFrame,
    panel: Panel,
    cell_degrees: int = CELL_DEGREES,
    threshold: float = Z_THRESHOLD,
    min_spread: float = MIN_SPREAD,
) -> DataFrame:
    """Compare each ``deviation`` with the same-day mean of its *buddies*, the other series in the surrounding 3x3 cells.

    ``is_suspect`` flags values with at least three buddies that are over ``threshold`` buddy standard deviations from
    the buddy mean, so regional events such as heat waves are not flagged. Series without coordinates are excluded.
    """
    deviations_df = stage(
        _compute_deviations_with_cells(daily_df, locations_df, panel, cell_degrees)
    )
    join_keys = [*_CELL_KEYS, panel.date]
    moments = {
        "n": "count(*)",
        "total": "sum(deviation)",
        "squares": "sum(deviation * deviation)",
    }
    neighbour_cells = array(
        f"struct(cell_row + {row_offset} AS cell_row, pmod(cell_column + {column_offset}, {360 // cell_degrees}) AS cell_column)"
        for row_offset, column_offset in product((-1, 0, 1), repeat=2)
    )
    exploded_df = aggregate(deviations_df, join_keys, moments).selectExpr(
        f"inline({neighbour_cells})", panel.date, *moments
    )
    # Materialize this side: adaptive execution can split a skewed join partition only if the other side is a plain table.
    neighbourhoods_df = stage(
        aggregate(exploded_df, join_keys, {name: f"sum({name})" for name in moments})
    )
    variance = "try_divide(squares - pow(deviation, 2) - n_buddies * pow(buddy_deviation, 2), n_buddies - 1)"
    flagged_df = with_columns(
        deviations_df.join(broadcast_if_small(neighbourhoods_df), join_keys),
        {
            "n_buddies": "n - 1",
            "buddy_deviation": "try_divide(total - deviation, n - 1)",
        },
        {
            "tolerance": f"{double(threshold)} * sqrt(greatest({variance}, {double(min_spread**2)})) + {EPSILON}"
        },
        {
            "is_suspect": f"n_buddies >= {MIN_BUDDIES} AND abs(deviation - buddy_deviation) > tolerance"
        },
    )
    return flagged_df.select(
        *panel.row_key, "deviation", "n_buddies", "buddy_deviation", "is_suspect"
    )


def area_weighted_anomalies(
    daily_df: DataFrame,
    locations_df: DataFrame,
    panel: Panel,
    cell_degrees: int = CELL_DEGREES,
) -> DataFrame:
    """Compute the monthly mean deviation of all series with coordinates, both unweighted and weighted by cell area.

    The unweighted mean is biased towards station-dense regions. ``covered_share`` is the globe's share in cells with data.
    """
    deviations_df = _compute_deviations_with_cells(
        daily_df, locations_df, panel, cell_degrees
    )
    mean_agg = {"deviation": "avg(deviation)"}
    monthly_df = aggregate(
        deviations_df,
        [*panel.keys, *_CELL_KEYS, f"trunc({panel.date}, 'month') AS month_start"],
        mean_agg,
    )
    cells_df = aggregate(
        monthly_df, [*_CELL_KEYS, "month_start"], {"n": "count(*)", **mean_agg}
    )
    sin_south, sin_north = (
        f"sin(radians((cell_row + {edge}) * {cell_degrees} - 90))" for edge in (0, 1)
    )
    agg_exprs = {
        "n_series": "sum(n)",
        "n_cells": "count(*)",
        "covered_share": "sum(area)",
        "plain_anomaly": "sum(n * deviation) / sum(n)",
        "weighted_anomaly": "sum(area * deviation) / sum(area)",
    }
    cell_areas_df = with_columns(
        cells_df, {"area": f"({sin_north} - {sin_south}) / 2 / {360 // cell_degrees}"}
    )
    return aggregate(cell_areas_df, ["month_start"], agg_exprs)


def _compute_deviations_with_cells(
    daily_df: DataFrame, locations_df: DataFrame, panel: Panel, cell_degrees: int
) -> DataFrame:
    with_month_df = with_columns(
        panel.known(daily_df), {"month": f"month({panel.date})"}
    )
    deviations_df = add_zscores(with_month_df, panel.split_by("month")).select(
        *panel.row_key, "deviation"
    )
    return deviations_df.join(
        assign_grid_cells(locations_df, panel, cell_degrees), list(panel.keys)
    )
