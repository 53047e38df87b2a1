"""Column layout and window clauses for long-format tables of daily time series (panel data)."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.columns import DATE_COL, LOCATION_COL, STATION_COL, TEMPERATURE_COL


@dataclass(frozen=True)
class Panel:
    """The key, date and value column names of a table of daily time series.

    A series has at most one row per day, so its length is bounded (36,525 rows per century) regardless of table size.
    This keeps windows and grouped functions over ``keys`` safe from skew. Raw reports have no such bound, so
    aggregate them with ``operators.series.group_means`` first.
    """

    keys: tuple[str, ...]
    date: str = DATE_COL
    value: str = TEMPERATURE_COL

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.date)

    @property
    def whole(self) -> str:
        """Window clause over all rows of a series."""
        return f"OVER (PARTITION BY {', '.join(self.keys)})"

    @property
    def in_order(self) -> str:
        """Window clause over a series, ordered by date."""
        return self.ordered_by(self.date)

    def ordered_by(self, order_expr: str) -> str:
        """Return a window clause over a series, ordered by ``order_expr``."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_expr})"

    def previous(self, rows: int) -> str:
        """Return a trailing window clause of up to ``rows`` rows, excluding the current row."""
        return self.ordered_by(
            f"{self.date} ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING"
        )

    def latest(self, rows: int) -> str:
        """Return a trailing window clause of up to ``rows`` rows, including the current row."""
        return self.ordered_by(
            f"{self.date} ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW"
        )

    def split_by(self, *extra_keys: str) -> "Panel":
        """Return a panel whose series are further partitioned by ``extra_keys``."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def known(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Keep rows with a non-null value and select the panel's columns plus ``extra_cols``."""
        return df.filter(f"{self.value} IS NOT NULL").select(
            *self.row_key, self.value, *extra_cols
        )


STATIONS = Panel((STATION_COL,))
PLACES = Panel((LOCATION_COL,))
# The global daily series is a panel with one key value, so every per-series operator applies to it.
WORLD = Panel(("scope",))
FORECASTS = Panel(("series_id",), date="target_date", value="actual")
