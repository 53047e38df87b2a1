"""Expressions for parsing report timestamps and deriving calendar features."""

# Timestamps must match yyyy-MM-dd HH:mm exactly. The subsequent cast rejects invalid dates and times.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"

# Seasons map to calendar quarters, regardless of hemisphere.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def parse_report_time(text: str) -> str:
    """Parse ``text`` as a local timestamp without a time zone. Invalid timestamps become null."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_report_date(text: str) -> str:
    """Parse the date from a report timestamp. Invalid timestamps become null."""
    return f"CAST({parse_report_time(text)} AS DATE)"


def calendar_features(date: str) -> dict[str, str]:
    """Return expressions for date parts, season, and cyclical (sin/cos) encodings of month and day of year."""
    season_literals = ", ".join(f"'{season}'" for season in SEASONS)
    month_angle = f"2 * pi() * month({date}) / 12"
    day_angle = f"2 * pi() * dayofyear({date}) / 365"
    return {
        "year": f"year({date})",
        "month": f"month({date})",
        "day_of_week": f"weekday({date})",
        "day_of_year": f"dayofyear({date})",
        "week_of_year": f"weekofyear({date})",
        "quarter": f"quarter({date})",
        "season": f"elt(quarter({date}), {season_literals})",
        "season_code": f"quarter({date}) - 1",
        "month_sin": f"sin({month_angle})",
        "month_cos": f"cos({month_angle})",
        "doy_sin": f"sin({day_angle})",
        "doy_cos": f"cos({day_angle})",
    }
