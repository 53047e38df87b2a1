"""DuckDB SQL equivalents of the cleaning jobs, and CTEs shared with other queries."""

from collections.abc import Iterable

from skyledger.columns import (
    AUXILIARY_READINGS,
    CATEGORICAL_COLUMNS,
    LOCATION_COL,
    MEASURES,
)

_NUMERIC_COLUMNS = ("latitude", "longitude", *MEASURES, *AUXILIARY_READINGS)
_TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, LOCATION_COL, "condition_text")


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, substituting the column name for ``{0}``, and join the results."""
    return separator.join(template.format(column) for column in columns)


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def normalize_country_sql(column: str) -> str:
    """Build a SQL expression that trims a country name and resolves known aliases."""
    trimmed = _trim_sql(column)
    return f"coalesce((SELECT a.country FROM country_aliases a WHERE a.spelling = {trimmed}), {trimmed})"


CLIPPED_VALUE = """CASE WHEN {0} IS NOT NULL THEN least(
    greatest({0}, (SELECT lower_bound FROM measure_bounds WHERE measure_name = '{0}')),
    (SELECT upper_bound FROM measure_bounds WHERE measure_name = '{0}')) END"""

REPORTS_CTE = rf"""
reports AS MATERIALIZED (
    SELECT *, last_updated::DATE AS obs_date
    FROM (
        SELECT * REPLACE (
            {render_per_column("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _NUMERIC_COLUMNS)},
            CASE WHEN regexp_full_match(last_updated, '\d\d\d\d-\d\d-\d\d \d\d:\d\d')
                THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END AS last_updated)
        FROM observations))"""

DISTINCT_CTES = f"""{REPORTS_CTE},
distinct_reports AS MATERIALIZED (
    SELECT DISTINCT * REPLACE ({normalize_country_sql("r.country")} AS country) FROM reports r WHERE obs_date IS NOT NULL)"""

_MODE_TEMPLATE = "(SELECT {0} FROM distinct_reports WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_FENCES = """quantile_cont({0}, 0.25) - 3 * (quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)) AS {0}_low,
    quantile_cont({0}, 0.75) + 3 * (quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)) AS {0}_high,
    median({0}) AS {0}_median"""
_IS_OUTLIER = "{0} NOT BETWEEN (SELECT {0}_low FROM fences) - 1e-9 AND (SELECT {0}_high FROM fences) + 1e-9"

_FENCE_CTES = f"""{DISTINCT_CTES},
filled AS MATERIALIZED (
    SELECT * REPLACE (
        {render_per_column("coalesce({0}, median({0}) OVER ()) AS {0}", _NUMERIC_COLUMNS)},
        {render_per_column("coalesce({0}, " + _MODE_TEMPLATE + ", 'Unknown') AS {0}", _TEXT_COLUMNS)})
    FROM distinct_reports),
clipped AS MATERIALIZED (SELECT * REPLACE ({render_per_column(CLIPPED_VALUE + " AS {0}", _NUMERIC_COLUMNS)}) FROM filled),
fences AS MATERIALIZED (SELECT {render_per_column(_FENCES, MEASURES)} FROM clipped)"""

CLEAN_CTES = f"""{_FENCE_CTES},
clean AS MATERIALIZED (
    SELECT
        * REPLACE ({render_per_column("if(" + _IS_OUTLIER + ", (SELECT {0}_median FROM fences), {0}) AS {0}", MEASURES)}),
        {render_per_column("(dense_rank() OVER (ORDER BY {0}) - 1)::INT AS {0}_encoded", CATEGORICAL_COLUMNS)}
    FROM clipped)"""

DAILY_CTES = f"""{CLEAN_CTES},
daily AS MATERIALIZED (SELECT obs_date, {render_per_column("avg({0}) AS {0}", MEASURES)} FROM clean GROUP BY obs_date)"""

GAPLESS_CTES = """
calendar AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM station_days WHERE temperature_celsius IS NOT NULL GROUP BY station_id),
known AS (
    SELECT station_id, obs_date, temperature_celsius AS t FROM station_days WHERE temperature_celsius IS NOT NULL),
gapless AS (
    SELECT c.station_id, c.obs_date,
        if(a.obs_date = b.obs_date, a.t, a.t + (b.t - a.t) * (c.obs_date - a.obs_date) / (b.obs_date - a.obs_date))
            AS temperature_celsius,
        a.obs_date != b.obs_date AS is_interpolated
    FROM calendar c
    ASOF JOIN known a ON a.station_id = c.station_id AND a.obs_date <= c.obs_date
    ASOF JOIN known b ON b.station_id = c.station_id AND b.obs_date >= c.obs_date)"""

CLEAN_OBSERVATIONS = f"WITH {CLEAN_CTES} SELECT * FROM clean"

DAILY_GLOBAL_MEANS = f"WITH {DAILY_CTES} SELECT * FROM daily"

_CHANGE_REPORT_TEMPLATE = f"""
SELECT '{{0}}' AS measure_name,
    (SELECT median({{0}}) FROM distinct_reports) AS fill_value,
    (SELECT count({{0}}) FROM filled) - (SELECT count({{0}}) FROM distinct_reports) AS n_filled,
    (SELECT count(*) FROM filled WHERE {{0}} != {CLIPPED_VALUE}) AS n_clipped,
    {{0}}_low AS lower_fence, {{0}}_high AS upper_fence, {{0}}_median AS replacement_value,
    (SELECT count(*) FROM clipped WHERE {_IS_OUTLIER}) AS n_replaced
FROM fences"""

CLEANING_CHANGE_REPORT = f"WITH {_FENCE_CTES} {render_per_column(_CHANGE_REPORT_TEMPLATE, MEASURES, ' UNION ALL ')}"

_IS_OUT_OF_BOUNDS = "{0} != " + CLIPPED_VALUE
_MISSING_CELLS = render_per_column(
    "count(*) - count({0})", [*_NUMERIC_COLUMNS, *_TEXT_COLUMNS, "last_updated"], " + "
)


def _ledger_row_sql(
    stage_no: int, stage_name: str, rows: str, n_changed_sql: str
) -> str:
    return f"""
SELECT {stage_no} AS stage_no, '{stage_name}' AS stage_name, count(*) AS n_rows, ({n_changed_sql})::BIGINT AS n_changed,
    {_MISSING_CELLS} AS n_missing, count(DISTINCT country) AS n_countries
FROM {rows}"""


_LEDGER_STAGES = [
    ("load", "loaded", "0"),
    ("parse_times", "timed", "SELECT count(*) FROM reports WHERE obs_date IS NULL"),
    (
        "fix_countries",
        "named",
        f"SELECT count(*) FROM timed WHERE {_trim_sql('country')} IN (SELECT spelling FROM country_aliases)",
    ),
    ("drop_repeats", "distinct_reports", "(SELECT count(*) FROM named) - count(*)"),
    (
        "fill_missing",
        "filled",
        f"(SELECT {_MISSING_CELLS} FROM distinct_reports) - ({_MISSING_CELLS})",
    ),
    (
        "clip_bounds",
        "clipped",
        f"SELECT {render_per_column(f'count(*) FILTER ({_IS_OUT_OF_BOUNDS})', _NUMERIC_COLUMNS, ' + ')} FROM filled",
    ),
    (
        "replace_outliers",
        "clean",
        f"SELECT {render_per_column(f'count(*) FILTER ({_IS_OUTLIER})', MEASURES, ' + ')} FROM clipped",
    ),
]

RUN_CLEANING_LEDGER = f"""
WITH {CLEAN_CTES},
loaded AS (SELECT * REPLACE ({render_per_column("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _NUMERIC_COLUMNS)}) FROM observations),
timed AS (SELECT * FROM reports WHERE obs_date IS NOT NULL),
named AS (SELECT * REPLACE ({normalize_country_sql("t.country")} AS country) FROM timed t)
{" UNION ALL ".join(_ledger_row_sql(stage_no, *stage) for stage_no, stage in enumerate(_LEDGER_STAGES))}"""

CATEGORY_CODES = f"""
SELECT column_name, category, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1 AS is_mode
FROM ({render_per_column("SELECT '{0}' AS column_name, {0} AS category FROM observations", CATEGORICAL_COLUMNS, " UNION ALL ")})
WHERE category IS NOT NULL
GROUP BY column_name, category"""

DAILY_LOCATION_MEANS = f"""
WITH {REPORTS_CTE}
SELECT location_name, obs_date, {render_per_column("avg({0}) AS {0}", MEASURES)}
FROM reports WHERE location_name IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL"""

REGULARIZE_DAILY_SERIES = f"WITH {GAPLESS_CTES} SELECT * FROM gapless"
