"""DuckDB SQL equivalents of the audit jobs."""

from skyledger.columns import DATE_COL, TIME_COL
from skyledger.plans.cleaning_sql import (
    REPORTS_CTE,
    render_per_column,
    normalize_country_sql,
)
from skyledger.sources.tables import SCHEMAS

_COLUMNS = tuple(SCHEMAS["observations"])
_MISSING_COUNT_TEMPLATE = "SELECT '{0}' AS column_name, count(*) - count({0}) AS n_missing, count(*) AS n_rows"

_AUDIT_CTES = rf"""{REPORTS_CTE},
missing AS (
    SELECT column_name, n_missing, 100 * n_missing / nullif(n_rows, 0) AS pct_missing
    FROM (
        {render_per_column(_MISSING_COUNT_TEMPLATE + " FROM reports", [*(name for name in _COLUMNS if name != TIME_COL), DATE_COL], " UNION ALL ")}
        UNION ALL {_MISSING_COUNT_TEMPLATE.format(TIME_COL)} FROM observations)),
suspicious AS (
    SELECT DISTINCT r.country, concat_ws('; ', 'known misspelling -> ' || a.country,
        CASE WHEN regexp_matches(r.country, '[^\x00-\x7f]') THEN 'non-ASCII characters' END) AS issues
    FROM reports r LEFT JOIN country_aliases a ON a.spelling = r.country
    WHERE issues != ''),
counts AS (
    SELECT country, count(obs_date) AS n_observations, min(obs_date) AS first_date, max(obs_date) AS last_date,
        (last_date - first_date + 1)::INT AS n_days_span, n_observations < 30 AS is_sparse
    FROM reports WHERE country IS NOT NULL GROUP BY country),
gaps AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS missing_date FROM reports
    EXCEPT SELECT obs_date FROM reports)"""

MISSING_VALUE_AUDIT = f"WITH {_AUDIT_CTES} SELECT * FROM missing"

COUNTRY_NAME_AUDIT = f"WITH {_AUDIT_CTES} SELECT * FROM suspicious"

COUNTRY_OBSERVATION_COUNTS = f"WITH {_AUDIT_CTES} SELECT * FROM counts"

TEMPORAL_GAPS = f"WITH {_AUDIT_CTES} SELECT * FROM gaps"

DATA_AUDIT = f"""
WITH {_AUDIT_CTES}
SELECT
    (SELECT count(*) FROM missing WHERE n_missing > 0) AS n_columns_with_gaps,
    (SELECT count(*) FROM suspicious) AS n_suspicious_names,
    (SELECT count(*) FROM counts WHERE is_sparse) AS n_sparse_countries,
    (SELECT count(*) FROM gaps) AS n_missing_dates,
    count(DISTINCT country) AS n_unique_countries, count(DISTINCT location_name) AS n_unique_locations,
    round(min(latitude), 3) AS lat_min, round(max(latitude), 3) AS lat_max,
    round(min(longitude), 3) AS lon_min, round(max(longitude), 3) AS lon_max
FROM reports"""

REPORT_TABLE_PREVIEWS = f"""
WITH {_AUDIT_CTES}
SELECT report_name, (row_number() OVER (PARTITION BY report_name ORDER BY amount DESC, label))::INT AS row_no,
    label, amount
FROM (
    SELECT 'missing' AS report_name, column_name AS label, n_missing AS amount, 20 AS shown
    FROM missing WHERE (SELECT max(n_missing) FROM missing) > 0
    UNION ALL SELECT 'obs_counts', country, n_observations, 25 FROM counts
    UNION ALL SELECT 'temporal_coverage', missing_date::VARCHAR, NULL, 20 FROM gaps)
QUALIFY row_no <= shown"""

DATASET_SUMMARY = f"""
WITH {_AUDIT_CTES}
SELECT count(*) AS n_rows, {len(_COLUMNS)} AS n_columns,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM observations))
        AS n_duplicate_rows,
    count(DISTINCT country) AS n_countries, count(DISTINCT location_name) AS n_locations,
    (SELECT count(*) FROM missing WHERE n_missing > 0 AND column_name != 'obs_date')::INT AS n_columns_with_missing,
    min(last_updated) AS first_time, max(last_updated) AS last_time, count(DISTINCT obs_date) AS n_dates
FROM reports"""

STATION_COVERAGE_GAPS = """
SELECT station_id, obs_date + 1 AS gap_start,
    lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS n_missing_days
FROM station_days
QUALIFY n_missing_days > 0"""

COUNTRY_SPELLING_SUGGESTIONS = f"""
WITH names AS (
    SELECT country, n_rows, '  ' || lower(strip_accents(country)) || '  ' AS padded,
        list_distinct([substring(padded, place, 3) FOR place IN range(1, length(padded) - 1)]) AS grams
    FROM (
        SELECT country, count(*) AS n_rows
        FROM (SELECT {normalize_country_sql("o.country")} AS country FROM observations o) WHERE country != '' GROUP BY 1)),
candidates AS (
    SELECT a.country, b.country AS suggested_country, b.n_rows,
        len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
    FROM names a JOIN names b ON b.n_rows >= 20 * a.n_rows
    WHERE a.country NOT IN (SELECT country FROM country_aliases) AND similarity >= 0.5)
SELECT country, n.n_rows, count(suggested_country) AS n_candidates,
    first(suggested_country ORDER BY similarity DESC, c.n_rows DESC, suggested_country) AS suggested_country,
    max(similarity) AS similarity
FROM names n LEFT JOIN candidates c USING (country) GROUP BY 1, 2"""
