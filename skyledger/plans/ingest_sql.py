"""DuckDB reference query for column type inference on the CSV exports."""

_SPLIT_FIELDS_TEMPLATE = """list_transform(
    regexp_extract_all({0} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

EXPORT_COLUMN_TYPES = rf"""
WITH files AS (
    SELECT lines[2:] AS lines, {_SPLIT_FIELDS_TEMPLATE.format("translate(lower(lines[1]), ':.', '__')")} AS names
    FROM (SELECT regexp_split_to_array(csv_text, '\r?\n') AS lines FROM observation_files)),
records AS (
    SELECT names, {_SPLIT_FIELDS_TEMPLATE.format("line")} AS fields
    FROM (SELECT names, unnest(lines) AS line FROM files) WHERE line != ''),
cells AS (
    SELECT column_name, field, CASE
        WHEN coalesce(field, '') IN ('', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None') THEN 'missing'
        WHEN regexp_full_match(field, ' *[+-]?\d+ *') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN 'decimal'
        WHEN lower(field) IN ('true', 'false') THEN 'boolean'
        ELSE 'text' END AS kind
    FROM (SELECT unnest(names) AS column_name, unnest(fields) AS field FROM records WHERE len(fields) <= len(names))
    UNION ALL
    SELECT unnest(names), NULL, 'header' FROM files),
counts AS (
    SELECT column_name,
        count(*) FILTER (kind = 'header') AS n_files,
        count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'integer') AS n_integers,
        count(*) FILTER (kind = 'decimal') AS n_decimals,
        count(*) FILTER (kind = 'boolean') AS n_booleans,
        count(*) FILTER (kind = 'text') AS n_texts,
        min(field) FILTER (kind = 'text') AS least_text,
        n_integers + n_decimals + n_booleans + n_texts AS n_values
    FROM cells WHERE column_name != '' GROUP BY 1)
SELECT column_name,
    CASE n_values WHEN 0 THEN 'double' WHEN n_integers THEN 'bigint' WHEN n_integers + n_decimals THEN 'double'
        WHEN n_booleans THEN 'boolean' ELSE 'string' END AS inferred_type,
    n_files, n_missing, n_integers, n_decimals, n_booleans, n_texts,
    n_values - greatest(n_integers + n_decimals, n_booleans, n_texts) AS n_conflicts, least_text
FROM counts"""
