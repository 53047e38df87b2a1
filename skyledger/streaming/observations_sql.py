"""DuckDB SQL that reproduces the final output of the observation streams."""

from skyledger.columns import AUXILIARY_READINGS, MEASURES
from skyledger.plans.cleaning_sql import (
    CLIPPED_VALUE,
    DISTINCT_CTES,
    REPORTS_CTE,
    render_per_column,
)

STREAM_CLEAN_OBSERVATIONS = f"""
WITH {DISTINCT_CTES}
SELECT * REPLACE ({render_per_column(CLIPPED_VALUE + " AS {0}", ["latitude", "longitude", *MEASURES, *AUXILIARY_READINGS])})
FROM distinct_reports"""

STREAM_DAILY_GLOBAL_MEANS = f"""
WITH {REPORTS_CTE}
SELECT obs_date, count(*) AS n_reports, {render_per_column("avg(" + CLIPPED_VALUE + ") AS {0}", MEASURES)}
FROM reports WHERE obs_date IS NOT NULL GROUP BY obs_date"""
