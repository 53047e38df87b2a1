"""Upserts from update messages that insert or correct individual days of a series.

Stored rows carry the version of their source message, and the latest version always wins. Merging is therefore
idempotent and independent of message order and batching.
"""

from pyspark.sql import DataFrame

from skyledger.functions.sql import aggregate, with_columns
from skyledger.operators.features import LAGS, WINDOWS, add_lag_and_rolling_features
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

# Messages are ordered by these columns. Rows not created by a message have nulls, so any message supersedes them.
VERSION_FIELDS = {"received_at": "timestamp_ntz", "update_id": "bigint"}
# Number of subsequent rows whose lag and rolling features are affected by a changed value.
LOOKBACK_ROWS = max(*LAGS, *WINDOWS)


def with_null_version(daily_df: DataFrame) -> DataFrame:
    """Add null version columns to rows that predate any update message."""
    return with_columns(
        daily_df,
        {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in VERSION_FIELDS.items()
        },
    )


def has_row_key_sql(panel: Panel) -> str:
    """Return a SQL predicate that checks that a message's series keys and date are all non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in panel.row_key) + ")"


def get_latest_records(rows: DataFrame, panel: Panel) -> DataFrame:
    """Return the latest record per series and day. Partial aggregation prevents skew from hot keys."""
    payload_cols = [
        name for name in rows.columns if name not in (*panel.row_key, *VERSION_FIELDS)
    ]
    latest_df = aggregate(
        rows,
        panel.row_key,
        {"winner": f"max(struct({', '.join([*VERSION_FIELDS, *payload_cols])}))"},
    )
    return latest_df.select(*panel.row_key, "winner.*")


def upsert(stored_df: DataFrame, updates_df: DataFrame, panel: Panel) -> DataFrame:
    """Merge updates from ``get_latest_records`` into the stored rows, setting ``is_touched`` on their keys.

    Versions are compared only for keys present in the updates. All other rows go through a join but skip aggregation.
    """
    update_keys_df = updates_df.select(*panel.row_key)
    join_keys = list(panel.row_key)
    candidates_df = stored_df.join(update_keys_df, join_keys, "left_semi").unionByName(
        updates_df.select(stored_df.columns)
    )
    unchanged_df = stored_df.join(update_keys_df, join_keys, "left_anti").selectExpr(
        "*", "false AS is_touched"
    )
    return unchanged_df.unionByName(
        get_latest_records(candidates_df, panel).selectExpr("*", "true AS is_touched")
    )


def recompute_affected_features(
    stored_df: DataFrame, updates_df: DataFrame, panel: Panel
) -> DataFrame:
    """Upsert updates from ``get_latest_records`` and return affected rows with recomputed lag and rolling features.

    ``stored_df`` only needs to span ``LOOKBACK_ROWS`` rows before a series' first updated day to as many after its last.
    """
    merged_df = upsert(
        stored_df.select(*panel.row_key, panel.value, *VERSION_FIELDS),
        updates_df,
        panel,
    )
    numbered_df = with_columns(
        repartition_for_compute(merged_df, *panel.keys),
        {"position": f"row_number() {panel.in_order}"},
        {
            "since_touch": f"position - max(IF(is_touched, position, NULL)) {panel.in_order}"
        },
    )
    return (
        add_lag_and_rolling_features(numbered_df, panel)
        .filter(f"since_touch <= {LOOKBACK_ROWS}")
        .drop("is_touched", "position", "since_touch")
    )


def summarize_latest_windows(daily_df: DataFrame, panel: Panel, rows: int) -> DataFrame:
    """Summarize the latest ``rows`` days of each series, retaining them in ``window_days`` for the next merge."""
    ranked_df = with_columns(
        get_latest_records(daily_df, panel),
        {"age": f"row_number() {panel.ordered_by(f'{panel.date} DESC')}"},
    )
    agg_exprs = {
        "n_days": "int(count(*))",
        "last_date": f"max({panel.date})",
        "last_value": f"max_by({panel.value}, {panel.date})",
        "rolling_mean": f"avg({panel.value})",
        "rolling_std": f"coalesce(stddev({panel.value}), 0D)",
        "window_days": f"sort_array(collect_list(({panel.date}, {panel.value}, {', '.join(VERSION_FIELDS)})))",
    }
    return aggregate(ranked_df.filter(f"age <= {rows}"), panel.keys, agg_exprs)


def advance_windows(
    state_df: DataFrame, updates_df: DataFrame, panel: Panel, rows: int
) -> DataFrame:
    """Apply new update messages to the state from ``summarize_latest_windows``.

    Days that leave a window can never re-enter it, so they are evicted from the state.
    """
    keys = list(panel.keys)
    update_keys_df = updates_df.select(*keys).distinct()
    history_df = state_df.join(update_keys_df, keys, "left_semi").selectExpr(
        *keys, "inline(window_days)"
    )
    updated_state_df = summarize_latest_windows(
        history_df.unionByName(updates_df.select(*history_df.columns)), panel, rows
    )
    return state_df.join(update_keys_df, keys, "left_anti").unionByName(
        updated_state_df
    )
