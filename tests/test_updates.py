"""Tests that table updates are idempotent and independent of message batching and order."""

import datetime as dt

import pytest

from skyledger.operators.features import add_lag_and_rolling_features
from skyledger.operators.updates import VERSION_FIELDS, upsert
from skyledger.panel import STATIONS
from skyledger.plans import updates
from skyledger.plans.updates_sql import UPSERT_STATION_DAYS
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    read_input,
    read_output_table,
    run_sql,
    make_station_rows,
    table,
    write_tables,
)


@pytest.fixture
def deliveries(tmp_path) -> list[str]:
    """Return input directories for the newer half of the messages, the older half, and a replay of the older half."""
    tables = make_edge_case_tables()
    messages = sorted(
        tables.pop("station_updates"), key=lambda message: message["received_at"]
    )
    older_dir = write_tables(
        tmp_path / "older", **tables, station_updates=messages[:180]
    )
    return [
        write_tables(tmp_path / "newer", **tables, station_updates=messages[180:]),
        older_dir,
        older_dir,
    ]


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, deliveries, tmp_path
):
    for batch_dir in deliveries:
        stored = updates.upsert_station_days(spark, batch_dir, tmp_path / "output")
    assert_same_rows(stored, run_sql(UPSERT_STATION_DAYS, awkward_dir))


def test_updates_with_null_keys_are_quarantined(spark, awkward_dir, tmp_path):
    updates.upsert_station_days(spark, awkward_dir, tmp_path)
    has_null_key = (
        read_input(awkward_dir, "station_updates")[["station_id", "obs_date"]]
        .isna()
        .any(axis=1)
    )
    assert len(read_output_table(tmp_path, "unaddressed_updates")) == has_null_key.sum()


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, awkward_dir, deliveries, tmp_path
):
    for batch_dir in deliveries:
        updates.incremental_feature_refresh(spark, batch_dir, tmp_path / "output")
    output = OutputFolder(spark, tmp_path / "output")
    stored = updates.stored_features(
        read_table(spark, awkward_dir, "station_days"), output
    )
    merged = spark.createDataFrame(run_sql(UPSERT_STATION_DAYS, awkward_dir)).select(
        *STATIONS.row_key, STATIONS.value
    )
    assert_same_rows(
        stored.read().drop(*VERSION_FIELDS),
        add_lag_and_rolling_features(merged, STATIONS),
    )


def make_update_message(station_id: int, offset: int) -> dict:
    row_key = {"station_id": station_id, "obs_date": day(offset)}
    return {
        "update_id": 1,
        "received_at": dt.datetime(2025, 1, 1),
        "temperature_celsius": 99.0,
        **row_key,
    }


@pytest.fixture
def year_of_days() -> list[dict]:
    """Return rows for 2021: six stations with daily readings and one with a reading every ten days."""
    temperatures = [float(offset % 17) for offset in range(365)]
    rows = [
        row
        for station_id in range(6)
        for row in make_station_rows(station_id, temperatures)
    ]
    return rows + make_station_rows(6, temperatures)[::10]


@pytest.mark.parametrize(
    ("job", "open_table", "n_months"),
    [
        (updates.upsert_station_days, updates.stored_days, 1),
        (updates.incremental_feature_refresh, updates.stored_features, 2),
    ],
)
def test_single_update_rewrites_only_affected_partitions(
    spark, year_of_days, tmp_path, job, open_table, n_months
):
    data_dir = write_tables(
        tmp_path / "data",
        station_days=year_of_days,
        station_updates=[make_update_message(3, 160)],
    )
    stored = open_table(
        read_table(spark, data_dir, "station_days"),
        OutputFolder(spark, tmp_path),
        bucket_size=2,
    )
    paths_before = stored.current_folders()
    job(spark, data_dir, tmp_path)
    rewritten = {
        partition
        for partition, path in stored.current_folders().items()
        if path != paths_before[partition]
    }
    assert len(paths_before) >= 24 and len(rewritten) == n_months
    assert (
        stored.read().count() == len(year_of_days) > 6 * stored.read(rewritten).count()
    )


@pytest.mark.parametrize(
    ("station_id", "n_months"), [(3, 5), (6, 12)], ids=["dense", "sparse"]
)
def test_refresh_prunes_partitions_unless_series_is_sparse(
    spark, year_of_days, tmp_path, station_id, n_months
):
    stored = updates.stored_features(
        table(spark, "station_days", year_of_days), OutputFolder(spark, tmp_path)
    )
    context_df = updates.read_context_rows(
        stored, table(spark, "station_updates", [make_update_message(station_id, 160)])
    )
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in context_df.inputFiles()
                if "part=" in path
            }
        )
        == n_months
    )


def test_upsert_skips_aggregation_for_untouched_rows(spark, data_dir, capsys):
    updates_df = read_table(spark, data_dir, "station_updates")
    upsert(updates_df, updates_df, STATIONS).filter("NOT is_touched").explain()
    assert "Aggregate" not in capsys.readouterr().out
