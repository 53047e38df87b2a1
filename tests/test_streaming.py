"""Tests for streaming checkpoint recovery and handling of skewed station keys."""

import logging
import re
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.streaming import (
    forecasts,
    forecasts_sql,
    observations,
    observations_sql,
    stations,
    stations_sql,
)
from skyledger.streaming.skew import deduplicate_stream, join_lookup
from tests.awkward_tables import BAD_TIMES
from tests.support import assert_same_rows, run_sql

STREAMS = {
    observations.stream_clean_observations: (
        "observations",
        observations_sql.STREAM_CLEAN_OBSERVATIONS,
    ),
    observations.stream_daily_global_means: (
        "observations",
        observations_sql.STREAM_DAILY_GLOBAL_MEANS,
    ),
    stations.stream_temperature_alerts: (
        "station_updates",
        stations_sql.STREAM_TEMPERATURE_ALERTS,
    ),
    stations.stream_rolling_temperature: (
        "station_updates",
        stations_sql.STREAM_ROLLING_TEMPERATURE,
    ),
    forecasts.stream_forecast_errors: (
        "forecast_log",
        forecasts_sql.STREAM_FORECAST_ERRORS,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_exactly_once_after_uncommitted_batch_replay(
    spark, awkward_dir, tmp_path, job
):
    source, reference_sql = STREAMS[job]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    source_dir = data_dir / f"{source}.parquet"
    source_dir.mkdir()
    assert job(spark, data_dir, output_dir).isEmpty()

    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    first_indices, second_indices = np.array_split(
        np.random.default_rng(6).permutation(len(rows)), 2
    )
    pq.write_table(rows.take(first_indices), source_dir / "first.parquet")
    job(spark, data_dir, output_dir)

    # Delete the commit log entry to force a batch replay, simulating a crash between write and commit.
    commit_files = [
        *output_dir.glob("progress/*/commits/0"),
        *output_dir.glob("progress/*/commits/.0.crc"),
    ]
    assert commit_files
    for path in commit_files:
        path.unlink()
    pq.write_table(rows.take(second_indices), source_dir / "second.parquet")
    assert_same_rows(
        job(spark, data_dir, output_dir), run_sql(reference_sql, awkward_dir)
    )


def test_cleaning_stream_uses_single_query_with_rocksdb_state_store(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "skyledger"):
        observations.stream_clean_observations(spark, awkward_dir, tmp_path)
    (checkpoint_dir,) = (tmp_path / "progress").iterdir()
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert f"{len(BAD_TIMES)} reports have been dropped" in caplog.text


def test_deduplication_prefilters_on_keys_only_before_shuffle(spark, capsys):
    df = spark.range(9000, numPartitions=2).selectExpr(
        "id % 3 AS key", "string(id) AS payload"
    )
    deduplicated = deduplicate_stream(df, ["key"])
    deduplicated.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Filter") < plan.index("ArrowEvalPython")
    assert "payload" not in re.search("ArrowEvalPython.*", plan)[0]
    assert sorted(row.key for row in deduplicated.collect()) == [0, 1, 2]


def test_lookup_join_returns_same_rows_with_and_without_broadcast(spark):
    messages = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 7, id % 50) AS key")
    lookup = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    expected = messages.join(lookup, "key")
    assert_same_rows(join_lookup(messages, lookup, ["key"]), expected)
    assert_same_rows(join_lookup(messages, lookup, ["key"], broadcast_rows=0), expected)
