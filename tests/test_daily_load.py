"""Tests for the daily load against hand-computed results. All reports and exports are synthetic."""

import pytest

from skyledger.plans import daily_load
from skyledger.plans.cleaning_sql import DAILY_GLOBAL_MEANS
from skyledger.plans.daily_load import (
    append_new_exports,
    get_clean_table,
    compact_clean_table,
    read_clean_table,
)
from skyledger.sources.clustered import ClusteredTable
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.versioned import VersionedTable
from tests.support import assert_same_rows, day, run_sql, write_tables

HEADER = "country,last_updated,temperature_celsius,humidity\n"
EXPORTS = [
    # A duplicate of a historical report, a missing value, and an outlier in an unseen country.
    HEADER
    + f" Norlande,{day(0)} 12:00,10,\nNorland,{day(0)} 13:00,,\nAster,{day(1)} 12:00,40,120\n",
    # A duplicate of a new report, a row that matches a historical report only after imputation,
    # an invalid timestamp, and a line with too many fields.
    HEADER
    + f"Aster,{day(1)} 12:00,40,120\nNorland,{day(0)} 12:00,,\nAster,soon,1,\na,b,c,d,e\n",
]
# Historical temperatures are 10 to 14 degrees (median 12, outlier fences 5 and 19). Historical humidity is all null.
EXPECTED = [(day(0), 7, 2, 12.0, None), (day(1), 1, 1, 12.0, 100.0)]


def write_delivery(data_dir, *file_ids: int) -> str:
    base_row = {"country": "Norland", "last_updated": f"{day(0)} 12:00"}
    return write_tables(
        data_dir,
        observations=[
            base_row | {"temperature_celsius": float(degrees)}
            for degrees in range(10, 15)
        ],
        observation_files=[
            {"file_id": n, "file_name": f"{n}.csv", "csv_text": EXPORTS[n]}
            for n in file_ids
        ],
        country_aliases=[{"spelling": "Norlande", "country": "Norland"}],
        measure_bounds=[
            {"measure_name": "humidity", "lower_bound": 0, "upper_bound": 100}
        ],
    )


def collect_leading_columns(daily_df) -> list[tuple]:
    return sorted(row[:5] for row in daily_df.collect())


@pytest.mark.parametrize(
    "batches", [[(0, 1)], [(1,), (), (0, 1)]], ids=["at once", "in batches and again"]
)
def test_exports_are_cleaned_with_parameters_fitted_on_history(
    spark, tmp_path, batches
):
    output = OutputFolder(spark, tmp_path / "output")
    for batch_index, batch in enumerate(batches):
        daily_df = append_new_exports(
            spark, write_delivery(tmp_path / str(batch_index), *batch), output.path
        )
    assert collect_leading_columns(daily_df) == EXPECTED
    clean_df = read_clean_table(spark, output.path)
    assert set(clean_df.groupBy("country", "country_encoded").count().collect()) == {
        ("Aster", None, 1),
        ("Norland", 0, 7),
    }
    rejected = VersionedTable(
        spark, output.table_path("rejected_export_lines"), "file_id bigint, line string"
    )
    assert rejected.read().collect() == [(1, "a,b,c,d,e")]


@pytest.mark.parametrize(
    "is_complete", [False, True], ids=["while appending", "before the refresh"]
)
def test_retrying_failed_load_neither_loses_nor_duplicates_rows(
    spark, tmp_path, monkeypatch, is_complete
):
    data_dir = write_delivery(tmp_path / "data", 0, 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        if is_complete:
            patch.setattr(daily_load, "_refresh_days", lambda *_: 1 / 0)
        else:
            append_new_exports(spark, write_delivery(tmp_path / "history"), tmp_path)
            patch.setattr(ClusteredTable, "_commit", lambda *_: 1 / 0)
        append_new_exports(spark, data_dir, tmp_path)
    assert compact_clean_table(spark, tmp_path).count() == (8 if is_complete else 5)
    assert (
        collect_leading_columns(append_new_exports(spark, data_dir, tmp_path))
        == EXPECTED
    )


def test_compaction_is_transparent_to_readers_and_later_loads(spark, tmp_path):
    append_new_exports(spark, write_delivery(tmp_path / "first", 0), tmp_path)
    before = read_clean_table(spark, tmp_path).toArrow()
    after = compact_clean_table(spark, tmp_path).toArrow()
    assert_same_rows(after.drop_columns("file_no"), before.drop_columns("file_no"))
    assert (set(before["file_no"].to_pylist()), set(after["file_no"].to_pylist())) == (
        {1, 2},
        {1},
    )
    assert (
        collect_leading_columns(
            append_new_exports(spark, write_delivery(tmp_path / "all", 0, 1), tmp_path)
        )
        == EXPECTED
    )
    assert read_clean_table(spark, tmp_path, [day(1)]).count() == 1


def test_single_day_load_scans_only_matching_file(spark, tmp_path, monkeypatch):
    history = [
        {"last_updated": f"{day(i // 10)} 12:00", "humidity": float(i)}
        for i in range(400)
    ]
    append_new_exports(
        spark,
        write_tables(tmp_path / "history", observations=history),
        tmp_path,
        target_bytes=3200,
    )
    original_files = get_clean_table(OutputFolder(spark, tmp_path)).files()
    scanned = []
    original_scan = ClusteredTable._scan
    monkeypatch.setattr(
        ClusteredTable,
        "_scan",
        lambda table, files: scanned.extend(files) or original_scan(table, files),
    )
    export = {
        "file_id": 0,
        "file_name": "0.csv",
        "csv_text": f"{HEADER},{day(17)} 12:00,,171\n,{day(17)} 13:00,,1",
    }
    daily_df = append_new_exports(
        spark, write_tables(tmp_path / "new", observation_files=[export]), tmp_path
    )
    assert len(original_files) == 8 and [
        file for file in original_files if file in scanned
    ] == [original_files[3]]
    assert daily_df.where("n_new_reports > 0").select(
        "obs_date", "n_reports"
    ).collect() == [(day(17), 11)]


def test_means_are_unchanged_for_days_without_new_reports(spark, small_dir):
    daily = append_new_exports(spark, small_dir).toArrow().to_pandas()
    unchanged = daily[daily.n_new_reports == 0].drop(
        columns=["n_reports", "n_new_reports"]
    )
    before = run_sql(DAILY_GLOBAL_MEANS, small_dir).to_pandas()
    assert 0 < len(unchanged) < len(daily)
    assert_same_rows(
        *map(
            spark.createDataFrame,
            (unchanged, before[before.obs_date.isin(unchanged.obs_date)]),
        )
    )
