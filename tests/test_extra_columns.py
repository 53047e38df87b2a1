"""Tests for column type inference and cleaning with undeclared columns, using synthetic CSV exports."""

import pytest

from skyledger.operators.extra_columns import resolve_extra_types
from skyledger.plans.cleaning_sql import CLEAN_OBSERVATIONS
from skyledger.plans.ingest import (
    clean_all_export_columns,
    export_column_types,
    ingest_observation_files,
)
from skyledger.plans.ingest_sql import EXPORT_COLUMN_TYPES
from skyledger.sources.column_types import merge_profiles, profile_columns
from skyledger.sources.csv_exports import split_file_table
from skyledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_input,
    read_report,
    read_output_table,
    run_sql,
    write_tables,
)

NOON_TIMESTAMP = "2021-01-01 12:00"
EXTRA_COLUMNS = ["extra_names", "extra_numbers", "extra_texts"]


def write_observation_files(path, *contents: str) -> str:
    files = [
        {"file_id": i, "file_name": f"{i}.csv", "csv_text": text}
        for i, text in enumerate(contents)
    ]
    return write_tables(path, observation_files=files)


def test_infers_types_from_all_values_across_files(spark, tmp_path):
    input_dir = write_observation_files(
        tmp_path,
        'Whole,Real,flag,mixed,void,\n+1,9223372036854775808,TRUE,1,NA,x\n" -7 ",2,false,true,None\n1,2,3,4,5,6,7\n',
        "mixed,real,whole,whole\r\n1e999, .5e1 ,n/a,x\r\n na,1.\r\n true\r\n",
        "only.header",
    )
    types_df = export_column_types(spark, input_dir)
    assert {row[0]: row[1:] for row in types_df.collect()} == {
        "whole": ("bigint", 2, 3, 2, 0, 0, 0, 0, None),
        "real": ("double", 2, 1, 1, 3, 0, 0, 0, None),
        "flag": ("boolean", 1, 0, 0, 0, 2, 0, 0, None),
        "mixed": ("string", 2, 0, 1, 0, 1, 3, 2, " na"),
        "void": ("double", 1, 2, 0, 0, 0, 0, 0, None),
        "only_header": ("double", 1, 0, 0, 0, 0, 0, 0, None),
    }
    expected = run_sql(
        f"FROM ({EXPORT_COLUMN_TYPES}) WHERE column_name != 'whole'", input_dir
    )
    assert_same_rows(types_df.filter("column_name != 'whole'"), expected)
    with pytest.raises(ValueError, match="6 undeclared columns"):
        resolve_extra_types(types_df, max_columns=5)


def test_merged_batch_profiles_match_full_profile(spark, small_dir):
    files_df = read_table(spark, small_dir, "observation_files")
    profiles = [
        profile_columns(*split_file_table(files_df.filter(f"file_id % 2 = {parity}")))
        for parity in (1, 0)
    ]
    assert_same_rows(
        merge_profiles(*profiles), profile_columns(*split_file_table(files_df))
    )


def test_extra_columns_are_cast_imputed_and_used_in_deduplication(spark, tmp_path):
    input_dir = write_observation_files(
        tmp_path / "data",
        f"last_updated,Serial,n_copies,obs_date,obs_date_\n{NOON_TIMESTAMP},{2**53 + 1},1,b\n{NOON_TIMESTAMP},2,2,a\n{NOON_TIMESTAMP},+2 ,02,a\n",
        f"last_updated,`is ok`,gain,serial\n{NOON_TIMESTAMP},True,1.5,NA\n{NOON_TIMESTAMP},NULL,,2\nsoon,false,99,\n{NOON_TIMESTAMP},1,2,3,4\n",
    )
    rows = (
        clean_all_export_columns(spark, input_dir, tmp_path)
        .select(EXTRA_COLUMNS)
        .collect()
    )
    assert [row.extra_names for row in rows] == [
        ["`is ok`", "gain", "n_copies", "obs_date", "obs_date_", "serial"]
    ] * 4
    assert sorted(
        (row.extra_numbers[2], row.extra_numbers, row.extra_texts) for row in rows
    ) == [
        (
            1.0,
            [None, 1.5, 1.0, None, None, 2.0**53],
            ["True", None, None, "b", None, None],
        ),
        *[
            (n, [None, 1.5, n, None, None, 2.0], ["True", None, None, "a", None, None])
            for n in (1.5, 1.5, 2)
        ],
    ]
    written = read_output_table(tmp_path, "clean_exports")
    assert written.column_names[-6:] == [
        "`is ok`",
        "gain",
        "n_copies",
        "obs_date__",
        "obs_date_",
        "serial",
    ]
    assert sorted(written["serial"].to_pylist()) == [2, 2, 2, 2**53 + 1]
    assert (
        len(read_output_table(tmp_path, "rejected_lines")) == 1
        and len(read_report(tmp_path, "export_column_types")) == 7
    )


def test_extra_columns_do_not_affect_cleaning_of_declared_columns(
    spark, small_dir, tmp_path
):
    rules = {
        name: read_input(small_dir, name).to_dict("records")
        for name in ("country_aliases", "measure_bounds")
    }
    observations = ingest_observation_files(spark, small_dir).toArrow().to_pylist()
    input_dir = write_tables(tmp_path, observations=observations, **rules)
    assert_same_rows(
        clean_all_export_columns(spark, small_dir).drop(*EXTRA_COLUMNS),
        run_sql(CLEAN_OBSERVATIONS, input_dir),
    )


def test_empty_input_yields_no_column_types_or_rows(spark, empty_dir):
    cleaned_df = clean_all_export_columns(spark, empty_dir)
    assert [dtype for _, dtype in cleaned_df.dtypes[-3:]] == [
        "array<string>",
        "array<double>",
        "array<string>",
    ]
    assert cleaned_df.isEmpty() and export_column_types(spark, empty_dir).isEmpty()
