"""Tests for file pruning and compaction in date-clustered tables."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.sources.clustered import (
    ClusteredTable,
    DataFile,
    split_into_files,
    plan_compaction,
)
from tests.support import assert_same_rows, day

SCHEMA = "id bigint, obs_date date, payload binary"
TARGET_BYTES = 128_000


def make_rows(spark, ids: range, offset_expr: str):
    """Build rows of about 64 bytes each. ``offset_expr`` is a SQL expression over ``id`` giving the day offset."""
    payload = "unhex(left(sha2(string(id), 512), 112)) AS payload"
    return spark.range(ids.start, ids.stop).selectExpr(
        "id", f"DATE '{day(0)}' + int({offset_expr}) AS obs_date", payload
    )


@pytest.fixture
def stored(spark, tmp_path) -> ClusteredTable:
    """Create a table with 100 days of 100 rows each, stored in five files."""
    table = ClusteredTable(spark, str(tmp_path / "table"), SCHEMA, TARGET_BYTES)
    table.append(make_rows(spark, range(10_000), "id % 100"))
    return table


def get_date_ranges(files: list[DataFile]) -> list[tuple]:
    return sorted((min(file.rows_by_day), max(file.rows_by_day)) for file in files)


def test_read_prunes_files_by_date(spark, stored):
    assert get_date_ranges(stored.files()) == [
        (day(start), day(start + 19)) for start in range(0, 100, 20)
    ]
    assert all(
        0.75 * TARGET_BYTES < file.n_bytes < 1.25 * TARGET_BYTES
        for file in stored.files()
    )
    stored.append(make_rows(spark, range(2), "99 * id"))
    results = [stored.read(days) for days in ([day(50)], [day(0)], [day(200)], [])]
    assert [(len(df.inputFiles()), df.count()) for df in results] == [
        (1, 100),
        (2, 101),
        (0, 0),
        (0, 0),
    ]
    assert len(stored.read(first_load=1).inputFiles()) == 1


def test_compaction_rewrites_only_files_overlapping_new_loads(spark, stored):
    original_files = stored.files()
    for load in range(3):
        stored.append(make_rows(spark, range(4), f"IF(id = 0, 25, {100 + load})"))
    before = stored.read().drop("file_name")
    merged, written = stored.compact()
    assert [file for file in original_files if file in merged] == [
        original_files[1]
    ] and (len(merged), len(written)) == (4, 2)
    assert all(
        earlier[1] < later[0]
        for earlier, later in pairwise(get_date_ranges(stored.files()))
    )
    assert_same_rows(stored.read().drop("file_name"), before)
    assert sorted(path.rpartition("/")[2] for path in stored.unused_files()) == sorted(
        f.file_name for f in merged
    )
    assert stored.compact() == ([], [])


def test_compaction_shuffles_only_new_rows_when_load_spans_all_dates(
    spark, stored, monkeypatch
):
    stored.append(make_rows(spark, range(10_000, 10_300), "id % 100"))
    before = stored.read().drop("file_name")
    shuffled_counts = []
    original_repartition = type(before).repartitionById

    def repartition_spy(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(before), "repartitionById", repartition_spy)
    merged, _ = stored.compact()
    assert len(merged) == 6 and shuffled_counts == [300]
    assert all(
        earlier[1] < later[0]
        for earlier, later in pairwise(get_date_ranges(stored.files()))
    )
    assert_same_rows(stored.read().drop("file_name"), before)


def test_skewed_date_is_split_and_its_full_files_are_not_rewritten(spark, stored):
    stored.append(make_rows(spark, range(20_000), "30"))
    stored.compact()
    hot_files = [file for file in stored.files() if day(30) in file.rows_by_day]
    assert len(hot_files) >= 9 and all(
        len(file.rows_by_day) == 1 and file.n_bytes < 1.5 * TARGET_BYTES
        for file in hot_files
    )
    stored.append(make_rows(spark, range(5), "30"))
    merged, _ = stored.compact()
    assert (
        sum(file.n_bytes for file in merged) < TARGET_BYTES / 2
        and stored.read([day(30)]).count() == 20_105
    )


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    spark, stored, monkeypatch
):
    stored.append(make_rows(spark, range(4), "25"))
    files = stored.files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("skyledger.sources.files.publish_text", lambda *_: 1 / 0)
        stored.compact()
    reopened = ClusteredTable(spark, stored.path, SCHEMA, TARGET_BYTES)
    assert reopened.files() == files and len(reopened.unused_files()) == 1
    reopened.compact()
    assert len(reopened.files()) == 5 and reopened.read().count() == 10_004


def test_empty_first_load_is_recorded_and_null_dates_are_rejected(spark, tmp_path):
    table = ClusteredTable(spark, str(tmp_path), SCHEMA)
    assert table.compact() == ([], [])
    for ids in (range(0), range(0), range(1)):
        table.append(make_rows(spark, ids, "0"))
    assert [row.load for row in table.read().collect()] == [1]
    with pytest.raises(ValueError, match="1 rows have no obs_date"):
        table.append(make_rows(spark, range(1), "NULL"))


@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 12).map(day), st.integers(1, 150), min_size=1, max_size=4
        ),
        max_size=8,
    )
)
def test_planned_files_overlap_only_on_dates_exceeding_target_size(row_counts_by_file):
    files = [
        DataFile(str(i), "", sum(counts.values()), 0, counts)
        for i, counts in enumerate(row_counts_by_file)
    ]
    merged, segments = plan_compaction(files, 100)
    assert sum(segments, Counter()) == sum(
        (Counter(file.rows_by_day) for file in merged), Counter()
    )
    written = [
        (days[0], days[-1])
        for segment in segments
        for days, n in split_into_files(segment, 100)
        for _ in range(n)
    ]
    day_bytes = sum(map(Counter, row_counts_by_file), Counter())
    for earlier, later in pairwise(
        sorted(
            written + get_date_ranges([file for file in files if file not in merged])
        )
    ):
        assert earlier[1] < later[0] or (
            len({*earlier, *later}) == 1 and day_bytes[later[0]] > 100
        )
