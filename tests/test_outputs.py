from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from skyledger.runtime import get_shared_dir
from skyledger.sources import files
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.versioned import VersionedTable
from tests.support import assert_same_rows, read_report


def test_report_round_trips_nulls_and_special_characters(spark, tmp_path):
    labels = [
        "",
        None,
        " a, b ",
        '"',
        '""',
        "\\",
        "#x",
        "two\nlines",
        "cr\r\nlf",
        "\t\u00a0",
        "null",
        "クエ\U0001f30d",
    ]
    df = create_local_dataframe(
        spark,
        [(label, number) for number, label in enumerate(labels)],
        "label string, number int",
    )
    output = OutputFolder(spark, tmp_path)
    output.write_report("labels", df, order_by=["number"])
    assert_same_rows(output.read_report("labels", df.schema), df)


def test_reports_are_sorted_rounded_and_overwritten(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write_report("errors", spark.range(50).selectExpr("double(id) AS rmse"))
    errors_df = create_local_dataframe(spark, [(2 / 3,), (1 / 3,)], "rmse double")
    result_df = output.write_report(
        "errors", errors_df, order_by=["rmse"], decimals={"rmse": 2}
    )
    assert read_report(tmp_path, "errors") == [{"rmse": "0.33"}, {"rmse": "0.67"}]
    assert sorted(row.rmse for row in result_df.collect()) == [1 / 3, 2 / 3]


@pytest.fixture
def tens(spark, tmp_path) -> VersionedTable:
    df = spark.range(30).selectExpr("id", "'old' AS state")
    table = VersionedTable(
        spark, str(tmp_path / "table"), df.schema, period="id DIV 10"
    )
    assert not table.exists() and table.read().isEmpty()
    table.replace(df)
    return table


def test_merge_rewrites_only_affected_partitions(spark, tens):
    before = tens.current_folders()
    updates_df = create_local_dataframe(spark, [(15, "new"), (45, "new")], tens.schema)
    tens.merge(
        updates_df,
        lambda target, source: target.join(source, "id", "left_anti").unionByName(
            source
        ),
    )
    after = tens.current_folders()
    assert [
        partition
        for partition in sorted(after)
        if after[partition] != before.get(partition)
    ] == [1, 4]
    assert dict(tens.read().collect()) == dict.fromkeys(range(30), "old") | {
        15: "new",
        45: "new",
    }


def test_merge_writes_one_file_per_partition_and_can_empty_a_partition(spark, tens):
    updates_df = spark.range(0, 20, numPartitions=7).selectExpr("id", "'new' AS state")
    tens.merge(updates_df, lambda _, source: source.filter("id < 9"))
    assert dict(tens.read().collect()) == dict.fromkeys(
        range(9), "new"
    ) | dict.fromkeys(range(20, 30), "old")
    assert len(tens.read().inputFiles()) == 2
    assert [path[-18:] for path in tens.superseded_folders()] == [
        "v0000000000/part=0",
        "v0000000000/part=1",
    ]


def test_writer_expires_only_its_own_superseded_versions(spark, tens, tmp_path):
    writer = VersionedTable(spark, tens.path, tens.schema, period="id DIV 10")
    for batch in range(8):
        writer.replace(
            create_local_dataframe(spark, [(10 * (batch % 2), str(batch))], tens.schema)
        )
    assert [int(path.name[1:]) for path in sorted((tmp_path / "table").glob("*/"))] == [
        0,
        6,
        7,
        8,
    ]
    assert len(list((tmp_path / "table").glob("v0000000000/part=*"))) == 3
    assert dict(writer.read([0, 1]).collect()) == {0: "6", 10: "7"}


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tens, tmp_path):
    with pytest.raises(PySparkException):
        tens.replace(
            spark.range(30).selectExpr(
                "id", "IF(id = 29, raise_error('stopped'), 'new') AS state"
            )
        )
    spark.range(5).selectExpr("id", "'stray' AS state").write.parquet(
        f"{tens.path}/v0000000002/part=0"
    )
    assert dict(tens.read().collect()) == dict.fromkeys(range(30), "old")
    tens.replace(spark.range(30).selectExpr("id", "'new' AS state"))
    assert dict(tens.read().collect()) == dict.fromkeys(range(30), "new")


def test_reads_and_writes_do_not_list_earlier_versions(spark, tens, monkeypatch):
    patterns = []
    matching_paths = files.matching_paths
    monkeypatch.setattr(
        files,
        "matching_paths",
        lambda *args: patterns.append(args[1]) or matching_paths(*args),
    )
    for run in range(3):
        table = VersionedTable(spark, tens.path, tens.schema, period="id DIV 10")
        table.replace(create_local_dataframe(spark, [(0, str(run))], tens.schema))
        assert tens.read([0]).collect() == [(0, str(run))]
    assert patterns == [
        f"{tens.path}/v000000000{version}/part=*" for version in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "content",
    [None, "", "v00000", "v0000000000"],
    ids=["absent", "empty", "cut", "altered"],
)
def test_resolves_latest_version_with_missing_or_corrupt_pointer(
    spark, tens, tmp_path, content
):
    tens.replace(create_local_dataframe(spark, [(0, "new")], tens.schema))
    # Simulate a missing or corrupt pointer file.
    pointer = tmp_path / "table" / "_LATEST"
    pointer.unlink() if content is None else pointer.write_text(content)
    assert tens.read([0]).collect() == [(0, "new")]
    tens.replace(create_local_dataframe(spark, [(0, "newer")], tens.schema))
    assert (
        tens.read([0]).collect() == [(0, "newer")]
        and pointer.read_text() == "v0000000002"
    )


def test_failure_between_pointer_update_and_commit_marker_commits_nothing(
    spark, tens, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", raise_interrupted)
        tens.replace(create_local_dataframe(spark, [(0, "lost")], tens.schema))
    assert dict(tens.read().collect()) == dict.fromkeys(range(30), "old")
    tens.replace(create_local_dataframe(spark, [(0, "new")], tens.schema))
    assert (
        tens.read([0]).collect() == [(0, "new")]
        and tens.current_folders()[0] == "v0000000002/part=0"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
