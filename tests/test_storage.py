from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from tests.comparing import to_normalized_rows
from wardlake.session import run_concurrently
from wardlake.storage import change_log
from wardlake.storage.change_log import (
    ADDED,
    CHANGE,
    HELD,
    REMOVED,
    STEP,
    ChangeLog,
    read_current_rows,
)
from wardlake.storage.lakehouse import WriterKind, Lakehouse
from wardlake.storage.scratch import materialize, get_checkpoint_dir
from wardlake.storage.tables import Table

BEDS = Table("gold", "beds", {"ward": "string", "beds": "int"}, key=("ward",))


def make_beds_df(spark, *rows):
    return spark.createDataFrame(list(rows), "ward string, beds int")


def changes(spark, *entries):
    return lambda: spark.createDataFrame(
        list(entries), f"ward string, beds int, {CHANGE} string"
    )


def inject_failure(df):
    return df.withColumn(
        "beds", raise_error(concat(lit("stopped at "), "ward")).cast("int")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_refreshes_catalog_table(spark, lake, file_format):
    lake = Lakehouse(
        spark,
        lake.root,
        namespace_prefix=lake.namespace_prefix,
        file_format=file_format,
    )
    lake.overwrite(BEDS, make_beds_df(spark, ("north", 1)))
    assert to_normalized_rows(spark.table(lake.catalog_name(BEDS))) == [("north", 1)]
    lake.overwrite(BEDS, make_beds_df(spark, ("south", 2)))
    assert (
        to_normalized_rows(lake.read(BEDS))
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == [("south", 2)]
    )


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    lake.overwrite(BEDS, make_beds_df(spark, ("north", 1)))
    with pytest.raises(Exception, match="stopped at"):
        lake.overwrite(BEDS, inject_failure(make_beds_df(spark, ("south", 2))))
    assert (
        to_normalized_rows(lake.read(BEDS))
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == [("north", 1)]
    )
    assert to_normalized_rows(
        lake.overwrite(BEDS, make_beds_df(spark, ("south", 2)))
    ) == [("south", 2)]


def test_unmanaged_files_are_never_overwritten(spark, lake, tmp_path):
    unmanaged_file = tmp_path / "lake/gold/beds/notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        lake.overwrite(BEDS, make_beds_df(spark))
    assert unmanaged_file.read_text() == "keep"


def test_full_rebuild_table_rejects_incremental_writes(spark, lake):
    lake.overwrite(BEDS, make_beds_df(spark))
    with pytest.raises(ValueError, match="kept by rebuilds"):
        ChangeLog(lake, BEDS, WriterKind.INCREMENTS).apply(0, changes(spark))


def test_two_lakehouses_cannot_share_a_namespace(spark, lake, tmp_path):
    lake.create_namespaces()
    with pytest.raises(ValueError, match="another namespace prefix"):
        Lakehouse(
            spark, str(tmp_path / "other"), namespace_prefix=lake.namespace_prefix
        ).create_namespaces()


@pytest.mark.parametrize("folder", ["lake", "Anne's lake 100%"])
def test_change_log_returns_current_rows_and_historical_states(
    spark, lake, tmp_path, folder
):
    lake = Lakehouse(
        spark, str(tmp_path / folder), namespace_prefix=lake.namespace_prefix
    )
    log = ChangeLog(lake, BEDS, WriterKind.INCREMENTS)
    log.apply(
        0, changes(spark, ("north", 1, ADDED), (None, 2, ADDED), ("west", 9, HELD))
    )
    log.apply(1, changes(spark))
    log.apply(
        2,
        changes(spark, ("north", 1, REMOVED), ("north", 3, ADDED), (None, 2, REMOVED)),
    )

    assert (
        to_normalized_rows(read_current_rows(lake, BEDS))
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == [("north", 3)]
    )
    assert to_normalized_rows(log.states().select(STEP, "beds")) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
        (2, 3),
    ]


def test_committed_step_is_skipped_and_uncommitted_step_is_overwritten(
    spark, lake, tmp_path
):
    ChangeLog(lake, BEDS, WriterKind.INCREMENTS).apply(
        0, changes(spark, ("north", 1, ADDED))
    )
    make_beds_df(spark, ("left over", 5)).write.parquet(
        str(tmp_path / f"lake/gold/beds_changes/{STEP}=1/{CHANGE}={ADDED}")
    )

    log = ChangeLog(lake, BEDS, WriterKind.INCREMENTS)
    log.apply(0, changes(spark, ("again", 1, ADDED)))
    assert (
        to_normalized_rows(log.rows())
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == [("north", 1)]
    )
    log.apply(1, changes(spark, ("south", 2, ADDED)))
    assert (
        to_normalized_rows(log.rows())
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == [("north", 1), ("south", 2)]
    )
    with pytest.raises(ValueError, match="needs step 2"):
        log.apply(3, changes(spark))


def test_scanned_partitions_and_scratch_space_stay_bounded(spark, lake, monkeypatch):
    monkeypatch.setattr(change_log, "FOLD_STEPS", 4)
    log = ChangeLog(lake, BEDS, WriterKind.INCREMENTS)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for step in range(50):
        changes_sql = f"VALUES ('ward {step % 3}', {step}, '{ADDED}'), ('ward {step % 3}', 0, '{REMOVED}')"
        log.apply(
            step,
            lambda: materialize(
                spark.sql(changes_sql).toDF(*BEDS.columns, CHANGE).coalesce(1), "beds"
            ),
        )

    assert (
        len({path.rpartition("/")[0] for path in log.rows().inputFiles()}) <= 2 * 4 + 1
    )
    assert log.live(ADDED, REMOVED, HELD).count() <= 2 * 4 + 3
    assert not list(checkpoint_dir.glob("*/beds-*"))
    expected = [("ward 0", 48), ("ward 1", 49), ("ward 2", 47)]
    assert (
        to_normalized_rows(read_current_rows(lake, BEDS))
        == to_normalized_rows(spark.table(lake.catalog_name(BEDS)))
        == expected
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert to_normalized_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        path.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_get_property(value: str) -> str:
        sc.setLocalProperty("ward", value)
        barrier.wait()
        return sc.getLocalProperty("ward")

    assert run_concurrently(
        spark,
        lambda: set_and_get_property("north"),
        lambda: set_and_get_property("south"),
    ) == ["north", "south"]
