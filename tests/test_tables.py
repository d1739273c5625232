from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from daymark.operators.frames import create_small_dataframe
from daymark.sources.storage import materialize, scratch_folder
from daymark.sources.tables import ColumnsChangedError, Table
from tests.datasets import jan, values


@pytest.fixture
def dated(spark, tmp_path) -> Table:
    table = Table(spark, tmp_path / "a table", dated_by="day")
    rows = [(jan(5), 1), (jan(40), 2), (jan(45), 3), (jan(70), 4), (None, 5)]
    table.replace(create_small_dataframe(spark, rows, "day date, value int"))
    return table


def test_staged_version_is_not_visible_until_published(spark, dated):
    staged_version = dated.stage(dated.read().where("value = 1"), source="test")
    assert (dated.read(staged_version).count(), dated.read().count()) == (1, 5)
    dated.publish(staged_version)
    assert (dated.read().count(), dated.note("source")) == (1, "test")


def test_publish_fails_on_concurrent_write_conflict(dated):
    stale_version = dated.stage_append(dated.read())
    dated.append(dated.read().limit(1))
    with pytest.raises(FileExistsError):
        dated.publish(stale_version)
    assert dated.read().count() == 6


def test_failed_write_leaves_table_unchanged(dated):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        dated.replace(dated.read().withColumn("value", 1 / (F.col("value") - 4)))
    assert (dated.current_number(), dated.read().count()) == (1, 5)


def test_rewrite_preserves_other_partitions_and_can_empty_target_partition(dated):
    recent_folders = dated.folders_since(jan(45))
    other_folders = set(dated.version().folders) - set(recent_folders)
    dated.publish(dated.stage_rewrite(recent_folders, lambda df: df.where("value = 2")))
    assert values(dated.read(), "value") == [(1,), (2,), (5,)]
    assert len(other_folders) == 2 and other_folders < set(dated.version().folders)
    assert dated.newest_day() == jan(40)
    assert dated.expired_folders(keep_versions=1) == recent_folders
    assert dated.expired_folders(keep_versions=2) == []


def test_folders_can_be_looked_up_by_key_or_date(spark, dated):
    keys_df = create_small_dataframe(spark, [(3,), (4,), (99,)], "value int")
    assert dated.folders_holding(keys_df) == dated.folders_since(jan(40))
    assert values(dated.read_folders(dated.folders_since(jan(70))), "value") == [(4,)]


def test_only_replace_allows_schema_changes(dated):
    extra_column_df = dated.read().withColumn("extra", F.lit("x"))
    with pytest.raises(ColumnsChangedError):
        dated.append(extra_column_df)
    with pytest.raises(ColumnsChangedError):
        dated.append(dated.read().withColumn("value", F.col("value").cast("bigint")))
    dated.replace(extra_column_df)
    assert dated.read().columns == ["day", "value", "extra"]


def test_earlier_version_can_be_restored(dated):
    original_rows = values(dated.read())
    dated.replace(dated.read().limit(0))
    assert dated.newest_day() is None
    dated.restore()
    assert (values(dated.read()), dated.current_number()) == (original_rows, 3)
    with pytest.raises(LookupError):
        dated.restore(9)


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id in range(1, 10):
        table.append(spark.range(batch_id, batch_id + 1), batch=batch_id)
        assert table.current_number() == batch_id
    table.compact()
    assert len(table.version().folders) == 1 and table.note("batch") == 9
    assert values(table.read()) == values(spark.range(1, 10))


def test_published_tables_are_readable_in_sql(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(3))
    warehouse.table("unpublished").stage(spark.range(3))
    warehouse.table("more_numbers").replace(spark.range(5))
    warehouse.register_for_sql()
    assert warehouse.names() == ["more_numbers", "numbers"]
    assert (
        spark.sql("SELECT * FROM more_numbers ANTI JOIN numbers USING (id)").count()
        == 2
    )


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = Path(urlparse(scratch_folder(spark)).path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.parent == Path(urlparse(checkpoint_dir).path)
    assert all(
        str(folder.parent) in file for file in materialize(spark.range(3)).inputFiles()
    )
