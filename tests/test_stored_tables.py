from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name

from rowtrail import ConcurrentWrite, Source, Warehouse
from rowtrail.plans.maintenance import archive_closed
from rowtrail.plans.table_changes import insert_values, update_table, upsert_table
from rowtrail.sources.scratch import materialize, get_scratch_root
from rowtrail.sources.tables import MAX_FOLDERS, PART, RETENTION_HOURS, StoredTable
from rowtrail.sources.warehouse import MODEL, RAW, SNAPSHOT
from tests.samples import collect_multiset, inject_failure, override_spark_conf, table


def make_numbers_df(*values):
    return table("n INT", zip(values))


def test_failed_write_leaves_previous_revision_readable(warehouse):
    stored_table = warehouse.table(RAW, "numbers")
    stored_table.overwrite(make_numbers_df(1, 2))
    with pytest.raises(Exception, match="stopped by the test"):
        stored_table.overwrite(inject_failure(stored_table.read()))
    assert collect_multiset(
        warehouse.reopened().table(RAW, "numbers").read()
    ) == Counter([(1,), (2,)])


def test_write_is_visible_in_view_only_after_publish(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), "viewed")
    stored_table = warehouse.table(RAW, "numbers")
    stored_table.create("n INT")
    warehouse.publish_view(
        MODEL, "doubled", f"SELECT 2 * n AS m FROM {stored_table.name}"
    )
    draft = stored_table.draft(make_numbers_df(1))
    assert spark.table("viewed_model.doubled").isEmpty()
    stored_table.publish(draft)
    stored_table.append(make_numbers_df(2))
    assert collect_multiset(spark.table("viewed_model.doubled")) == Counter(
        [(2,), (4,)]
    )


def test_rejects_concurrent_write(warehouse):
    first_writer = warehouse.table(RAW, "numbers")
    second_writer = warehouse.table(RAW, "numbers")
    stale_draft = second_writer.draft(make_numbers_df(2))
    first_writer.overwrite(make_numbers_df(1))
    with pytest.raises(ConcurrentWrite):
        second_writer.publish(stale_draft)
    assert collect_multiset(second_writer.read()) == {(1,): 1}


def test_write_replaces_only_specified_partitions_and_allows_new_columns(warehouse):
    stored_table = warehouse.table(RAW, "divided")
    stored_table.overwrite(
        table(f"n INT, {PART} STRING", [(1, "a"), (2, "b"), (3, "c")])
    )
    stored_table.publish(
        stored_table.draft(
            table(f"n INT, note STRING, {PART} STRING", [(4, "new", "b")]),
            replacing=["a"],
        )
    )
    assert collect_multiset(warehouse.spark.table(stored_table.name)) == Counter(
        [(2, None), (3, None), (4, "new")]
    )
    assert collect_multiset(stored_table.read(["b"]), "n") == Counter([(2,), (4,)])


def test_append_casts_rows_to_table_schema(warehouse):
    stored_table = warehouse.table(RAW, "numbers")
    stored_table.overwrite(table("n BIGINT", [(2**40,)]))
    stored_table.append(make_numbers_df(1))
    assert collect_multiset(stored_table.read()) == Counter([(2**40,), (1,)])


def test_old_revision_stays_readable_until_retention_expires(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "retained")
    warehouse.table(RAW, "numbers").overwrite(make_numbers_df(1))
    stored_table = warehouse.table(RAW, "numbers")
    stored_table.overwrite(make_numbers_df(2))
    old_revision_df = stored_table.read()
    for value in range(3, 6):
        stored_table.overwrite(make_numbers_df(value))
    assert (
        collect_multiset(old_revision_df) == {(2,): 1}
        and not stored_table.expired_locations()
    )

    with override_spark_conf(spark, {RETENTION_HOURS: "0"}):
        stored_table.overwrite(make_numbers_df(6))
    # The first folder has also expired, but is not deleted because another writer created it.
    assert sorted(
        folder.name[0] for folder in tmp_path.glob("raw/numbers/[0-9]-*")
    ) == ["1", "5", "6"]
    assert [
        Path(location).name[0] for location in stored_table.expired_locations()
    ] == ["1"]
    (external_table_name,) = [
        entry.name
        for entry in spark.catalog.listTables("retained_raw")
        if entry.tableType == "EXTERNAL"
    ]
    assert spark.sql(f"SHOW PARTITIONS retained_raw.{external_table_name}").count() == 2


def test_append_compaction_bounds_folder_count_and_skips_large_folders(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite(make_numbers_df(*range(1000)))
    large_folders = stored_table.latest.folders()
    for value in range(1000, 1000 + MAX_FOLDERS + 1):
        stored_table.append(make_numbers_df(value))
    assert len(stored_table.latest.folders()) < MAX_FOLDERS and set(
        large_folders
    ) < set(stored_table.latest.folders())
    assert collect_multiset(stored_table.read()) == Counter(zip(range(value + 1)))


def test_compaction_merges_folders_and_preserves_rows_and_progress(warehouse):
    stored_table = warehouse.quarantine("numbers")
    for value in range(3):
        stored_table.add_once(make_numbers_df(value), "batch", value)
    stored_table.consolidate()
    assert len(stored_table.latest.folders()) == 1 and stored_table.has_reached(
        "batch", 2
    )
    assert collect_multiset(warehouse.spark.table(stored_table.name)) == Counter(
        zip(range(3))
    )


def test_register_does_not_replace_managed_table(warehouse):
    table_name = warehouse.qualified_name(RAW, "managed")
    make_numbers_df(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="owns its files"):
        warehouse.register(RAW, Source("managed", "n INT"), warehouse.root)
    assert collect_multiset(warehouse.spark.table(table_name)) == {(1,): 1}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = (
        materialize(make_numbers_df(1), "trial")
        .filter("n = 1")
        .select(input_file_name())
        .first()
    )
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_source_reads_non_default_file_formats(spark, tmp_path, file_format):
    source = Source("numbers", "n INT", file_format)
    make_numbers_df(1, 2).write.save(source.location(str(tmp_path)), file_format)
    assert collect_multiset(source.read(spark, str(tmp_path))) == Counter([(1,), (2,)])


def test_cast_failures_are_quarantined_with_raw_values(warehouse):
    stored_table = warehouse.table(RAW, "typed")
    quarantine = warehouse.quarantine("typed")
    stored_table.create("n INT, day DATE")
    # Synthetic malformed input.
    raw_rows = [(" 1", "2023-01-31"), (None, None), ("1x ", "2023-01-31"), ("2", "")]
    insert_values(stored_table, table("a STRING, b STRING", raw_rows), quarantine)
    assert collect_multiset(stored_table.read(), "n") == Counter([(1,), (None,)])
    assert collect_multiset(quarantine.read()) == Counter(
        [("1x ", "2023-01-31", "invalid_n"), ("2", "", "invalid_day")]
    )


def test_update_evaluates_all_assignments_against_original_row(warehouse):
    stored_table = warehouse.table(RAW, "pairs")
    stored_table.seed(table("a INT, b INT", [(1, 2), (4, 3), (None, 5)]))
    update_table(stored_table, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert collect_multiset(stored_table.read()) == Counter([(2, 1), (4, 3), (None, 5)])


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(warehouse):
    stored_table = warehouse.table(RAW, "pairs")
    stored_table.seed(table("k INT, v INT", [(1, 1), (1, 2), (2, 2), (None, 3)]))
    batch_df = table(
        "k INT, v INT", [(1, None), (1, None), (2, 8), (2, 9), (3, 3), (None, 4)]
    )
    for _ in range(2):
        upsert_table(stored_table, batch_df, ["k"], warehouse.quarantine("pairs"))
        assert collect_multiset(stored_table.read()) == Counter(
            [(1, None), (2, 2), (3, 3), (None, 3)]
        )


def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    warehouse, monkeypatch
):
    history = warehouse.history("status")
    archive = warehouse.table(SNAPSHOT, "archive")
    valid_to_by_id = {
        "a": datetime(2022, 1, 5),
        "b": datetime(2022, 2, 5),
        "c": datetime(2022, 2, 25),
        "d": None,
    }
    history.seed(table("scd_id STRING, valid_to TIMESTAMP_NTZ", valid_to_by_id.items()))

    def simulate_crash(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "publish", simulate_crash)
        archive_closed(history, archive, datetime(2022, 2, 10))
    assert history.read().count() == 4
    for _ in range(2):
        archive_closed(history, archive, datetime(2022, 3, 1))
        assert collect_multiset(archive.read(), "scd_id") == Counter(zip("abc"))
        assert collect_multiset(history.read(), "scd_id") == {("d",): 1}
    assert (
        len({Path(file_path).parent for file_path in archive.read().inputFiles()}) == 2
    )
