"""Tests that table commits are atomic and scratch space is allocated in the shared directory."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stallbook.model import BIGINT, ConstraintError, TableSpec
from stallbook.operators.constraints import require_unique
from stallbook.session import settings
from stallbook.storage.files import Location
from stallbook.storage.patches import to_patch
from stallbook.storage.scratch import discard, scratch_scope, stage
from stallbook.storage.table import MAX_PATCHES, Table
from tests.comparison import collect_sorted_rows

UNPARTITIONED_SPEC = TableSpec(
    "plain", {"id": BIGINT}, required=("id",), id_column="id"
)
PARTITIONED_SPEC = TableSpec(
    "by_tens", {"id": BIGINT}, id_column="id", partition_by="id div 10"
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_rejected_write_leaves_table_unchanged(spark, tmp_path):
    Table(spark, tmp_path, UNPARTITIONED_SPEC).overwrite(spark.range(3))
    with pytest.raises(ConstraintError, match="required columns"):
        Table(spark, tmp_path, UNPARTITIONED_SPEC).overwrite(
            spark.range(9).selectExpr("nullif(id, 4) as id")
        )
    assert ids(Table(spark, tmp_path, UNPARTITIONED_SPEC).read()) == [0, 1, 2]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Table(spark, tmp_path, UNPARTITIONED_SPEC)
    second_writer = Table(spark, tmp_path, UNPARTITIONED_SPEC)
    first_writer.overwrite(spark.range(2))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(spark.range(5))
    assert ids(Table(spark, tmp_path, UNPARTITIONED_SPEC).read()) == [0, 1]


def test_partition_overwrite_preserves_other_files_and_earlier_snapshots(
    spark, tmp_path
):
    table = Table(spark, tmp_path, PARTITIONED_SPEC)
    table.overwrite(spark.range(8, 22))
    snapshot_df = table.read()
    replaced_dirs = table.folders(["1", "2"])
    untouched_dirs = table.folders(["0"])
    table.replace_parts(["1", "2"], spark.range(15, 17))
    assert ids(table.read()) == [8, 9, 15, 16]
    assert ids(snapshot_df) == list(range(8, 22))
    assert table.folders(["0"]) == untouched_dirs
    assert table.superseded() == replaced_dirs

    table.replace_parts(["1"], spark.range(1))
    assert ids(Table(spark, tmp_path, PARTITIONED_SPEC).read()) == [0, 8, 9]
    assert table.folders(["0"])[:1] == untouched_dirs


def test_batch_replay_is_idempotent_even_after_compaction(spark, tmp_path):
    table = Table(spark, tmp_path, UNPARTITIONED_SPEC)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4):
        assert ids(table.before_batch(f"batch-{batch_id}")) == list(range(batch_id))
        table.add_batch(
            spark.range(batch_id, batch_id + 1), f"batch-{batch_id}", pack_every=2
        )
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    assert len(table.parts) == 3


def test_reverse_log_listing_skips_incomplete_entries(spark, tmp_path):
    log = Location(spark, tmp_path / "log")
    assert not list(log.entries_backwards())
    for name in ("0/1.json", "1/2.json", "1/3.json", "1/4.draft", "2/5.draft"):
        (log / name).write_text("")
    assert list(log.entries_backwards(".json")) == ["1/3.json", "1/2.json", "0/1.json"]
    with pytest.raises(FileExistsError):
        (log / "1/3.json").write_text("again")


def test_skips_incomplete_version_from_crashed_writer(spark, tmp_path):
    Table(spark, tmp_path, UNPARTITIONED_SPEC).overwrite(spark.range(2))
    Location(spark, tmp_path / "plain/versions/0000000/0000000002.json").write_text(
        '{"parts": '
    )
    table = Table(spark, tmp_path, UNPARTITIONED_SPEC)
    assert ids(table.read()) == [0, 1]
    table.overwrite(spark.range(3))
    assert ids(Table(spark, tmp_path, UNPARTITIONED_SPEC).read()) == [0, 1, 2]


def test_merge_on_read_matches_in_place_updates_across_compactions(spark, tmp_path):
    spec = TableSpec(
        "keyed",
        {"key": BIGINT, "value": BIGINT},
        key=("key",),
        partition_by="coalesce(key div 100, -1)",
    )
    table, expected, rng = (
        Table(spark, tmp_path, spec),
        dict.fromkeys(range(300), 0),
        random.Random(1),
    )
    table.overwrite(spark.range(300).selectExpr("id as key", "0 as value"))
    base_dirs, patch_counts = table.folders(), []
    for step in range(1, MAX_PATCHES + 4):
        keys = (
            rng.sample([None, 1, 2, 3, 150, 400, 401], 3)
            if step <= MAX_PATCHES + 2
            else range(80)
        )
        changes = {key: rng.choice([step, step, None]) for key in keys}
        assert table.folders() == base_dirs
        table.patch(
            to_patch(
                spark.createDataFrame(changes.items(), spec.schema),
                removed=F.isnull("value"),
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert Counter(
            collect_sorted_rows(Table(spark, tmp_path, spec).read())
        ) == Counter(expected.items())
        assert collect_sorted_rows(table.read(["4"])) == [
            (key, expected[key]) for key in (400, 401) if key in expected
        ]
        assert not any(
            path.endswith(tuple(table.patches)) for path in table.superseded()
        )
        patch_counts.append(len(table.patches))
    assert patch_counts == [*range(1, MAX_PATCHES + 1), 1, 2, 0]
    assert table.folders(["2"]) == base_dirs[2:]


@pytest.mark.parametrize(
    "write",
    [
        lambda table, make_df: table.overwrite(make_df(5, 15, 5)),
        lambda table, make_df: table.replace_parts(["1"], make_df(15, 5)),
        lambda table, make_df: table.append(make_df(200, 5)),
        lambda table, make_df: table.append(make_df(200, 200)),
        lambda table, make_df: table.patch(to_patch(make_df(5, 5))),
    ],
)
def test_all_write_modes_reject_duplicate_ids_before_commit(spark, tmp_path, write):
    spec = replace(PARTITIONED_SPEC, checks_ids=True)
    Table(spark, tmp_path, spec).overwrite(spark.range(30))
    with pytest.raises(ConstraintError, match="more than once"):
        write(
            Table(spark, tmp_path, spec),
            lambda *values: spark.tvf.explode(F.lit([*values])).toDF("id"),
        )
    assert ids(Table(spark, tmp_path, spec).read()) == list(range(30))


def test_rejects_duplicate_keys_unless_they_contain_null(spark):
    require_unique(
        spark.range(4).selectExpr("if(id < 2, null, id) as id"), ["id"], "plain"
    )
    with pytest.raises(ConstraintError, match="2 values"):
        require_unique(spark.range(4).selectExpr("id % 2 as id"), ["id"], "plain")


def test_scratch_scope_deletes_only_its_own_directories(spark, tmp_path):
    (tmp_path / "someone-else").mkdir()
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, checkpoint_conf):
        retained_df = stage(spark.range(2))
        initial_paths = set(tmp_path.iterdir())
        with scratch_scope():
            stage(spark.range(3))
            assert len(set(tmp_path.iterdir()) - initial_paths) == 1
    assert set(tmp_path.iterdir()) == initial_paths
    assert ids(retained_df) == [0, 1]


def test_discard_deletes_one_result_and_local_scratch_preserves_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    retained_df = stage(spark.range(2))
    discarded_df = stage(spark.range(3))
    files = [Location(spark, path) for path in discarded_df.inputFiles()]
    discard(discarded_df)
    assert files and not any(file.exists() for file in files)
    assert ids(retained_df) == [0, 1]
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
