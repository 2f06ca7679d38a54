"""Tests for KeyedTable batch updates, including interrupted writes and replays."""

import random

import pytest

from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.keys import Precedence
from parcelscope.sources.keyed_table import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    columns = {"k": "int", "v": "int"}
    return KeyedTable(
        spark, str(tmp_path), columns, ["k"], buckets=4, changes_per_rewrite=2
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_frame(
        spark, [{"k": k, "v": v} for k, v in pairs], "k int, v int"
    )


def test_matches_dict_across_upserts_deletes_and_compaction(table, rows, tmp_path):
    rng, expected = random.Random(4), {}
    assert table.read().collect() == []
    for version in range(7):
        changes = [
            (key, rng.choice([None, version])) for key in rng.sample(range(8), 4)
        ]
        expected |= dict(changes[1:])
        expected.pop(changes[0][0], None)
        table.apply(version, rows(*changes[1:]), clearing=rows(*changes[:2]))
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert (
        list(tmp_path.glob("*/rewritten")) and len(table.read().inputFiles()) <= 4 * 3
    )
    assert (
        dict(KeyedTable.open(table.spark, table.root, ["k"]).read().collect())
        == expected
    )


def test_uncommitted_version_is_ignored_and_can_be_retried(table, rows, tmp_path):
    table.replace(0, rows((1, 1)))
    rows((9, 9)).write.parquet(str(tmp_path / "0000000001-stopped/changes/_bucket=0"))
    assert table.read().collect() == [(1, 1)]
    table.apply(1, rows((2, 2)))
    assert sorted(table.read().collect()) == [(1, 1), (2, 2)]


def test_replayed_batch_reads_same_snapshot_and_is_idempotent(table, rows):
    precedence = Precedence(("v",), greatest_wins=True)
    table.replace(0, rows((1, 5), (2, 5)))
    for _ in range(2):
        upserts_df = table.improvements(
            1, rows((1, 6), (1, 7), (2, 5), (3, 1)), precedence
        )
        table.apply(1, upserts_df)
        assert sorted(upserts_df.collect()) == [(1, 7, (1, 5)), (3, 1, None)]
        assert sorted(table.read().collect()) == [(1, 7), (2, 5), (3, 1)]


def test_rejects_older_version(table, rows):
    table.replace(5, rows((1, 1)))
    with pytest.raises(ValueError, match="is at version 5"):
        table.apply(1, rows((2, 2)))


def test_single_key_reads_and_compacts_only_its_bucket(table, rows):
    table.replace(0, rows(*[(key, 0) for key in range(40)]))
    initial_files = set(table.read().inputFiles())
    (bucket_file,) = table.read(matching=rows((7, None))).inputFiles()
    for version in (1, 2, 3):
        table.apply(version, rows((7, version)))
    (compacted_file,) = table.read(matching=rows((7, None))).inputFiles()
    assert len(initial_files) == 4 and set(
        table.read().inputFiles()
    ) == initial_files - {bucket_file} | {compacted_file}
    assert dict(table.read().collect()) == dict.fromkeys(range(40), 0) | {7: 3}
