"""Tests that table writes are atomic and that scratch data stays in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    interrupted_at,
    count_written_rows,
)
from touchledger.runtime.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from touchledger.sources.schemas import CORE_TABLES, COSTS, REPORT, SESSIONS, WEIGHTS
from touchledger.sources.store import TableStore

STORED_ROWS = [("a", "x", 0.5), ("a", "y", 0.5), ("b", "z", 1.0)]


@pytest.fixture
def weights(spark, store):
    store.replace(WEIGHTS, create_df(spark, WEIGHTS, STORED_ROWS))
    return lambda *rows: create_df(spark, WEIGHTS, rows)


def test_upsert_replaces_all_rows_of_matching_conversion_only(store, weights):
    store.upsert(WEIGHTS, weights(("a", "x", 1.0)))
    assert_same_rows(store.read(WEIGHTS), [("a", "x", 1.0), ("b", "z", 1.0)])


def test_empty_upsert_is_noop(store, weights):
    store.upsert(WEIGHTS, weights())
    assert_same_rows(store.read(WEIGHTS), STORED_ROWS)


def test_upsert_deletes_explicit_key_without_new_rows_and_allows_reinsert(
    store, weights
):
    store.upsert(WEIGHTS, weights(), keys=weights(("b", "", 0.0)))
    assert_same_rows(store.read(WEIGHTS), STORED_ROWS[:2])
    store.append(WEIGHTS, weights(("b", "w", 1.0)))
    assert_same_rows(store.read(WEIGHTS), [*STORED_ROWS[:2], ("b", "w", 1.0)])


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    store, weights, write
):
    with interrupted_at(WEIGHTS):
        getattr(store, write)(WEIGHTS, weights(("c", "x", 1.0)))
    assert_same_rows(store.read(WEIGHTS), STORED_ROWS)
    getattr(store, write)(WEIGHTS, weights(("c", "x", 1.0)))
    assert_same_rows(
        store.read(WEIGHTS),
        [("c", "x", 1.0), *([] if write == "replace" else STORED_ROWS)],
    )


def test_upserts_write_only_deltas_until_compaction(spark, store, weights):
    for upsert_count in range(1, 19):
        store.upsert(WEIGHTS, weights(("a", f"s{upsert_count}", 1.0)))
        assert (
            count_written_rows(store.root, WEIGHTS) == len(STORED_ROWS) + upsert_count
        )
    assert_same_rows(
        spark.read.parquet(store.compact(WEIGHTS)), [("a", "s18", 1.0), ("b", "z", 1.0)]
    )
    assert len(store.superseded(WEIGHTS)) == 19 and all(
        Path(folder).exists() for folder in store.superseded(WEIGHTS)
    )


def test_upsert_does_not_copy_source_table(spark, shop_store):
    shop_store.upsert(COSTS, COSTS.empty(spark))
    assert shop_store.writes(COSTS) == count_written_rows(shop_store.root, COSTS) == 0
    shop_store.upsert(COSTS, create_df(spark, COSTS, [("e1", 7.0)]))
    assert count_written_rows(shop_store.root, COSTS) == 1
    with pytest.raises(FileNotFoundError, match="input folder"):
        TableStore(spark, shop_store.root).read(COSTS)


def test_drop_superseded_deletes_only_folders_written_by_same_store_instance(
    spark, store, weights
):
    reopened_store = TableStore(spark, store.root)
    reopened_store.upsert(WEIGHTS, weights(("a", "x", 1.0)))
    reopened_store.compact(WEIGHTS)
    assert [
        Path(folder).name for folder in reopened_store.drop_superseded(WEIGHTS)
    ] == ["000000001"]
    assert_same_rows(reopened_store.read(WEIGHTS), [("a", "x", 1.0), ("b", "z", 1.0)])


def test_upsert_updates_store_without_modifying_source_table(spark, shop, shop_store):
    shop_store.upsert(COSTS, create_df(spark, COSTS, [("e1", 7.0)]))
    assert dict(shop_store.read(COSTS).collect()) == {
        **dict(shop.costs.collect()),
        "e1": 7.0,
    }
    assert dict(shop.costs.collect())["e1"] == 4.0


def test_create_missing_preserves_data_and_is_idempotent(shop_store):
    shop_store.create_missing(CORE_TABLES)
    files = set(Path(shop_store.root).rglob("*"))
    shop_store.create_missing(CORE_TABLES)
    assert set(Path(shop_store.root).rglob("*")) == files
    assert shop_store.read(SESSIONS).count() == 7
    assert shop_store.has(REPORT) and shop_store.read(REPORT).dtypes == list(
        REPORT.types.items()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark, "kept")
    with scratch_scope(spark):
        scoped_folder = create_scratch_folder(spark, "freed")
        assert (
            scoped_folder.startswith(spark.conf.get(CHECKPOINT_SETTING))
            and Path(scoped_folder).exists()
        )
    assert Path(outer_folder).exists() and not Path(scoped_folder).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
