"""Tests for atomic table commits and exports, and snapshot isolation for readers."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.cli import main
from tallyhouse.session import get_shared_dir
from tallyhouse.sources.csv_export import (
    format_csv_record,
    get_latest_export_dir,
    export_csv,
)
from tallyhouse.sources.shop import Shop, create_snapshot
from tallyhouse.sources.store import TableStore, Write
from tests.support.results import assert_same_rows
from tests.support.tables import append_table_file, make_df, write_tables


@pytest.fixture
def store(spark, tmp_path, store_dir):
    """Return a new store seeded with three sellers."""
    seed_dir = write_tables(tmp_path / "origin", sellers=[(1, "a"), (2, "b"), (3, "c")])
    return TableStore(spark, store_dir, start_from=seed_dir)


def sellers(store, mode, *rows):
    return Write(
        mode,
        "sellers",
        make_df(store.spark, rows, "seller_id long, seller_name string"),
    )


def test_appends_upserts_and_deletes_apply_in_order_and_survive_compaction(
    spark, store
):
    store.commit(
        [
            sellers(store, "upsert", (1, "a2"), (4, "d")),
            sellers(store, "delete", (2, None)),
        ]
    )
    store.commit([sellers(store, "append", (2, "b2"), (5, "e"))])
    store.commit(
        [
            sellers(store, "upsert", (1, "a3"), (5, "e2")),
            sellers(store, "delete", (4, None)),
        ]
    )
    expected = [(1, "a3"), (2, "b2"), (3, "c"), (5, "e2")]
    assert_same_rows(TableStore(spark, store.root).read("sellers"), expected)

    assert store.compact() == ["sellers"]
    store.commit([sellers(store, "delete", (1, None))])
    assert len(store.files("sellers").folders) == 2
    assert_same_rows(TableStore(spark, store.root).read("sellers"), expected[1:])


def test_merge_recent_skips_large_older_directories(spark, store):
    bulk_rows = [(seller_id, f"seller {seller_id}") for seller_id in range(10, 5000)]
    store.commit([sellers(store, "append", *bulk_rows)])
    original_dirs = store.files("sellers").folders
    store.commit(
        [
            sellers(store, "delete", (1, ""), (2, "")),
            sellers(store, "upsert", (3, "c2")),
        ]
    )
    store.commit(
        [sellers(store, "append", (2, "x")), sellers(store, "upsert", (3, "c3"))]
    )
    store.merge_recent(max_folders=4)
    assert store.files("sellers").folders[:-1] == original_dirs
    store.commit([sellers(store, "upsert", (2, "y"))])
    assert_same_rows(
        TableStore(spark, store.root).read("sellers"), [(2, "y"), (3, "c3"), *bulk_rows]
    )


def test_readers_are_isolated_from_staged_writes_and_later_commits(spark, store):
    store.commit([sellers(store, "replace", (7, "old"))])
    staged = store.stage_all([sellers(store, "replace", (8, "new"))])
    reader = TableStore(spark, store.root)
    assert_same_rows(store.preview(staged).read("sellers"), [(8, "new")])
    store.publish(staged)
    assert_same_rows(reader.read("sellers"), [(7, "old")])
    assert_same_rows(TableStore(spark, store.root).read("sellers"), [(8, "new")])


def test_conflicting_commit_is_rejected(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.commit([sellers(store, "replace", (1, "first"))])
    with pytest.raises(FileExistsError):
        concurrent_writer.commit([sellers(store, "replace", (1, "second"))])
    assert_same_rows(TableStore(spark, store.root).read("sellers"), [(1, "first")])


def test_branched_store_does_not_modify_source(spark, store, tmp_path):
    store.commit([sellers(store, "delete", (1, None))])
    branch = TableStore(spark, str(tmp_path / "a branch"), start_from=store.root)
    branch.commit([sellers(store, "upsert", (1, "back"), (2, "b2"))])
    assert_same_rows(branch.read("sellers"), [(1, "back"), (2, "b2"), (3, "c")])
    assert_same_rows(
        TableStore(spark, store.root).read("sellers"), [(2, "b"), (3, "c")]
    )


def test_only_superseded_directories_are_listed_as_unused(store, capsys):
    store.commit([sellers(store, "upsert", (1, "a2"))])
    patch_dirs = store.files("sellers").patches
    assert store.unused_folders() == []
    assert main(["compact", store.root]) == 0
    reopened = TableStore(store.spark, store.root)
    reopened.stage(sellers(store, "append", (9, "not yet published")))
    capsys.readouterr()
    assert main(["unused", store.root]) == 0
    assert capsys.readouterr().out.splitlines() == patch_dirs


def test_snapshot_ignores_later_commits(spark, store):
    store.commit([sellers(store, "replace", (7, "old"))])
    snapshot_dir = create_snapshot(spark, store.root)
    store.commit([sellers(store, "append", (8, "new"))])
    assert_same_rows(TableStore(spark, snapshot_dir).read("sellers"), [(7, "old")])


def test_reading_unknown_or_missing_table_raises(spark, store, tmp_path):
    with pytest.raises(KeyError, match="no table 'nothing'"):
        store.read("nothing")
    with pytest.raises(FileNotFoundError, match="sellers.parquet"):
        TableStore(spark, str(tmp_path / "mistyped")).read("sellers")


def test_load_into_unversioned_directory_preserves_other_tables(spark, tmp_path):
    append_table_file(tmp_path, "categories", [(1, "Tea")])
    shop = Shop.for_load(spark, str(tmp_path))
    shop.commit([sellers(shop, "replace", (1, "a"))])
    reopened = Shop(spark, str(tmp_path))
    assert_same_rows(reopened.categories, [(1, "Tea")])
    assert reopened.products.isEmpty()


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///w/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///w"


def read_exported_files(export_dir):
    paths = [
        path
        for path in Path(urlparse(export_dir).path).iterdir()
        if path.name[0] not in "._"
    ]
    files = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files


def test_export_round_trips_with_a_header_in_every_file(spark, store_dir):
    texts = [
        "plain",
        " spaced ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "back\\slash",
        "#é🙂",
        "",
        None,
    ]
    df = make_df(spark, enumerate(texts), "id long, text string").toDF(
        "id", 'the.text, "quoted"'
    )
    files = read_exported_files(export_csv(df.repartition(30, "id"), store_dir))
    assert len(files) > 1 and all(lines[0] == df.columns for lines in files)
    expected = [(str(row_id), text or "") for row_id, text in enumerate(texts)]
    assert_same_rows([line for lines in files for line in lines[1:]], expected)


def test_exported_lines_match_formatted_csv_records(spark, store_dir):
    texts = ["#hash", " a ", 'q"', ",", "a\nb", "a\r\nb", "\\", "", None]
    df = make_df(spark, zip(texts, texts), "a string, b string").coalesce(1)
    (path,) = Path(urlparse(export_csv(df, store_dir)).path).glob("*.csv")
    lines = [
        "a,b",
        *(row[0] for row in df.select(format_csv_record(df.columns)).collect()),
    ]
    assert path.read_bytes().decode() == "".join(f"{line}\n" for line in lines)
    (single_column_rows,) = read_exported_files(export_csv(df.select("a"), store_dir))
    assert single_column_rows[1:] == [[text or ""] for text in texts]
    assert read_exported_files(export_csv(df.toDF("a", "A"), store_dir))[0][0] == [
        "a",
        "A_2",
    ]


def test_new_export_supersedes_previous_even_if_empty(spark, store_dir):
    with pytest.raises(FileNotFoundError):
        get_latest_export_dir(spark, store_dir)
    export_csv(spark.range(3), store_dir)
    export_csv(spark.range(0), store_dir)
    assert read_exported_files(get_latest_export_dir(spark, store_dir)) == [[["id"]]]
