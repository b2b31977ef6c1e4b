"""Tests for file storage, databases and keyed tables. All text and credentials are synthetic."""

import json
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from staylens.sources import files, keyed_table
from staylens.sources.keyed_table import KeyedTable, add_up
from staylens.sources.settings import load_databases
from staylens.sources.stores import Database, ParquetStore, write_parquet
from staylens.workspace import (
    checkpoint,
    released_afterwards,
    get_shared_folder,
    stored,
)
from tests.support.by_hand import read_records
from tests.support.compare import assert_same_rows
from tests.support.session import session_settings
from tests.support.tables import create_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  a ",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "a\n\nb",
        "\t",
        '"',
        '""',
        '"a"',
    ),
    *(
        ' "a" ',
        '"\n"',
        "\\",
        'a\\"',
        "#x",
        "\ufeffa",
        "a\x00b",
        "null",
        "😊",
        "long, " * 9000,
    ),
]


@pytest.mark.parametrize("limit, expected", [(None, 9), (4, 4), (1, 1)])
def test_write_parquet_overwrites_and_respects_file_limit(
    spark, tmp_path, limit, expected
):
    for row_count in (500, 90):
        write_parquet(spark.range(row_count, numPartitions=9), f"{tmp_path}/out", limit)
    assert len(list(tmp_path.glob("out/*.snappy.parquet"))) == expected
    assert spark.read.parquet(f"{tmp_path}/out").count() == 90


@pytest.mark.parametrize("write", [write_parquet])
def test_write_does_not_overwrite_non_table_paths(spark, tmp_path, write):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(path))
    assert notes_file.read_text() == "keep me"


@pytest.mark.parametrize("split_by", [None, "id", "day", "text"])
def test_database_round_trip_preserves_rows_and_types(spark, as_if_large, split_by):
    timestamp = datetime(2024, 9, 29, 2, 30, 0, 123456)
    rows = [
        (n * 10**10 - 50, date(2024, 1, n + 1), timestamp, n % 2 == 0, n / 7, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 6]
    schema = "id bigint, day date, at timestamp_ntz, flag boolean, position double, text string"
    df = create_df(spark, schema, rows)
    database = Database.embedded(spark)
    database.replace("things", df.limit(3))
    database.replace("things", df)
    loaded_df = database.read("things", split_by)
    assert loaded_df.dtypes == df.dtypes
    assert_same_rows(loaded_df, rows)
    partition_count = loaded_df.select(spark_partition_id()).distinct().count()
    assert partition_count == (database.readers if split_by in ("id", "day") else 1)


def test_table_is_reloaded_when_task_retry_inserts_duplicates(spark, monkeypatch):
    original_write = Database._write
    copies = iter([2, 1])

    def write_with_duplicates(database, name, df):
        original_write(
            database,
            name,
            df.selectExpr(f"explode(array_repeat(id, {next(copies)})) AS id"),
        )

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database = Database.embedded(spark)
    database.replace("things", spark.range(3))
    assert_same_rows(database.read("things"), [(0,), (1,), (2,)])


def test_credentials_load_from_config_and_are_hidden_from_repr(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("RESULTS_PASSWORD", "made-up-secret")
    config_path = tmp_path / "databases.yaml"
    config_path.write_text(
        "staging: {url: 'jdbc:example:one', user: loader, password: 0123, writers: 2}\n"
        "results: {url: 'jdbc:example:two', password: {env: RESULTS_PASSWORD}}\n"
    )
    databases = load_databases(spark, str(config_path))
    assert databases["staging"].properties == {"user": "loader", "password": "0123"}
    assert databases["staging"].writers == 2
    assert databases["results"].properties == {"password": "made-up-secret"}
    assert "made-up-secret" not in repr(databases)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        conf={"spark.checkpoint.dir": f"file://{tmp_path}/"},
    )
    get_shared_folder(spark)
    shared_dir = get_shared_folder(session)
    assert (
        shared_dir.startswith(f"file:{tmp_path}/")
        and get_shared_folder(session) == shared_dir
    )


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    existing_df = stored(spark.range(3), "earlier")
    with released_afterwards(spark):
        assert checkpoint(stored(existing_df, "own")).count() == 3
        shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
        assert len(list(shared_dir.iterdir())) == 2
    assert not shared_dir.exists() and checkpoint(existing_df).count() == 3


class TestKeyedTable:
    SCHEMA = "key bigint, total bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        partition_expr = "coalesce(key % 3, 0)"
        return KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], partition_expr, add_up
        )

    def add(self, table, batch_id, *rows):
        table.upsert(create_df(table.spark, self.SCHEMA, rows), batch_id)

    def test_upsert_is_idempotent_per_batch_id(self, table):
        assert not table.exists() and table.read().count() == 0
        self.add(table, 0, (1, 1), (None, 5))
        self.add(table, 1, (1, 10), (4, 2), (None, 1))
        self.add(table, 1, (1, 10), (4, 2), (None, 1))
        assert_same_rows(table.read(), [(1, 11), (4, 2), (None, 6)])

    def test_file_count_is_bounded_and_unchanged_partitions_keep_files(
        self, table, tmp_path
    ):
        self.add(table, 0, (1, 1), (2, 1))
        unchanged_files = set(tmp_path.glob("data/part=2/**/*.parquet"))
        for batch_id in range(1, 12):
            self.add(table, batch_id, (1, 1))
        assert set(tmp_path.glob("data/part=2/**/*.parquet")) == unchanged_files
        assert len(list(tmp_path.glob("data/part=1/**/*.parquet"))) <= 5
        assert_same_rows(table.read(), [(1, 12), (2, 1)])

    def test_small_upserts_do_not_rewrite_files_and_reads_prune_partitions(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"], "key % 3")
        table.upsert(spark.range(30_000).selectExpr("id AS key", "0L AS total"))
        initial_mtimes = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
        }
        for total in range(1, 6):
            table.upsert(spark.range(100).selectExpr("id AS key", f"{total}L AS total"))
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
        )
        assert table.versions().count() == 30_000 + 2 * 100
        assert table.read().selectExpr("count(*)", "sum(total)").first() == (
            30_000,
            500,
        )
        pruned_df = table.read(near=spark.sql("SELECT 4L AS key"))
        assert all("part=1" in path for path in pruned_df.inputFiles())

    def test_failure_before_commit_leaves_table_unchanged(self, table, monkeypatch):
        self.add(table, 0, (1, 1), (2, 1))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "write_text", lambda *_: 1 / 0)
            self.add(table, 1, (1, 100), (3, 100))
        assert_same_rows(table.read(), [(1, 1), (2, 1)])
        self.add(table, 1, (1, 100), (3, 100))
        assert_same_rows(table.read(), [(1, 101), (2, 1), (3, 100)])

    def test_append_row_counts_are_exact_without_caching(
        self, spark, table, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            keyed_table, "cached", lambda _: pytest.fail("changes were cached")
        )
        skewed_df = spark.range(9_000).selectExpr(
            "if(id < 30, id, 3 * id) key", "1L total"
        )
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
        ):
            table.upsert(skewed_df)
        self.add(table, None)
        self.add(table, None, (None, 1), (None, 1), (1, 1))
        assert table.revision() == 2
        assert json.loads((tmp_path / "commit-0.json").read_text())["runs"] == {
            "0": [[0, 8_980], [1, 1]],
            "1": [[0, 10], [1, 1]],
            "2": [[0, 10]],
        }
        assert_same_rows(table.read().filter("total > 1"), [(None, 2), (1, 2)])

    def test_reopened_table_keeps_original_partitioning(self, table):
        self.add(table, 0, (5, 1))
        reopened = KeyedTable(
            table.spark, table.path, self.SCHEMA, ["key"], "key % 4", add_up
        )
        self.add(reopened, 1, (5, 1))
        assert_same_rows(reopened.read(), [(5, 2)])


def test_replace_keeps_existing_table_until_new_data_is_computed(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            "numbers", spark.range(3).filter("id < 2 OR raise_error('stopped') IS NULL")
        )
    store.replace("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert sorted(store.read("numbers").collect()) == [(1,), (2,), (3,)]
