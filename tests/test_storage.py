"""Test the warehouse, keyed tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, udf

from barloom.functions.periods import collect_periods
from barloom.schemas import BRONZE_BARS, BRONZE_QUOTES, INT, TEXT, build_schema
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import cached, materialize, get_shared_folder
from barloom.sources.warehouse import Warehouse, trial_warehouse
from tests.builders import make_bar, bars, frame, collect_sorted_tuples
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


def clear_catalog(warehouse):
    """Drop catalog entries but keep the files, simulating a new session without a metastore."""
    for namespace in warehouse.namespaces:
        warehouse.spark.sql(f"DROP SCHEMA IF EXISTS {namespace} CASCADE")


def test_reopened_warehouse_keeps_original_bucket_count(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/it's a store").create(buckets=3)
    try:
        assert spark.table("bronze.quotes").schema == BRONZE_QUOTES
        assert spark.table("bronze.ohlcv").schema == BRONZE_BARS
        assert all(map(spark.catalog.databaseExists, ["bronze", "silver", "gold"]))
        warehouse.append_bars(bars(spark, make_bar("OLD", 0, 1)))
        warehouse.bar_table.replace(
            bars(spark, *(make_bar(ticker, 0, 2) for ticker in "ABCDEF"))
        )
        clear_catalog(warehouse)

        stored_bars = Warehouse(spark, warehouse.root).create(buckets=5).create().bars()
        row_counts = [
            stored_bars.filter(col("ticker") == x).count() for x in [*"ABCDEF", "OLD"]
        ]
        assert row_counts == [1] * 6 + [0]
        with pytest.raises(ValueError, match="prefix"):
            Warehouse(spark, f"{tmp_path}/other").create()
    finally:
        clear_catalog(warehouse)


def test_append_sees_replacement_made_through_another_catalog(spark, warehouse):
    other = Warehouse(spark, warehouse.root, prefix="other_").create()
    other.bar_table.replace(bars(spark, make_bar("A", 0, 1)))
    warehouse.append_bars(bars(spark, make_bar("B", 0, 1)))
    assert (
        collect_sorted_tuples(warehouse.bars(), "ticker")
        == collect_sorted_tuples(other.bars(), "ticker")
        == [("A",), ("B",)]
    )
    clear_catalog(other)


def test_failed_replace_preserves_existing_bars(spark, warehouse):
    warehouse.append_bars(bars(spark, make_bar("A", 0, 1)))
    with pytest.raises(PySparkException):
        warehouse.bar_table.replace(
            warehouse.bars().filter(raise_error("disk full").isNull())
        )
    assert collect_sorted_tuples(warehouse.create().bars(), "ticker") == [("A",)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            make_bar("A", 0, 1),
            make_bar("A", 0, 1),
            make_bar(None, 300, 0),
            make_bar("", -9, 1, loaded_at=None),
        ],
    ],
)
def test_append_evaluates_input_once_and_records_changed_periods(
    spark, warehouse, rows
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(ticker):
        rows_evaluated.add(1)
        return True

    table = warehouse.bar_table
    new_bars = bars(spark, *rows)
    table.append(bars(spark, make_bar("OLD", -900, 1)))
    version = table.version()
    table.append(new_bars.filter(count_row("ticker")))
    assert rows_evaluated.value == len(rows)
    changes = table.changes_since(version)
    assert changes.periods == collect_periods(new_bars)
    assert_same_rows(changes.keys, new_bars.select("ticker", "dt"))
    assert_same_rows(table.read(changes.periods), new_bars)


def test_trial_warehouse_drops_namespaces_but_results_stay_readable(spark):
    with trial_warehouse(spark, bars=bars(spark, make_bar("A", 0, 1))) as warehouse:
        result = warehouse.bar_table.read_files()
    assert not any(map(spark.catalog.databaseExists, warehouse.namespaces))
    assert result.count() == 1


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"])


def make_key_value_df(spark, **values):
    return frame(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


def test_rows_are_inserted_updated_and_deleted_by_key(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.upsert(make_key_value_df(spark, a=1, b=2, c=3))
    table.upsert(make_key_value_df(spark, b=None, d=4))
    snapshot = table.read()
    table.replace(
        snapshot.filter("key < 'd'"), make_key_value_df(spark, b=None, c=30, e=5)
    )
    assert dict(table.read().collect()) == {"b": None, "c": 30, "d": 4, "e": 5}
    table.upsert(make_key_value_df(spark, a=10))
    assert dict(table.read().collect()) == {"a": 10, "b": None, "c": 30, "d": 4, "e": 5}
    assert dict(snapshot.collect()) == {"a": 1, "b": None, "c": 3, "d": 4}


def test_update_writes_only_changed_rows(spark, table):
    table.replace_all(make_key_value_df(spark, a=1, b=2, c=3))
    table.replace(table.read(), make_key_value_df(spark, a=1, b=20))
    written_df = spark.read.parquet(str(max(Path(table.path).glob("*/rows"))))
    assert collect_sorted_tuples(written_df, "key") == [("b",), ("c",)]


def test_failed_write_is_not_committed(spark, table):
    table.replace_all(make_key_value_df(spark, a=1), tag="first")
    with pytest.raises(PySparkException):
        table.replace_all(
            table.read().filter(raise_error("disk full").isNull()), tag="second"
        )
    assert table.last_tag() == "first"
    table.upsert(make_key_value_df(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_preserves_rows_and_last_tag(spark, table):
    table = replace(table, compact_after=2)
    for i in range(4):
        update_df = make_key_value_df(spark, **{"shared": i, f"own_{i}": i})
        table.upsert(update_df, tag=f"load-{i}")
    assert len(table.obsolete_folders()) == 2
    rows = collect_sorted_tuples(table.read())
    table.compact()
    assert (
        collect_sorted_tuples(table.read())
        == rows
        == [*((f"own_{n}", n) for n in range(4)), ("shared", 3)]
    )
    assert table.last_tag() == "load-3"


def test_scratch_tables_are_written_to_shared_folder(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(5)
    with cached(df):
        with cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached
