"""Test the physical plan properties that the main jobs rely on to scale."""

import re

import pytest

from barloom.operators import (
    correlations,
    features,
    quote_log,
    revisions,
    screens,
    trends,
)
from barloom.operators.bar_feed import check_bars, deduplicate_keep_first, unseen_bars
from barloom.operators.market import top_movers
from barloom.operators.quote_feed import check_quotes
from barloom.operators.selection import filter_to_batch_tickers
from barloom.plans.catalog import publish_views
from barloom.sources.splits import repartition_small_scan
from tests.builders import make_bar, bars
from tests.compare import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_gold_uses_one_shuffle_one_sort_and_no_join(sample):
    plan = get_physical_plan(sample.gold())
    assert count_shuffles(sample.gold()) == plan.count("Sort [") == 1
    assert "Join" not in plan and "Python" not in plan


def test_gold_uses_predicate_pushdown_and_column_pruning(sample):
    scan = get_physical_plan(sample.gold()).rpartition("FileScan")[2]
    assert "GreaterThan(open,0" in scan
    assert not re.search("high|low|loaded_at", scan)


def test_selecting_one_feature_prunes_unused_windows(sample):
    plan = get_physical_plan(sample.gold().select("ticker", "dt", "ret_5d"))
    assert plan.count("Window [") == 1 and "sum(" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        features.latest_per_ticker,
        features.features_by_length,
        features.high_low_features,
        trends.ema_macd,
        trends.rsi_wilder,
        trends.resample,
        trends.max_drawdown,
    ],
)
def test_per_ticker_operators_shuffle_once(sample, operator):
    assert count_shuffles(operator(sample.silver())) == 1


@pytest.mark.parametrize(
    "screen",
    [
        screens.ma_crossovers,
        screens.overbought_episodes,
        screens.overbought_after_volume_spike,
    ],
)
def test_screens_reuse_gold_partitioning(sample, screen):
    assert count_shuffles(screen(sample.gold())) == 1


def test_warehouse_bucketing_avoids_shuffles(spark, warehouse):
    publish_views(warehouse)
    gold = spark.table(warehouse.gold_view)
    assert count_shuffles(gold) == 0
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
        gold.filter("ticker = 'A'")
    )


def test_features_as_loaded_partitions_by_ticker_and_era_without_join(warehouse):
    plan = get_physical_plan(revisions.features_as_loaded(warehouse.bars()))
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", plan) == [
        ("ticker", "era")
    ]
    assert "Join" not in plan


def test_load_does_not_shuffle_stored_bars(sample, warehouse):
    plan = get_physical_plan(unseen_bars(sample.bars(), warehouse.bars().hint("merge")))
    below_last_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "functions=[bit_or" in below_last_shuffle
        and "Bucketed: true" in below_last_shuffle
    )


def test_deduplication_partially_aggregates_before_shuffle(sample):
    plan = get_physical_plan(
        deduplicate_keep_first(check_bars(sample.bar_history()).valid)
    )
    assert "HashAggregate" in plan.partition("Exchange")[2] and "Sort" not in plan


def test_top_movers_applies_window_group_limit_before_shuffle(sample):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(top_movers(sample.silver()))
    )


@pytest.mark.parametrize(
    "operator",
    [features.gold_features, features.features_by_length, features.high_low_features],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample, operator, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        operator(sample.silver()).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_small_batch_uses_bucket_pruning(spark, warehouse):
    history = filter_to_batch_tickers(
        warehouse.bars(), bars(spark, make_bar("A", 0, 1))
    )
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
        features.gold_features(history)
    )


def test_quote_payload_is_parsed_once(sample):
    assert (
        get_physical_plan(check_quotes(sample.quote_payloads()).valid).count(
            "aggregate("
        )
        == 1
    )


def test_repartition_small_scan_preserves_predicate_pushdown(spark, tmp_path):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("too few cores to deal anything out")
    folder = str(tmp_path / "replies 100%")
    spark.range(1_000, numPartitions=1).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert repartition_small_scan(df) is df
    repartitioned = repartition_small_scan(df, bytes_per_task=100).filter("id >= 10")
    assert count_shuffles(
        repartitioned
    ) == 1 and "GreaterThanOrEqual(id,10)" in get_physical_plan(repartitioned)
    assert sorted(row.id for row in repartitioned.collect()) == list(range(10, 1_000))


def test_correlations_filter_to_watchlist_tickers_before_windowing(sample):
    plan = get_physical_plan(
        correlations.watchlist_correlations(sample.silver(), sample.watchlists())
    )
    assert (
        "LeftSemi"
        in plan.rpartition("Window [")[2].partition("Exchange hashpartitioning")[2]
    )


@pytest.mark.parametrize(
    "operator", [quote_log.quotes_with_features, quote_log.reconcile_with_bars]
)
def test_quote_log_is_scanned_twice(spark, sample, operator):
    rows_scanned = spark.sparkContext.accumulator(0)
    quotes = sample.quotes()

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    operator(quotes.mapInArrow(count_rows, quotes.schema), sample.silver()).toArrow()
    assert rows_scanned.value == 2 * quotes.count()
