"""Test that code paths for large or skewed data return the same results as the default paths."""

from itertools import chain
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from barloom.functions.components import connected_components
from barloom.functions.medians import exact_medians
from barloom.functions.ranking import with_positions, with_ranks
from barloom.functions.skew import broadcast_if_small, salted_join
from barloom.operators import market
from barloom.operators.clean_quotes import classify_quotes
from barloom.operators.correlations import watchlist_correlations
from barloom.operators.portfolios import watchlist_value_at_risk
from barloom.operators.quote_log import rolling_quote_features
from barloom.operators.selection import keep_tickers
from tests.builders import bars, make_bar_series
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate a cluster: use 32 shuffle partitions, with no coalescing or automatic broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def get_max_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def get_max_aggregation_groups(df) -> int:
    """Return the largest in-memory group count of any hash aggregation, summed across its tasks."""
    df.collect()
    max_groups = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "HashAggregate":
            max_groups = max(max_groups, node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return max_groups


def make_volatile_bars(spark, tickers: int, days: int):
    """Build bars for numbered tickers, each with its own close series and one of three start dates."""
    close_series = (
        [50 + (n + 3) * day % 41 for day in range(n % 3, days)] for n in range(tickers)
    )
    return bars(
        spark,
        *chain(
            *(
                make_bar_series(str(n), closes, start=n % 3)
                for n, closes in enumerate(close_series)
            )
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(awkward, how):
    facts = awkward.quote_payloads()
    lookup = awkward.watchlists().groupBy("ticker").count()
    salted = salted_join(facts.repartition(5), lookup, ["ticker"], how, rows_per_task=7)
    assert_same_rows(salted, facts.join(lookup, "ticker", how))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, as_on_a_cluster
):
    facts = spark.range(30_000, numPartitions=30).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    assert get_max_task_share(facts.join(lookup, "key")) > 0.5
    assert (
        get_max_task_share(salted_join(facts, lookup, ["key"], rows_per_task=500))
        < 0.12
    )


def test_salted_join_with_fixed_task_count_stays_balanced_with_auto_broadcast(spark):
    facts = spark.range(30_000, numPartitions=30).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup = spark.range(30_000).selectExpr("id AS key", "string(id) AS value")
    salted = salted_join(facts, lookup, ["key"], rows_per_task=500, tasks=32)
    assert get_max_task_share(salted) < 0.12
    assert_same_rows(salted, facts.join(lookup, "key"))


@pytest.mark.parametrize("count", [5, 6])
def test_broadcast_if_small_respects_threshold_and_preserves_rows(
    spark, as_on_a_cluster, count
):
    joined = spark.range(100).join(
        broadcast_if_small(spark.range(count), max_rows=5), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (count == 5)
    assert joined.count() == count


def test_ticker_selection_matches_across_filter_broadcast_and_join(awkward):
    df = awkward.quote_payloads()
    watchlists = awkward.watchlists()
    filtered = keep_tickers(df, [row.ticker for row in watchlists.collect()])
    assert_same_rows(keep_tickers(df, watchlists), filtered)
    assert_same_rows(keep_tickers(df, watchlists, max_broadcast_bytes=0), filtered)
    with pytest.raises(TypeError):
        keep_tickers(df, "AB")


@pytest.mark.parametrize("chunk_size", [1, 20, 49, 50, 120])
def test_chunked_quote_windows_match_unchunked(awkward, chunk_size):
    quotes = awkward.quotes()
    assert_same_rows(
        rolling_quote_features(quotes, chunk_size), rolling_quote_features(quotes)
    )


@pytest.mark.parametrize("step", ["1", "0.001"], ids=["steady", "within-a-minute"])
def test_skewed_ticker_is_split_across_window_partitions(spark, as_on_a_cluster, step):
    quotes = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, 'BUSY', string(id % 500)) AS ticker",
        f"TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, 0, id * {step}) AS ts",
        "CAST(1 + id % 7 AS DECIMAL(12, 4)) AS price",
    )
    chunked = rolling_quote_features(quotes, chunk_size=500)
    assert get_max_task_share(chunked) < 0.12
    assert_same_rows(chunked, rolling_quote_features(quotes))


@pytest.mark.parametrize(
    "operator", [market.feature_ranks, market.feature_predictive_power]
)
@pytest.mark.parametrize(("tables", "rows_per_task"), [("awkward", 4), ("sample", 7)])
def test_sliced_daily_ranking_matches_unsliced(
    request, operator, tables, rows_per_task
):
    silver = request.getfixturevalue(tables).silver()
    assert_same_rows(operator(silver, rows_per_task=rows_per_task), operator(silver))


def test_sliced_constant_values_yield_null_zscores_and_correlations(
    spark, as_on_a_cluster
):
    identical_series = (
        make_bar_series(str(i), [7, 9, 8, 11, 10], [1, 4, 2, 8, 5]) for i in range(197)
    )
    silver = bars(spark, *chain(*identical_series))
    scores = market.feature_ranks(silver, rows_per_task=50).select("zscore")
    correlations = market.feature_predictive_power(silver, rows_per_task=50).select(
        "rank_corr"
    )
    assert set(scores.collect()) == set(correlations.collect()) == {(None,)}


def test_sliced_ranking_balances_single_group_with_many_ties(spark, as_on_a_cluster):
    df = spark.range(30_000, numPartitions=30).selectExpr(
        "id", "1 AS day", "IF(id % 2 = 0, 0D, tan(id)) AS value", "id % 3 AS tiebreak"
    )
    sliced = with_ranks(df, ["day"], "value", "tiebreak", slices=60)
    assert get_max_task_share(sliced) < 0.12
    assert_same_rows(sliced, with_ranks(df, ["day"], "value", "tiebreak"))


@pytest.mark.parametrize(
    ("bins", "max_broadcast_rows"), [(16, 100), (20_000, 100), (20_000, 0)]
)
def test_medians_are_exact(spark, bins, max_broadcast_rows):
    rng = Random(3)
    groups = {
        **{
            str(n): [rng.gauss(0, 1) for _ in range(n)]
            for n in (1, 2, 3, 4, 249, 500, 502)
        },
        "large": [rng.paretovariate(0.3) for _ in range(60_000)],
        "large and odd": [rng.random() for _ in range(20_001)],
        "far from zero": [1e18 + 128.0 * rng.randrange(5000) for _ in range(3000)],
        "tie in the middle": [rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(9000)],
        "two ties meeting": [1.0, 2.0] * 4000,
        "tie up to the middle": [0.0] * 5000 + [1 + rng.random() for _ in range(5000)],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    rng.shuffle(pairs)
    df = spark.createDataFrame(pairs, "name string, value double")
    medians = exact_medians(df, ["name"], "value", bins, max_broadcast_rows)
    assert dict(medians.collect()) == {
        name: median(values) for name, values in groups.items()
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(5).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one int, other int"))
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(101, 200), 100),
        301: 300,
    }
    assert sorted(map(tuple, roots.collect())) == sorted(expected.items())


def test_tiled_watchlist_correlations_match_untiled(sample):
    silver = sample.silver()
    watchlists = sample.watchlists()
    tiled = watchlist_correlations(silver, watchlists, part_size=4)
    assert_same_rows(tiled, watchlist_correlations(silver, watchlists))


def test_value_at_risk_keeps_one_aggregation_group_per_watchlist_and_day(
    spark, as_on_a_cluster
):
    watchlists = spark.range(30 * 20).selectExpr(
        "id DIV 20 AS list_id", "string(id % 20) AS ticker"
    )
    risk = watchlist_value_at_risk(
        make_volatile_bars(spark, tickers=20, days=41), watchlists
    )
    assert get_max_aggregation_groups(risk) == 30 * 40


def test_value_at_risk_task_count_scales_with_watchlist_count(spark):
    watchlists = spark.range(4 * 600).selectExpr(
        "id DIV 4 AS list_id", "string(id % 4) AS ticker"
    )
    silver = make_volatile_bars(spark, tickers=4, days=30)
    repartitioned = watchlist_value_at_risk(silver, watchlists, rows_per_task=2000)
    assert get_max_task_share(repartitioned) < 0.06
    assert_same_rows(repartitioned, watchlist_value_at_risk(silver, watchlists))


def test_chunked_value_at_risk_matches_unchunked(spark):
    entries = [(1, str(n)) for n in range(20)] + [
        (1, "0"),
        (1, None),
        (1, "none"),
        (2, "5"),
    ]
    watchlists = spark.createDataFrame(entries, "list_id long, ticker string")
    silver = make_volatile_bars(spark, tickers=20, days=41)
    chunked = watchlist_value_at_risk(silver, watchlists, part_size=3)
    assert_same_rows(chunked, watchlist_value_at_risk(silver, watchlists))


def test_chunked_quote_classification_matches_unchunked(awkward):
    assert_same_rows(
        classify_quotes(awkward.quotes(), chunk_size=30),
        classify_quotes(awkward.quotes()),
    )


def test_with_positions_distributes_skewed_group_across_partitions(
    spark, as_on_a_cluster
):
    df = spark.range(30_000).selectExpr("id", "IF(id < 15000, 0, id DIV 100) AS key")
    numbered = with_positions(df, ["key"], ["id"], rows_per_task=500)
    assert get_max_task_share(numbered) < 0.12
    mismatch_condition = (
        "position != id - 100 * key OR peers != IF(key = 0, 15000, 100)"
    )
    assert numbered.where(mismatch_condition).isEmpty()
