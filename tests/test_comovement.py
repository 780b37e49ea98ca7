"""Test ticker similarity and the market factor against dense linear algebra references."""

import numpy as np
import pandas as pd
import pytest

from barloom.models.factor import market_factor
from barloom.operators.comovement import comoving_groups, assign_ticker_groups
from barloom.operators.similar_pairs import comoving_pairs
from barloom.sources.scratch import materialize
from tests.builders import day


@pytest.fixture(scope="module")
def table():
    """Build returns, one column per ticker: near-threshold pairs, a chain, duplicates and edge cases."""
    rng, num_days = np.random.default_rng(11), 800
    market_returns = rng.normal(size=num_days)

    def generate_returns():
        return (0.5 * market_returns + rng.normal(size=num_days)) / 1.118

    def generate_correlated(base_returns, correlation):
        return correlation * base_returns + np.sqrt(1 - correlation**2) * rng.normal(
            size=num_days
        )

    columns = {"CHAIN00": generate_returns(), "FLAT": np.full(num_days, 0.01)}
    for i in range(90):
        columns[f"A{i}"] = generate_returns()
        columns[f"b{i}"] = generate_correlated(columns[f"A{i}"], 0.79 + i / 2000)
    for i in range(1, 8):
        columns[f"CHAIN{i:02d}"] = generate_correlated(
            columns[f"CHAIN{i - 1:02d}"], 0.86
        )
    columns |= dict.fromkeys([f"COPY{i}" for i in range(12)], generate_returns())
    active_periods = {
        "YOUNG": slice(400, 800),
        "GONE": slice(0, 600),
        "BRIEF": slice(0, 59),
    }
    for ticker, period in active_periods.items():
        columns[ticker] = np.full(num_days, np.nan)
        columns[ticker][period] = columns["A0"][period]
    # Nearly all of this ticker's variance falls within YOUNG's active period.
    columns["WAKING"] = columns["A0"] * np.where(np.arange(num_days) < 400, 0.1, 1)
    return pd.DataFrame(columns, index=[day(i) for i in range(num_days)]) / 100


@pytest.fixture(scope="module")
def returns(spark, table):
    returns_pdf = (
        table.rename_axis("dt")
        .reset_index()
        .melt("dt", var_name="ticker", value_name="ret")
    )
    return materialize(spark.createDataFrame(returns_pdf.dropna()), "test")


@pytest.fixture(scope="module")
def units(table):
    eligible_pdf = table.loc[
        :, (table.count() >= 60) & (table.nunique() > 1)
    ].sort_index(axis=1)
    centred_pdf = (eligible_pdf - eligible_pdf.mean()).fillna(0)
    return centred_pdf / np.linalg.norm(centred_pdf, axis=0)


@pytest.mark.parametrize("block_size", [None, 25])
def test_groups_match_exact_connected_components(returns, units, block_size):
    reachable = (units.T @ units).to_numpy() >= 0.8
    for _ in range(8):
        reachable = reachable @ reachable
    tickers = units.columns
    expected = sorted(
        zip(tickers, tickers[reachable.argmax(axis=1)], reachable.sum(axis=1))
    )
    groups = sorted(
        map(tuple, comoving_groups(returns, block_size=block_size).collect())
    )
    assert groups == expected
    assert ("CHAIN07", "CHAIN00", 8) in groups and ("YOUNG", "WAKING", 2) in groups


@pytest.mark.parametrize("block_size", [None, 10])
def test_lsh_has_high_recall_and_no_false_positives(returns, units, block_size):
    similarities = (units.T @ units).stack()
    expected = {
        (a, b): value
        for (a, b), value in similarities[similarities >= 0.8].items()
        if a < b
    }
    rows = comoving_pairs(returns, block_size=block_size).collect()
    actual = {(row.ticker_a, row.ticker_b): row.similarity for row in rows}
    assert len(rows) == len(actual) >= 0.97 * len(expected) > 100
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_assigns_groups_from_lsh_pairs(returns):
    groups_df = assign_ticker_groups(
        returns.select("ticker").distinct(), comoving_pairs(returns)
    )
    assert {("CHAIN07", "CHAIN00", 8), ("COPY9", "COPY0", 12)} <= set(
        groups_df.collect()
    )


@pytest.mark.parametrize("one_pass_days", [0, 1000], ids=["iterated", "one-pass"])
def test_market_factor_matches_first_singular_vector(
    returns, table, units, one_pass_days
):
    loadings = units.T @ np.linalg.svd(units, full_matrices=False).U[:, 0]
    loadings *= np.sign(loadings.sum())
    actual_pdf = (
        market_factor(returns, one_pass_days)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert actual_pdf.return_count.to_dict() == table[units.columns].count().to_dict()
    assert actual_pdf.loading.to_dict() == pytest.approx(loadings.to_dict(), abs=1e-8)
    assert actual_pdf.explained_share.unique() == pytest.approx([(loadings**2).mean()])


def test_near_duplicate_series_form_one_group_with_high_pair_recall(spark):
    returns_df = spark.range(300 * 80).selectExpr(
        "string(id div 80) AS ticker",
        "date_from_unix_date(int(id % 80)) AS dt",
        "sin(id % 80) + hash(id) / 2e10 AS ret",
    )
    assert comoving_pairs(returns_df).count() >= 0.99 * 300 * 299 / 2
    assert {
        row[1:] for row in comoving_groups(returns_df, block_size=70).collect()
    } == {("0", 300)}


def test_similarity_threshold_is_checked_in_double_precision(spark):
    noise = np.random.default_rng(4).normal(size=(100, 4))
    basis = np.linalg.qr(noise - noise.mean(axis=0))[0].T
    series = {"A": basis[0], "C": basis[2]}
    for ticker, basis_index, similarity in [
        ("B", 0, 0.8 + 1e-10),
        ("D", 2, 0.8 - 1e-10),
    ]:
        series[ticker] = (
            similarity * basis[basis_index]
            + np.sqrt(1 - similarity**2) * basis[basis_index + 1]
        )
    rows = [
        (ticker, day(n), float(x))
        for ticker in series
        for n, x in enumerate(series[ticker])
    ]
    # A block size this small also exercises empty blocks.
    groups_df = comoving_groups(
        spark.createDataFrame(rows, ["ticker", "dt", "ret"]), block_size=1
    )
    assert [row.group_ticker for row in sorted(groups_df.collect())] == list("AACD")
