"""Group tickers with correlated daily returns using an exact all-pairs similarity search.

The similarity of two tickers is the dot product of their `unit_series`. It equals the correlation
of their returns when they trade on the same days, and is lower when they do not.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    element_at,
    inline,
    lit,
    pandas_udf,
    year,
)

from barloom.functions.components import connected_components
from barloom.functions.series import (
    build_calendar,
    align_to_calendar,
    series_per_block,
    row_slices,
    unit_series,
)
from barloom.functions.skew import salted_join
from barloom.sources.scratch import materialize

MIN_SIMILARITY = 0.8

_ROUNDING_TOLERANCE = 1e-12
_COMPONENT_SCHEMA = (
    "ticker string, block int, host int, guest int, root string, doubtful boolean"
)


@dataclass(frozen=True)
class _Cohort:
    """Tickers whose return series share the same start year and end year."""

    first_day: int
    last_day: int
    blocks: range


def comoving_groups(
    returns: DataFrame, threshold: float = MIN_SIMILARITY, block_size: int | None = None
) -> DataFrame:
    """Group tickers connected, directly or transitively, by a similarity of at least ``threshold``.

    Blocks of tickers are first compared using int8-quantized returns, whose error bound resolves
    nearly every pair. Full-precision series are shuffled only for borderline pairs. The exact
    search is still quadratic in the number of tickers with the same date range. Beyond a few
    million tickers, find edges by hashing and pass them to `assign_ticker_groups`.
    """
    series = unit_series(returns)

    def screen_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        return _screen_tile(tile.sort_values("ticker", ignore_index=True), threshold)

    def verify_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        exact_tile = tile.sort_values("ticker", ignore_index=True).assign(error=0.0)
        return _find_tile_components(
            exact_tile, threshold - _ROUNDING_TOLERANCE, np.float64
        )

    assignments = _assign_tiles(series, threshold, block_size).hint("shuffle_hash")
    tiles = (
        _quantize_series(series).join(assignments, "ticker").groupBy("host", "guest")
    )
    screened = materialize(
        tiles.applyInPandas(screen_pairs, _COMPONENT_SCHEMA), "screened"
    )
    borderline = series.join(
        screened.where("doubtful").drop("root", "doubtful"), "ticker"
    )
    verified = borderline.groupBy("host", "guest").applyInPandas(
        verify_pairs, _COMPONENT_SCHEMA
    )
    return assign_ticker_groups(
        series, screened.union(verified).select("ticker", "root")
    )


def assign_ticker_groups(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ticker with the smallest ticker and the size of its connected component.

    ``tickers`` must be distinct. The first two columns of ``edges`` hold the connected tickers.
    """
    roots = connected_components(edges.select(*edges.columns[:2])).toDF(
        "ticker", "root"
    )
    members = (
        tickers.select("ticker")
        .join(roots, "ticker", "left")
        .select("ticker", coalesce("root", "ticker").alias("group_ticker"))
    )
    sizes = roots.groupBy(col("root").alias("group_ticker")).count()
    return salted_join(members, sizes, ["group_ticker"], "left").select(
        "ticker", "group_ticker", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def _assign_tiles(
    series: DataFrame, threshold: float, block_size: int | None
) -> DataFrame:
    """Assign tickers to tiles, each a (``host``, ``guest``) pair of blocks to compare.

    By the Cauchy-Schwarz inequality, a series can reach the threshold with a member of a cohort
    only if its norm over that cohort's date range is at least the threshold. Blocks of all other
    cohorts are pruned, as are blocks numbered higher than the series' own ``block``.
    """
    years = (year(date_from_unix_date(element_at("day", index))) for index in (1, -1))
    series = series.withColumn("cohort", concat_ws("/", *years))
    cohorts = _build_cohorts(series, block_size)
    spans = np.array(
        [(x.first_day, x.last_day + 1) for x in cohorts.values() for _ in x.blocks]
    )

    @pandas_udf("array<int>")
    def find_host_blocks(
        cohort: pd.Series, hashes: pd.Series, day: pd.Series, ret: pd.Series
    ) -> pd.Series:
        host_blocks = []
        for name, ticker_hash, days, values in zip(cohort, hashes, day, ret):
            blocks = cohorts[name].blocks
            block_id = blocks[ticker_hash % len(blocks)]
            cumsum_sq = np.append(0, np.cumsum(values**2))[
                np.searchsorted(days, spans[:block_id])
            ]
            is_candidate = (
                cumsum_sq[:, 1] - cumsum_sq[:, 0] >= threshold**2 - _ROUNDING_TOLERANCE
            )
            host_blocks.append(np.append(np.flatnonzero(is_candidate), block_id))
        return pd.Series(host_blocks)

    routes = series.select(
        "ticker",
        find_host_blocks("cohort", F.hash("ticker"), "day", "ret").alias("hosts"),
    )
    routes = materialize(routes, "routes").withColumn("block", element_at("hosts", -1))
    guest_rows = routes.selectExpr(
        "ticker", "block", "explode(hosts) AS host", "block AS guest"
    )
    block_pairs = (
        guest_rows.where("host != guest")
        .selectExpr("host AS block", "host", "guest")
        .distinct()
    )
    return guest_rows.unionByName(routes.drop("hosts").join(block_pairs, "block"))


def _build_cohorts(series: DataFrame, block_size: int | None) -> dict[str, _Cohort]:
    """Assign block IDs to cohorts, shortest date range first to prune the most comparisons."""
    min_day = F.min(element_at("day", 1))
    max_day = F.max(element_at("day", -1))
    # Safe to collect: there is only one row per (start year, end year) pair.
    rows = (
        series.groupBy("cohort")
        .agg(max_day - min_day + 1, min_day, max_day, count("*"))
        .collect()
    )
    cohorts = {}
    next_block = 0
    total_tickers = sum(row[-1] for row in rows)
    for name, n_days, first_day, last_day, n_tickers in sorted(
        rows, key=lambda row: (row[1], row[0])
    ):
        tickers_per_block = block_size or series_per_block(
            series.sparkSession, total_tickers, n_days
        )
        blocks = range(next_block, next_block + ceil(n_tickers / tickers_per_block))
        cohorts[name], next_block = _Cohort(first_day, last_day, blocks), blocks.stop
    return cohorts


def _quantize_series(series: DataFrame) -> DataFrame:
    """Quantize each series to int8 ``levels`` with scale ``step``.

    ``error`` bounds the error that the series contributes to a dot product. Days are delta-encoded
    as ``gaps``, which repeat weekly and therefore compress well in a shuffle.
    """

    @pandas_udf("gaps binary, levels binary, step double, error double")
    def quantize(day: pd.Series, ret: pd.Series) -> pd.DataFrame:
        rows = []
        for days, values in zip(day, ret):
            step = np.abs(values).max() / 127
            levels = np.rint(values / step).astype(np.int8)
            gaps = np.diff(days, prepend=0).astype(np.int32)
            rounding_error = (len(values) + 4) * np.finfo(np.float32).eps
            error = np.linalg.norm(values - levels * step) + rounding_error
            rows.append((gaps.tobytes(), levels.tobytes(), step, error))
        return pd.DataFrame(rows)

    return series.select("ticker", inline(array(quantize("day", "ret"))))


def _screen_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    day = [np.frombuffer(gaps, np.int32).cumsum(dtype=np.int32) for gaps in tile.gaps]
    ret = [
        np.frombuffer(levels, np.int8) * step
        for levels, step in zip(tile.levels, tile.step)
    ]
    return _find_tile_components(
        tile.assign(day=pd.Series(day), ret=pd.Series(ret)), threshold, np.float32
    )


def _find_tile_components(
    tile: pd.DataFrame, threshold: float, dtype: type
) -> pd.DataFrame:
    """Map tickers in a sorted tile to the first ticker of their component, using confirmed edges.

    A ticker is flagged ``doubtful`` if an additional edge is possible within the ``error`` bound.
    Returns at most one row per ticker, even if all series are identical.
    """
    host_idx, guest_idx = (
        np.flatnonzero(tile.block == side) for side in (tile.host, tile.guest)
    )
    roots = np.arange(len(tile))
    is_borderline = np.zeros(len(tile), bool)
    if len(host_idx):
        matrix = align_to_calendar(
            tile.day, tile.ret, build_calendar(tile.day[host_idx])
        ).astype(dtype)
        host_matrix = matrix[host_idx].T
        error_factors = 1 + tile.error.to_numpy()
        for batch_idx in (guest_idx[batch] for batch in row_slices(len(guest_idx))):
            similarities = matrix[batch_idx] @ host_matrix
            max_error = (
                error_factors[batch_idx, None] * error_factors[host_idx].max() - 1
            )
            left, right = np.nonzero(similarities >= threshold - max_error)
            pairs = np.stack([batch_idx[left], host_idx[right]])
            margin = similarities[left, right] - threshold
            error = error_factors[pairs].prod(axis=0) - 1
            roots = _merge_components(roots, pairs[:, margin >= error])
            is_borderline[
                pairs[:, (margin >= -error) & (roots[pairs[0]] != roots[pairs[1]])]
            ] = True
    components = tile[["ticker", "block", "host", "guest"]]
    components = components.assign(
        root=tile.ticker.to_numpy()[roots], doubtful=is_borderline
    )
    return components[is_borderline | (roots != np.arange(len(tile)))]


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component after a union-find over ``edges``.

    Each column of ``edges`` holds the two row indices of one edge.
    """
    roots, edge_roots = roots.copy(), roots[edges]
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edge_roots = roots[edge_roots]
    return roots
